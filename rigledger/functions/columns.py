"""Column expressions shared by every job.

All helpers return plain Spark Columns, so they stay inside whole-stage
codegen and never depend on the session time zone or on ANSI mode: bad text
becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as written in the exports: optional sign, digits with an
# optional fraction, optional exponent.  Thousands separators are not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Text that starts with a calendar day 'yyyy-MM-dd', followed by the end, a
# space or 'T'.
WRITTEN_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)"

# Ledger date text: 'yyyy-MM-dd', optionally followed by a space or 'T' and
# 'H:m:s' with one- or two-digit fields and an optional fraction.
LOCAL_TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[ T]([0-9]{1,2}):([0-9]{1,2}):([0-5]?[0-9](?:[.][0-9]+)?))?$"
)

# The stricter ledger date: 'yyyy-MM-dd' or 'yyyy-MM-dd H:m:s' with a space.
LEDGER_DATE_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{1,2}):([0-9]{1,2}):([0-5]?[0-9]))?$"
)

# Log file names end with '-log-<n>.json'; what comes before is the device id.
LOG_SUFFIX_PATTERN = r"-log-[0-9]+[.]json$"

MILLIS_PER_DAY = 86_400_000
MILLIS_PER_HOUR = 3_600_000

# Epoch milliseconds of the years 1 to 9999; other values are no reading times.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c: Column | str) -> Column:
    """Trimmed text read as a double; anything that is not a decimal number is null."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def to_decimal(c: Column | str, dtype: str = "decimal(38,12)") -> Column:
    """Trimmed text read as an exact decimal, so sums do not depend on row order."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(dtype))


def number_parts(c: Column | str) -> Column:
    """A number's text as a struct of three amounts, of which all but the one for its size are 0; null if it is no number.

    Parts are added up one by one, so that sums do not depend on row order: amounts below 1e10 and below 1e28 as
    decimals, and only larger ones as doubles.
    """
    t, x = F.trim(col_of(c)), to_number(c)
    size = F.abs(x)
    small = F.when(size < 1e10, t.try_cast("decimal(38,18)")).otherwise(F.lit(0).cast("decimal(38,18)"))
    large = F.when((size >= 1e10) & (size < 1e28), t.try_cast("decimal(38,4)")).otherwise(F.lit(0).cast("decimal(38,4)"))
    huge = F.when(size >= 1e28, x).otherwise(0.0)
    return F.when(x.isNotNull(), F.struct(small.alias("small"), large.alias("large"), huge.alias("huge")))


def sum_of_parts(parts: str) -> Column:
    """The sum of a column of ``number_parts``, itself in parts; null if all are."""
    added = F.struct(*(F.sum(f"{parts}.{name}").alias(name) for name in ("small", "large", "huge")))
    return F.when(F.count(parts) > 0, added)


def parts_to_number(parts: Column | dict[str, Column]) -> Column:
    """The double that ``number_parts`` or their sum stand for."""
    return parts["large"].cast("double") + parts["huge"] + parts["small"].cast("double")


def exact_parts(c: Column | str, name: str) -> dict[str, Column]:
    """Aggregates, named after ``name``, that can be added up over groups before :func:`exact_total` joins them."""
    t, x = F.trim(col_of(c)), to_number(c)
    return {
        f"{name}_small": F.sum(F.when(F.abs(x) < 1e10, t.try_cast("decimal(38,18)"))),
        f"{name}_large": F.sum(F.when((F.abs(x) >= 1e10) & (F.abs(x) < 1e28), t.try_cast("decimal(38,4)"))),
        f"{name}_huge": F.sum(F.when(F.abs(x) >= 1e28, x)),
        f"{name}_n": F.count(x),
    }


def exact_total(parts: dict[str, Column], name: str) -> Column:
    """The sum that the parts of :func:`exact_parts` stand for."""
    small, large, huge = (F.coalesce(parts[f"{name}_{size}"].cast("double"), F.lit(0.0)) for size in ("small", "large", "huge"))
    return F.when(parts[f"{name}_n"] > 0, small + large + huge)


def exact_sum(c: Column | str) -> Column:
    """Sum of all texts that are numbers, whatever their size; null if there is none.

    Amounts are added as decimals in two ranges of size, so the result does not depend on row order.
    Only amounts from 1e28 on are added as doubles.
    """
    return exact_total(exact_parts(c, "sum"), "sum")


def exact_magnitude(c: Column | str) -> Column:
    """The absolute value of a number's text as significant digits and a power of ten.

    Texts of equal absolute value, such as '-0.10' and '1e-1', give equal results, at any size and precision.
    """
    t = F.trim(col_of(c))
    parts = [F.regexp_extract(t, r"^[+-]?([0-9]*)[.]?([0-9]*)(?:[eE]([+-]?[0-9]+))?$", i) for i in (1, 2, 3)]
    digits = F.regexp_replace(F.concat(parts[0], parts[1]), "^0+", "")
    short = F.regexp_replace(digits, "0+$", "")
    power = F.coalesce(parts[2].try_cast("long"), F.lit(0)) - F.length(parts[1]) + F.length(digits) - F.length(short)
    text = F.when(short == "", F.lit("0")).otherwise(F.concat_ws("e", short, power.cast("string")))
    return F.when(t.rlike(NUMBER_PATTERN), text)


def truncated_watts(c: Column | str) -> Column:
    """Power text read as a number and truncated toward zero to an int."""
    return to_number(c).try_cast("int")


def device_id_from_path(c: Column | str) -> Column:
    """Device id encoded in a log file path.

    Only the last path segment counts, at any depth; a final '-log-<digits>.json'
    is removed and a name without that suffix is kept whole.
    """
    name = F.substring_index(col_of(c), "/", -1)
    return F.regexp_replace(name, LOG_SUFFIX_PATTERN, "")


def dated_millis(c: Column | str) -> Column:
    """Epoch milliseconds that fall in the years 1 to 9999, else null (for example nanoseconds)."""
    return F.when(col_of(c).between(FIRST_MILLIS, LAST_MILLIS), col_of(c))


def utc_day_of_millis(c: Column | str) -> Column:
    """UTC calendar day of an epoch-millisecond value (independent of the session zone)."""
    return F.date_from_unix_date(F.floor(dated_millis(c) / F.lit(MILLIS_PER_DAY)).cast("int"))


def utc_hour_of_millis(c: Column | str) -> Column:
    """UTC hour of day, 0-23, of an epoch-millisecond value."""
    return F.pmod(F.floor(col_of(c) / F.lit(MILLIS_PER_HOUR)), F.lit(24)).cast("int")


def utc_hour_start_of_millis(c: Column | str) -> Column:
    """Start of the UTC hour holding an epoch-millisecond value, as a timestamp."""
    return F.timestamp_seconds(F.floor(dated_millis(c) / F.lit(MILLIS_PER_HOUR)) * F.lit(3600))


def millis_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds as a timestamp instant."""
    return F.timestamp_millis(dated_millis(c))


def written_day(c: Column | str) -> Column:
    """The calendar day written at the start of a text ('yyyy-MM-dd', then end, space or 'T').

    Other layouts, impossible dates and null give null.  A trailing zone such as
    'Z' or ' UTC' is ignored: the written day is kept.
    """
    t = col_of(c)
    return F.when(t.rlike(WRITTEN_DAY_PATTERN), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def local_text_to_epoch(c: Column | str, tz: str = "UTC", pattern: str = LOCAL_TIME_PATTERN) -> Column:
    """Epoch seconds of a local wall-clock text read in zone ``tz``.

    Accepts 'yyyy-MM-dd H:m:s' (one- or two-digit time fields), the same with
    'T', and a bare 'yyyy-MM-dd' meaning midnight.  Impossible dates and other
    layouts give null.  A skipped local hour moves forward; in a repeated hour
    the earlier instant wins.
    """
    t = col_of(c)

    def part(i: int) -> Column:
        return F.regexp_extract(t, pattern, i)

    def time_part(i: int, dtype: str) -> Column:
        return F.coalesce(F.nullif(part(i), F.lit("")).try_cast(dtype), F.lit(0).cast(dtype))

    ts = F.try_make_timestamp(
        part(1).try_cast("int"),
        part(2).try_cast("int"),
        part(3).try_cast("int"),
        time_part(4, "int"),
        time_part(5, "int"),
        time_part(6, "decimal(16,6)"),
        F.lit(tz),
    )
    return F.when(t.rlike(pattern), F.unix_seconds(ts))


def is_ledger_date(c: Column | str) -> Column:
    """True when the text is a real 'yyyy-MM-dd' or 'yyyy-MM-dd H:m:s' date; never null."""
    t = col_of(c)
    return F.coalesce(local_text_to_epoch(t, "UTC", LEDGER_DATE_PATTERN).isNotNull(), F.lit(False))


def ledger_day(c: Column | str) -> Column:
    """The calendar day of a valid ledger date text, else null."""
    t = col_of(c)
    return F.when(is_ledger_date(t), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed text reads as a decimal number; never null."""
    return F.coalesce(F.trim(col_of(c)).rlike(NUMBER_PATTERN), F.lit(False))


def utc_midnight_epoch(day: Column | str) -> Column:
    """Epoch seconds of UTC midnight of a date."""
    return F.unix_date(col_of(day)).cast("long") * F.lit(86_400)


def iso_instant(c: Column | str, allow_space: bool = False) -> Column:
    """An ISO time 'yyyy-MM-ddTHH:mm:ss' with optional fraction and 'Z', as a UTC instant.

    With ``allow_space`` a space may stand in for the 'T'.  Impossible times give null.
    """
    t = col_of(c)
    sep = "[T ]" if allow_space else "T"
    pattern = (
        r"^([0-9]{4})-([0-9]{2})-([0-9]{2})" + sep
        + r"([0-9]{2}):([0-9]{2}):([0-5][0-9](?:[.][0-9]+)?)Z?$"
    )

    def part(i: int, dtype: str) -> Column:
        return F.regexp_extract(t, pattern, i).try_cast(dtype)

    ts = F.try_make_timestamp(
        part(1, "int"),
        part(2, "int"),
        part(3, "int"),
        part(4, "int"),
        part(5, "int"),
        part(6, "decimal(16,6)"),
        F.lit("UTC"),
    )
    return F.when(t.rlike(pattern), ts)
