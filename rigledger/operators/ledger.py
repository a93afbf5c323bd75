"""Asset ledger preparation: epoch seconds, exchange fills in ledger form, merges and summaries.

The ledger is an interchange format, so these operators keep its column
names and pass unknown columns through.  Text stays text unless a column is
explicitly derived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigledger.functions.columns import (
    NUMBER_PATTERN,
    is_ledger_date,
    is_number_text,
    iso_instant,
    ledger_day,
    local_text_to_epoch,
    number_parts,
    exact_sum,
    parts_to_number,
    sum_of_parts,
    to_number,
    utc_midnight_epoch,
    written_day,
)

LEDGER_COLUMNS = [
    "activity",
    "price_per_coin",
    "time",
    "date",
    "unix",
    "order_total",
    "amount",
    "coin",
    "source",
]

# Source label written on ledger entries made from exchange fills (the exchange
# export these fills come from).
DEFAULT_FILL_SOURCE = "Coinbase Pro"


def ledger_add_epoch(ledger: DataFrame, tz: str = "UTC") -> DataFrame:
    """Replace ``unix`` with the epoch seconds of ``date`` read as wall-clock time in ``tz``.

    Every other column passes through unchanged and keeps its position.  Bad
    date text gives a null ``unix``; the job never fails on it.
    """
    return ledger.withColumn("unix", local_text_to_epoch("date", tz))


def absolute_number_text(c: str) -> F.Column:
    """The absolute value of a number written as text, as exact decimal text (sign removed)."""
    t = F.trim(F.col(c))
    return F.when(t.rlike(NUMBER_PATTERN), F.regexp_replace(t, r"^[+-]", ""))


def normalize_fills(fills: DataFrame, source: str = DEFAULT_FILL_SOURCE) -> DataFrame:
    """Append the ledger-format columns to exchange fills.

    The time of day and the sign of ``total`` are dropped: a fill becomes a
    ledger entry dated at UTC midnight of its written day, with the unsigned
    order value.  A ``created_at`` that is not a real ISO time gives no day.
    All input columns pass through.
    """
    day = F.when(iso_instant("created_at").isNotNull(), written_day("created_at"))
    return fills.withColumns(
        {
            "created_date": day,
            "ledger_activity": F.col("side"),
            "ledger_price_per_coin": F.col("price"),
            "ledger_time": F.date_format(day, "yyyy-MM-dd"),
            "ledger_date": F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" 00:00:00")),
            "ledger_unix": utc_midnight_epoch(day).cast("string"),
            "ledger_order_total": absolute_number_text("total"),
            "ledger_amount": F.col("size"),
            "ledger_coin": F.col("size_unit"),
            "ledger_source": F.lit(source),
        }
    )


NORMALIZED_FILL_COLUMNS = [
    "Prep Columns ->",
    "created_date",
    "Starting here ->",
    "Activity",
    "PricePerCoin",
    "Time",
    "Date",
    "Unix",
    "Order",
    "Amount",
    "Coin",
    "Source",
    "FormatName",
]


def normalize_fills_export(fills: DataFrame, source: str = DEFAULT_FILL_SOURCE) -> DataFrame:
    """Exchange fills with the ledger interchange columns appended under their export names.

    All fill columns come first, then two separator columns and the ledger
    columns ``Activity`` ... ``Source`` and ``FormatName`` (both the source
    label).  This is the layout of the exported file that hand-kept ledgers
    are merged with.
    """
    n = normalize_fills(fills, source)
    # The export layout: two separator columns with fixed arrow texts, then the
    # ledger columns under their export names.
    appended = {
        "Prep Columns ->": F.lit("----->"),
        "created_date": F.col("created_date"),
        "Starting here ->": F.lit("--------------->"),
        "Activity": F.col("ledger_activity"),
        "PricePerCoin": F.col("ledger_price_per_coin"),
        "Time": F.col("ledger_time"),
        "Date": F.col("ledger_date"),
        "Unix": F.col("ledger_unix").cast("bigint"),
        "Order": F.abs(to_number("total")),
        "Amount": F.col("ledger_amount"),
        "Coin": F.col("ledger_coin"),
        "Source": F.lit(source),
        "FormatName": F.lit(source),
    }
    return n.select(*[F.col(c) for c in fills.columns], *[v.alias(k) for k, v in appended.items()])


def fills_in_ledger_form(fills: DataFrame, source: str = DEFAULT_FILL_SOURCE) -> DataFrame:
    """Just the nine ledger columns of normalized fills, as text, in ledger order."""
    n = normalize_fills(fills, source)
    return n.select(*[F.col(f"ledger_{c}").cast("string").alias(c) for c in LEDGER_COLUMNS])


def union_by_position(first: DataFrame, second: DataFrame) -> DataFrame:
    """Concatenate two frames by column position, keeping repeats and the first frame's names."""
    return first.union(second)


def merge_ledger_with_fills(ledger: DataFrame, fills: DataFrame, source: str = DEFAULT_FILL_SOURCE) -> DataFrame:
    """The ledger's nine columns followed by the ledger form of every fill, all as text."""
    left = ledger.select(*[F.col(c).cast("string") for c in LEDGER_COLUMNS])
    return union_by_position(left, fills_in_ledger_form(fills, source))


def norm_text(c: str) -> F.Column:
    """Trimmed and lower-cased text; null stays null."""
    return F.lower(F.trim(F.col(c)))


def ledger_activity_summary(ledger: DataFrame) -> DataFrame:
    """Entries and totals per normalized coin and activity."""
    return ledger.groupBy(norm_text("coin").alias("coin"), norm_text("activity").alias("activity")).agg(
        F.count(F.lit(1)).alias("entries"),
        exact_sum("amount").alias("total_amount"),
        exact_sum("order_total").alias("total_order"),
    )


def ledger_coin_balances(ledger: DataFrame) -> DataFrame:
    """Running holdings per coin at the end of each day that has ledger entries.

    Entries with an invalid date or unreadable amount are left out.  The
    running sum is a window over per-day totals, so each coin's partition holds
    one row per day, not one per entry.
    """
    daily = (
        ledger.select(
            norm_text("coin").alias("coin"),
            ledger_day("date").alias("day"),
            number_parts("amount").alias("amount"),
        )
        .where(F.col("day").isNotNull() & F.col("amount").isNotNull())
        .groupBy("coin", "day")
        .agg(sum_of_parts("amount").alias("change"))
    )
    w = Window.partitionBy("coin").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "coin",
        "day",
        parts_to_number(F.col("change")).alias("day_change"),
        parts_to_number({name: F.sum(f"change.{name}").over(w) for name in ("small", "large", "huge")}).alias("balance"),
    )


def fills_daily_volume(fills: DataFrame) -> DataFrame:
    """Bought and sold size and quote value per written day and product.

    Repeated fills (same trade id and product) count once; fills with an
    unreadable time are left out.
    """
    once = fills.dropDuplicates(["trade_id", "product"])
    valid = once.where(iso_instant("created_at").isNotNull())
    size, value = F.col("size"), absolute_number_text("total")

    def side_sum(x, s):
        return F.coalesce(exact_sum(F.when(F.col("side") == s, x)), F.lit(0.0))

    return valid.groupBy(written_day("created_at").alias("day"), F.col("product")).agg(
        F.count(F.lit(1)).alias("fills"),
        side_sum(size, "BUY").alias("buy_size"),
        side_sum(size, "SELL").alias("sell_size"),
        side_sum(value, "BUY").alias("buy_value"),
        side_sum(value, "SELL").alias("sell_value"),
    )


def fill_upsert_rows(fills: DataFrame, source: str = DEFAULT_FILL_SOURCE) -> DataFrame:
    """Fills in ledger form with their (trade_id, product) key, one row per key."""
    n = normalize_fills(fills.dropDuplicates(["trade_id", "product"]), source)
    return n.select(
        *[F.col(f"ledger_{c}").cast("string").alias(c) for c in LEDGER_COLUMNS],
        F.col("trade_id").cast("bigint").alias("trade_id"),
        F.col("product").cast("string").alias("product"),
    )


def ledger_with_keys(ledger: DataFrame) -> DataFrame:
    """Hand-kept ledger rows as stored entries with a null (trade_id, product) key."""
    return ledger.select(
        *[F.col(c).cast("string") for c in LEDGER_COLUMNS],
        F.lit(None).cast("bigint").alias("trade_id"),
        F.lit(None).cast("string").alias("product"),
    )


def ledger_invalid_rows(ledger: DataFrame) -> DataFrame:
    """Ledger entries whose date or amounts cannot be read, with the first reason."""
    def number_ok(c: str) -> F.Column:
        t = F.trim(F.col(c))
        return F.col(c).isNull() | (t == "") | is_number_text(c)

    amount_ok = is_number_text("amount")
    reason = (
        F.when(~is_ledger_date("date"), F.lit("bad_date"))
        .when(~amount_ok, F.lit("bad_amount"))
        .when(~number_ok("price_per_coin"), F.lit("bad_price"))
        .when(~number_ok("order_total"), F.lit("bad_order"))
    )
    return (
        ledger.select(*[F.col(c) for c in LEDGER_COLUMNS], reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def fills_invalid_rows(fills: DataFrame) -> DataFrame:
    """Fills with an unreadable time or number, with the first reason."""
    reason = (
        F.when(iso_instant("created_at").isNull(), F.lit("bad_time"))
        .when(~is_number_text("size"), F.lit("bad_size"))
        .when(~is_number_text("price"), F.lit("bad_price"))
        .when(~is_number_text("fee"), F.lit("bad_fee"))
        .when(~is_number_text("total"), F.lit("bad_total"))
    )
    return (
        fills.select("trade_id", "product", "created_at", "size", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


__all__ = [
    "LEDGER_COLUMNS",
    "fill_upsert_rows",
    "fills_daily_volume",
    "fills_in_ledger_form",
    "fills_invalid_rows",
    "ledger_activity_summary",
    "ledger_add_epoch",
    "ledger_coin_balances",
    "ledger_invalid_rows",
    "ledger_with_keys",
    "merge_ledger_with_fills",
    "normalize_fills",
    "to_number",
    "union_by_position",
]
