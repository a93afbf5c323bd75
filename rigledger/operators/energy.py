"""Power readings rolled up into energy and cost.

Inputs are raw power-log records with at least ``log_file`` (path below the
log root), ``ts`` (epoch milliseconds) and ``pw`` (power text).  Every report
aggregates before it joins, so the large readings table shrinks to one row
per device and bucket in a map-side partial aggregate; a device that holds a
large share of all rows therefore never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigledger.functions.columns import (
    dated_millis,
    device_id_from_path,
    truncated_watts,
    utc_day_of_millis,
    utc_hour_of_millis,
    written_day,
)
from rigledger.functions.energy import (
    DEFAULT_DAYS_PER_MONTH,
    DEFAULT_RATE,
    daily_cost_from_mean,
    daily_wh_from_mean,
)


def local_day_of_millis(ts: Column, tz: str | Column) -> Column:
    """Calendar day of an epoch-millisecond value in zone ``tz``, whatever the session zone."""
    if isinstance(tz, str) and tz.upper() in ("UTC", "Z", "+00:00", "ETC/UTC"):
        return utc_day_of_millis(ts)
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    utc_wall = F.timestamp_add("MILLISECOND", dated_millis(ts), epoch)
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz) if isinstance(tz, str) else tz, utc_wall))


def keyed_readings(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """device_id, day (in zone ``tz``, UTC by default), ts and truncated watts of every reading."""
    return readings.select(
        device_id_from_path("log_file").alias("device_id"),
        local_day_of_millis(F.col("ts"), tz).alias("day"),
        F.col("ts"),
        truncated_watts("pw").alias("watts"),
    )


def daily_power_stats(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Count, sum, max, min and mean of truncated watts per day and device.

    Days are calendar days in ``tz`` (UTC by default).  reading_count counts
    every row, null watts included; the other measures skip nulls.  A null ts
    forms a null day.
    """
    return (
        keyed_readings(readings, tz)
        .groupBy("day", "device_id")
        .agg(
            F.count(F.lit(1)).alias("reading_count"),
            F.sum("watts").cast("bigint").alias("sum_watts"),
            F.max("watts").alias("max_watts"),
            F.min("watts").alias("min_watts"),
            F.avg("watts").alias("avg_watts"),
        )
    )


def with_daily_cost(stats: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Add watts_per_reading = sum / count (a null reading acts as 0 W), daily_cost and daily_wh."""
    wpr = F.col("sum_watts") / F.col("reading_count")
    return stats.withColumns(
        {
            "watts_per_reading": wpr,
            "daily_cost": daily_cost_from_mean(wpr, rate),
            "daily_wh": daily_wh_from_mean(wpr),
        }
    )


def daily_energy_cost(readings: DataFrame, rate: float = DEFAULT_RATE, tz: str = "UTC") -> DataFrame:
    """Cost and energy per day (in ``tz``) and device, extrapolating the day's mean reading to 24 h."""
    stats = (
        keyed_readings(readings, tz)
        .groupBy("day", "device_id")
        .agg(
            F.count(F.lit(1)).alias("reading_count"),
            F.sum("watts").cast("bigint").alias("sum_watts"),
        )
    )
    return with_daily_cost(stats, rate)


def fleet_daily_energy(readings: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Whole-fleet cost and energy per day: the sum over devices of each device's day."""
    return (
        daily_energy_cost(readings, rate)
        .groupBy("day")
        .agg(
            F.count("device_id").alias("device_count"),
            F.sum("reading_count").alias("reading_count"),
            F.sum("daily_cost").alias("fleet_daily_cost"),
            F.sum("daily_wh").alias("fleet_daily_wh"),
        )
    )


def device_monthly_energy(
    readings: DataFrame,
    rate: float = DEFAULT_RATE,
    days_per_month: int = DEFAULT_DAYS_PER_MONTH,
) -> DataFrame:
    """Mean power per device and UTC calendar month, projected to daily and monthly energy and cost."""
    r = keyed_readings(readings)
    monthly = r.groupBy(
        "device_id",
        F.year("day").alias("year"),
        F.month("day").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.avg("watts").alias("avg_watts"),
    )
    avg_kw = F.col("avg_watts") / F.lit(1000)
    daily_cost = avg_kw * F.lit(rate) * F.lit(24)
    daily_kwh = avg_kw * F.lit(24)
    return monthly.select(
        "device_id",
        "year",
        "month",
        "reading_count",
        "avg_watts",
        avg_kw.alias("avg_kw"),
        daily_cost.alias("daily_cost"),
        (daily_cost * F.lit(days_per_month)).alias("monthly_cost"),
        daily_kwh.alias("daily_kwh"),
        (daily_kwh * F.lit(days_per_month)).alias("monthly_kwh"),
    )


def monthly_cost_estimate(
    readings: DataFrame,
    tz: str = "UTC",
    rate: float = DEFAULT_RATE,
    days_per_month: int = DEFAULT_DAYS_PER_MONTH,
) -> DataFrame:
    """Daily and monthly energy and cost projected from each month's mean power, all devices pooled.

    This prices an average device, not the fleet.  Files that log seconds
    instead of milliseconds land in January 1970, as written.
    """
    day = local_day_of_millis(F.col("ts"), tz)
    monthly = readings.groupBy(
        F.month(day).alias("month"),
        F.year(day).alias("year"),
    ).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.avg(truncated_watts("pw")).alias("avg_watts"),
    )
    avg_kw = F.col("avg_watts") / F.lit(1000)
    daily_cost = avg_kw * F.lit(rate) * F.lit(24)
    return monthly.select(
        "month",
        "year",
        "reading_count",
        "avg_watts",
        avg_kw.alias("avg_kw"),
        daily_cost.alias("daily_cost"),
        (daily_cost * F.lit(days_per_month)).alias("monthly_cost"),
        (avg_kw * F.lit(24)).alias("daily_kwh"),
        (avg_kw * F.lit(24) * F.lit(days_per_month) * F.lit(1000)).alias("monthly_wh"),
    )


def daily_power_report(named_readings: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Reading count, mean power and hourly cost per written day and device name.

    The cost has no factor 24: it is the cost of one hour at the day's mean power.
    """
    grouped = named_readings.groupBy(
        written_day("date").alias("day"),
        F.col("name"),
    ).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.avg(truncated_watts("watts")).alias("avg_watts"),
    )
    avg_kw = F.col("avg_watts") / F.lit(1000)
    return grouped.select(
        "day",
        "name",
        "reading_count",
        "avg_watts",
        avg_kw.alias("avg_kw"),
        (avg_kw * F.lit(rate)).alias("hourly_cost"),
    )


def hourly_power_profile(readings: DataFrame) -> DataFrame:
    """Reading count, mean and maximum truncated watts per device and UTC hour of day."""
    return (
        readings.where(F.col("ts").isNotNull())
        .select(
            device_id_from_path("log_file").alias("device_id"),
            utc_hour_of_millis("ts").alias("hour"),
            truncated_watts("pw").alias("watts"),
        )
        .groupBy("device_id", "hour")
        .agg(
            F.count(F.lit(1)).alias("reading_count"),
            F.avg("watts").alias("avg_watts"),
            F.max("watts").alias("max_watts"),
        )
    )


def device_month_cost(readings: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Electricity cost per device and UTC calendar month: the sum of its daily costs.

    Null days and null daily costs are left out.
    """
    return (
        daily_energy_cost(readings, rate)
        .where(F.col("day").isNotNull() & F.col("daily_cost").isNotNull())
        .groupBy("device_id", F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(F.sum("daily_cost").alias("month_cost"))
    )


def top_cost_devices_monthly(readings: DataFrame, top: int = 5, rate: float = DEFAULT_RATE) -> DataFrame:
    """The ``top`` devices with the highest electricity cost in each calendar month.

    Ties are broken by device id in binary order.  Spark applies the rank limit
    inside each partition before the shuffle, so only ``top`` rows per month
    and partition move.
    """
    w = F.row_number().over(
        Window.partitionBy("year", "month").orderBy(F.col("month_cost").desc(), F.col("device_id").asc())
    )
    return (
        device_month_cost(readings, rate)
        .withColumn("rank", w)
        .where(F.col("rank") <= top)
        .select("year", "month", "rank", "device_id", "month_cost")
    )


def latest_reading_per_device(readings: DataFrame) -> DataFrame:
    """The most recent reading of every device.

    On equal times the largest power text in binary order wins (null ranks
    lowest).  One aggregate over a (ts, pw) struct, combined map-side.
    """
    return (
        readings.where(F.col("ts").isNotNull())
        .groupBy(device_id_from_path("log_file").alias("device_id"))
        .agg(
            F.max(F.struct("ts", "pw")).alias("last"),
            F.count(F.lit(1)).alias("readings"),
        )
        .select(
            "device_id",
            F.col("last.ts").alias("last_ts"),
            F.col("last.pw").alias("last_pw"),
            "readings",
        )
    )


def device_energy_anomalies_daily(
    readings: DataFrame, baseline_days: int = 28, min_days: int = 7, limit: float = 3.0
) -> DataFrame:
    """Device-days whose energy lies more than ``limit`` standard deviations off the device's own recent days.

    The baseline holds the device's days with readable power among the ``baseline_days`` calendar
    days before, at least ``min_days`` of them.  Differences below a billionth of it are rounding.
    The window runs over one row per day, never over readings.
    """
    daily = daily_energy_cost(readings).select("day", "device_id", "daily_wh").dropna(subset=["day", "daily_wh"])
    before = Window.partitionBy("device_id").orderBy(F.unix_date("day")).rangeBetween(-baseline_days, -1)
    rated = daily.select(
        "*",
        F.count("daily_wh").over(before).alias("baseline_days"),
        F.avg("daily_wh").over(before).alias("baseline_wh"),
        F.stddev_pop("daily_wh").over(before).alias("baseline_std"),
    )
    off = F.abs(F.col("daily_wh") - F.col("baseline_wh"))
    return rated.where(
        (F.col("baseline_days") >= min_days)
        & (off > F.lit(limit) * F.col("baseline_std"))
        & (off >= F.abs("baseline_wh") * 1e-9)
    )
