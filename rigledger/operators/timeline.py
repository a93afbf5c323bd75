"""Per-device reading timelines: offline gaps and time-weighted energy.

Both need each reading's successor in time.  A window over a whole device
would put all of a device's readings into one task, and one device may hold
a large share of all rows.  Instead the successor is found in two levels:

1. inside each (device, time bucket) with a window ordered by ts (buckets
   are one hour by default, one day for time-weighted energy);
2. for the last reading of a bucket, the first reading of the device's next
   non-empty bucket, found with a window over the per-bucket summary (one
   row per device and bucket, bounded by the calendar, not by the data volume).

The bucket is monotone in ts, so the two levels together give exactly the
global order of each device's readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigledger.functions.columns import (
    MILLIS_PER_DAY,
    MILLIS_PER_HOUR,
    dated_millis,
    device_id_from_path,
    iso_instant,
    to_number,
)
from rigledger.operators.ordered import with_last_before


def with_next_ts(points: DataFrame, bucket_ms: int = MILLIS_PER_HOUR, ties: str | None = None) -> DataFrame:
    """Add ``next_ts``: the next larger ts of the same device (null for the last one).

    ``points`` holds distinct (device_id, ts) rows and any payload columns.  If rows of one device and ts
    may repeat, ``ties`` names the column that orders them: all but the last then get their own ts.
    """
    bucketed = points.withColumn("bucket", F.floor(F.col("ts") / F.lit(bucket_ms)))
    in_bucket = Window.partitionBy("device_id", "bucket").orderBy("ts", *([ties] if ties else []))
    local = bucketed.withColumn("next_ts", F.lead("ts").over(in_bucket))
    firsts = bucketed.groupBy("device_id", "bucket").agg(F.min("ts").alias("first_ts"))
    across = Window.partitionBy("device_id").orderBy("bucket")
    successors = firsts.select(
        "device_id",
        "bucket",
        F.lead("first_ts").over(across).alias("next_bucket_first_ts"),
    )
    return (
        local.join(successors, on=["device_id", "bucket"], how="left")
        .withColumn("next_ts", F.coalesce("next_ts", "next_bucket_first_ts"))
        .drop("bucket", "next_bucket_first_ts")
    )


def power_offline_gaps(readings: DataFrame, min_gap_ms: int = MILLIS_PER_HOUR) -> DataFrame:
    """Periods longer than ``min_gap_ms`` between consecutive distinct readings of a device."""
    points = (
        readings.where(F.col("ts").isNotNull())
        .select(device_id_from_path("log_file").alias("device_id"), "ts")
        .distinct()
    )
    return (
        with_next_ts(points)
        .where(F.col("next_ts") - F.col("ts") > min_gap_ms)
        .select(
            "device_id",
            F.col("ts").alias("gap_start"),
            F.col("next_ts").alias("gap_end"),
            ((F.col("next_ts") - F.col("ts")) / F.lit(60_000.0)).alias("gap_minutes"),
        )
    )


def time_weighted_daily_energy(readings: DataFrame, max_hold_ms: int = MILLIS_PER_HOUR) -> DataFrame:
    """Energy per device and UTC day, each reading weighted by how long it held.

    A reading holds until the next reading of its device, at most
    ``max_hold_ms``; the last reading holds nothing.  Equal times keep the
    largest watts.  Intervals that cross UTC midnight are split between days.
    """
    points = (
        readings.where(F.col("ts").isNotNull())
        .select(device_id_from_path("log_file").alias("device_id"), "ts", to_number("pw").alias("watts"))
        .where(F.col("watts").isNotNull())
    )
    # Of equal times only the largest watts hold for longer than 0 ms, so they needn't be grouped first.  Whole days
    # stay together, which leaves one row per device-day to find the next bucket and to add up.
    held = with_next_ts(points, MILLIS_PER_DAY, ties="watts").where(F.col("next_ts") > F.col("ts"))
    end = F.least(F.col("next_ts"), F.col("ts") + F.lit(max_hold_ms))
    midnight = (F.floor(F.col("ts") / F.lit(MILLIS_PER_DAY)) + 1) * F.lit(MILLIS_PER_DAY)
    first_part = F.least(end, midnight) - F.col("ts")
    second_part = F.greatest(end - midnight, F.lit(0))
    day0 = F.floor(F.col("ts") / F.lit(MILLIS_PER_DAY)).cast("int")
    pieces = held.select(
        "device_id",
        "watts",
        F.explode(
            F.array(
                F.struct(day0.alias("d"), first_part.alias("ms")),
                F.struct((day0 + 1).alias("d"), second_part.alias("ms")),
            )
        ).alias("p"),
    ).where(F.col("p.ms") > 0)
    per_hour = F.lit(float(MILLIS_PER_HOUR))
    return pieces.groupBy("device_id", F.date_from_unix_date(F.col("p.d")).alias("day")).agg(
        (F.sum(F.col("p.ms")) / per_hour).alias("covered_hours"),
        (F.sum(F.col("watts") * F.col("p.ms")) / per_hour).alias("energy_wh"),
    )


def device_daily_uptime(readings: DataFrame, max_hold_ms: int = MILLIS_PER_HOUR, first_day: str = "2000-01-01") -> DataFrame:
    """Share of each UTC day a device was reporting: covered hours (each reading held until the
    next one, at most ``max_hold_ms``) over 24.

    Days without any reading between two days with some have a row with 0, however many.  Readings dated before ``first_day``,
    or more than a day after their file landed, come from a wrong clock and are left out.
    """
    earliest = F.unix_date(F.lit(first_day).cast("date")).cast("long") * MILLIS_PER_DAY
    real = (F.col("ts") >= earliest) & (F.col("ts") <= F.unix_millis("landed_at") + MILLIS_PER_DAY)
    covered = time_weighted_daily_energy(readings.where(real), max_hold_ms)
    following = F.lead("day").over(Window.partitionBy("device_id").orderBy("day"))
    last = F.when(F.datediff("until", "day") > 1, F.date_sub("until", 1)).otherwise(F.col("day"))
    days = covered.withColumn("until", following).select(
        "device_id", "covered_hours", F.col("day").alias("first"), F.explode(F.sequence("day", last)).alias("day")
    )
    return days.select(
        "device_id",
        "day",
        F.when(F.col("day") == F.col("first"), F.col("covered_hours")).otherwise(0.0).alias("covered_hours"),
    ).select(
        "*",
        (F.col("covered_hours") / F.lit(24.0)).alias("uptime_share"),
    )


def payout_last_reading(payouts: DataFrame, readings: DataFrame) -> DataFrame:
    """Every distinct payout with the last readable power of its rig at or before the payout, however old.

    Of readings at one time the one with more watts counts.  Payouts without such a reading stay.
    """
    paid = payouts.distinct().withColumn("paid_at", iso_instant("date", allow_space=True))
    paid = paid.select("tx_id", "date", "amount", "rig_id", "paid_at", F.unix_millis("paid_at").alias("ts"))
    watts = to_number("pw")
    power = readings.where((watts >= 0) & (watts < float("inf"))).select(
        device_id_from_path("log_file").alias("rig_id"), dated_millis("ts").alias("ts"), watts.alias("watts")
    )
    return with_last_before(paid, power, "rig_id", "ts").select(
        "tx_id", "date", "amount", "rig_id", "paid_at", F.timestamp_millis("last.ts").alias("reading_at"), F.col("last.watts").alias("watts")
    )
