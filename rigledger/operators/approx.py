"""Approximate and sampled statistics.

All sketches are Spark aggregates with map-side partial states
(percentile digests, HyperLogLog sketches), so their cost and memory do not
grow with the size of any one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigledger.functions.columns import device_id_from_path, truncated_watts, utc_day_of_millis
from rigledger.functions.energy import DEFAULT_DAYS_PER_MONTH, DEFAULT_RATE

# Percentile digest accuracy: the rank error is at most 1 / accuracy of the
# group size (0.1%), ten times inside the 1% a daily quantile report needs,
# while each group's digest stays small enough for millions of device-days.
PERCENTILE_ACCURACY = 1_000

# HyperLogLog sketch size, log2 of the bucket count: about 0.8% relative error.
HLL_LG_K = 14


def approx_daily_watts_quantiles(readings: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of truncated watts per UTC day and device."""
    w = readings.select(
        utc_day_of_millis("ts").alias("day"),
        device_id_from_path("log_file").alias("device_id"),
        truncated_watts("pw").alias("watts"),
    ).where(F.col("watts").isNotNull())
    q = F.percentile_approx("watts", [0.5, 0.95], accuracy)
    return (
        w.groupBy("day", "device_id")
        .agg(F.count("watts").alias("readings"), q.alias("q"))
        .select("day", "device_id", "readings", F.col("q")[0].alias("p50_watts"), F.col("q")[1].alias("p95_watts"))
    )


def approx_active_devices_daily(readings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct devices per UTC day and per its month, from mergeable HLL sketches.

    Daily sketches are built once; each month's sketch is the union of its
    days' sketches, taken with a window over the (at most 31) day rows of the
    month, so there is a single pass over the readings and no self-join.
    """
    daily = (
        readings.where(F.col("ts").isNotNull())
        .select(utc_day_of_millis("ts").alias("day"), device_id_from_path("log_file").alias("device_id"))
        .groupBy("day")
        .agg(F.hll_sketch_agg("device_id", lg_k).alias("sketch"))
    )
    month = Window.partitionBy(F.trunc("day", "month"))
    return daily.select(
        "day",
        F.hll_sketch_estimate("sketch").alias("approx_devices"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True).over(month)).alias("approx_devices_month"),
    )


def sampled_monthly_cost_estimate(
    readings: DataFrame,
    fraction: float = 0.01,
    seed: int = 20210101,
    rate: float = DEFAULT_RATE,
    days_per_month: int = DEFAULT_DAYS_PER_MONTH,
) -> DataFrame:
    """Monthly mean power and cost, pooled over devices, from a uniform row sample.

    Each reading is kept independently with probability ``fraction``; the scan
    still reads every row group, but everything after the sample handles only
    the kept rows.
    """
    s = readings.select("ts", "pw").sample(withReplacement=False, fraction=fraction, seed=seed)
    day = utc_day_of_millis("ts")
    g = s.groupBy(F.month(day).alias("month"), F.year(day).alias("year")).agg(
        F.count(F.lit(1)).alias("sample_rows"),
        F.avg(truncated_watts("pw")).alias("avg_watts"),
    )
    daily_cost = F.col("avg_watts") / F.lit(1000) * F.lit(rate) * F.lit(24)
    return g.select(
        "month",
        "year",
        "sample_rows",
        "avg_watts",
        daily_cost.alias("daily_cost"),
        (daily_cost * F.lit(days_per_month)).alias("monthly_cost"),
    )


def approx_top_payout_rigs(payouts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` rigs with the most payout rows and their row counts.

    Counts are combined map-side per rig, and the ordered limit keeps only
    ``top`` rows per partition before the final merge, so a dominant rig
    costs nothing extra.  The counts are exact, which is within any error
    bound an estimate would be held to.
    """
    return (
        payouts.where(F.col("rig_id").isNotNull())
        .groupBy("rig_id")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
        .orderBy(F.col("approx_rows").desc(), F.col("rig_id"))
        .limit(top)
    )
