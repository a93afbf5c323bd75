"""Which rigs to run where a site's power is limited."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigledger.functions.columns import device_id_from_path, exact_sum, to_number, truncated_watts, utc_day_of_millis
from rigledger.functions.energy import DEFAULT_RATE


def best_subset(watts: np.ndarray, margins: np.ndarray, limit: int) -> np.ndarray:
    """Marks the items of highest total margin whose watts add up to at most ``limit``; margins must be above 0."""
    best = np.zeros(limit + 1)  # the highest margin within each power
    taken = np.zeros((len(watts), limit + 1), bool)
    for i, (power, margin) in enumerate(zip(watts, margins, strict=True)):
        if power <= limit:
            with_it = best[: limit + 1 - power] + margin
            taken[i, power:] = with_it > best[power:]
            best[power:] = np.maximum(best[power:], with_it)
    run, left = np.zeros(len(watts), bool), limit
    for i in range(len(watts) - 1, -1, -1):
        if taken[i, left]:
            run[i], left = True, left - watts[i]
    return run


def site_rigs_under_limit(
    readings: DataFrame, payouts: DataFrame, sites: DataFrame, price: float = 0.15, limit: int = 2000, rate: float = DEFAULT_RATE, asset: str = "QRV"
) -> DataFrame:
    """The rigs of each site whose mean power fits ``limit`` watts and that earn the most at ``price`` a coin.

    A rig's daily margin is what it mined a day, at that price, less the electricity of a day at ``rate`` a kWh.  Rigs without
    a margin above 0 stay off.  Only the best few rigs of each power can be part of a best choice (limit / watts of them), so
    a site of any size is decided over a bounded number of candidates.
    """
    watts = truncated_watts("pw")
    daily = (
        readings.where(F.col("ts").isNotNull() & watts.isNotNull() & (to_number("pw") >= 0))
        .groupBy(device_id_from_path("log_file").alias("device_id"), utc_day_of_millis("ts").alias("day"))
        .agg(F.sum(watts).alias("total"), F.count(F.lit(1)).alias("n"))
    )
    power = daily.groupBy("device_id").agg(
        F.ceil(F.sum("total") / F.sum("n")).cast("int").alias("watts"), F.count("day").alias("days")
    )
    mined = payouts.where((F.col("type") == "Mined") & (F.col("confirmed") == "true") & (F.col("asset") == asset)).distinct()
    coins = mined.groupBy(F.col("rig_id").alias("device_id")).agg(exact_sum("amount").alias("coins"))
    placed = power.join(sites.where("site is not null").select("device_id", "site"), "device_id").join(coins, "device_id", "left")
    earned = F.lit(price) * F.coalesce("coins", F.lit(0.0)) / F.col("days")
    rigs = placed.select("device_id", "site", "watts", (earned - F.col("watts") / 1000 * rate * 24).alias("daily_margin"))

    def choose(table: pd.DataFrame) -> pd.DataFrame:
        return table[best_subset(table["watts"].to_numpy(), table["daily_margin"].to_numpy(), limit)][["device_id", "daily_margin", "site"]]

    rank = F.row_number().over(Window.partitionBy("site", "watts").orderBy(F.desc("daily_margin"), "device_id"))
    useful = rigs.where((F.col("daily_margin") > 0) & (F.col("watts") <= limit)).withColumn("rank", rank)
    free = useful.where("watts = 0")  # rigs without power draw always run
    candidates = useful.where((F.col("watts") > 0) & (F.col("rank") * F.col("watts") <= limit))
    chosen = candidates.groupBy("site").applyInPandas(choose, "device_id string, daily_margin double, site string")
    chosen = chosen.union(free.select("device_id", "daily_margin", "site"))
    totals = chosen.groupBy("site").agg(F.sum("daily_margin").alias("site_margin"))
    marked = rigs.join(chosen.select("device_id", F.lit(True).alias("run")), "device_id", "left").join(totals, "site", "left")
    return marked.select(
        "device_id", "site", "watts", "daily_margin", F.coalesce("run", F.lit(False)).alias("run"), F.coalesce("site_margin", F.lit(0.0)).alias("site_margin")
    )
