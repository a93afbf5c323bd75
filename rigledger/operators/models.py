"""Statistical models of power use and payouts.

Fits are done with Spark aggregates (regression sums, moments) or Spark ML
estimators, so only per-device or per-model summaries ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigledger.functions.columns import (
    device_id_from_path,
    to_number,
    truncated_watts,
    utc_hour_of_millis,
)
from rigledger.functions.energy import DEFAULT_RATE
from rigledger.operators.energy import daily_energy_cost
from rigledger.operators.mining import daily_payout_totals, mean_daily_price
from rigledger.sources.storage import stored

# 2021-01-01T00:00:00Z in epoch milliseconds: month 0 of the forecast axis.
FORECAST_EPOCH_MS = 1_609_459_200_000

# Parts that the readings of one device are split into for joins.
SALTS = 32


def device_power_states(readings: DataFrame) -> DataFrame:
    """Split each device's readings into an idle and an active level at the best threshold.

    The threshold t is the distinct watts value that minimises the summed
    squared deviation of readings <= t and > t from their group means (ties
    go to the smallest t).  Readings are first reduced to counts and sums per
    (device, watts value); prefix sums over those distinct values give every
    candidate's split in one window pass, so no group of raw readings is ever
    held in one task.
    """
    keyed = readings.select(
        device_id_from_path("log_file").alias("device_id"), truncated_watts("pw").alias("watts")
    ).where(F.col("watts").isNotNull())
    w = F.col("watts").cast("long")
    per_value = keyed.groupBy("device_id", "watts").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(w).alias("s"),
    )
    upto = Window.partitionBy("device_id").orderBy("watts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("device_id")
    cum = per_value.select(
        "device_id",
        "watts",
        F.sum("n").over(upto).alias("n1"),
        F.sum("s").over(upto).alias("s1"),
        F.sum("n").over(whole).alias("nt"),
        F.sum("s").over(whole).alias("st"),
    )
    n1, s1 = F.col("n1").cast("double"), F.col("s1").cast("double")
    n2 = (F.col("nt") - F.col("n1")).cast("double")
    s2 = (F.col("st") - F.col("s1")).cast("double")
    # The squared error is least where the group means lie furthest apart: (s1 nt - st n1)^2 / (n1 n2).
    # Both products are exact integers, so equally good splits compare equal.
    whole_number = {c: F.col(c).cast("decimal(19,0)") for c in ("n1", "s1", "nt", "st")}
    apart = (whole_number["s1"] * whole_number["nt"] - whole_number["st"] * whole_number["n1"]).cast("double")
    sizes = (whole_number["n1"] * (whole_number["nt"] - whole_number["n1"])).cast("double")
    candidates = cum.where(F.col("n1") < F.col("nt")).select(
        "device_id",
        F.struct(
            (-apart * apart / sizes).alias("error"),
            F.col("watts").alias("t"),
            (s1 / n1).alias("idle_mean"),
            (s2 / n2).alias("active_mean"),
            (n2 / F.col("nt")).alias("active_share"),
        ).alias("c"),
    )
    best = candidates.groupBy("device_id").agg(F.min("c").alias("b"))
    return best.select(
        "device_id",
        F.col("b.t").alias("threshold"),
        F.col("b.idle_mean").alias("idle_mean"),
        F.col("b.active_mean").alias("active_mean"),
        F.col("b.active_share").alias("active_share"),
    )


def monthly_energy_forecast(readings: DataFrame, min_months: int = 3, rate: float = DEFAULT_RATE) -> DataFrame:
    """Next-month energy per device from a least-squares line through its monthly energy.

    Month index m counts months since January 2021.  Each device's fit is a
    set of regression aggregates, combined map-side.
    """
    kept = readings.where(F.col("ts") >= F.lit(FORECAST_EPOCH_MS))
    daily = daily_energy_cost(kept, rate)
    m = (F.year("day") - 2021) * 12 + F.month("day") - 1
    monthly = daily.groupBy("device_id", m.alias("m")).agg(F.sum("daily_wh").alias("energy_wh"))
    fitted = monthly.where(F.col("energy_wh").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.regr_slope("energy_wh", "m").alias("slope"),
        F.regr_intercept("energy_wh", "m").alias("intercept"),
        F.max("m").alias("last_m"),
    )
    return fitted.where(F.col("months") >= min_months).select(
        "device_id",
        "months",
        "slope",
        (F.col("intercept") + F.col("slope") * (F.col("last_m") + 1)).alias("forecast_wh"),
    )


def payout_energy_regression(readings: DataFrame, payouts: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Least-squares fit of daily coins mined against daily energy over all device-days with both."""
    energy = daily_energy_cost(readings, rate).select("day", "device_id", "daily_wh")
    paid = daily_payout_totals(payouts).select("day", "device_id", "payout_amount")
    points = energy.join(paid, ["day", "device_id"]).where(
        F.col("daily_wh").isNotNull() & F.col("payout_amount").isNotNull()
    )
    return points.agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_intercept("payout_amount", "daily_wh").alias("intercept"),
        F.regr_slope("payout_amount", "daily_wh").alias("slope"),
        F.regr_r2("payout_amount", "daily_wh").alias("r2"),
    )


def power_outlier_readings(readings: DataFrame, limit: float = 4.0) -> DataFrame:
    """Readings more than ``limit`` population standard deviations from their device's mean."""
    r = readings.select(
        device_id_from_path("log_file").alias("device_id"),
        "log_file",
        "line_no",
        "ts",
        to_number("pw").alias("watts"),
    ).where(F.col("ts").isNotNull() & F.col("watts").isNotNull())
    # One row per device, stored so that its real size decides on a broadcast.  Where it is too large for one,
    # the salt spreads each device's readings over several tasks.
    stats = stored(r.groupBy("device_id").agg(F.avg("watts").alias("mean"), F.stddev_pop("watts").alias("std")))
    r = r.withColumn("salt", F.pmod(F.xxhash64("log_file", "line_no"), F.lit(SALTS)).cast("int"))
    stats = stats.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    z = (F.col("watts") - F.col("mean")) / F.col("std")
    return (
        r.join(stats, ["device_id", "salt"])
        .where((F.col("std") > 0) & (F.abs(F.col("watts") - F.col("mean")) > F.lit(limit) * F.col("std")))
        .select("device_id", "log_file", "line_no", "ts", "watts", z.alias("z"))
    )


def hourly_profiles(readings: DataFrame) -> DataFrame:
    """Per device: its mean truncated watts in each UTC hour 0-23 (the device mean where an hour has none)."""
    keyed = readings.where(F.col("ts").isNotNull()).select(
        device_id_from_path("log_file").alias("device_id"),
        utc_hour_of_millis("ts").alias("hour"),
        truncated_watts("pw").alias("watts"),
    )
    hourly = keyed.groupBy("device_id").pivot("hour", list(range(24))).agg(F.avg("watts"))
    overall = keyed.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("watts").alias("mean_watts")
    )
    profile = hourly.join(overall, "device_id").where(F.col("mean_watts").isNotNull())
    return profile.select(
        "device_id",
        "readings",
        "mean_watts",
        *[F.coalesce(F.col(str(h)), F.col("mean_watts")).alias(f"h{h:02d}") for h in range(24)],
    )


def device_profile_clusters(readings: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """Cluster devices by their 24-hour power profile with k-means.

    Each device is a 24-dimensional point of hourly mean watts.  The fit runs
    in Spark ML over one row per device.  Returns device_id, cluster,
    readings, mean_watts and the distance to the assigned cluster centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    profile = stored(hourly_profiles(readings))
    hours = [f"h{h:02d}" for h in range(24)]
    points = VectorAssembler(inputCols=hours, outputCol="features").transform(profile)
    n_devices = profile.count()
    model = KMeans(k=max(1, min(k, n_devices)), seed=seed, featuresCol="features", predictionCol="cluster").fit(points)
    centres = model.clusterCenters()
    spark = readings.sparkSession
    centre_df = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>"
    )
    assigned = model.transform(points).select("device_id", "readings", "mean_watts", F.col("cluster").cast("int"), *hours)
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(F.array(*hours), F.col("centre"), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return assigned.join(F.broadcast(centre_df), "cluster").select(
        "device_id", "cluster", "readings", "mean_watts", distance.alias("distance")
    )


def payout_features(
    readings: DataFrame,
    payouts: DataFrame,
    prices: DataFrame,
    rate: float = DEFAULT_RATE,
    trailing_days: int = 7,
) -> DataFrame:
    """Per rig and day: recent energy, payouts and price, and the next day's payout (the label).

    Rig-days come from both energy readings and payouts.  Trailing means run
    over the rig's own calendar with a range window, so each window partition
    holds one row per day of one rig, never raw readings.  A day without a
    payout counts as 0 coins, but what follows the last day of all is unknown (null).
    """
    energy = daily_energy_cost(readings, rate).select("day", "device_id", "daily_wh")
    paid = daily_payout_totals(payouts).select("day", "device_id", "payout_amount")
    days = (
        energy.join(paid, ["day", "device_id"], "full")
        .where(F.col("day").isNotNull() & F.col("device_id").isNotNull())
        .join(mean_daily_price(prices), "day", "left")
    )
    recent = (
        Window.partitionBy("device_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(trailing_days - 1), 0)
    )
    nxt = paid.select(F.date_sub("day", 1).alias("day"), "device_id", F.col("payout_amount").alias("next_payout"))
    return (
        days.select(
            "device_id",
            "day",
            F.coalesce("daily_wh", F.lit(0.0)).alias("daily_wh"),
            F.coalesce("payout_amount", F.lit(0.0)).alias("payout_amount"),
            (F.sum(F.coalesce("payout_amount", F.lit(0.0))).over(recent) / F.lit(float(trailing_days))).alias(
                "recent_payout"
            ),
            F.coalesce(F.avg("daily_wh").over(recent), F.lit(0.0)).alias("recent_wh"),
            F.coalesce(F.avg("price").over(recent), F.lit(0.0)).alias("price"),
        )
        .join(nxt, ["day", "device_id"], "left")
        .join(F.broadcast(days.agg(F.max("day").alias("last_day"))), F.lit(True))
        .withColumn("next_payout", F.when(F.col("day") < F.col("last_day"), F.coalesce("next_payout", F.lit(0.0))))
        .drop("last_day")
    )


FORECAST_FEATURES = ["daily_wh", "payout_amount", "recent_payout", "recent_wh", "price"]


def fit_payout_model(features: DataFrame):
    """Linear model of next-day payout on the day's energy, payout and price (Spark ML)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="next_payout", predictionCol="predicted_payout"),
        ]
    ).fit(features)


def daily_payout_forecast(readings: DataFrame, payouts: DataFrame, prices: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Predicted next-day payout per rig and day from that day's energy, payouts and price.

    Rigs are split in two halves, and each half is predicted by a model
    fitted on the other, so no prediction has seen its own rig.  The result holds the day the
    prediction is made on, the day it is for, the prediction and, where known,
    the actual payout of that day.
    """
    half = F.pmod(F.xxhash64("device_id"), F.lit(2))
    features = stored(payout_features(readings, payouts, prices, rate).withColumn("half", half))
    known = features.where(F.col("next_payout").isNotNull())
    predicted = []
    for part in (0, 1):
        others = known.where(F.col("half") != part)
        model = fit_payout_model(known if others.isEmpty() else others)
        predicted.append(model.transform(features.where(F.col("half") == part)))
    return predicted[0].union(predicted[1]).select(
        "device_id",
        "day",
        F.date_add("day", 1).alias("forecast_day"),
        "predicted_payout",
        F.col("next_payout").alias("actual_payout"),
    )
