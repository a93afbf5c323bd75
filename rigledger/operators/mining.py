"""Mining payouts, coin prices and the per-device daily mining report.

Payouts are grouped by the calendar day written in their date text and by the
rig id as written; prices by the day written in ``snapped_at``.  Energy comes
from :mod:`rigledger.operators.energy`.  Every side is aggregated to one row
per (day, device) before the joins, and the full outer join runs on the
grouping keys, so it reuses the aggregates' hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigledger.functions.columns import device_id_from_path, exact_sum, to_number, written_day
from rigledger.functions.energy import DEFAULT_RATE
from rigledger.operators.energy import daily_energy_cost, daily_power_stats, with_daily_cost

REPORT_COLUMNS = [
    "day",
    "device_id",
    "reading_count",
    "sum_watts",
    "max_watts",
    "min_watts",
    "avg_watts",
    "payout_count",
    "payout_amount",
    "price",
    "payout_value",
    "watts_per_reading",
    "daily_cost",
    "daily_wh",
    "device_name",
]


def daily_payout_totals(payouts: DataFrame) -> DataFrame:
    """Payout count and summed amount per written day and rig id.

    Every row counts: confirmed or not, any type, sign or asset, repeats
    included.  Amounts are summed as decimals, so the result does not depend
    on partitioning or row order.
    """
    return payouts.groupBy(
        written_day("date").alias("day"),
        F.col("rig_id").alias("device_id"),
    ).agg(
        F.count(F.lit(1)).alias("payout_count"),
        exact_sum("amount").alias("payout_amount"),
    )


def daily_prices(prices: DataFrame) -> DataFrame:
    """Every price snapshot with its written day and numeric price; repeats are kept."""
    return prices.select(
        written_day("snapped_at").alias("day"),
        to_number("price").alias("price"),
    )


def mean_daily_price(prices: DataFrame) -> DataFrame:
    """One price per written day: the mean of that day's readable snapshot prices."""
    return (
        daily_prices(prices)
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.avg("price").alias("price"))
    )


def priced_daily_payouts(payouts: DataFrame, prices: DataFrame) -> DataFrame:
    """Daily payout totals per rig paired with every price snapshot of the same written day.

    A day with two snapshots gives two rows; a day without one keeps a single
    row with a null price.  There is no carry-forward.
    """
    totals = daily_payout_totals(payouts)
    day_prices = daily_prices(prices).where(F.col("day").isNotNull())
    return totals.join(day_prices, on="day", how="left").select(
        "day",
        "device_id",
        "payout_count",
        "payout_amount",
        "price",
        (F.col("price") * F.col("payout_amount")).alias("payout_value"),
    )


def combine_daily_sides(
    energy_stats: DataFrame,
    payout_totals: DataFrame,
    prices: DataFrame,
    devices: DataFrame,
    rate: float = DEFAULT_RATE,
) -> DataFrame:
    """The daily mining report from per-(day, device) energy statistics and payout totals.

    * Payout groups pair with every price snapshot of their written day
      (null price when there is none), before the sides meet.
    * The sides meet in a full outer join on (day, device_id); null keys never
      match, so such rows stay unmatched.
    * Device names join on the energy side's id, so payout-only rows have no
      name.  A device listed twice yields two rows.  Nothing is deduplicated.
    """
    energy = with_daily_cost(energy_stats, rate).withColumn("energy_device_id", F.col("device_id"))
    day_prices = daily_prices(prices).where(F.col("day").isNotNull())
    priced = payout_totals.join(day_prices, on="day", how="left")
    joined = energy.join(priced, on=["day", "device_id"], how="full")
    names = (devices.select(F.col("id").alias("energy_device_id"), F.col("name").alias("device_name"))
        .where(F.col("energy_device_id").isNotNull()))
    report = joined.join(names, on="energy_device_id", how="left")
    return report.select(
        *[
            (F.col("price") * F.col("payout_amount")).alias("payout_value")
            if c == "payout_value"
            else F.col(c)
            for c in REPORT_COLUMNS
        ]
    )


def daily_mining_report(
    readings: DataFrame,
    payouts: DataFrame,
    prices: DataFrame,
    devices: DataFrame,
    rate: float = DEFAULT_RATE,
    tz: str = "UTC",
) -> DataFrame:
    """Per device and day: power statistics, electricity cost, payouts, price and payout value.

    Energy uses the readings' calendar days in ``tz`` (UTC by default) and
    device ids from the log file names; payouts use their written days and
    rig ids as written.  Both sides are aggregated to one row per (day,
    device) before any join (see :func:`combine_daily_sides` for how they meet).
    """
    return combine_daily_sides(
        daily_power_stats(readings, tz), daily_payout_totals(payouts), prices, devices, rate
    )


def daily_mining_margin(
    readings: DataFrame,
    payouts: DataFrame,
    prices: DataFrame,
    rate: float = DEFAULT_RATE,
) -> DataFrame:
    """Payout value minus electricity cost for device-days that have both readings and payouts.

    The day's price is the mean of its snapshot prices, so each device-day
    gives exactly one row.
    """
    energy = daily_energy_cost(readings, rate).select("day", "device_id", "daily_cost")
    paid = daily_payout_totals(payouts).select("day", "device_id", "payout_amount")
    price = mean_daily_price(prices)
    both = (
        energy.where(F.col("day").isNotNull() & F.col("device_id").isNotNull())
        .join(paid, on=["day", "device_id"], how="inner")
        .join(price, on="day", how="left")
    )
    value = F.col("price") * F.col("payout_amount")
    return both.select(
        "day",
        "device_id",
        "daily_cost",
        "payout_amount",
        "price",
        value.alias("payout_value"),
        (value - F.col("daily_cost")).alias("margin"),
    )


def device_monthly_mining_summary(
    readings: DataFrame,
    payouts: DataFrame,
    prices: DataFrame,
    rate: float = DEFAULT_RATE,
) -> DataFrame:
    """Energy, electricity cost, coins mined, their value at daily prices and the net, per device-month."""
    energy = (
        daily_energy_cost(readings, rate)
        .where(F.col("day").isNotNull() & F.col("device_id").isNotNull())
        .select("day", "device_id", "daily_cost", "daily_wh", F.lit(True).alias("has_energy"))
    )
    paid = (
        daily_payout_totals(payouts)
        .where(F.col("day").isNotNull() & F.col("device_id").isNotNull())
        .select("day", "device_id", "payout_amount", F.lit(True).alias("has_payout"))
    )
    price = mean_daily_price(prices)
    days = energy.join(paid, on=["day", "device_id"], how="full").join(price, on="day", how="left")
    value = F.col("price") * F.col("payout_amount")
    monthly = days.groupBy(
        "device_id", F.year("day").alias("year"), F.month("day").alias("month")
    ).agg(
        F.count_if(F.col("has_energy")).alias("energy_days"),
        F.coalesce(F.sum("daily_wh"), F.lit(0.0)).alias("energy_wh"),
        F.coalesce(F.sum("daily_cost"), F.lit(0.0)).alias("electricity_cost"),
        F.coalesce(F.sum("payout_amount"), F.lit(0.0)).alias("coins"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("coin_value"),
        F.count_if(F.col("has_payout") & F.col("price").isNull()).alias("unpriced_days"),
    )
    return monthly.withColumn("net", F.col("coin_value") - F.col("electricity_cost"))


def device_breakeven_price(readings: DataFrame, payouts: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Per device-month, the coin price at which mined coins would exactly pay for the electricity."""
    cost = (
        daily_energy_cost(readings, rate)
        .where(F.col("day").isNotNull() & F.col("daily_cost").isNotNull())
        .groupBy("device_id", F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(F.sum("daily_cost").alias("electricity_cost"))
    )
    day = written_day("date")
    coins = (
        payouts.where(day.isNotNull() & F.col("rig_id").isNotNull())
        .groupBy(
            F.col("rig_id").alias("device_id"),
            F.year(day).alias("year"),
            F.month(day).alias("month"),
        )
        .agg(exact_sum("amount").alias("coins"))
    )
    out = cost.join(coins, on=["device_id", "year", "month"], how="left")
    return out.select(
        "device_id",
        "year",
        "month",
        "electricity_cost",
        "coins",
        F.when(F.col("coins") > 0, F.col("electricity_cost") / F.col("coins")).alias(
            "breakeven_price"
        ),
    )


def latest_daily_price(prices: DataFrame) -> DataFrame:
    """One price per written day: the readable price of its latest ``snapped_at`` text, the larger one on a tie."""
    return (
        prices.select(
            written_day("snapped_at").alias("day"),
            F.col("snapped_at"),
            to_number("price").alias("price"),
        )
        .where(F.col("day").isNotNull() & F.col("price").isNotNull())
        .groupBy("day")
        .agg(F.max(F.struct("snapped_at", "price")).alias("k"))
        .select("day", F.col("k.price").alias("price"))
    )


def carry_forward_daily_price(prices: DataFrame) -> DataFrame:
    """One price per calendar day from the first to the last known day, gaps filled forward.

    The known price of a day is that of its latest ``snapped_at`` text (the
    larger price on a tie).  The calendar is generated from the day range, and
    the fill is a running ``last`` over days: the series has one row per day,
    so it stays small whatever the size of the export.
    """
    known = latest_daily_price(prices)
    span = known.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        calendar.join(known, on="day", how="left")
        .select(
            "day",
            F.last("price", ignorenulls=True).over(w).alias("price"),
            F.col("price").isNull().alias("filled"),
        )
    )


def unknown_devices(readings: DataFrame, payouts: DataFrame, devices: DataFrame) -> DataFrame:
    """Device ids seen in power logs or payouts that match no device lookup entry exactly."""
    reading_ids = (
        readings.groupBy(device_id_from_path("log_file").alias("device_id"))
        .agg(F.count(F.lit(1)).alias("reading_rows"))
        .where(F.col("device_id").isNotNull())
    )
    payout_ids = (
        payouts.where(F.col("rig_id").isNotNull())
        .groupBy(F.col("rig_id").alias("device_id"))
        .agg(F.count(F.lit(1)).alias("payout_rows"))
    )
    known = devices.select(F.col("id").alias("device_id")).where(F.col("device_id").isNotNull())
    ids = reading_ids.join(payout_ids, on="device_id", how="full")
    return ids.join(known, on="device_id", how="left_anti").select(
        "device_id",
        F.coalesce("reading_rows", F.lit(0)).alias("reading_rows"),
        F.coalesce("payout_rows", F.lit(0)).alias("payout_rows"),
    )


COVERAGE_CATEGORIES = ["both", "energy_only", "payout_only", "unpriced_payout", "unnamed_energy"]


def mining_report_coverage(report: DataFrame) -> DataFrame:
    """Row counts of the daily mining report per (overlapping) coverage category."""
    has_energy = F.col("reading_count").isNotNull()
    has_payout = F.col("payout_count").isNotNull()
    counts = report.agg(
        F.count_if(has_energy & has_payout).alias("both"),
        F.count_if(~has_payout).alias("energy_only"),
        F.count_if(~has_energy).alias("payout_only"),
        F.count_if(has_payout & F.col("price").isNull()).alias("unpriced_payout"),
        F.count_if(has_energy & F.col("device_name").isNull()).alias("unnamed_energy"),
    )
    stack = ", ".join(f"'{c}', {c}" for c in COVERAGE_CATEGORIES)
    return counts.selectExpr(f"stack({len(COVERAGE_CATEGORIES)}, {stack}) as (category, rows)")


def pool_monthly_payouts(payouts: DataFrame, prices: DataFrame, asset: str = "QRV") -> DataFrame:
    """Payouts per pool label and calendar month: rows, rigs paid, coins and their value.

    Only what pools paid in ``asset`` counts (types ``Mined`` and ``Received with``), and repeated
    export rows count once.  Days are the written payout days (rows without one are left out); the
    value prices each row at the mean snapshot price of its day, and rows of
    unpriced days add no value.  Labels are taken as written.
    """
    day = written_day("date")
    paid = payouts.where(F.col("type").isin("Mined", "Received with") & (F.upper(F.trim("asset")) == asset))
    rows = paid.distinct().select(
        F.col("label"),
        day.alias("day"),
        F.col("rig_id"),
        "amount",
    ).where(F.col("day").isNotNull())
    priced = rows.join(mean_daily_price(prices), "day", "left")
    return priced.groupBy("label", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.count(F.lit(1)).alias("payouts"),
        F.count_distinct("rig_id").alias("rigs"),
        exact_sum("amount").alias("coins"),
        F.sum(to_number("amount") * F.col("price")).alias("coin_value"),
    )
