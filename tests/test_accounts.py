"""Reports that hold payouts, fills, ledger and bills against each other, on small made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rigledger.operators import energy, ledger, mining, models, timeline

PAYOUTS = "tx_id string, confirmed string, date string, type string, label string, address string, amount string, asset string, rig_id string"
READINGS = "log_file string, line_no int, ts long, pw string"
PRICES = "snapped_at string, price string"
DAY, HOUR = 86_400_000, 3_600_000
MAY_1 = 1_619_827_200_000


def _payout(**given):
    row = dict(tx_id="t", confirmed="true", date="2021-05-01T00:00:00", type="Mined", label="pool", address="a",
               amount="1", asset="QRV", rig_id="R") | given
    return tuple(row.values())


def _readings(spark, rows):
    return spark.createDataFrame([(f"{d}/{d}-log-1.json", i, ts, w) for i, (d, ts, w) in enumerate(rows)], READINGS)


def test_energy_anomalies_need_a_week_of_baseline(spark):
    steady = [("s", MAY_1 + d * DAY, "100") for d in range(8)] + [("s", MAY_1 + 8 * DAY, "101")]
    short = [("t", MAY_1 + d * DAY, "100") for d in range(6)] + [("t", MAY_1 + 6 * DAY, "900")]
    got = energy.device_energy_anomalies_daily(_readings(spark, steady + short)).collect()
    assert [(r["device_id"], r["day"], r["baseline_days"], r["baseline_wh"]) for r in got] == [("s", dt.date(2021, 5, 9), 8, 2400.0)]


def test_equally_good_power_splits_take_the_smallest_threshold(spark):
    watts = ["0"] * 2 + ["5"] * 5 + ["10"] * 2
    row = models.device_power_states(_readings(spark, [("a", i, w) for i, w in enumerate(watts)])).first()
    assert (row["threshold"], row["idle_mean"]) == (0, 0.0)


def test_days_offline_have_no_uptime(spark):
    rows = [("a", MAY_1, "1"), ("a", MAY_1 + HOUR // 2, "1"), ("a", MAY_1 + 3 * DAY, "1"), ("a", MAY_1 + 3 * DAY + HOUR, "1")]
    readings = _readings(spark, rows).withColumn("landed_at", F.timestamp_millis(F.lit(MAY_1 + 9 * DAY)))
    got = sorted((r["day"].day, r["covered_hours"]) for r in timeline.device_daily_uptime(readings).collect())
    assert got == [(1, 1.5), (2, 0.0), (3, 0.0), (4, 1.0)]


def test_long_outages_have_all_their_days(spark):
    """A rig comes back after 400 days; readings of 1970 and of the future come from a wrong clock."""
    rows = [("a", 5, "1"), ("a", MAY_1, "1"), ("a", MAY_1 + HOUR, "1"), ("a", MAY_1 + 400 * DAY, "1"), ("a", MAY_1 + 400 * DAY + HOUR, "1")]
    rows += [("a", MAY_1 + 90_000 * DAY, "1"), ("a", MAY_1 + 90_000 * DAY + HOUR, "1")]
    readings = _readings(spark, rows).withColumn("landed_at", F.timestamp_millis(F.lit(MAY_1 + 401 * DAY)))
    assert timeline.device_daily_uptime(readings).count() == 401


def test_amounts_of_any_size_count_in_balances_and_volumes(spark):
    entries = [("2021-05-01 00:00:00", n, "x") for n in ("0.1", "0.2", "1e-13")] + [("2021-05-02 00:00:00", "1e30", " X")]
    balances = ledger.ledger_coin_balances(spark.createDataFrame(entries, "date string, amount string, coin string")).collect()
    assert sorted((r["day"].day, r["day_change"], r["balance"]) for r in balances) == [(1, 0.3000000000001, 0.3000000000001), (2, 1e30, 1e30)]
    fills = [(i, "P", "BUY", "2021-05-01T00:00:00Z", n, f"-{n}") for i, n in enumerate(("1e30", "1e-13"))]
    fills += [(9, "P", "SELL", "2021-05-01T00:00:00Z", "1e-13", "1e-13")]
    volume = ledger.fills_daily_volume(
        spark.createDataFrame(fills, "trade_id long, product string, side string, created_at string, size string, total string")
    ).first()
    assert (volume["buy_size"], volume["buy_value"], volume["sell_size"], volume["sell_value"]) == (1e30, 1e30, 1e-13, 1e-13)


def test_pools_are_compared_by_what_they_paid_in_the_coin(spark):
    rows = [_payout(), _payout(), _payout(type="Sent to", amount="-5"), _payout(asset="BTC"), _payout(tx_id="u", amount="2")]
    prices = spark.createDataFrame([("2021-05-01 00:00:00 UTC", "10")], PRICES)
    row = mining.pool_monthly_payouts(spark.createDataFrame(rows, PAYOUTS), prices).first()
    assert (row["payouts"], row["coins"], row["coin_value"]) == (2, 3.0, 30.0)
    large = mining.pool_monthly_payouts(spark.createDataFrame([_payout(amount="1e30")], PAYOUTS), prices).first()
    assert (large["coins"], large["coin_value"]) == (1e30, 1e31)


def test_the_payout_after_the_last_day_is_unknown(spark):
    payouts = spark.createDataFrame([_payout(date=f"2021-05-0{d}", amount=str(d)) for d in (1, 2, 3)], PAYOUTS)
    prices = spark.createDataFrame([("2021-05-01 00:00:00 UTC", "10")], PRICES)
    readings = _readings(spark, [("R", MAY_1, "100")])
    got = models.payout_features(readings, payouts, prices).orderBy("day").collect()
    assert [r["next_payout"] for r in got] == [2.0, 3.0, None]


def test_outliers_are_found_without_dealing_readings_by_device_alone(spark):
    readings = _readings(spark, [("a", i, "100") for i in range(50)] + [("a", 99, "9000")])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = models.power_outlier_readings(readings)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert [r["watts"] for r in found.collect()] == [9000.0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dealt = [line for line in plan.splitlines() if "hashpartitioning(device_id" in line]
    assert dealt and all("salt" in line for line in dealt)
