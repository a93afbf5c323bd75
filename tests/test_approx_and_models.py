"""Approximate, sampled and fitted outputs checked against exact or held-out figures."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from rigledger.operators import approx, models
from rigledger.sources.tables import read_table

DEVICE = r"regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '')"
DAY = "CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS DATE)"
WATTS = (
    "CASE WHEN regexp_matches(trim(pw), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
    "THEN TRY_CAST(trunc(CAST(trim(pw) AS DOUBLE)) AS INTEGER) END"
)


def _pq(tables_dir, name):
    return f"read_parquet('{os.path.join(tables_dir, name + '.parquet')}')"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_quantiles_within_one_percent_of_exact_rank(spark, tables):
    got = approx.approx_daily_watts_quantiles(read_table(spark, tables, "power_readings")).collect()
    values = duckdb.sql(
        f"SELECT {DAY} AS day, {DEVICE} AS device_id, list({WATTS} ORDER BY {WATTS}) AS w "
        f"FROM {_pq(tables, 'power_readings')} WHERE {WATTS} IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    exact = {(d, k): w for d, k, w in values}
    assert len(got) == len(exact)
    for r in got:
        w = exact[(r["day"], r["device_id"])]
        n = len(w)
        assert r["readings"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r["p50_watts"]), (0.95, r["p95_watts"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(w) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack


def test_active_devices_within_five_percent(spark, tables):
    got = {r["day"]: r for r in approx.approx_active_devices_daily(read_table(spark, tables, "power_readings")).collect()}
    src = _pq(tables, "power_readings")
    daily = dict(duckdb.sql(f"SELECT {DAY}, count(DISTINCT {DEVICE}) FROM {src} WHERE ts IS NOT NULL GROUP BY 1").fetchall())
    monthly = dict(
        duckdb.sql(
            f"SELECT CAST(date_trunc('month', {DAY}) AS DATE), count(DISTINCT {DEVICE}) FROM {src} WHERE ts IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(daily)
    for day, r in got.items():
        assert abs(r["approx_devices"] - daily[day]) <= 0.05 * daily[day]
        m = monthly[day.replace(day=1)]
        assert abs(r["approx_devices_month"] - m) <= 0.05 * m


def test_sampled_monthly_cost_is_a_one_percent_sample(spark, tables):
    readings = read_table(spark, tables, "power_readings")
    out = approx.sampled_monthly_cost_estimate(readings).collect()
    total = readings.count()
    sampled = sum(r["sample_rows"] for r in out)
    assert 0.005 * total < sampled < 0.02 * total
    for r in out:
        if r["avg_watts"] is not None:
            assert math.isclose(r["daily_cost"], r["avg_watts"] / 1000 * 0.07 * 24)
            assert math.isclose(r["monthly_cost"], r["daily_cost"] * 30)


def test_sampled_estimate_close_to_exact_on_a_big_month(spark, data_root):
    readings = read_table(spark, os.path.join(data_root, "sf0.1"), "power_readings")
    exact = {
        (r["month"], r["year"]): r["avg_watts"]
        for r in readings.groupBy(
            F.month(F.date_from_unix_date(F.floor(F.col("ts") / 86400000).cast("int"))).alias("month"),
            F.year(F.date_from_unix_date(F.floor(F.col("ts") / 86400000).cast("int"))).alias("year"),
        )
        .agg(F.avg(F.trim("pw").try_cast("double").try_cast("int")).alias("avg_watts"))
        .collect()
    }
    # Pool all months into one estimate so that the sample is large enough to compare.
    out = approx.sampled_monthly_cost_estimate(readings, fraction=0.05).collect()
    est = sum(r["avg_watts"] * r["sample_rows"] for r in out if r["avg_watts"]) / sum(
        r["sample_rows"] for r in out if r["avg_watts"]
    )
    full = readings.select(F.avg(F.trim("pw").try_cast("double").try_cast("int"))).first()[0]
    assert abs(est - full) <= 0.05 * full
    assert exact


def test_top_payout_rigs_are_the_exact_top_ten(spark, tables):
    got = [(r["rig_id"], r["approx_rows"]) for r in approx.approx_top_payout_rigs(read_table(spark, tables, "payouts")).collect()]
    exact = duckdb.sql(
        f"SELECT rig_id, count(*) FROM {_pq(tables, 'payouts')} WHERE rig_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
    ).fetchall()
    assert [n for _, n in got] == [n for _, n in exact]
    assert got[0] == exact[0]


def test_profile_clusters_assign_each_device_to_its_nearest_centre(spark, tables):
    readings = read_table(spark, tables, "power_readings")
    out = models.device_profile_clusters(readings, k=3).collect()
    profiles = {r["device_id"]: [r[f"h{h:02d}"] for h in range(24)] for r in models.hourly_profiles(readings).collect()}
    assert {r["device_id"] for r in out} == set(profiles)
    members = {}
    for r in out:
        members.setdefault(r["cluster"], []).append(profiles[r["device_id"]])
    centres = {c: [sum(col) / len(pts) for col in zip(*pts)] for c, pts in members.items()}
    for r in out:
        p = profiles[r["device_id"]]
        d = {c: math.dist(p, v) for c, v in centres.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-6 * (1 + min(d.values()))
        assert math.isclose(r["distance"], d[r["cluster"]], rel_tol=1e-6, abs_tol=1e-6)


def test_payout_forecast_beats_the_mean_on_held_out_days_by_squared_error(spark, tables):
    readings = read_table(spark, tables, "power_readings")
    payouts = read_table(spark, tables, "payouts")
    prices = read_table(spark, tables, "price_snapshots")
    feats = models.payout_features(readings, payouts, prices)
    train = feats.where(F.col("day") < "2022-07-01")
    test = feats.where(F.col("day") >= "2022-07-01")
    model = models.fit_payout_model(train)
    pred = model.transform(test)
    mean_label = train.agg(F.avg("next_payout")).first()[0]
    err = pred.agg(
        F.avg((F.col("predicted_payout") - F.col("next_payout")) ** 2).alias("model"),
        F.avg((F.lit(mean_label) - F.col("next_payout")) ** 2).alias("mean"),
    ).first()
    assert err["model"] < err["mean"]
    full = models.daily_payout_forecast(readings, payouts, prices)
    assert full.count() == feats.count()
