"""Results do not depend on partitioning, session zone or ANSI mode, and plans stay on the JVM."""

from __future__ import annotations

import os

import pytest

from rigledger.plans import analytics_jobs, reports


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def restore_conf(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.session.timeZone", "spark.sql.ansi.enabled"]
    before = {k: spark.conf.get(k) for k in keys}
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize(
    "job", [reports.daily_mining_report, reports.device_monthly_energy, analytics_jobs.time_weighted_daily_energy]
)
def test_settings_do_not_change_results(spark, data_root, restore_conf, job):
    tables = os.path.join(data_root, "odd")
    base = _rows(job(spark, tables))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    assert _rows(job(spark, tables)) == base


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        reports.daily_mining_report,
        reports.device_monthly_mining_summary,
        reports.top_cost_devices_monthly,
        analytics_jobs.power_offline_gaps,
        analytics_jobs.power_outlier_readings,
    ],
)
def test_plans_have_no_python_or_cartesian_nodes(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_mining_report_scans_only_used_columns(spark, sf_small):
    plan = reports.daily_mining_report(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<log_file:string,ts:bigint,pw:string>" in plan
    assert "landed_at" not in plan and "line_no" not in plan


def test_report_counts_add_up_to_the_inputs_with_unique_prices_and_names(spark, sf_small):
    from pyspark.sql import functions as F

    from rigledger.operators import mining
    from rigledger.sources.tables import read_table

    readings = read_table(spark, sf_small, "power_readings")
    payouts = read_table(spark, sf_small, "payouts")
    prices = read_table(spark, sf_small, "price_snapshots").dropDuplicates(["snapped_at"])
    prices = prices.withColumn("d", F.substring("snapped_at", 1, 10)).dropDuplicates(["d"]).drop("d")
    devices = read_table(spark, sf_small, "devices").dropDuplicates(["id"])
    report = mining.daily_mining_report(readings, payouts, prices, devices)
    sums = report.agg(F.sum("reading_count"), F.sum("payout_count")).first()
    assert sums[0] == readings.count()
    assert sums[1] == payouts.count()
