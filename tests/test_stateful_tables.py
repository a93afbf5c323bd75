"""Upserts, month-partitioned exports and the incremental report, on small made-up tables."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from rigledger.operators import ledger, mining
from rigledger.plans.incremental import IncrementalDailyReport, export_report_by_month

READINGS_SCHEMA = "log_file string, line_no int, ts long, pw string, landed_at timestamp"
PAYOUTS_SCHEMA = (
    "tx_id string, confirmed string, date string, type string, label string, address string, "
    "amount string, asset string, rig_id string"
)
DAY_MS = 86_400_000
MAY_1 = 1619827200000


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_export_by_month_rewrites_only_changed_months(spark, scratch_dir):
    import datetime as dt

    root = os.path.join(scratch_dir, "by_month")
    days = [dt.date(2021, 1, 5), dt.date(2021, 1, 9), dt.date(2021, 2, 1), None]
    first = spark.createDataFrame(
        [(d, f"d{i}", i) for i, d in enumerate(days)], "day date, device_id string, n int"
    )
    back = export_report_by_month(first, root)
    assert back.count() == 4 and back.columns == ["day", "device_id", "n", "year", "month"]
    assert back.where(F.col("year").isNull()).count() == 1

    def listing(part):
        path = os.path.join(root, part)
        return sorted((f, os.stat(os.path.join(path, f)).st_mtime_ns) for f in os.listdir(path))

    jan, feb = listing("year=2021/month=1"), listing("year=2021/month=2")
    changed = spark.createDataFrame(
        [(d, f"d{i}", i * (10 if d == dt.date(2021, 2, 1) else 1)) for i, d in enumerate(days)],
        "day date, device_id string, n int",
    )
    back = export_report_by_month(changed, root)
    assert listing("year=2021/month=1") == jan
    assert listing("year=2021/month=2") != feb
    assert back.where(F.col("month") == 2).first()["n"] == 20


def _make_batches(spark):
    rows = []
    for day in range(4):
        for dev in ("A", "B"):
            for k in range(3):
                ts = MAY_1 + day * DAY_MS + k * 3_600_000
                rows.append((f"{dev}/{dev}-log-{day}.json", k, ts, str(100 * (k + 1)), day))
    # A late file for day 0 of device A lands with the last batch.
    rows.append(("A/A-log-late.json", 0, MAY_1 + 7_200_000, "900", 3))
    rows.append(("A/A-log-late.json", 1, None, "5", 3))
    df = spark.createDataFrame(rows, "log_file string, line_no int, ts long, pw string, batch int")
    df = df.withColumn("landed_at", F.timestamp_seconds(F.lit(1620000000) + F.col("batch") * 86400))
    return [(b, df.where(F.col("batch") == b).drop("batch")) for b in range(4)], df.drop("batch")


def test_incremental_report_equals_full_report_and_survives_restart(spark, scratch_dir):
    batches, everything = _make_batches(spark)
    payouts = spark.createDataFrame(
        [
            ("t1", "true", "2021-05-01T08:00:00", "Mined", "", "x", "1.5", "QRV", "A"),
            ("t2", "true", "2021-05-09T08:00:00", "Mined", "", "x", "2", "QRV", "B"),
            ("t3", "true", None, "Mined", "", "x", "2", "QRV", "B"),
        ],
        PAYOUTS_SCHEMA,
    )
    prices = spark.createDataFrame([("2021-05-01 00:00:00 UTC", "0.2")], "snapped_at string, price string")
    devices = spark.createDataFrame([("A", "Rig A")], "id string, name string")
    state = os.path.join(scratch_dir, "state")
    job = IncrementalDailyReport(spark, state, payouts, prices, devices)
    for b, rows in batches[:2]:
        job.apply(b, rows)
    restarted = IncrementalDailyReport(spark, state, payouts, prices, devices)
    assert restarted.applied_batches() == 2
    for b, rows in batches:
        restarted.apply(b, rows)
    expected = mining.daily_mining_report(everything, payouts, prices, devices)
    assert _rows(restarted.read()) == _rows(expected)


def test_a_batch_is_taken_from_its_source_once(spark, scratch_dir):
    taken = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            taken.add(len(batch))
            yield batch

    at = datetime(2021, 5, 3)
    none = spark.createDataFrame([], PAYOUTS_SCHEMA)
    prices = spark.createDataFrame([], "snapped_at string, price string")
    job = IncrementalDailyReport(spark, f"{scratch_dir}/state", none, prices, spark.createDataFrame([], "id string, name string"))
    for batch in range(2):
        rows = [(f"A/A-log-{batch}.json", n, MAY_1 + n, "100", at) for n in range(5)]
        job.apply(batch, spark.createDataFrame(rows, READINGS_SCHEMA).mapInPandas(count, READINGS_SCHEMA))
    assert taken.value == 10
    assert [r.reading_count for r in job.read().collect()] == [10]


def _plans_writing(spark, path):
    """Final plans, as text, of all statements of the session that wrote to the folder ``path``."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    return [p for p in plans if f"Arguments: file:{path}," in p]


def test_a_batch_of_many_months_is_stored_without_sorting_it(spark, scratch_dir):
    at = datetime(2024, 5, 3)
    # Twenty months, more than a task keeps files open for, readings without a time, without power, and repeated ones.
    times = [MAY_1 + n * 31 * DAY_MS for n in range(20)] + [None, MAY_1, MAY_1]
    readings = [(f"A/A-log-{n % 3}.json", n, ts, None if n == 4 else "100", at) for n, ts in enumerate(times)] * 2
    readings = spark.createDataFrame(readings, READINGS_SCHEMA)
    payouts = spark.createDataFrame([], PAYOUTS_SCHEMA)
    prices = spark.createDataFrame([], "snapped_at string, price string")
    devices = spark.createDataFrame([("A", "Rig A")], "id string, name string")
    job = IncrementalDailyReport(spark, f"{scratch_dir}/state", payouts, prices, devices)
    job.apply(0, readings)
    plans = _plans_writing(spark, f"{scratch_dir}/state/readings")
    assert len(plans) == 1 and "Sort" not in plans[0]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    kept = spark.read.parquet(f"{scratch_dir}/state/readings").select(readings.columns)
    assert _rows(kept) == _rows(readings)
    assert _rows(job.read()) == _rows(mining.daily_mining_report(readings, payouts, prices, devices))


def test_month_export_matches_its_statement(spark, data_root, scratch_dir):
    from rigledger.operators.sql import sql_text
    from rigledger.plans import reports
    from tests.compare import assert_same_rows

    tables = os.path.join(data_root, "odd")
    got = reports.export_report_by_month(spark, tables, os.path.join(scratch_dir, "export"))
    assert_same_rows(got, tables, sql_text("daily_mining_report_by_month"))
