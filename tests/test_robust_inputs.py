"""Odd values that must neither fail a job nor vanish from it, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from rigledger.functions import columns
from rigledger.operators import mining, models
from rigledger.operators.components import connected_components
from rigledger.plans.incremental import export_report_by_month
from rigledger.sources import files


def test_second_sixty_is_no_time(spark):
    df = spark.createDataFrame([("2021-01-01 10:59:60", "2021-01-01T10:59:60Z")], "a string, b string")
    row = df.select(columns.local_text_to_epoch("a"), columns.is_ledger_date("a"), columns.iso_instant("b")).first()
    assert tuple(row) == (None, False, None)


def test_nanoseconds_have_no_day(spark):
    df = spark.createDataFrame([(1_609_459_200_000_000_000,), (1_609_459_200_000,)], "ts long")
    days = df.select(columns.utc_day_of_millis("ts"), columns.utc_hour_start_of_millis("ts"), columns.millis_to_timestamp("ts"))
    first, second = days.collect()
    assert tuple(first) == (None, None, None) and second[0] == dt.date(2021, 1, 1)


def test_payouts_of_any_size_count(spark):
    rows = [("2021-01-01", "r", a) for a in ("1e20", "0.000000000001", "x", None)] + [("2021-01-02", "r", "1e-12")]
    totals = mining.daily_payout_totals(spark.createDataFrame(rows, "date string, rig_id string, amount string"))
    assert {r["day"].day: r["payout_amount"] for r in totals.collect()} == {1: pytest.approx(1e20), 2: 1e-12}


def test_equal_splits_take_the_smaller_threshold(spark):
    watts = ["0"] * 2 + ["5"] * 5 + ["10"] * 2
    rows = [("a/a-log-1.json", i, i, w) for i, w in enumerate(watts)]
    rows += [("b/b-log-1.json", i, i, w) for i, w in enumerate(["2000000000"] * 3 + ["0"])]
    df = spark.createDataFrame(rows, "log_file string, line_no int, ts long, pw string")
    assert {r["device_id"]: r["threshold"] for r in models.device_power_states(df).collect()} == {"a": 0, "b": 0}


def test_csv_columns_go_by_name_and_keep_line_breaks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "export")
    files.write_csv(spark.createDataFrame([("x\ny", "1", None)], "b string, a string, c string"), path)
    found = files.read_csv_text(spark, path, ["a", "b", "d"], optional=("d",))
    assert [tuple(r) for r in found.collect()] == [("1", "x\ny", None)]
    with pytest.raises(ValueError, match="column"):
        files.read_csv_text(spark, path, ["a", "b", "d"])


def test_exports_are_read_by_their_own_headers(spark, scratch_dir):
    """Made-up wallet exports: other names, another order of columns, and a folder and file name that must be escaped."""
    folder = os.path.join(scratch_dir, "a b[1]")
    os.makedirs(folder)
    for name, text in {
        "one.csv": 'Confirmed,Date,Amount (QRV),ID,RIG_ID\ntrue,2021,1.5,t1,\n',
        "two {x}%20.csv": 'rig_id,"ID",AMOUNT,Extra,date,confirmed\r\n"",t2,\\N,e,"20\n22",false\r\n',
        "empty.csv": "",
    }.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    found = files.read_csv_text(spark, scratch_dir + "/a b*", ["tx_id", "confirmed", "date", "amount", "rig_id"])
    assert {tuple(r) for r in found.collect()} == {("t1", "true", "2021", "1.5", None), ("t2", "false", "20\n22", "\\N", "")}
    with open(os.path.join(folder, "three.csv"), "w") as f:
        f.write("Confirmed,Date\ntrue,2021\n")
    with pytest.raises(ValueError, match="three"):
        files.read_csv_text(spark, scratch_dir + "/a b*", ["tx_id", "confirmed"])


def test_empty_logs_have_no_records(spark, scratch_dir):
    for name, text in {"a-log-1.json": "[]", "b-log-1.json": "", "c-log-1.json": "{oops", "d-log-1.json": '[{"ts":1,"pw":"2"}]'}.items():
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write(text)
    rows = files.read_power_log_tree(spark, scratch_dir).collect()
    assert sorted((r["device_id"], r["line_no"]) for r in rows) == [("c", None), ("d", 0)]


def test_export_drops_vanished_months_and_sees_moved_values(spark, scratch_dir):
    root, schema = os.path.join(scratch_dir, "report"), "day date, a int, b int"

    def export(*rows):
        return sorted(tuple(r) for r in export_report_by_month(spark.createDataFrame(rows, schema), root).select("day", F.coalesce("a", F.lit(0)), F.coalesce("b", F.lit(0))).collect())

    jan, feb = dt.date(2021, 1, 1), dt.date(2021, 2, 1)
    assert len(export((jan, 1, None), (feb, 2, None))) == 2
    assert export((jan, None, 1), (feb, 2, None)) == [(jan, 0, 1), (feb, 2, 0)]
    assert export((None, 3, 3)) == [(None, 3, 3)]
    assert export((jan, None, 1)) == [(jan, 0, 1)]
    kept = set(glob.glob(f"{root}/year=2021/month=1/*.parquet"))
    assert export((jan, None, 1), (feb, 2, None)) == [(jan, 0, 1), (feb, 2, 0)]
    assert export((jan, None, 1)) == [(jan, 0, 1)]
    assert set(glob.glob(f"{root}/year=2021/month=1/*.parquet")) == kept
    assert export((jan, None, 1), (feb, 4, 4)) == [(jan, 0, 1), (feb, 4, 4)]


@pytest.mark.parametrize("small", [0, 100, 1000])
def test_long_chains_are_one_component(spark, small):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b").union(spark.sql("select 900L, 900L union all select 5L, null"))
    sizes = {r["component"]: r["count"] for r in connected_components(links, small).groupBy("component").count().collect()}
    assert sizes == {0: 301, 900: 1}


def test_only_csv_files_with_line_breaks_in_texts_are_read_by_one_task(spark, scratch_dir):
    """The texts are made up for the test."""
    from rigledger.sources.files import read_csv_text, write_single_csv

    plain = [(str(n), text) for n in range(100) for text in ('say "hi", twice', "", None, '"', ",")]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for name, rows, shared in (("plain", plain, True), ("broken", [*plain, ("x", 'two\nlines, "one" text\n')], False)):
        write_single_csv(spark.createDataFrame(rows, "a string, b string"), f"{scratch_dir}/{name}")
        try:
            spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
            back = read_csv_text(spark, f"{scratch_dir}/{name}", ["a", "b"])
            assert (back.rdd.getNumPartitions() > 1) == shared
            assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_single_file_is_written_from_stored_rows(spark, scratch_dir, monkeypatch):
    from rigledger.sources import files

    plans, write_csv = [], files.write_csv

    def watched(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write_csv(df, path)

    monkeypatch.setattr(files, "write_csv", watched)
    files.write_single_csv(spark.range(100, numPartitions=4).selectExpr("id", "id % 3 as rest"), f"{scratch_dir}/report")
    assert "Exchange" not in plans[0] and "parquet" in plans[0]
    written = spark.read.option("header", "true").csv(f"{scratch_dir}/report")
    assert len(written.inputFiles()) == 1 and written.count() == 100
