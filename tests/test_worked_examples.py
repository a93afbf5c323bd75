"""Small hand-made inputs with values worked out by hand from the report definitions."""

from __future__ import annotations

import gzip
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from rigledger.operators import energy, ledger, mining
from rigledger.sources import files

READINGS_SCHEMA = "log_file string, line_no int, ts long, pw string, landed_at timestamp"
PAYOUTS_SCHEMA = (
    "tx_id string, confirmed string, date string, type string, label string, address string, "
    "amount string, asset string, rig_id string"
)


def _readings(spark, rows):
    return spark.createDataFrame(
        [(f, i, ts, pw, None) for f, i, ts, pw in rows], READINGS_SCHEMA
    )


@pytest.fixture
def example(spark):
    readings = _readings(
        spark,
        [
            ("A/A-log-1.json", 0, 1619870400000, "100.9"),
            ("A/A-log-1.json", 1, 1619874000000, "200.9"),
            ("A/A-log-1.json", 2, 1619877600000, None),
            ("A/A-log-12.json", 0, 1619917200000, "300"),
            ("B/B-log-1.json", 0, 1619870400000, "1000"),
        ],
    )
    payouts = spark.createDataFrame(
        [
            ("t1", "true", "2021-05-01T08:00:00", "Mined", "", "x", "10.5", "QRV", "A"),
            ("t2", "false", "2021-05-01T20:00:00", "Mined", "", "x", "4.5", "QRV", "A"),
            ("t3", "true", "2021-05-03T08:00:00", "Mined", "", "x", "8", "QRV", "A"),
            ("t4", "true", "2021-05-04T08:00:00", "Mined", "", "y", "2", "QRV", "B"),
        ],
        PAYOUTS_SCHEMA,
    )
    prices = spark.createDataFrame(
        [
            ("2021-05-01 00:00:00 UTC", "0.2", "", ""),
            ("2021-05-02 00:00:00 UTC", "0.3", "", ""),
            ("2021-05-03 00:00:00 UTC", "0.25", "", ""),
        ],
        "snapped_at string, price string, market_cap string, total_volume string",
    )
    devices = spark.createDataFrame([("A", "Rig A")], "id string, name string")
    return readings, payouts, prices, devices


def test_daily_mining_report_worked_example(example):
    readings, payouts, prices, devices = example
    rows = {(str(r["day"]), r["device_id"]): r for r in mining.daily_mining_report(readings, payouts, prices, devices).collect()}
    assert set(rows) == {
        ("2021-05-01", "A"),
        ("2021-05-01", "B"),
        ("2021-05-02", "A"),
        ("2021-05-03", "A"),
        ("2021-05-04", "B"),
    }
    both = rows[("2021-05-01", "A")]
    assert (both["reading_count"], both["sum_watts"], both["max_watts"], both["min_watts"]) == (3, 300, 200, 100)
    assert both["avg_watts"] == 150 and both["watts_per_reading"] == 100
    assert (both["payout_count"], both["payout_amount"], both["price"]) == (2, 15.0, 0.2)
    assert math.isclose(both["payout_value"], 3.0) and math.isclose(both["daily_cost"], 0.168)
    assert both["daily_wh"] == 2400 and both["device_name"] == "Rig A"
    unknown = rows[("2021-05-01", "B")]
    assert unknown["price"] is None and unknown["device_name"] is None and math.isclose(unknown["daily_cost"], 1.68)
    energy_only = rows[("2021-05-02", "A")]
    assert energy_only["price"] is None and energy_only["device_name"] == "Rig A" and energy_only["daily_wh"] == 7200
    payout_only = rows[("2021-05-03", "A")]
    assert payout_only["reading_count"] is None and payout_only["device_name"] is None
    assert math.isclose(payout_only["payout_value"], 2.0)
    unpriced = rows[("2021-05-04", "B")]
    assert unpriced["price"] is None and unpriced["payout_value"] is None and unpriced["payout_amount"] == 2.0


def test_two_prices_on_one_day_duplicate_the_row(spark, example):
    readings, payouts, prices, devices = example
    extra = prices.union(spark.createDataFrame([("2021-05-01 12:00:00 UTC", "0.4", "", "")], prices.schema))
    report = mining.daily_mining_report(readings, payouts, extra, devices)
    assert report.where((F.col("day") == "2021-05-01") & (F.col("device_id") == "A")).count() == 2


def test_monthly_cost_estimate_worked_example(example):
    readings = example[0]
    (row,) = energy.monthly_cost_estimate(readings).collect()
    assert (row["month"], row["year"], row["reading_count"]) == (5, 2021, 5)
    assert row["avg_watts"] == 400 and math.isclose(row["avg_kw"], 0.4)
    assert math.isclose(row["daily_cost"], 0.672) and math.isclose(row["monthly_cost"], 20.16)
    assert math.isclose(row["daily_kwh"], 9.6) and math.isclose(row["monthly_wh"], 288000)


def test_local_zone_moves_a_reading_to_the_previous_day(spark):
    df = spark.range(1).select(F.lit(1619917200000).alias("ts"))
    row = df.select(
        energy.local_day_of_millis(F.col("ts"), "UTC").alias("utc"),
        energy.local_day_of_millis(F.col("ts"), "America/New_York").alias("ny"),
    ).first()
    assert (str(row["utc"]), str(row["ny"])) == ("2021-05-02", "2021-05-01")


@pytest.mark.parametrize(
    "text,utc,new_york",
    [
        ("2021-02-22 00:00:00", 1613952000, 1613970000),
        ("2021-03-16 00:00:00", 1615852800, 1615867200),
        ("2021-02-03 2:00:00", 1612317600, 1612335600),
        ("2021-03-14 02:30:00", 1615689000, 1615707000),
        ("2021-11-07 01:30:00", 1636248600, 1636263000),
        ("2021-05-01", 1619827200, 1619841600),
        ("2021-02-30 00:00:00", None, None),
        ("5/29/21", None, None),
        (None, None, None),
    ],
)
def test_ledger_epoch_seconds_in_two_zones(spark, text, utc, new_york):
    df = spark.createDataFrame([("Buy ", text, "x")], "activity string, date string, unix string")
    assert ledger.ledger_add_epoch(df).first()["unix"] == utc
    row = ledger.ledger_add_epoch(df, "America/New_York").first()
    assert row["unix"] == new_york
    assert row["activity"] == "Buy " and df.columns == ledger.ledger_add_epoch(df).columns


def test_epoch_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2021-03-14 02:30:00",)], "date string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert ledger.ledger_add_epoch(df.withColumn("unix", F.lit(None))).first()["unix"] == 1615689000
        day = spark.range(1).select(F.lit(1619917200000).alias("ts")).select(
            energy.utc_day_of_millis("ts").alias("d")
        )
        assert str(day.first()["d"]) == "2021-05-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_fill_in_ledger_form(spark):
    fills = spark.createDataFrame(
        [(1, "BTC-USD", "BUY", "2021-05-01T23:30:00.123Z", "0.002", "BTC", "50000", "0.5", "-100.50", "USD")],
        "trade_id long, product string, side string, created_at string, size string, size_unit string, "
        "price string, fee string, total string, price_fee_total_unit string",
    )
    row = ledger.fills_in_ledger_form(fills).first().asDict()
    assert row == {
        "activity": "BUY",
        "price_per_coin": "50000",
        "time": "2021-05-01",
        "date": "2021-05-01 00:00:00",
        "unix": "1619827200",
        "order_total": "100.50",
        "amount": "0.002",
        "coin": "BTC",
        "source": "Coinbase Pro",
    }


def test_named_readings_daily_report(spark):
    named = spark.createDataFrame(
        [("2021-05-01 10:00:00", "rig1", "100.9"), ("2021-05-01T11:00:00Z", "rig1", "200.9")],
        "date string, name string, watts string",
    )
    (row,) = energy.daily_power_report(named).collect()
    assert (row["reading_count"], row["avg_watts"]) == (2, 150)
    assert math.isclose(row["avg_kw"], 0.15) and math.isclose(row["hourly_cost"], 0.0105)


def test_union_is_positional(spark):
    a = spark.createDataFrame([("1", "2"), ("1", "2")], "a string, b string")
    b = spark.createDataFrame([("2", "1")], "b string, a string")
    out = ledger.union_by_position(a, b)
    assert out.columns == ["a", "b"]
    assert sorted(tuple(r) for r in out.collect()) == [("1", "2"), ("1", "2"), ("2", "1")]


def test_log_tree_reader_handles_depth_names_and_bad_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, "logs root")
    layout = {
        "A/A-log-1.json": [{"ts": 1, "pw": "5"}, {"ts": 2, "pw": None}, {"ts": 3, "pw": 7.5}],
        "archive/2021/A/A-log-2.json": [{"ts": 4, "pw": " 6 "}],
        "backup copy/A-log-1.json": [{"ts": 1, "pw": "5"}],
        "C/C-log.json": [{"ts": 9, "pw": "1"}],
    }
    for rel, recs in layout.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            json.dump(recs, fh)
    # A truncated file, made up for the test.
    with open(os.path.join(root, "D-log-1.json"), "w") as fh:
        fh.write('[{"ts": 5, "pw": "x"')
    ns = 1619870400123 * 1_000_000
    os.utime(os.path.join(root, "A/A-log-1.json"), ns=(ns, ns))
    rows = files.read_power_log_tree(spark, root + "/").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["log_file"], []).append(r)
    assert set(by_file) == set(layout) | {"D-log-1.json"}
    first = sorted(by_file["A/A-log-1.json"], key=lambda r: r["line_no"])
    assert [(r["line_no"], r["ts"], r["pw"]) for r in first] == [(0, 1, "5"), (1, 2, None), (2, 3, "7.5")]
    assert all(r["device_id"] == "A" for r in first)
    assert first[0]["landed_at"].timestamp() == pytest.approx(1619870400.123)
    assert by_file["backup copy/A-log-1.json"][0]["device_id"] == "A"
    assert by_file["archive/2021/A/A-log-2.json"][0]["pw"] == " 6 "
    assert by_file["C/C-log.json"][0]["device_id"] == "C-log.json"
    (bad,) = by_file["D-log-1.json"]
    assert bad["ts"] is None and bad["line_no"] is None


@pytest.mark.parametrize("glob", [None, "A*"])
def test_many_small_logs_share_tasks_and_compressed_ones_are_unpacked(spark, scratch_dir, monkeypatch, glob):
    monkeypatch.setattr(files, "LOG_TREE_TASKS", 1)
    most = 4 * spark.sparkContext.defaultParallelism
    for n in range(most + 20):
        with open(os.path.join(scratch_dir, f"A-log-{n}.json"), "w") as fh:
            json.dump([{"ts": n, "pw": "é"}], fh, ensure_ascii=False)
    with gzip.open(os.path.join(scratch_dir, "A-log-x.json.gz"), "wt") as fh:
        json.dump([{"ts": -1, "pw": "é"}], fh)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1b")  # Spark then gives each file a task of its own
    try:
        logs = files.read_power_log_tree(spark, scratch_dir, glob)
        assert logs.rdd.getNumPartitions() <= most + 1
        assert sorted((r["ts"], r["pw"]) for r in logs.collect()) == [(n, "é") for n in range(-1, most + 20)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_text_csv_round_trip_keeps_empty_null_spaces_and_quotes(spark, scratch_dir):
    rows = [("a", "", None, " padded ", '"36,633.81"'), ("\\N", "x\r\ny", "\\", None, ""), ("#", "null", '"', "a\n\n", " ")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    path = os.path.join(scratch_dir, "t")
    files.write_csv(df, path)
    back = files.read_csv_text(spark, path, df.columns).collect()
    assert {tuple(r) for r in back} == set(rows)


def test_report_in_a_local_zone_moves_the_late_reading(example):
    readings, payouts, prices, devices = example
    rows = {
        (str(r["day"]), r["device_id"]): r
        for r in mining.daily_mining_report(readings, payouts, prices, devices, tz="America/New_York").collect()
    }
    assert ("2021-05-02", "A") not in rows or rows[("2021-05-02", "A")]["reading_count"] is None
    assert rows[("2021-05-01", "A")]["reading_count"] == 4


def test_null_keys_never_match_across_sides(spark):
    readings = _readings(spark, [("A/A-log-1.json", 0, None, "10"), ("A/A-log-1.json", 1, 1619870400000, "20")])
    payouts = spark.createDataFrame(
        [("t1", "true", "pending", "Mined", "", "x", "1", "QRV", "A"), ("t2", "true", "2021-05-01T01:00:00", "Mined", "", "x", "2", "QRV", None)],
        PAYOUTS_SCHEMA,
    )
    prices = spark.createDataFrame([], "snapped_at string, price string")
    devices = spark.createDataFrame([("A", "Rig A")], "id string, name string")
    rows = mining.daily_mining_report(readings, payouts, prices, devices).collect()
    null_day = [r for r in rows if r["day"] is None]
    assert len(null_day) == 2
    assert {(r["reading_count"], r["payout_count"]) for r in null_day} == {(1, None), (None, 1)}
    null_id = [r for r in rows if r["device_id"] is None]
    assert len(null_id) == 1 and null_id[0]["reading_count"] is None


def test_empty_inputs_give_empty_reports(spark):
    readings = spark.createDataFrame([], READINGS_SCHEMA)
    payouts = spark.createDataFrame([], PAYOUTS_SCHEMA)
    prices = spark.createDataFrame([], "snapped_at string, price string")
    devices = spark.createDataFrame([], "id string, name string")
    assert mining.daily_mining_report(readings, payouts, prices, devices).count() == 0
    assert energy.monthly_cost_estimate(readings).count() == 0


def test_one_month_in_two_years_stays_two_rows(spark):
    readings = _readings(spark, [("A/A-log-1.json", 0, 1620000000000, "10"), ("A/A-log-1.json", 1, 1651536000000, "30")])
    rows = sorted((r["year"], r["month"], r["avg_watts"]) for r in energy.monthly_cost_estimate(readings).collect())
    assert rows == [(2021, 5, 10.0), (2022, 5, 30.0)]
