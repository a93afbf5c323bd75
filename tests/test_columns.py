"""Text parsing helpers on edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rigledger.functions import columns as C


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,day",
    [
        ("2021-05-01", dt.date(2021, 5, 1)),
        ("2021-05-01T08:00:00Z", dt.date(2021, 5, 1)),
        ("2021-05-01 00:00:00 UTC", dt.date(2021, 5, 1)),
        ("2021-05-01x", None),
        ("2021-5-01", None),
        (" 2021-05-01", None),
        ("2021-02-30", None),
        ("05/01/2021 10:00", None),
        ("pending", None),
        ("", None),
        (None, None),
    ],
)
def test_written_day(spark, text, day):
    assert _one(spark, C.written_day, text) == day


@pytest.mark.parametrize(
    "text,value",
    [(" 12 ", 12.0), ("-1", -1.0), ("1e3", 1000.0), (".5", 0.5), ("1,234.50", None), ("ERR", None), ("", None),
     ("NaN", None), ("Infinity", None), ("n/a", None), (None, None)],
)
def test_to_number(spark, text, value):
    assert _one(spark, C.to_number, text) == value


@pytest.mark.parametrize(
    "text,watts", [("12.9", 12), ("-12.9", -12), (" 512 ", 512), ("3000000000", None), ("ERR", None)]
)
def test_truncated_watts(spark, text, watts):
    assert _one(spark, C.truncated_watts, text) == watts


@pytest.mark.parametrize(
    "path,device",
    [
        ("X/X-log-3.json", "X"),
        ("archive/2021/X/X-log-3.json", "X"),
        ("backup copy/X-log-3.json", "X"),
        ("X-log.json", "X-log.json"),
        ("X/x-LOG-3.json", "x-LOG-3.json"),
        ("X/X-log-3.json.bak", "X-log-3.json.bak"),
        (None, None),
    ],
)
def test_device_id_from_path(spark, path, device):
    assert _one(spark, C.device_id_from_path, path) == device


@pytest.mark.parametrize(
    "text,ok",
    [
        ("2021-05-01T23:30:00.123Z", True),
        ("2021-05-01T23:30:00", True),
        ("2021-05-01 23:30:00", False),
        ("2021-13-45T99:00:00Z", False),
        ("2021-05-01T24:00:00Z", False),
        (None, False),
    ],
)
def test_iso_instant(spark, text, ok):
    assert (_one(spark, C.iso_instant, text) is not None) == ok


def test_utc_buckets_of_millis(spark):
    # 2021-05-01T23:59:59.999Z, and one millisecond before the epoch.
    row = spark.createDataFrame([(1619913599999,), (-1,)], "ts long").select(
        C.utc_day_of_millis("ts").alias("d"), C.utc_hour_of_millis("ts").alias("h")
    ).collect()
    assert (row[0]["d"], row[0]["h"]) == (dt.date(2021, 5, 1), 23)
    assert (row[1]["d"], row[1]["h"]) == (dt.date(1969, 12, 31), 23)
