"""Gains of coin sales against a queue of lots kept trade by trade."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import defaultdict, deque
from fractions import Fraction

import pytest

from rigledger.operators.gains import fills_fifo_gains, yearly_tax_report

SCHEMA = "trade_id long, product string, side string, created_at string, size string, total string, portfolio string"


def number(text: str | None) -> Fraction | None:
    text = (text or "").strip()
    return Fraction(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) else None


def readable_time(text: str | None) -> bool:
    try:
        return bool(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z?", text or "")) and bool(dt.datetime.fromisoformat(text))
    except ValueError:
        return False


def plain_gains(fills: list) -> dict:
    """(covered size, cost, gain) by (trade_id, product)."""
    trades = {(f.trade_id, f.product): f for f in fills}.values()
    readable = [f for f in trades if readable_time(f.created_at) and (number(f.size) or 0) > 0 and number(f.total) is not None]
    lots, found = defaultdict(deque), {}
    for f in sorted(readable, key=lambda f: (f.created_at, f.trade_id)):
        size, value, held = number(f.size), abs(number(f.total)), lots[f.product]
        if f.side == "BUY":
            held.append([size, value / size])
            continue
        left, cost = size, Fraction(0)
        while left and held:
            taken = min(left, held[0][0])
            cost, left, held[0][0] = cost + taken * held[0][1], left - taken, held[0][0] - taken
            if not held[0][0]:
                held.popleft()
        found[f.trade_id, f.product] = (size - left, cost, value * (size - left) / size - cost)
    return found


def check(fills) -> dict:
    found = {(r.trade_id, r.product): (r.covered_size, r.cost_basis, r.gain) for r in fills_fifo_gains(fills).collect()}
    expected = plain_gains(fills.collect())
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx([float(v) for v in values], rel=1e-9, abs=1e-7), key
    return found


def test_random_trades_match_a_queue_of_lots(spark):
    """Made-up trades, most of one product, with sales beyond the lots held."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        side = rng.choice(["BUY", "SELL"])
        at = f"2021-0{rng.randint(1, 9)}-01T00:00:{rng.randint(10, 59)}.000Z"
        size = rng.choice(["1", "2.50", "0.00000001", " 3 ", str(rng.randint(1, 99) / 8)])
        rows.append((i, rng.choice(["A-USD"] * 5 + ["B-USD"]), side, at, size, str(rng.randint(-900, 900) / 4), "p"))
    rows += rows[:9] + [(900, "A-USD", "SELL", "junk", "1", "1", "p"), (901, "A-USD", "SELL", None, "1", "1", "p")]
    rows += [(902, "A-USD", "BUY", "2021-01-01T00:00:00Z", None, "1", "p"), (903, "A-USD", "BUY", "2021-01-01T00:00:00Z", "-5", "1", "p")]
    check(spark.createDataFrame(rows, SCHEMA))


def test_later_purchases_never_make_up_for_uncovered_sales(spark):
    rows = [(1, "BUY", "4", "-40"), (2, "SELL", "10", "200"), (3, "BUY", "5", "-100"), (4, "SELL", "5", "150"), (5, "SELL", "1", "9")]
    fills = spark.createDataFrame([(i, "A-USD", side, f"2021-01-0{i}T00:00:00Z", n, t, "p") for i, side, n, t in rows], SCHEMA)
    assert check(fills) == {(2, "A-USD"): (4, 40, 40), (4, "A-USD"): (5, 100, 50), (5, "A-USD"): (0, 0, 0)}


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_stored_fills_match_a_queue_of_lots(spark, data_root, copy):
    assert check(spark.read.parquet(os.path.join(data_root, copy, "fills.parquet")))


def test_mined_coins_are_lots_of_the_tax_report(spark):
    """Two coins mined at 3 USD and one bought for 5; 2.5 sold for 25 next year, then 10 of which 0.5 are covered."""
    payouts = [("t", "true", "2021-05-01T10:00:00", "Mined", "pool", "a", n, "ABC", "r") for n in ("1.5", "0.5", "-1", "x")]
    names = "tx_id confirmed date type label address amount asset rig_id".split()
    prices = spark.createDataFrame([("2021-05-01 00:00:00 UTC", "3", "", "")], "snapped_at string, price string, market_cap string, total_volume string")
    fills = [(1, "ABC-USD", "BUY", "2021-05-01T00:00:00Z", "1", "-5"), (2, "ABC-USD", "SELL", "2022-01-01T00:00:00Z", "2.5", "25")]
    fills += [(3, "ABC-USD", "SELL", "2022-02-01T00:00:00Z", "10", "100"), (4, "ABC-XYZ", "BUY", "2021-05-01T00:00:00Z", "9", "-9")]
    found = yearly_tax_report(
        spark.createDataFrame([(*f, "p") for f in fills], SCHEMA),
        spark.createDataFrame(payouts, ", ".join(f"{n} string" for n in names)).replace("ABC", "QRV", ["asset"]),
        prices,
    )
    assert {tuple(r) for r in found.collect()} == {(2021, "qrv", 2.0, 6.0, 0.0, 0.0, 0.0, 0.0, 0.0), (2022, "abc", 0.0, 0.0, 12.5, 125.0, 1.0, 5.0, 5.0)}
    same_coin = spark.createDataFrame([(*f, "p") for f in fills], SCHEMA).replace({"ABC-USD": "QRV-USD"}, subset=["product"])
    payouts = spark.createDataFrame(payouts, ", ".join(f"{n} string" for n in names)).replace("ABC", "QRV", ["asset"])
    report = {r.year: tuple(r)[1:] for r in yearly_tax_report(same_coin, payouts, prices).collect()}
    assert report == {2021: ("qrv", 2.0, 6.0, 0.0, 0.0, 0.0, 0.0, 0.0), 2022: ("qrv", 0.0, 0.0, 12.5, 125.0, 3.0, 11.0, 19.0)}
