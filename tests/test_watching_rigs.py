"""Last readings, energy levels, rigs under a limit and event paths against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest

from rigledger.operators import dispatch, journeys, timeline
from tests.compare import assert_same_rows

LAST_READING_SQL = r"""
WITH r AS (
  SELECT regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device, ts, max(CAST(trim(pw) AS DOUBLE)) AS watts
  FROM power_readings
  WHERE ts IS NOT NULL AND regexp_full_match(trim(pw), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND CAST(trim(pw) AS DOUBLE) >= 0
  GROUP BY 1, 2
), p AS (
  SELECT DISTINCT *, CASE WHEN regexp_full_match(date, '[0-9-]{10}[T ][0-9:]{8}Z?')
    THEN TRY_CAST(replace(substr(date, 1, 19), 'T', ' ') AS TIMESTAMP) END AS paid_at
  FROM payouts
)
SELECT tx_id, date, amount, rig_id, paid_at, make_timestamp(ts * 1000) AS reading_at, watts
FROM p ASOF LEFT JOIN r ON p.rig_id = r.device AND epoch_ms(p.paid_at) >= r.ts
"""


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_payouts_meet_their_rigs_last_reading(spark, data_root, copy):
    folder = os.path.join(data_root, copy)
    payouts, readings = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("payouts", "power_readings"))
    assert assert_same_rows(timeline.payout_last_reading(payouts, readings), folder, LAST_READING_SQL)


def plain_stretches(values: list[float], least: int, penalty: float) -> list[int]:
    """All ways to cut are tried, those with fewer and earlier cuts first."""
    n, price = len(values), penalty * np.mean(np.diff(values) ** 2) / 2
    best = None
    for cuts in range(n // least):
        for places in itertools.combinations(range(least, n - least + 1), cuts):
            starts = [0, *places]
            parts = [values[a:b] for a, b in zip(starts, [*places, n], strict=True)]
            if min(map(len, parts)) < least:
                continue
            cost = sum(np.var(p) * len(p) for p in parts) + cuts * price
            if best is None or cost < best[0] - 1e-7:
                best = (cost, starts)
    return best[1]


def test_chosen_rigs_are_the_best_subset(seed=6):
    rng = random.Random(seed)
    for _ in range(100):
        watts = np.array([rng.randint(1, 12) for _ in range(rng.randint(1, 9))])
        margins = np.array([rng.randint(1, 90) / 8 for _ in watts])
        run = dispatch.best_subset(watts, margins, 15)
        subsets = (np.array(s, bool) for s in itertools.product([0, 1], repeat=len(watts)))
        assert watts[run].sum() <= 15 and margins[run].sum() == max(margins[s].sum() for s in subsets if watts[s].sum() <= 15)


def test_sites_run_what_fits(spark):
    """Rig C earns more than A or B, but not more than both; D earns nothing and E has no site."""
    day = 86_400_000
    readings = [(f"{rig}-log-1.json", d * day, pw) for rig, pw in zip("ABCDEF", ["900.9", "1000", "1500", "1", "1", "0"], strict=True) for d in (1, 2)]
    readings += [("A-log-1.json", None, "9999"), ("A-log-1.json", day, "-0.5"), ("A-log-1.json", day, None)]
    coins = {"A": "100", "B": "100", "C": "150", "E": "9", "F": "8"}
    payouts = [("t", rig, n, "Mined", "true", "QRV") for rig, n in coins.items() for _ in range(2)] + [("t", "A", "900", "Mined", "false", "QRV")]
    found = dispatch.site_rigs_under_limit(
        spark.createDataFrame(readings, "log_file string, ts long, pw string"),
        spark.createDataFrame(payouts, "tx_id string, rig_id string, amount string, type string, confirmed string, asset string"),
        spark.createDataFrame([(rig, None if rig == "E" else "s") for rig in "ABCDEF"], "device_id string, site string"),
    )
    rows = {r.device_id: r for r in found.collect()}
    assert {rig: (r.watts, r.run) for rig, r in rows.items()} == {
        "A": (900, True), "B": (1000, True), "C": (1500, False), "D": (1, False), "F": (0, True)
    }
    assert rows["A"].daily_margin == pytest.approx(0.15 * 100 / 2 - 0.9 * 0.07 * 24)
    assert [r.site_margin for r in rows.values()] == pytest.approx([sum(rows[rig].daily_margin for rig in "ABF")] * 5)


def test_paths_follow_each_view(spark, sf_tiny):
    events = spark.read.parquet(f"{sf_tiny}/events.parquet")
    rows = [tuple(r)[:4] for r in events.collect()]
    start = dt.datetime(2024, 1, 1)
    made_up = [(0, "view"), (0, "click"), (5, "click"), (5, "purchase"), (9, "purchase"), (24, "view"), (48, "click"), (49, "purchase"), (60, "view")]
    rows += [(i, start + dt.timedelta(hours=h), -1, kind) for i, (h, kind) in enumerate(made_up)] * 2
    rows += [(1, None, -1, "click"), (1, start, None, "view"), (1, start, -1, None)]

    def first(user, kind, after):
        return min((ts for _, ts, u, k in rows if u == user and k == kind and ts and ts > after), default=None)

    expected = set()
    for event_id, ts, user, kind in rows:
        if kind == "view" and ts and user is not None:
            click = first(user, "click", ts)
            click = click if click and click <= ts + dt.timedelta(days=1) else None
            bought = click and first(user, "purchase", click)
            expected.add((event_id, user, ts, click, bought if bought and bought <= ts + dt.timedelta(days=1) else None))
    table = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string")
    assert Counter(tuple(r) for r in journeys.view_to_purchase_paths(table).collect()) == Counter(expected)
