"""Graph, split and successor algorithms against brute force on small made-up inputs."""

from __future__ import annotations

import itertools
import random

from rigledger.operators import graph, models, timeline

READINGS_SCHEMA = "log_file string, line_no int, ts long, pw string, landed_at timestamp"
HOUR = 3_600_000


def test_rig_groups_follow_links_transitively(spark):
    rows = [
        ("t1", "true", "2021-05-01", "Mined", "", "a1", "1", "QRV", "C"),
        ("t2", "true", "2021-05-01", "Mined", "", "a1", "1", "QRV", "B"),
        ("t3", "true", "2021-05-01", "Mined", "", "a2", "1", "QRV", "B"),
        ("t4", "true", "2021-05-01", "Mined", "", "a2", "1", "QRV", "A"),
        ("t5", "true", "2021-05-01", "Mined", "", "a3", "1", "QRV", "D"),
        ("t6", "true", "2021-05-01", "Mined", "", None, "1", "QRV", "E"),
        ("t7", "true", "2021-05-01", "Mined", "", "a4", "1", "QRV", "E"),
        ("t8", "true", "2021-05-01", "Mined", "", "a4", "1", "QRV", "F"),
        ("t9", "true", "2021-05-01", "Mined", "", "a5", "1", "QRV", "F"),
    ]
    payouts = spark.createDataFrame(
        rows,
        "tx_id string, confirmed string, date string, type string, label string, address string, "
        "amount string, asset string, rig_id string",
    )
    got = {r["rig_id"]: (r["group_id"], r["group_size"], r["addresses"]) for r in graph.wallet_rig_groups(payouts).collect()}
    assert got == {
        "A": ("A", 3, 1),
        "B": ("A", 3, 2),
        "C": ("A", 3, 1),
        "D": ("D", 1, 1),
        "E": ("E", 2, 1),
        "F": ("E", 2, 2),
    }


def _brute_force_split(values):
    best = None
    for t in sorted(set(values))[:-1]:
        lo = [v for v in values if v <= t]
        hi = [v for v in values if v > t]
        sse = sum((v - sum(lo) / len(lo)) ** 2 for v in lo) + sum((v - sum(hi) / len(hi)) ** 2 for v in hi)
        if best is None or sse < best[0] - 1e-9:
            best = (sse, t, sum(lo) / len(lo), sum(hi) / len(hi), len(hi) / len(values))
    return best


def test_power_state_split_is_the_least_squares_one(spark):
    rng = random.Random(5)
    rows, expected = [], {}
    for dev in ("A", "B", "C"):
        vals = [rng.choice([3, 4, 5, 900, 950, 1000, 20]) for _ in range(40)]
        rows += [(f"{dev}/{dev}-log-1.json", i, 1000 + i, str(v), None) for i, v in enumerate(vals)]
        expected[dev] = _brute_force_split(vals)
    rows.append(("Z/Z-log-1.json", 0, 1, "7", None))
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    got = {r["device_id"]: r for r in models.device_power_states(df).collect()}
    assert set(got) == {"A", "B", "C"}
    for dev, (_, t, idle, active, share) in expected.items():
        r = got[dev]
        assert r["threshold"] == t
        assert abs(r["idle_mean"] - idle) < 1e-9 and abs(r["active_mean"] - active) < 1e-9
        assert abs(r["active_share"] - share) < 1e-12


def test_gaps_and_held_time_cross_bucket_boundaries(spark):
    times = [0, 10 * 60_000, 3 * HOUR + 5, 3 * HOUR + 20 * 60_000, 30 * HOUR, 30 * HOUR + 59 * 60_000, 48 * HOUR - 1]
    base = 1_620_000_000_000 - 1_620_000_000_000 % (24 * HOUR)
    rows = [("A/A-log-1.json", i, base + t, "100", None) for i, t in enumerate(times)]
    rows += [("A/A-log-2.json", 0, base + times[1], "50", None)]
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    gaps = sorted((r["gap_start"] - base, r["gap_end"] - base) for r in timeline.power_offline_gaps(df).collect())
    expected = [(a, b) for a, b in itertools.pairwise(times) if b - a > HOUR]
    assert gaps == expected
    energy = {str(r["day"]): r for r in timeline.time_weighted_daily_energy(df).collect()}
    held = [min(b - a, HOUR) for a, b in itertools.pairwise(times)]
    day0 = sum(h for (a, _), h in zip(itertools.pairwise(times), held) if a < 24 * HOUR)
    day1 = sum(h for (a, _), h in zip(itertools.pairwise(times), held) if a >= 24 * HOUR)
    got0, got1 = sorted(energy.values(), key=lambda r: r["day"])
    assert abs(got0["covered_hours"] - day0 / HOUR) < 1e-12
    assert abs(got1["covered_hours"] - day1 / HOUR) < 1e-12
    assert abs(got0["energy_wh"] - 100 * day0 / HOUR) < 1e-9


def test_repeated_times_hold_once_with_the_largest_watts_and_travel_once(spark):
    # Made-up readings: times that come two and three times, also at midnight and as the last one, and unreadable ones.
    rows = [("a/A-log-1.json", ts, pw) for ts, pw in (
        (0, "50"), (0, " 100 "), (0, "100"), (HOUR // 2, "7"), (HOUR // 2, None), (HOUR // 2, "x"),
        (23 * HOUR + HOUR // 2, "-5"), (23 * HOUR + HOUR // 2, "10"), (24 * HOUR, "20"), (24 * HOUR, "30"),
        (24 * HOUR + HOUR // 2, "9"), (24 * HOUR + HOUR // 2, "900"), (None, "1"),
    )] + [("a/B-log-1.json", 5, "1"), ("a/B-log-2.json", 5, "2")]
    energy = timeline.time_weighted_daily_energy(spark.createDataFrame(rows, "log_file string, ts long, pw string"))
    got = sorted((r["device_id"], str(r["day"]), r["covered_hours"], r["energy_wh"]) for r in energy.collect())
    assert got == [("A", "1970-01-01", 2.0, 62.0), ("A", "1970-01-02", 0.5, 15.0)]
    # Readings are dealt out once, by device and day; all other exchanges come after an aggregate.
    plan = energy._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate") == 4 and "max(watts" not in plan
