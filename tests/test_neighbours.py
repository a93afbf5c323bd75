"""Nearest neighbours against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from rigledger.operators import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def true_shares(rows: list[tuple], found: list, k: int = 10) -> float:
    """Checks counts, ids and similarities of all rows; returns the share of right neighbours."""
    usable = {i: np.array(v, float) for i, v, _ in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    got = {}
    for r in found:
        got.setdefault(r["vec_id"], {})[r["neighbour_id"]] = r["similarity"]
    assert sum(map(len, got.values())) == len(found)
    right = 0
    for length in {len(v) for v in usable.values()}:
        ids = [i for i, v in usable.items() if len(v) == length]
        place = {i: at for at, i in enumerate(ids)}
        units = np.array([usable[i] / np.linalg.norm(usable[i]) for i in ids])
        cosines = units @ units.T
        np.fill_diagonal(cosines, -np.inf)
        for at, i in enumerate(ids):
            mine = got.pop(i, {})
            assert len(mine) == min(k, len(ids) - 1) and i not in mine
            assert all(abs(cosines[at, place[j]] - s) < 1e-9 for j, s in mine.items())
            best = np.sort(cosines[at])[::-1][: len(mine)]
            right += sum(s >= best[-1] - 1e-6 for s in mine.values())
    assert not got
    return right / max(len(found), 1)


def made_vectors(n: int, groups: int = 20) -> list[tuple]:
    """Vectors around a few centres, with odd rows and one vector that a third of the rows share."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(groups, 8))
    rows = [(i, (centres[i % groups] + rng.normal(size=8) * 0.4).astype("f4").tolist(), 1) for i in range(n)]
    rows += [(n + i, [1.0] * 8, None) for i in range(n // 2)]
    rows += [(-1, None, 1), (-2, [], 1), (-3, [0.0] * 8, 1), (-4, [float("nan")] + [1.0] * 7, 1), (-5, [None] + [1.0] * 7, 1)]
    return rows + [(-6, [float("inf")] * 8, 1), (-7, [1.0, 2.0], 1), (-8, [2.0, 1.0], 1), (-9, [3.0], 1), (-10, [2.0] * 8, 1)]


def test_small_tables_are_exact(spark):
    rows = made_vectors(300)
    assert true_shares(rows, neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA)).collect()) == 1.0


def test_cells_hold_nearly_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 60)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    searched = []
    measure = neighbours._cells_to_search
    monkeypatch.setattr(neighbours, "_cells_to_search", lambda *a: searched.append(measure(*a)) or searched[-1])
    rows = made_vectors(1_500)
    share = true_shares(rows, neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA)).collect())
    assert share >= 0.93
    assert 1 <= searched[0] < 20  # of 25 cells


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [1.0, 0.0], 1)]])
def test_nothing_to_compare_gives_no_rows(spark, rows):
    assert neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA)).collect() == []
