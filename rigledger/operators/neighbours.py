"""The most similar vectors of every vector, by cosine, through an index of cells around k-means centres.

Comparing every pair of a large table costs the square of its rows.  Here every
vector lies in the cell of its nearest centre and is compared with the vectors
of a few near cells only.  How many cells that takes depends on the data, so it
is measured first: the true neighbours of some hundred vectors are looked up in
the whole table, and the number of cells is the smallest that holds enough of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigledger.sources.storage import stored

CELL_ROWS = 8_192  # rows of a cell, as long as there are fewer than MAX_CELLS; smaller cells mean more copies of each vector in the shuffle
MAX_CELLS = 4_096  # bounds the centres, which every task holds
FIT_ROWS = 200_000  # about how many vectors the centres are fitted on
PROBES = 256  # vectors whose true neighbours set the number of cells to search
BLOCK_ROWS = 8_192  # vectors of a cell that one task compares at a time
STEP_ROWS = 512  # vectors compared with a block in one product

_HIT = "array<struct<similarity:double,id:bigint>>"


def directions(table: DataFrame) -> DataFrame:
    """(vec_id, unit): each usable vector of ``embedding`` scaled to length 1.

    Null and empty vectors, those of zeros only and those with a null or non-finite element are left out.
    """
    vector = table.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vector.where((F.size("v") > 0) & finite).withColumn("top", F.array_max(F.transform("v", F.abs))).where("top > 0")
    # Dividing by the largest element first keeps the squares of very large and very small ones in range.
    # Adding 0.0 turns -0.0 into 0.0.
    even = usable.select("vec_id", F.transform("v", lambda x: x / F.col("top") + F.lit(0.0)).alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    return even.withColumn("norm", norm).select("vec_id", F.transform("v", lambda x: x / F.col("norm")).alias("unit"))


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Per row the places of the ``k`` largest scores, in any order."""
    k = min(k, scores.shape[1])
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def _fit_centres(units: DataFrame, length: int, rows: int, seed: int) -> np.ndarray:
    """Centres for the vectors of one length, each of length 1; a single one for a small number of rows."""
    cells = min(MAX_CELLS, rows // CELL_ROWS)
    if cells < 2:
        return np.zeros((1, length))
    some = units.where(F.size("unit") == length).sample(min(1.0, FIT_ROWS / rows), seed)
    model = KMeans(k=cells, seed=seed, maxIter=10, initSteps=1).fit(some.select(array_to_vector("unit").alias("features")))
    centres = np.array(model.clusterCenters())
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


def _with_cells(units: DataFrame, centres: dict[int, np.ndarray], first: dict[int, int]) -> DataFrame:
    """Adds ``cell``, the number of the nearest centre; centres of different lengths have different numbers."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("unit").value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                nearest = (_matrix(part.column("unit")) @ centres[length].T).argmax(axis=1) + first[length]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("unit"), pa.array(nearest, pa.int64())], ["id", "unit", "cell"])

    return units.select("id", "unit").mapInArrow(assign, "id long, unit array<double>, cell long")


def _cells_to_search(rows: DataFrame, centres: np.ndarray, first: int, total: int, k: int, recall: float, seed: int) -> int:
    """The smallest number of near cells that hold the share ``recall`` of the true neighbours of some vectors."""
    length = centres.shape[1]
    same = rows.where(F.size("unit") == length)
    # Twice the expected share, so that hardly ever fewer than PROBES come; the limit only bounds what is measured.
    some = same.sample(min(1.0, 2 * PROBES / total), seed).limit(PROBES).collect()
    if not some:
        return len(centres)
    ids, asked = np.array([r["id"] for r in some]), np.array([r["unit"] for r in some])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, cells = np.empty((len(ids), 0)), np.empty((len(ids), 0), np.int64)
        for batch in batches:
            new = asked @ _matrix(batch.column("unit")).T
            new[ids[:, None] == batch.column("id").to_numpy()[None, :]] = -np.inf
            scores = np.hstack([scores, new])
            cells = np.hstack([cells, np.broadcast_to(batch.column("cell").to_numpy(), new.shape)])
            keep = _largest(scores, k)
            scores, cells = np.take_along_axis(scores, keep, 1), np.take_along_axis(cells, keep, 1)
        if scores.size:
            probe = np.repeat(np.arange(len(ids)), scores.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(probe), pa.array(scores.ravel()), pa.array(cells.ravel())], ["probe", "score", "cell"])

    found = same.mapInArrow(best, "probe long, score double, cell long").where(F.col("score") > float("-inf"))
    order = Window.partitionBy("probe").orderBy(F.desc("score"))
    true = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).collect()
    if not true:
        return len(centres)
    places = np.argsort(np.argsort(-(asked @ centres.T), axis=1, kind="stable"), axis=1)
    needed = np.sort([places[r["probe"], r["cell"] - first] for r in true])
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1


def _search(rows: DataFrame, centres: dict[int, np.ndarray], first: dict[int, int], near: dict[int, int], k: int) -> DataFrame:
    """(id, hits): the ``k`` most similar other rows among those of the near cells."""
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One row per cell: cells above BLOCK_ROWS are cut into blocks, numbered through all cells.
    sizes, blocks, at = rows.groupBy("cell").count().collect(), [], 0
    for cell, n in sorted(map(tuple, sizes)):
        count = -(-n // BLOCK_ROWS)
        blocks.append((cell, at, count))
        at += count
    blocks = F.broadcast(spark.createDataFrame(blocks, "cell long, first_block int, n_blocks int"))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("unit").value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                cells = _largest(_matrix(part.column("unit")) @ centres[length].T, near[length]) + first[length]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("unit"), pa.array(list(cells))], ["id", "unit", "cells"])

    held = rows.join(blocks, "cell").select((F.col("first_block") + F.pmod(F.xxhash64("id"), F.col("n_blocks"))).cast("int").alias("block"), F.lit(False).alias("asks"), "id", "unit")
    asking = rows.select("id", "unit").mapInArrow(route, "id long, unit array<double>, cells array<long>")
    asking = asking.select("id", "unit", F.explode("cells").alias("cell")).join(blocks, "cell")
    every = F.explode(F.sequence("first_block", F.col("first_block") + F.col("n_blocks") - 1))
    asking = asking.select(every.alias("block"), F.lit(True).alias("asks"), "id", "unit")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, units = None, [], []
        for batch in batches:
            # Runs of rows of one block and kind; the rows that a block holds come before those that ask.
            kind = batch.column("block").to_numpy().astype(np.int64) * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(kind)) + 1), len(kind)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if start == end:
                    continue
                run_ids, run = batch.column("id").slice(start, end - start).to_numpy(), _matrix(batch.column("unit").slice(start, end - start))
                if kind[start] // 2 != block:
                    block, ids, units = kind[start] // 2, [], []
                if not kind[start] % 2:
                    ids.append(run_ids)
                    units.append(run)
                    continue
                if len(ids) > 1:
                    ids, units = [np.concatenate(ids)], [np.concatenate(units)]
                for i in range(0, len(run), STEP_ROWS):
                    scores = run[i : i + STEP_ROWS] @ units[0].T
                    scores[run_ids[i : i + STEP_ROWS, None] == ids[0][None, :]] = -np.inf
                    places = _largest(scores, k)
                    asked, width = np.repeat(run_ids[i : i + STEP_ROWS], places.shape[1]), places.shape[1]
                    hits = pa.StructArray.from_arrays([pa.array(np.take_along_axis(scores, places, 1).ravel()), pa.array(ids[0][places].ravel())], ["similarity", "id"])
                    offsets = pa.array(np.arange(0, len(asked) + 1, width, dtype=np.int32))
                    yield pa.RecordBatch.from_arrays([pa.array(asked[::width]), pa.ListArray.from_arrays(offsets, hits)], ["id", "hits"])

    dealt = held.union(asking).repartitionById(parts, F.pmod("block", F.lit(parts))).sortWithinPartitions("block", "asks")
    found = dealt.mapInArrow(compare, f"id long, hits {_HIT}").groupBy("id").agg(F.flatten(F.collect_list("hits")).alias("hits"))
    best = F.slice(F.sort_array("hits", asc=False), 1, k)
    return found.select("id", F.filter(best, lambda h: h["similarity"] > float("-inf")).alias("hits"))


def nearest_neighbours(table: DataFrame, k: int = 10, recall: float = 0.97, seed: int = 7) -> DataFrame:
    """(vec_id, neighbour_id, similarity): the ``k`` others of the same length with the highest cosine, or all if fewer.

    ``table`` has a unique ``vec_id`` and ``embedding``, a list of numbers; other columns play no
    part.  Similarities are exact.  About the share ``recall`` of the neighbours are the true ones, and
    all of them are while the table is too small for several cells.  An empty table gives no rows.

    Equal vectors are searched once, however many rows share them, and each stands for its first
    ``k + 1`` ids.
    """
    rows = stored(directions(table))
    copies = rows.withColumn("place", F.row_number().over(Window.partitionBy("unit").orderBy("vec_id"))).where(F.col("place") <= k + 1)
    groups = stored(copies.groupBy("unit").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).select(F.col("ids")[0].alias("id"), "unit", "ids"))
    lengths = dict(groups.groupBy(F.size("unit")).count().collect())
    if not lengths:
        return table.sparkSession.createDataFrame([], "vec_id long, neighbour_id long, similarity double")
    centres, first, at = {}, {}, 0
    for length, n in sorted(lengths.items()):
        centres[length], first[length] = _fit_centres(groups, length, n, seed), at
        at += len(centres[length])
    placed = stored(_with_cells(groups, centres, first))
    near = {
        length: 1 if len(c) == 1 else _cells_to_search(placed, c, first[length], lengths[length], k, recall, seed)
        for length, c in centres.items()
    }
    hits = _search(placed, centres, first, near, k).select("id", F.explode("hits").alias("hit"))
    # Every found vector stands for all ids that share it, the vector's own copies included.
    shared = groups.where(F.size("ids") > 1).select(F.col("id").alias("other"), "ids")
    others = hits.select("id", "hit.similarity", F.col("hit.id").alias("other")).join(shared, "other", "left")
    others = others.select("id", "similarity", F.coalesce("ids", F.array("other")).alias("ids"))
    others = others.union(groups.where(F.size("ids") > 1).select("id", F.lit(1.0), "ids"))
    pairs = F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct(F.col("similarity"), i.alias("id")))))
    best = others.groupBy("id").agg(F.slice(F.sort_array(pairs, asc=False), 1, k + 1).alias("best"))
    listed = best.join(groups.select("id", "unit"), "id").select("unit", "best")
    own = F.slice(F.filter("best", lambda h: h["id"] != F.col("vec_id")), 1, k)
    found = rows.join(listed, "unit").select("vec_id", F.explode(own).alias("hit"))
    return found.select("vec_id", F.col("hit.id").alias("neighbour_id"), F.col("hit.similarity").alias("similarity"))
