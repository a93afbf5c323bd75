"""Exact search for the vectors with the highest inner products, over a bit-sliced index.

The index holds, for every block of rows and every attribute, one bitmap per
binary digit of the attribute's values.  A query adds up the leading slices of all
attributes with bitmap arithmetic, picks its best rows from the most
significant slice of the sum downward, and computes exact products only for the rows
that the digits left out could still bring to the top.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rigledger.sources.storage import stored

SCALE = 1024
BLOCK_VALUES = 1 << 22
LEADING_SLICES = 8
WEIGHT_DIGITS = 6
KEYS = ["length", "block"]


def scaled_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector): the components of ``embedding`` times ``scale``, rounded down.

    Vectors that are null or hold a null or non-finite component are left out.
    Components so large that an inner product could leave 64 bits saturate.
    """
    largest = F.floor(F.sqrt(F.lit(2.0**62) / F.greatest(F.size("embedding"), F.lit(1))))

    def scaled(x: Column) -> Column:
        return F.greatest(-largest, F.least(largest, F.floor(x.cast("double") * scale)))

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("embedding").isNotNull() & finite).select("vec_id", F.transform("embedding", scaled).alias("vector"))


def build_index(vectors: DataFrame, block_values: int = BLOCK_VALUES) -> DataFrame:
    """The bit-sliced index of (vec_id, vector): a row for each length, block and attribute.

    ``least`` is the attribute's smallest value in the block and ``slices`` the binary
    digits of what the values exceed it by, most significant first, a bit for each
    row.  The row of attribute -1 holds the ids.  A block has about
    ``block_values`` components, or fewer so that all of the session's tasks get some.
    """
    spark = vectors.sparkSession
    rows = stored(vectors.select("vec_id", "vector", F.size("vector").alias("length")))
    n, values = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("length") + F.lit(1)), F.lit(0))).first()
    spread = min(int(spark.conf.get("spark.sql.shuffle.partitions")), n // 2048)
    blocks = max(1, spread, math.ceil(values / block_values))

    def slice_up(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        length, block = (k.as_py() for k in key)
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        grid = flat.reshape(len(table), length).T
        least = grid.min(axis=1)
        over = (grid - least[:, None]).astype(np.uint64)
        digits = int(over.max()).bit_length() if length else 0
        slices = [
            [np.packbits((row >> np.uint64(d)).astype(np.uint8) & 1, bitorder="little").tobytes() for d in reversed(range(digits))]
            for row in over
        ]
        ids = table["vec_id"].combine_chunks().to_numpy(zero_copy_only=False).astype("<i8").tobytes()
        return pa.table(
            {
                "length": pa.array([length] * (length + 1), pa.int32()),
                "block": pa.array([block] * (length + 1), pa.int64()),
                "attribute": pa.array(range(-1, length), pa.int32()),
                "least": pa.array([0, *least.tolist()], pa.int64()),
                "slices": pa.array([[ids], *slices], pa.list_(pa.binary())),
            }
        )

    dealt = rows.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)))
    schema = "length int, block long, attribute int, least long, slices array<binary>"
    return stored(dealt.groupBy(*KEYS).applyInArrow(slice_up, schema))


def add_slices(planes: list[list[np.ndarray]]) -> np.ndarray:
    """The sum of bitmaps, as slices from the least significant up.

    ``planes[w]`` holds stacks of bitmaps that count 2**w each.  Full adders turn three bitmaps of a
    weight into one of the same and one of the next.
    """
    total, weight = [], 0
    while weight < len(planes):
        stack = np.concatenate(planes[weight])
        while len(stack) > 1:
            third = max(1, len(stack) // 3)
            a, b, rest = stack[:third], stack[third : 2 * third], stack[2 * third :]
            odd, carry = a ^ b, a & b
            if len(rest):
                c, rest = rest[:third], rest[third:]
                carry |= odd & c
                odd ^= c
            if weight + 1 == len(planes):
                planes.append([])
            planes[weight + 1].append(carry)
            stack = np.concatenate([odd, rest])
        total.append(stack[0])
        weight += 1
    return np.stack(total)


def reaching(total: np.ndarray, allowed: np.ndarray, count: int, margin: int) -> np.ndarray:
    """Numbers of the ``allowed`` rows whose sum comes within ``margin`` of the ``count``-th highest."""
    left, missing, height = allowed, count, 0
    for place in reversed(range(len(total))):
        ones = left & total[place]
        found = int(np.bitwise_count(ones).sum())
        if found >= missing:
            left, height = ones, height | 1 << place
        else:
            left, missing = left & ~total[place], missing - found
    above, level, least = np.zeros_like(allowed), allowed, max(0, height - margin)
    for place in reversed(range(len(total))):
        if least >> place & 1:
            level = level & total[place]
        else:
            above, level = above | level & total[place], level & ~total[place]
    return np.flatnonzero(np.unpackbits((above | level).view(np.uint8), bitorder="little"))


class Block:
    """One block of the index, ready for queries."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by("attribute")
        slices = table["slices"].to_pylist()
        self.ids = np.frombuffer(slices[0][0], "<i8")
        n, length, digits = len(self.ids), len(table) - 1, len(slices[-1]) if len(table) > 1 else 0
        words = -(-n // 64)
        bits = np.zeros((length, digits, words * 8), np.uint8)
        for attribute, found in enumerate(slices[1:]):
            for place, bitmap in enumerate(found):
                bits[attribute, place, : len(bitmap)] = np.frombuffer(bitmap, np.uint8)
        self.values = np.repeat(table["least"].to_numpy()[1:, None], n, axis=1)
        for place in range(digits):
            ones = np.unpackbits(bits[:, place], axis=1, count=n, bitorder="little")
            self.values += ones.astype(np.int64) << (digits - 1 - place)
        kept = min(digits, LEADING_SLICES)
        self.step = 1 << (digits - kept)
        self.leading = np.ascontiguousarray(bits[:, :kept]).view(np.uint64)
        self.every = np.packbits(np.arange(words * 64) < n, bitorder="little").view(np.uint64)
        # How far a row's left-out digits, and its leading ones, lie from the mean row at most.
        over = self.values - table["least"].to_numpy()[1:, None]
        self.rest, self.spread = (_farthest(part) for part in (over % self.step, over - over % self.step))

    def best(self, vec_id: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the ``count`` rows with the highest products, and others; never rows with the query's id."""
        own = self.ids == vec_id
        allowed = self.every.copy()
        for row in np.flatnonzero(own):
            allowed[row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
        rows = np.flatnonzero(~own)
        if len(rows) > count and self.leading.size and query.any():
            unit = 1 << max(0, int(np.abs(query).max()).bit_length() - WEIGHT_DIGITS)
            weights = np.rint(query / unit).astype(np.int64)
            total = add_slices(self._weighted(weights))
            error = np.linalg.norm(query) * self.rest + np.linalg.norm(query - weights * unit) * self.spread
            margin = math.ceil(2.001 * error / (unit * self.step)) + 1
            rows = reaching(total, allowed, count, margin)
        return self.ids[rows], query @ self.values[:, rows]

    def _weighted(self, weights: np.ndarray) -> list[list[np.ndarray]]:
        """The leading slices once for every binary digit of their attribute's weight; for negative weights their complements."""
        kept = self.leading.shape[1]
        sizes, flip = np.abs(weights), np.where(weights < 0, ~np.uint64(0), np.uint64(0))
        digits = int(sizes.max()).bit_length()
        planes: list[list[np.ndarray]] = [[self.leading[:0, 0]] for _ in range(digits + kept - 1)]
        for digit in range(digits):
            chosen = np.flatnonzero(sizes >> digit & 1)
            for place in range(kept):
                planes[digit + kept - 1 - place].append(self.leading[chosen, place] ^ flip[chosen, None])
        return [p if sum(map(len, p)) else [np.zeros((1, self.leading.shape[2]), np.uint64)] for p in planes]


def _farthest(parts: np.ndarray) -> float:
    """The largest distance of a column from the mean column."""
    away = parts - parts.mean(axis=1, keepdims=True)
    return float(np.sqrt((away * away).sum(axis=0).max(initial=0)))


def highest_products(index: DataFrame, queries: DataFrame, count: int = 10, block_values: int = BLOCK_VALUES) -> DataFrame:
    """(query_id, rank, vec_id, score): for each of ``queries`` the ``count`` indexed rows with the highest inner products.

    ``index`` comes from ``build_index`` and ``queries`` has the columns vec_id and vector.
    Results are exact; ties go to the smaller vec_id, and rows with the query's own
    vec_id are no results.  Only vectors of the same length are compared.  Where several rows
    share an id, each is a candidate of its own, and as a query the id has the
    smallest of their vectors.  An empty index or no queries give an empty result.

    Every block meets all queries, in parts of a bounded size.
    """
    asked = stored(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("length", F.size("vector")))
    parts = math.ceil((asked.agg(F.sum(F.col("length") + F.lit(1))).first()[0] or 0) / block_values)
    index = index.toDF(*index.columns)
    # One small row for every block_values components, so it stays small beside any table that the index can hold.
    blocks = F.broadcast(index.where("attribute = -1").select(*(F.col(k).alias(k) for k in KEYS)))

    def search(key: tuple[pa.Scalar, ...], rows: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(wanted):
            block = Block(rows)
            vectors = wanted["vector"].combine_chunks().flatten().to_numpy().reshape(len(wanted), -1)
            for vec_id, vector in zip(wanted["vec_id"].to_pylist(), vectors, strict=True):
                ids, scores = block.best(vec_id, vector, count)
                first = np.lexsort([ids, -scores])[:count]
                found.append(np.stack([np.full(len(first), vec_id), ids[first], scores[first]]))
        columns = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(pa.array, columns), strict=True)))

    part = F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1))).alias("part")
    dealt = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(max(parts, 1))).cast("int")).join(blocks, "length")
    pairs = index.select("*", part).groupBy(*KEYS, "part").cogroup(dealt.groupBy(*KEYS, "part"))
    best = pairs.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= count)
