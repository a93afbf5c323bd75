"""Removal of long byte strings that occur more than once, by a sampled suffix array.

Which positions start a repeated string of W bytes?  Sorting the suffixes at all
positions would move each text hundreds of times.  So only some suffixes are
sampled, in a way that depends on the bytes alone: every window of W bytes
chooses the anchor string of K bytes in it with the smallest hash.  Equal windows
choose equal anchors at equal distances, so they only have to be sought among
windows that share an anchor.

1. Neighbouring windows with one anchor form a run.  Runs with equal bytes are
   counted by a digest: all of their windows are repeated.
2. The other runs matter only where different runs share an anchor.  These blocks of at
   most 2W - K bytes are range-partitioned by the leading bytes of their anchor,
   with splitters that Spark samples.  In each bucket the suffixes at one
   distance from the anchor are sorted, and equal neighbours are repeated.
3. Where very many different runs share an anchor, their windows are counted by a
   digest each, so that no task has to hold them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigledger.sources.storage import stored

WINDOW = 400
LARGEST_GROUP = 20_000
BUSY_SHARE = 1_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(n, base, np.uint64))])


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)


def _hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A rolling hash of the ``size`` bytes from each position on, block by block."""
    out, step = [], _BLOCK - size
    for at in range(0, len(text) - size + 1, step):
        part = _BYTES[text[at : at + _BLOCK - 1]]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * _UP[: len(part)])])
        count = min(step, len(part) - size + 1)
        mixed = (sums[size : size + count] - sums[:count]) * _DOWN[:count]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        out.append(mixed ^ (mixed >> np.uint64(32)))
    return np.concatenate(out)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def window_runs(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, count, anchor hash) of the runs of neighbouring windows that share an anchor."""
    if len(text) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    size = window // 2
    hashes = _hashes(np.frombuffer(text, np.uint8), size)
    chosen = _smallest(hashes, window - size + 1)
    # A run ends where a smaller hash comes in or the first smallest one falls out.
    new = (chosen[1:] != chosen[:-1]) | (hashes[: len(chosen) - 1] == chosen[:-1])
    start = np.flatnonzero(np.concatenate([[True], new]))
    return start, np.diff(np.concatenate([start, [len(chosen)]])), chosen[start].view(np.int64)


def _runs(texts: DataFrame, window: int) -> DataFrame:
    """(doc_id, copy, start, count, anchor, digest) of every run; the digest covers all bytes of its windows."""
    kind = dict(texts.dtypes)["doc_id"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, runs, digests = [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.large_binary()).to_pylist()):
                start, count, anchor = window_runs(text or b"", window)
                rows.append(np.full(len(start), row))
                runs.append(np.stack([start, count, anchor]))
                ends = (start + count + window - 1).tolist()
                digests += [xxhash.xxh3_128_digest(text[a:b]) for a, b in zip(start.tolist(), ends, strict=True)]
            if not digests:
                continue
            row, (start, count, anchor) = pa.array(np.concatenate(rows)), np.concatenate(runs, axis=1)
            places = [pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row), *places, pa.array(anchor), pa.array(digests)],
                ["doc_id", "copy", "start", "count", "anchor", "digest"],
            )

    return texts.mapInArrow(split, f"doc_id {kind}, copy long, start int, count int, anchor long, digest binary")


def _leading(suffix: bytes) -> bytes:
    """The first bytes of a suffix, by which it is placed, and a digest of all that are given."""
    return suffix[:8] + xxhash.xxh3_128_digest(suffix)


def _cut_blocks(texts: pd.Series, runs: pd.Series, window: int) -> pd.Series:
    """The bytes of each run's windows, keyed by the suffix from their anchor on."""
    out, size = [], window // 2
    for text, found in zip(texts, runs, strict=True):
        data, blocks = text.encode(), []
        for run in found:
            start, count = run["start"], run["count"]
            block = data[start : start + count + window - 1]
            anchor = int(_hashes(np.frombuffer(block, np.uint8), size)[: window - size + 1].argmin())
            blocks.append((_leading(block[anchor : anchor + size]), block, anchor, start))
        out.append(blocks)
    return pd.Series(out)


def _blocks(window: int):
    @F.pandas_udf("array<struct<key:binary,block:binary,anchor_at:int,start:int>>")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return _cut_blocks(texts, runs, window)

    return cut


def _windows(window: int):
    @F.pandas_udf("array<struct<digest:binary,start:int>>")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, runs, strict=True):
            data = text.encode()
            places = (at for run in found for at in range(run["start"], run["start"] + run["count"]))
            out.append([(xxhash.xxh3_128_digest(data[at : at + window]), at) for at in places])
        return pd.Series(out)

    return cut


def repeated_suffixes(blocks: list[tuple[bytes, int]], window: int) -> list[list[int]]:
    """For each (block, place of the anchor in it), the places whose ``window`` bytes another block has too.

    Equal windows lie at one distance from their anchors, so the suffixes at each distance are
    sorted and compared with their neighbours.
    """
    found: list[list[int]] = [[] for _ in blocks]
    low = min(-at for _, at in blocks)
    high = max(len(block) - window - at for block, at in blocks)
    for distance in range(low, high + 1):
        suffixes = sorted(
            (block[at + distance : at + distance + window], i)
            for i, (block, at) in enumerate(blocks)
            if 0 <= at + distance <= len(block) - window
        )
        last = None
        for (one, i), (two, j) in zip(suffixes, suffixes[1:], strict=False):
            if one == two:
                if last != i:
                    found[i].append(blocks[i][1] + distance)
                found[j].append(blocks[j][1] + distance)
                last = j
    return found


def _resolved(blocks: DataFrame, window: int) -> DataFrame:
    """(doc_id, copy, start, count) of the repeated windows of the blocks, bucket by bucket."""
    kind = dict(blocks.dtypes)["doc_id"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def close() -> pa.RecordBatch:
            found = repeated_suffixes([(r["block"], r["anchor_at"]) for r in held], window) if len(held) > 1 else []
            out = [(r["doc_id"], r["copy"], r["start"] + at, 1) for r, places in zip(held, found) for at in places]
            columns = zip(*out, strict=True) if out else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], schema=fields)

        fields = None
        for batch in batches:
            fields = pa.schema([batch.schema.field(0), ("copy", pa.int64()), ("start", pa.int32()), ("count", pa.int32())])
            for row in batch.to_pylist():
                if held and held[0]["key"] != row["key"]:
                    if len(held) > 1:
                        yield close()
                    held = []
                held.append(row)
        if len(held) > 1:
            yield close()

    placed = blocks.repartitionByRange("key").sortWithinPartitions("key")
    return placed.mapInArrow(compare, f"doc_id {kind}, copy long, start int, count int")


def _removal(window: int):
    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def remove(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, runs, strict=True):
            data = (text or "").encode()
            if found is None:
                out.append((data, len(data), 0, 0))
                continue
            change = np.zeros(len(data) + 1, np.int64)
            start = np.array([r["start"] for r in found])
            np.add.at(change, start, 1)
            np.add.at(change, start + np.array([r["count"] for r in found]) + window - 1, -1)
            covered = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~covered].tobytes()
            spans = int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())
            out.append((kept, len(data), int(covered.sum()), spans))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return remove


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW, largest: int = LARGEST_GROUP) -> DataFrame:
    """(row, found): every row of ``docs`` whole, and its bytes that no repeated string covers.

    A byte goes if it lies in a string of ``window`` bytes that also starts at another place of any
    text, the same one included.  Strings never cross documents and are judged on the
    texts as given.  ``found`` has ``kept`` (the other bytes, which may cut a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (unbroken removed stretches).

    A null text is empty.  Repeated rows are texts of their own, so copies remove each
    other.  ``doc_id`` may be null or repeated.  Columns of any name stay in ``row``.
    """
    same_text = ["doc_id", "copy"]
    texts = docs.select("doc_id", F.crc32(F.col("text").cast("binary")).alias("copy"), "text").where(
        F.octet_length("text") >= window
    )
    digest = F.col("digest")
    shared = stored(
        _runs(texts, window)
        .groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), (F.min(digest) == F.max(digest)).alias("alike"))
        .where("n > 1")
        .drop("n")
    )
    runs = stored(_runs(texts, window).join(shared, "anchor"))
    place = F.struct("doc_id", "copy", "start", "count")
    kinds = stored(
        runs.where("not alike").groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("one"))
    )
    large = kinds.groupBy("anchor").agg((F.count(F.lit(1)) > largest).alias("large"))
    picked = stored(
        kinds.join(large, "anchor")
        .groupBy(F.col("one.doc_id").alias("picked_id"), F.col("one.copy").alias("picked_copy"), "large")
        .agg(F.collect_list(F.struct("one.start", "one.count")).alias("runs"))
    )

    def cut(runs: DataFrame, pieces) -> DataFrame:
        first_rows = texts.join(runs, _same(same_text, ["picked_id", "picked_copy"])).dropDuplicates(same_text)
        return first_rows.select(*same_text, F.explode(pieces("text", "runs")).alias("b")).select(*same_text, "b.*")

    partly = _resolved(cut(picked.where("not large"), _blocks(window)), window)
    crowded = picked.where("large")
    if not crowded.isEmpty():
        windows = stored(cut(crowded, _windows(window)))
        repeated = windows.groupBy("digest").count().where("count > 1").select("digest")
        partly = partly.union(windows.join(repeated, "digest").select(*same_text, "start", F.lit(1).alias("count")))
    # Runs that very many texts share would all go to one task.  There are fewer than BUSY_SHARE kinds of them, which are broadcast.
    often = F.col("n") > runs.count() / BUSY_SHARE
    repeated_kinds = kinds.where("n > 1").select("anchor", "digest", often.alias("busy"))
    busy, others = F.broadcast(repeated_kinds.where("busy")), repeated_kinds.where("not busy").drop("busy")
    marked = runs.where("not alike").join(busy, ["anchor", "digest"], "left")
    places = [*same_text, "start", "count"]
    wholly = (
        runs.where("alike")
        .select(places)
        .union(marked.where("busy").select(places))
        .union(marked.where("busy is null").join(others, ["anchor", "digest"]).select(places))
    )
    found = stored(
        wholly.union(partly).groupBy(*same_text).agg(F.collect_set(F.struct("start", "count")).alias("runs"))
    ).toDF("found_id", "found_copy", "runs")
    rows = docs.select(F.struct("*").alias("row"), F.crc32(F.col("text").cast("binary")).alias("copy"))
    return rows.join(found, _same(["row.doc_id", "copy"], ["found_id", "found_copy"]), "left").select(
        "row", _removal(window)("row.text", "runs").alias("found")
    )


def _same(left: list[str], right: list[str]):
    one, two = (F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right, strict=True))
    return one & two
