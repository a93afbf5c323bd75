"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigledger.llm.columns import text_copy
from rigledger.operators.components import connected_components
from rigledger.sources.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
LARGEST_RUN = 10_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if more than half of the hashes of the text's word shingles have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle_words, len(words))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[: len(words) - width + 1].tolist()
    ends = ends[width - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255 * 64):
        block = np.unpackbits(hashes[at : at + 255 * 64].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += block.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def document_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, copy, fingerprint): a checksum of the text, and the 64 bits as a signed number."""
    kind = dict(docs.dtypes)["doc_id"]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            marks = np.array([fingerprint(t or b"", shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("copy"), pa.array(marks.view(np.int64))],
                ["doc_id", "copy", "fingerprint"],
            )

    texts = docs.select("doc_id", text_copy(F.col("text")).alias("copy"), "text")
    return texts.mapInArrow(mark, f"doc_id {kind}, copy long, fingerprint long")


def _variants(bits: Column, width: int, first: int) -> Column:
    """Keys that two segments of ``width`` bits share if they differ in one bit at most.

    Equal segments share the key without a wildcard.  Segments that differ in one bit share
    the key in which that bit is a wildcard (cleared, and its place named).
    """
    wild = [
        F.struct(F.lit(first + i + 1).cast("short").alias("place"), bits.bitwiseAND(~(1 << i)).alias("bits"))
        for i in range(width)
    ]
    return F.array(F.struct(F.lit(first).cast("short").alias("place"), bits.alias("bits")), *wild)


def _segment_keys(value: Column, width: int, first: int = 0) -> Column:
    """The variants of both halves of the low ``2 * width`` bits."""
    mask = (1 << width) - 1
    low, high = value.bitwiseAND(F.lit(mask)), F.shiftrightunsigned(value, width).bitwiseAND(F.lit(mask))
    return F.concat(_variants(low, width, first), _variants(high, width, first + width + 1))


def _links(keyed: DataFrame, keys: list[str], max_bits: int, largest: int | None) -> DataFrame:
    """Links between the fingerprints of each run of equal ``keys``.

    A run gives enough links to connect all of its fingerprints that links of at most
    ``max_bits`` connect, at most one per fingerprint.  A run of more than
    ``largest`` gives no links but its fingerprints, with ``other`` null, to be
    keyed more finely.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros((len(keys) + 1, 0), np.int64)
        over = None  # the key of a run that went on after it was passed on as too large
        for batch in batches:
            more = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in [*keys, "fingerprint"]])
            if over is not None:
                same = int((more[:-1] == over).all(axis=0).sum())
                yield from _out(more[:, :same], np.zeros(0, np.int64), all_large=True)
                more = more[:, same:]
                over = over if not more.shape[1] else None
            rows = np.concatenate([rows, more], axis=1)
            new = np.flatnonzero((rows[:-1, 1:] != rows[:-1, :-1]).any(axis=0)) + 1
            last = int(new[-1]) if len(new) else 0
            yield from _out(rows[:, :last], new[:-1])
            rows = rows[:, last:]
            if largest and rows.shape[1] > largest:
                yield from _out(rows, np.zeros(0, np.int64), all_large=True)
                rows, over = rows[:, :0], rows[:-1, :1]
        yield from _out(rows, np.zeros(0, np.int64))

    def _out(rows: np.ndarray, new: np.ndarray, all_large: bool = False) -> Iterator[pa.RecordBatch]:
        if not rows.shape[1]:
            return
        starts, ends = np.concatenate([[0], new]), np.concatenate([new, [rows.shape[1]]])
        marks = rows[-1].view(np.uint64)
        two = np.flatnonzero((ends - starts == 2) & (not all_large))
        close = np.bitwise_count(marks[starts[two]] ^ marks[starts[two] + 1]) <= max_bits
        found = [np.stack([rows[:, starts[two[close]]][-1], rows[:, starts[two[close]] + 1][-1]])]
        where = [starts[two[close]]]
        large: list[np.ndarray] = []
        for run in np.flatnonzero((ends - starts > 2) | all_large):
            a, b = int(starts[run]), int(ends[run])
            if all_large or largest and b - a > largest:
                large.append(np.arange(a, b))
                continue
            found.append(_spanning(marks[a:b], max_bits).view(np.int64))
            where.append(np.full(found[-1].shape[1], a))
        pairs, at = np.concatenate(found, axis=1), np.concatenate(where).astype(np.int64)
        rest = np.concatenate(large) if large else np.zeros(0, np.int64)
        at = np.concatenate([at, rest])
        if len(at):
            other = pa.array(np.concatenate([pairs[1], np.zeros(len(rest), np.int64)]), mask=np.arange(len(at)) >= pairs.shape[1])
            columns = [pa.array(rows[i][at]) for i in range(len(keys))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.concatenate([pairs[0], rows[-1][rest]])), other], [*keys, "fingerprint", "other"]
            )

    placed = keyed.repartition(*keys).sortWithinPartitions(*keys)
    schema = ", ".join(f"{c} long" for c in [*keys, "fingerprint", "other"])
    return placed.select(*(F.col(c).cast("long") for c in [*keys, "fingerprint"])).mapInArrow(link, schema)


def _spanning(marks: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that connect what links of at most ``max_bits`` connect, found by spreading from one mark to the next."""
    left, found = marks, []
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            near = np.bitwise_count(left ^ reached[0]) <= max_bits
            found.append(np.stack([np.full(int(near.sum()), reached[0]), left[near]]))
            reached, left = np.concatenate([reached[1:], left[near]]), left[~near]
    return np.concatenate([np.zeros((2, 0), np.uint64), *found], axis=1)


def close_fingerprints(marks: DataFrame, max_bits: int = MAX_BITS, largest: int = LARGEST_RUN) -> DataFrame:
    """(fingerprint, other): links that connect all distinct ``marks.fingerprint`` within ``max_bits`` (3 or fewer).

    Of two fingerprints that differ in three bits, one half differs in one at most.  So
    each half is indexed whole and once with each of its bits as a wildcard, equal
    keys meet, and the full distance decides.  Where a key has more than ``largest``
    fingerprints, they are keyed again by the halves of the other half, which
    leaves only 16 bits free: such a group can't outgrow one task.
    """
    if max_bits > MAX_BITS:
        raise ValueError("two segments can't find fingerprints more than three bits apart")
    value = F.col("fingerprint")
    keyed = marks.select("fingerprint").distinct().select("fingerprint", F.explode(_segment_keys(value, 32)).alias("key"))
    first = stored(_links(keyed.select("key.place", "key.bits", "fingerprint"), ["place", "bits"], max_bits, largest))
    other_half = F.when(F.col("place") <= 32, F.shiftrightunsigned(value, 32)).otherwise(value.bitwiseAND((1 << 32) - 1))
    finer = first.where("other is null").select("place", "bits", "fingerprint", F.explode(_segment_keys(other_half, 16)).alias("key"))
    finer = finer.select("place", "bits", F.col("key.place").alias("place_2"), F.col("key.bits").alias("bits_2"), "fingerprint")
    second = _links(finer, ["place", "bits", "place_2", "bits_2"], max_bits, None)
    return first.where("other is not null").union(second.select(first.columns)).select("fingerprint", "other").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, largest: int = LARGEST_RUN
) -> DataFrame:
    """(doc_id, copy, fingerprint, component, component_id): every row's group of documents linked by close fingerprints.

    Words are what stands between blanks (space and the control characters 9 to
    13), with A-Z in lower case; a text with fewer words than a shingle is one
    shingle.  ``copy`` is a checksum of the text and ``component`` names the group.  A null, empty or blank text has fingerprint 0 and links like any other.
    ``component_id`` is the smallest ``doc_id`` that links reach, null only
    if the group has no other ``doc_id`` than null.  Repeated rows stay; other
    columns are ignored; an empty table gives an empty result.

    Equal fingerprints are reduced to one before the search, so copies cost nothing.
    """
    marks = stored(document_fingerprints(docs, shingle_words))
    groups = stored(connected_components(close_fingerprints(marks, max_bits, largest)))
    first = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    grouped = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = stored(grouped.groupBy("component").agg(F.min("first").alias("component_id")))
    named = stored(grouped.join(smallest, "component").select("fingerprint", "component", "component_id"))
    return marks.join(named, "fingerprint").select("doc_id", "copy", "fingerprint", "component", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the row with the smallest ``doc_id`` stays.

    Rows that share that id are ordered by a checksum of their text; equal rows count once.
    """
    first = F.min(F.struct("doc_id", "copy")).alias("first")
    kept = near_duplicate_groups(docs, shingle_words, max_bits).groupBy("component").agg(first)
    key = [F.coalesce(F.col("doc_id").cast("string"), F.lit("\0null")).alias("key"), "copy"]
    kept = stored(kept.select("first.*").select(*key))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_copy(F.col("text")).alias("copy")).select("row", *key)
    # The kept ids grow with the documents, so both sides are dealt by key; equal rows then meet without another shuffle.
    return rows.join(kept.hint("shuffle_hash"), ["key", "copy"]).dropDuplicates(["key", "copy"]).select("row.*")
