"""Document fingerprints from the content words that follow common words (spot signatures)."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
ANCHORS = frozenset(
    word.encode()
    for word in (
        "a an and are be by for in is it of on or that the this to was with "
        "das dem den der des die ein eine ist mit und von zu "
        "au dans de des du est et la le les par pas pour sur un une "
        "con del el en es las los para por que se un una y"
    ).split()
)
CHAIN = 2

# A-Z in lower case, and a blank for every other ASCII character that is no letter or digit.
_CLEAN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def spot_signatures(text: str) -> np.ndarray:
    """Sorted distinct hashes of each common word with the next two content words.

    Near its end a text has shorter chains.  In a text without common words every word
    starts a chain.  Only a text without words has no signature.
    """
    words = text.encode().translate(_CLEAN).split()
    content = [w for w in words if w not in ANCHORS]
    if not content or len(content) == len(words):
        content, anchored = words, range(len(words))
        found = {crc32(b" ".join(words[i : i + CHAIN + 1])) for i in anchored}
    else:
        pairs = [b" %b %b" % pair for pair in zip(content, content[1:], strict=False)]
        pairs += [b" " + content[-1], b""]
        starts = {w: crc32(w) for w in ANCHORS}
        found, at = set(), 0
        for word in words:
            start = starts.get(word)
            if start is None:
                at += 1
            else:
                found.add(crc32(pairs[at], start))
    return np.array(sorted(found), "<u4")


def likeness(one: np.ndarray, two: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 0 without comparing if their sizes rule out ``least``.

    Two empty sets are alike.
    """
    small, large = sorted((len(one), len(two)))
    if not large:
        return 1.0
    if small < least * large or not small:
        return 0.0
    shared = len(np.intersect1d(one, two, assume_unique=True))
    return shared / (small + large - shared)


def with_next_document(docs: DataFrame, use: Callable[[str, str], tuple], columns: str) -> DataFrame:
    """``use(text, text of the next document)`` for every row, in ascending order of the numeric ``doc_id``.

    After the last document comes the first.  A null id comes before all others, and rows that repeat an id are
    ordered by text.  Rows are dealt to ranges of ids in one shuffle; each range also gets the first
    document of the next one.
    """
    spark, key = docs.sparkSession, F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = docs.select(key.alias("key"))
    splits = keys.agg(F.percentile_approx("key", [i / n for i in range(1, n)] or [0.5], 10_000)).first()[0] or []
    bucket = F.size(F.filter(F.array(*map(F.lit, sorted(set(splits)))), lambda s: s <= key)) if splits else F.lit(0)
    firsts = sorted((r["bucket"], r["first"]) for r in docs.select(bucket.alias("bucket"), key.alias("key")).groupBy("bucket").agg(F.min("key").alias("first")).collect())
    # The first documents of each range also go to the range before it, the first range coming after the last.
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    borders = F.broadcast(spark.createDataFrame(before, "first long, guard int"))
    kind = dict(docs.dtypes)["doc_id"]
    names = [c.split()[0] for c in columns.split(", ")]

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, out = None, []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("bucket", "guard", "doc_id", "text")), strict=True):
                if held and held[0] == row[0]:
                    if not held[1]:
                        out.append((held[2], *use(held[3], row[3])))
                held = row
            if out:
                yield pa.RecordBatch.from_pylist([dict(zip(["doc_id", *names], r, strict=True)) for r in out], schema)
                out = []

    schema = pa.schema([("doc_id", pa.int64()), *((n, _ARROW[c.split()[1]]) for n, c in zip(names, columns.split(", "), strict=True))])
    places = F.array(F.struct(bucket.cast("int").alias("bucket"), F.lit(False).alias("guard")), F.struct(F.col("guard").alias("bucket"), F.lit(True).alias("guard")))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(borders, key == F.col("first"), "left")
    rows = texts.select("doc_id", "text", F.explode(F.filter(places, lambda p: p["bucket"].isNotNull())).alias("p"))
    dealt = rows.select("p.bucket", "p.guard", F.col("doc_id").cast("long"), "text").repartitionById(n, "bucket")
    return dealt.sortWithinPartitions("bucket", "guard", "doc_id", "text").mapInArrow(pair, f"doc_id long, {columns}").withColumn("doc_id", F.col("doc_id").cast(kind))


_ARROW = {"string": pa.string(), "double": pa.float64(), "long": pa.int64()}


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its text with the last quarter replaced by the next document's start.

    Returns (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next);
    the last two compare the document with its edited text and with the next document.  A
    fingerprint lists the signatures in hexadecimal, 8 digits each, so that any two can be compared later.
    """

    def compare(text: str, following: str) -> tuple:
        n = len(text)
        edited = text[: n - n // 4] + following[: n // 4]
        own, other, after = spot_signatures(text), spot_signatures(edited), spot_signatures(following)
        digest = hashlib.sha256(edited.encode()).hexdigest()
        return n, digest, own.byteswap().tobytes().hex(), other.byteswap().tobytes().hex(), likeness(own, other), likeness(own, after)

    return with_next_document(
        docs,
        compare,
        "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
