"""Spelling variants: words one letter apart, led back to the form that most texts use.

All pairs of near words are found by an equality join.  Letters are mapped to a few symbols,
which shrinks the words to a reduced alphabet with few possible edits; every reduced
one-edit neighbour of a word is looked up among the reduced words, and what meets is
checked on the original strings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigledger.sources.storage import stored

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
RATIO = 10
SYMBOLS = 8
LONG = 48
HELD_WORDS = 200_000
KEYS_AT_ONCE = 1 << 18
BASE = 0x9E3779B97F4A7C15


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """(word, n) for every run of at least ``min_letters`` Latin letters in ``text``, with A-Z in lower case.

    Null and empty texts have no words.  Each task adds its words up before it passes them on.
    """
    run = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()).to_pylist():
                # On bytes, lower() changes ASCII letters only.
                held.update(run.findall((text or b"").lower().decode("utf-8", "replace")))
                if len(held) > HELD_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                    held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _reduced(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Words of one length as rows of symbols, and the weight of each place in a key."""
    length = len(words[0])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(-1, length)
    symbols = (letters * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(SYMBOLS)
    return symbols.astype(np.uint64), np.uint64(BASE) ** np.arange(length, dtype=np.uint64)


def _own_keys(symbols: np.ndarray, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield np.arange(len(symbols)), (symbols * weights).sum(axis=1, dtype=np.uint64)


def _neighbour_keys(symbols: np.ndarray, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of rows, and keys of reduced words that one edit makes of them: all edits, as far as no other word leads here.

    A replaced letter gets a higher symbol, since the lower ones lead here from the other word, as do inserted
    letters by its deletions.  Each row's own key finds words that differ by letters of one symbol.
    """
    rows, own = next(_own_keys(symbols, weights))
    yield rows, own
    before, after = np.zeros_like(own), own.copy()
    for place, weight in enumerate(weights):
        here = symbols[:, place]
        for symbol in range(1, SYMBOLS):
            lower = np.flatnonzero(here < symbol)
            yield lower, own[lower] + (np.uint64(symbol) - here[lower]) * weight
        after -= here * weight
        # What follows the deleted letter moves one place down, which the inverse of the base does.
        yield rows, before + after * np.uint64(pow(BASE, -1, 1 << 64))
        before += here * weight


def _keyed(words: DataFrame, neighbours: bool) -> DataFrame:
    """(key, name, n) for each key of each of ``words`` (word, name, n)."""
    keys_of = _neighbour_keys if neighbours else _own_keys

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                at_once = max(1, KEYS_AT_ONCE // int(length))
                for part in (rows[i : i + at_once] for i in range(0, len(rows), at_once)):
                    for found, keys in keys_of(*_reduced([words[i] for i in part])):
                        at = pa.array(part[found])
                        columns = [pa.array(keys.view(np.int64)), batch.column("name").take(at), batch.column("n").take(at)]
                        yield pa.RecordBatch.from_arrays(columns, ["key", "name", "n"])

    return words.select("word", "name", "n").mapInArrow(emit, "key long, name string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """(a, n_a, b, n_b): all pairs of ``words`` (word, n) that one inserted, deleted or replaced letter tells apart, once each.

    ``words`` must be distinct and is read several times.
    """
    size = F.length("word")
    short = words.where(size <= LONG).withColumn("name", F.col("word"))
    # Long words travel under a number, since each has thousands of neighbours.
    long = stored(words.where(size >= LONG).withColumn("name", F.monotonically_increasing_id().cast("string")))
    near = (F.length("a") >= F.length("b")) & (F.levenshtein("a", "b", 1) == 1)
    found = _meetings(short).toDF("a", "n_a", "b", "n_b").where(near)
    far = _meetings(long).toDF("id_a", "n_a", "id_b", "n_b").where("id_a <> id_b").distinct()
    for side in "ab":
        far = far.join(long.select(F.col("name").alias(f"id_{side}"), F.col("word").alias(side)), f"id_{side}")
    found = found.union(far.where(near & (F.length("a") > LONG)).select("a", "n_a", "b", "n_b"))
    one, two = F.struct(F.col("a").alias("word"), F.col("n_a").alias("n")), F.struct(F.col("b").alias("word"), F.col("n_b").alias("n"))
    ordered = found.select(F.least(one, two).alias("one"), F.greatest(one, two).alias("two")).distinct()
    return ordered.select("one.*", "two.*").toDF("a", "n_a", "b", "n_b")


def _meetings(words: DataFrame) -> DataFrame:
    wanted, own = _keyed(words, True), _keyed(words, False).toDF("key", "other", "n_other")
    return wanted.join(own.hint("shuffle_hash"), "key").select("name", "n", "other", "n_other")


def spelling_variants(words: DataFrame, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n): the usual form of every word of ``words`` (word, n) found ``min_count`` times or more.

    Two words are near if one inserted, deleted or replaced letter tells them apart.  ``form`` is
    the near word of largest n (the first in code-point order, if several), provided that it
    is at least ``ratio`` times as frequent as the word; else null.  ``root`` is where
    the forms lead in the end, the word itself if it has none.  Counts of repeated
    words add up, null words are left out, and an empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as the word")
    known = words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    known = stored(known)
    pairs = stored(near_words(known))
    both = pairs.select("a", "b", F.col("n_b").alias("n")).union(pairs.select("b", "a", "n_a")).toDF("word", "near", "near_n")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near"))
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.minus") >= ratio * F.col("n")
    named = stored(
        known.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"),
            F.when(usual, -F.col("best.minus")).alias("form_n"),
        )
    )
    roots = named.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ratio times as frequent as the last, which bounds the steps; every turn doubles those taken.
    most = known.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, ratio)))):
        further = roots.toDF("root", "next")
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
