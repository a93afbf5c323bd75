"""Documents that hold passages of benchmark items, found by winnowed word sequences."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigledger.llm.columns import ascii_lower, join_same_text, text_copy, words
from rigledger.sources.storage import stored

WINDOW_WORDS = 10
GRAM_WORDS = 6


def _paired(values: Column, shift: int, both: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with the one ``shift`` places on."""
    n = F.greatest(F.size(values) - shift, F.lit(0))
    return F.zip_with(F.slice(values, 1, n), F.slice(values, 1 + shift, n), both)


def _hashed(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def _smaller(a: Column, b: Column) -> Column:
    return F.least(a, b)


def _grams(rows: DataFrame) -> DataFrame:
    """``rows`` with ``marks``: of each 5 neighbouring hashes of 6 words the smallest.

    Any 10 shared words hold 5 such sequences, so both texts keep the same one of them.
    """
    steps = [
        ("g1", F.transform("words", lambda w: F.xxhash64(w))),
        ("g2", _paired(F.col("g1"), 1, _hashed)),
        ("g4", _paired(F.col("g2"), 2, _hashed)),
        ("g6", F.zip_with(F.slice("g4", 1, _left(5)), F.slice("g2", 5, _left(5)), _hashed)),
        ("m2", _paired(F.col("g6"), 1, _smaller)),
        ("m4", _paired(F.col("m2"), 2, _smaller)),
        ("marks", F.array_distinct(_paired(F.col("m4"), 1, _smaller))),
    ]
    for name, values in steps:
        rows = rows.withColumn(name, values)
    return rows.drop(*(name for name, _ in steps[:-1]))


def _left(used: int) -> Column:
    return F.greatest(F.size("words") - used, F.lit(0))


def _sequences(length: int) -> Column:
    """(place, length, two hashes) of each ``length`` words in a row."""

    def at(i: Column) -> Column:
        part = F.slice("words", i + 1, length)
        return F.struct(
            i.alias("place"), F.lit(length).alias("length"), F.xxhash64(part).alias("h1"), F.xxhash64(F.lit(1), part).alias("h2")
        )

    places = F.when(F.size("words") >= length, F.sequence(F.lit(0), F.size("words") - length))
    return F.coalesce(F.transform(places, at), F.array())


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, copy, n_words, n_hit, item_ids) for every distinct (doc_id, text) of ``docs``.

    A document word is hit if it lies in any 10 words in a row that a ``benchmark`` item
    (``item_id``, ``text``) has too; an item of fewer words counts as a whole, and one
    without words never.  ``item_ids`` are the items found, as sorted text; an item
    without an id hits words but is not named.  ``copy`` is a checksum of the text.
    A null text has no words, and an empty table gives an empty result.  Other columns are ignored.

    Both sides are reduced to winnowed fingerprints first, whose match makes a document a
    candidate.  Only candidates are read again and extended to all shared windows.
    """
    items = benchmark.select(F.col("item_id").cast("string"), words(ascii_lower(F.col("text"))).alias("words"))
    items = stored(items.where(F.size("words") > 0).distinct())
    size = F.size("words")
    short = sorted(r[0] for r in items.where(size < WINDOW_WORDS).select(size).distinct().collect())
    lengths = [*short, WINDOW_WORDS]
    windows = stored(
        items.select("item_id", F.explode(F.filter(F.concat(*map(_sequences, lengths)), _whole(size))).alias("w"))
        .select("item_id", "w.length", "w.h1", "w.h2")
        .distinct()
    )
    short_marks = [F.transform(_sequences(n), lambda s: s["h1"]) for n in short]
    marks = (
        _grams(items.select("words"))
        .select(F.explode(F.when(size >= WINDOW_WORDS, F.col("marks")).otherwise(F.array(F.xxhash64("words")))).alias("mark"))
        .distinct()
        .withColumn("known", F.lit(True))
    )
    texts = docs.select("doc_id", text_copy(F.col("text")).alias("copy"), "text")
    split = texts.select("doc_id", "copy", words(ascii_lower(F.col("text"))).alias("words"))
    marked = _grams(split).withColumn("marks", F.concat("marks", *short_marks)) if short else _grams(split)
    sizes = stored(
        marked.select("doc_id", "copy", size.alias("n_words"), F.explode_outer("marks").alias("mark"))
        .join(stored(marks), "mark", "left")
        .groupBy("doc_id", "copy")
        .agg(F.max("n_words").alias("n_words"), F.max("known").alias("known"))
    )
    candidates = join_same_text(texts, stored(sizes.where("known").select("doc_id", "copy", "known"))).where("known")
    hits = (
        candidates.select("doc_id", "copy", words(ascii_lower(F.col("text"))).alias("words"))
        .select("doc_id", "copy", F.explode(F.concat(*map(_sequences, lengths))).alias("w"))
        .select("doc_id", "copy", "w.*")
        .join(windows, ["length", "h1", "h2"])
        .groupBy("doc_id", "copy")
        .agg(F.collect_set(F.struct("place", "length")).alias("places"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    covered = F.flatten(F.transform("places", lambda p: F.sequence(p["place"], p["place"] + p["length"] - 1)))
    found = hits.select("doc_id", "copy", F.size(F.array_distinct(covered)).alias("n_hit"), "item_ids")
    return join_same_text(sizes.drop("known"), found).select(
        "doc_id",
        "copy",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def _whole(size: Column) -> Callable[[Column], Column]:
    """Windows of the full length, or an item's only window if it is shorter."""
    return lambda w: w["length"] == F.least(size, F.lit(WINDOW_WORDS))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text shares no window with any benchmark item."""
    hit = stored(benchmark_hits(docs, benchmark).where("n_hit > 0").select("doc_id", "copy", F.lit(True).alias("hit")))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_copy(F.col("text")).alias("copy"))
    return join_same_text(rows, hit).where("hit is null").select("row.*")
