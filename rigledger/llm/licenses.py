"""License notices in documents: named phrases, and an exact similarity join with known notices."""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigledger.llm.columns import GAP, join_same_text, text_copy
from rigledger.sources.storage import stored

# Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Customary notices: label of the license, the text, words that it must not lack, and words that show another license.
NOTICES = [
    ("gpl", "this work is licensed under the gnu general public license version 3", "general", "lesser affero"),
    (
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
        "general",
        "lesser affero",
    ),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser", ""),
    ("apache", "licensed under the apache license version 2 0", "apache", ""),
    ("mit", "released under the mit license", "mit", ""),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "", ""),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "", ""),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla", ""),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "attribution", "noncommercial"),
    ("cc-by", "this work is licensed under a creative commons attribution 3 0 unported license", "attribution", "noncommercial"),
    ("cc-by", "this work is licensed under a creative commons attribution 2 0 generic license", "attribution", "noncommercial"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "nc", ""),
    ("all-rights-reserved", "all rights reserved", "", ""),
]
CONTAINMENT = 0.8


def _n_words(spaced: Column) -> Column:
    """Words of a text in which two blanks stand between words."""
    inner = F.trim(spaced)
    gaps = (F.octet_length(inner) - F.octet_length(F.replace(inner, F.lit("  "), F.lit("")))) / 2
    return F.when(inner == "", 0).otherwise(gaps.cast("long") + 1).cast("long")


def _sought(phrase: str) -> str:
    """A phrase as it stands in a text with two blanks between words."""
    return " " + phrase.replace(" ", "  ") + " "


def _phrase_places(rows: DataFrame) -> DataFrame:
    """(doc_id, copy, n_words, n_base, first_word, last_word, base) of texts given as ``spaced``."""
    n_words = F.col("n_words")
    counts, first, last, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        sought = _sought(phrase)
        left = F.octet_length(F.replace("spaced", F.lit(sought), F.lit("")))
        count = ((F.octet_length("spaced") - left) / len(sought)).cast("long")
        has = F.contains("spaced", F.lit(sought))
        counts.append(F.when(has, count).otherwise(0))
        first.append(F.when(has, _n_words(F.substring_index("spaced", sought, 1))))
        after = _n_words(F.substring_index("spaced", sought, -1))
        last.append(F.when(has, n_words - after - len(phrase.split())))
        labels.append(F.when(has, F.lit(label)))
    return rows.withColumn("n_words", _n_words(F.col("spaced"))).select(
        "doc_id",
        "copy",
        "n_words",
        sum(counts[1:], counts[0]).alias("n_base"),
        F.least(*first).alias("first_word"),
        F.greatest(*last).alias("last_word"),
        F.array_compact(F.array(*labels)).alias("base"),
    )


def _word_list(words: str | list[str]) -> Column:
    return F.array(*map(F.lit, words.split() if isinstance(words, str) else words)).cast("array<string>")


def notice_blocks(rows: DataFrame, notices: list[tuple[str, str, str, str]], containment: float) -> DataFrame:
    """(doc_id, copy, label, containment): every notice that some block of a text holds enough words of.

    A block is any run of a text's words that is as long as the notice divided by ``containment``, so line breaks and
    comment signs do not matter, and words far apart do not add up to a notice.  A notice of n distinct words matches
    a block with at least ``containment`` * n of them, if those it must not lack are there and those of another license are
    not.  The join is exact:

    * a notice's words are ordered from the rarest to the most frequent over all texts;
    * a matching block holds one of the first words in that order, those that may not all be missing (prefix filter);
    * texts with fewer words than a match needs are left out (length filter);
    * only blocks around the places of such a word are compared (positional filter).
    """
    sets = [sorted(set(text.split())) for _, text, _, _ in notices]
    vocabulary = sorted({w for held in sets for w in held})
    held = [F.count_if(F.contains("spaced", F.lit(f" {w} "))).alias(w) for w in vocabulary]
    counts = rows.agg(*held).first().asDict()
    wanted, hits = [], []
    for number, ((label, text, must, other), words_of) in enumerate(zip(notices, sets, strict=True)):
        need = math.ceil(round(containment * len(words_of), 9))
        order = sorted(words_of, key=lambda w: (counts[w], w))
        # A word that must be there is as good as all of the first ones.
        first = [min(must.split(), key=order.index)] if must else order[: len(order) - need + 1]
        length = math.ceil(round(len(text.split()) / containment, 9))
        wanted.append((number, label, words_of, first, must.split(), other.split(), need, length))
        hits.append(F.when(reduce(or_, (F.contains("spaced", F.lit(f" {w} ")) for w in first)), F.lit(number)))
    schema = "notice int, label string, held array<string>, first array<string>, must array<string>, other array<string>, need int, length int"
    table = F.broadcast(rows.sparkSession.createDataFrame(wanted, schema))
    near = rows.select("doc_id", "copy", F.array_remove(F.split("spaced", " +"), "").alias("words"), F.explode(F.array_compact(F.array(*hits))).alias("notice"))
    near = near.join(table, "notice").where(F.size("words") >= F.col("need"))
    places = F.filter(F.transform("words", lambda w, i: F.when(F.array_contains("first", w), i)), lambda i: i.isNotNull())
    starts = F.array_distinct(
        F.flatten(F.transform(places, lambda i: F.sequence(F.greatest(i - F.col("length") + 1, F.lit(0)), i)))
    )

    def share(start: Column) -> Column:
        block = F.slice("words", start + 1, F.col("length"))
        shared = F.size(F.array_intersect("held", block))
        right = (F.size(F.array_except("must", block)) == 0) & ~F.arrays_overlap("other", block)
        return F.when((shared >= F.col("need")) & right, shared / F.size("held"))

    best = near.select("doc_id", "copy", "label", F.array_max(F.transform(starts, share)).alias("containment"))
    return best.where("containment is not null").groupBy("doc_id", "copy", "label").agg(F.max("containment").alias("containment"))


def license_labels(
    docs: DataFrame, notices: list[tuple[str, str, str, str]] | None = None, containment: float = CONTAINMENT
) -> DataFrame:
    """License labels of every row: (doc_id, n_words, n_base, first_word, last_word, base, labels, score).

    ``n_base`` counts the places of the named phrases, ``first_word`` and ``last_word``
    are the smallest and largest of them (words from 0; null if there is none) and ``base`` their
    labels.  ``labels`` has those and the labels of notices that a text block matches.  ``score`` is 1 with a
    phrase, else the largest share of a notice that a block holds, else 0.

    A null or empty text has no words and no labels.  Repeated rows and null ids stay; other columns are
    ignored.  An empty table gives an empty result.
    """
    lowered = F.lower(F.coalesce("text", F.lit("")))  # the sought words are ASCII
    rows = docs.select("doc_id", text_copy(F.col("text")).alias("copy"), lowered.alias("lowered"))
    spaced = F.concat(F.lit(" "), F.regexp_replace("lowered", GAP, "  "), F.lit(" "))
    rows = rows.select("doc_id", "copy", spaced.alias("spaced"))
    base = _phrase_places(rows)
    matches = notice_blocks(rows, notices or NOTICES, containment)
    found = matches.groupBy("doc_id", "copy").agg(
        F.collect_set("label").alias("more"), F.max("containment").alias("containment")
    )
    return join_same_text(base, stored(found)).select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_sort(F.array_distinct("base")).alias("base"),
        F.array_sort(F.array_union("base", F.coalesce("more", F.array()))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
