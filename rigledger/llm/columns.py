"""Column helpers that several corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What separates words: all of ASCII but digits and lower-case letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; all other characters stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(lowered: Column) -> Column:
    """The words of a text that is in lower case already; none for null."""
    found = F.array_remove(F.split(F.regexp_replace(lowered, GAP, " "), " "), "")
    return F.coalesce(found, F.array().cast("array<string>"))


def text_copy(text: Column) -> Column:
    """A checksum that tells texts apart that share a document id; -1 for null."""
    return F.coalesce(F.crc32(text.cast("binary")), F.lit(-1))


def join_same_text(rows: DataFrame, results: DataFrame) -> DataFrame:
    """Left join of one result per (doc_id, copy) to all rows with that id and checksum, null ids included."""
    results = results.withColumnsRenamed({"doc_id": "_doc_id", "copy": "_copy"})
    both = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("copy").eqNullSafe(F.col("_copy"))
    return rows.join(results, both, "left").drop("_doc_id", "_copy")
