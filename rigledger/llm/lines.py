"""Removal of lines that many documents repeat, by sorted runs of line hashes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigledger.sources.storage import stored, work_dir

BLANKS = b" \t\n\v\f\r"
MIN_CHARS = 40
MIN_DOCS = 5
BATCHES = 4
RUNS_PER_LEVEL = 3


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line without blanks at its ends and with A-Z in lower case; null if it is too short to count."""
    key = line.strip(BLANKS).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def document_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, line): each document's distinct line keys."""
    kind = dict(docs.dtypes)["doc_id"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for row, text in enumerate(batch.column("text").cast(pa.large_binary()).to_pylist()):
                found = {line_key(line, min_chars) for line in (text or b"").split(b"\n")} - {None}
                rows += [row] * len(found)
                keys += found
            ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(keys, pa.binary())], ["doc_id", "line"])

    return docs.select("doc_id", "text").mapInArrow(split, f"doc_id {kind}, line binary")


class LineRuns:
    """Lines of all batches so far: (line, n_docs, last_doc), in sorted runs of running totals.

    Each batch is merge-joined with the runs.  Lines that no run holds start
    their count; known ones carry their total on.  The result is the batch's own
    run on level 0, so a line's newest row says all that is known of it, and the
    repeated lines are found without another look at the rest.  A level that
    has ``per_level`` runs is merged into one run of the next level before the
    next batch comes, so a line is rewritten as often as the logarithm of the
    number of batches.  No document may come in two batches.
    """

    def __init__(self, spark: SparkSession, per_level: int = RUNS_PER_LEVEL):
        self.spark, self.per_level = spark, per_level
        self.levels: list[list[str]] = [[]]
        self._root = f"{work_dir(spark, 'line-runs')}/{uuid.uuid4().hex}"

    def _write(self, run: DataFrame) -> str:
        path = f"{self._root}/{uuid.uuid4().hex}"
        run.sortWithinPartitions("line").write.parquet(path)
        return path

    def _compact(self) -> None:
        level = 0
        while len(self.levels[level]) >= self.per_level:
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(self._newest(self.spark.read.parquet(*self.levels[level]))))
            self.levels[level] = []
            level += 1

    def _all(self) -> DataFrame:
        return self.spark.read.parquet(*(run for level in self.levels for run in level))

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        """Each line's newest totals, which are its highest."""
        return rows.groupBy("line").agg(F.max("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of distinct (doc_id, line) rows."""
        batch = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        if any(self.levels):
            self._compact()
            known = self._newest(self._all()).toDF("line", "known_docs", "known_last")
            batch = batch.join(known.hint("merge"), "line", "left").select(
                "line",
                (F.col("n_docs") + F.coalesce("known_docs", F.lit(0))).alias("n_docs"),
                F.greatest("last_doc", "known_last").alias("last_doc"),
            )
        self.levels[0].append(self._write(batch))

    def repeated(self, min_docs: int = MIN_DOCS) -> DataFrame:
        """The lines that at least ``min_docs`` documents hold, over all batches."""
        return self._newest(self._all().where(F.col("n_docs") >= min_docs))


def _kept_lines(min_chars: int):
    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def keep(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for text, keys in zip(texts, dropped, strict=True):
            lines = (text or "").encode().split(b"\n")
            kept = lines
            if keys is not None:
                keys = {bytes(k) for k in keys}
                kept = [line for line in lines if line_key(line, min_chars) not in keys]
            rows.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return keep


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, batches: int = BATCHES
) -> DataFrame:
    """(row, kept): every row of ``docs`` whole, and its text without the lines that other documents repeat.

    A line of at least ``min_chars`` characters that ``min_docs`` documents hold
    stays only in the largest ``doc_id`` that holds it, however often it stands
    there.  Blanks at the ends and the case of A-Z don't matter.  ``kept`` has
    ``text``, ``n_lines`` (before) and ``n_dropped``.

    A null or empty text is one empty line.  Rows that share a ``doc_id`` are one
    document, so they keep and lose the same lines; a null ``doc_id`` is one
    document below all others.  Columns of any name stay in ``row``.  An empty
    table gives an empty result.

    The documents go through in ``batches`` by a hash of ``doc_id``.  Each is joined with
    the sorted runs of line hashes and adds its own; then the documents drop the lines
    that reached ``min_docs``.  Only hashes are grouped and joined, never line texts.
    """
    spark = docs.sparkSession
    lines = stored(document_lines(docs, min_chars).distinct())
    runs = LineRuns(spark)
    for batch in range(batches):
        runs.add(lines.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    repeated = stored(runs.repeated(min_docs))
    dropped = (
        lines.join(repeated, "line")
        .where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
        .groupBy(F.col("doc_id").alias("dropped_from"))
        .agg(F.collect_list("line").alias("dropped"))
    )
    rows = docs.select(F.struct("*").alias("row"))
    # What is dropped grows with the documents, so it is never broadcast.
    return rows.join(stored(dropped).hint("shuffle_hash"), F.col("row.doc_id").eqNullSafe(F.col("dropped_from")), "left").select(
        "row", _kept_lines(min_chars)("row.text", "dropped").alias("kept")
    )
