"""The corpus pipeline over stored documents with odd rows among them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from rigledger.sources.storage import stored


def test_stages_hand_on_whole_rows(spark, sf_tiny, scratch_dir):
    """Null, empty, repeated and very long texts, a null id and a column named like one of the stages' own pass through."""
    docs = spark.read.parquet(os.path.join(sf_tiny, "documents.parquet")).withColumn("score", F.lit("mine"))
    prose = docs.where("n_chars > 400").orderBy("doc_id").limit(1)
    numbers = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(60_000)), lambda i: F.concat(F.lit("word"), i)))
    made_up = [
        prose.withColumn("doc_id", F.lit(10_001).cast("long")).withColumn("text", F.lit(None).cast("string")),
        prose.withColumn("doc_id", F.lit(10_002).cast("long")).withColumn("text", F.lit("")),
        prose.withColumn("doc_id", F.lit(10_003).cast("long")).withColumn("text", F.concat("text", F.lit("\n"), numbers)),
        prose.withColumn("doc_id", F.lit(None).cast("long")),
        prose,
    ]
    for rows in made_up:
        docs = docs.union(rows.select(docs.columns))
    docs = stored(docs)
    *filters, (_, last) = corpus_pipeline.STAGES
    for _, stage in filters:
        kept = stored(stage(spark, docs, sf_tiny))
        assert kept.columns == docs.columns
        assert kept.where("score <> 'mine' OR score IS NULL").isEmpty()
        assert kept.select("doc_id").exceptAll(docs.select("doc_id")).isEmpty()
        docs = kept
    assert docs.count() > 50 and docs.count() == docs.distinct().count()
    pieces = stored(last(spark, docs, sf_tiny))
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("ids"), F.max("doc_tokens").alias("doc_tokens"))
    assert whole.where("ids <> doc_tokens").isEmpty()
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_no_documents_give_no_sequences(spark, sf_tiny):
    docs = spark.read.parquet(os.path.join(sf_tiny, "documents.parquet")).where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf_tiny))
        assert docs.isEmpty()
