"""Corpus jobs over the stored tables ``documents``, ``pages``, ``labels``, ``benchmark`` and ``embeddings``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigledger.llm import decontamination, licenses, lines, nearest, packing, quality, repeats, simhash, spots, token_store, urls
from rigledger.llm.columns import join_same_text, text_copy
from rigledger.sources.storage import work_dir
from rigledger.sources.tables import read_table


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step"
    )


def token_id_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents to a keyed store, look every document up and return its place and checksum."""
    docs = read_table(spark, tables_dir, "documents")
    root = f"{work_dir(spark, 'token-stores')}/{uuid.uuid4().hex}"
    token_store.write_token_store(docs, root)
    found = token_store.read_token_store(spark, root, docs)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per document, how many of them other documents repeat, and a digest of the text that stays."""
    kept = lines.drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("row.doc_id", "kept.n_lines", "kept.n_dropped", F.sha2("kept.text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's 64-bit fingerprint in hexadecimal and its group of near copies."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document that lie in strings found elsewhere too, and a digest of those that stay."""
    cleaned = repeats.remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return cleaned.select(
        "row.doc_id", "found.n_bytes", "found.n_removed", "found.n_spans", F.sha2("found.kept", 256).alias("kept_sha256")
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document names a license, and the labels of all notices in it."""
    found = licenses.license_labels(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and a digest of those items."""
    docs = read_table(spark, tables_dir, "documents")
    hits = decontamination.benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"))
    rows = join_same_text(docs.select("doc_id", text_copy(F.col("text")).alias("copy")), hits)
    return rows.select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.col("n_hit").cast("long"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, from a model that never sees a third of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality.fit_quality_model(docs, labels.where(~held_out))
    scored = quality.score_quality(docs, model).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return urls.judge_urls(read_table(spark, tables_dir, "pages"))


def edited_document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they respond to an edit of a quarter of the text."""
    return spots.edited_fingerprints(read_table(spark, tables_dir, "documents"))


def highest_scoring_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector the ten others with the highest inner products."""
    vectors = nearest.scaled_vectors(read_table(spark, tables_dir, "embeddings"))
    return nearest.highest_products(nearest.build_index(vectors), vectors.where("vec_id % 100 = 0"))
