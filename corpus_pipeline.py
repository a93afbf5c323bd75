"""A corpus made ready for training: five stages over the table of documents, each stored before the next.

Each stage takes the documents that the one before it kept, with all their
columns.  The last one returns packed token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigledger.llm import decontamination, lines, packing, quality, simhash
from rigledger.sources.storage import stored
from rigledger.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of the stored quality labels takes for good."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality.fit_quality_model(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).where("score >= 0.5").select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that at least five of them repeat, which stay in the last one."""
    kept = lines.drop_repeated_lines(docs)
    return kept.select(*(F.col("kept.text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage with the stored benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents, packed into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of the last stage, from the stored table ``documents`` on."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
