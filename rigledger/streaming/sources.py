"""Streaming sources: landing folders of power log files and payout CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigledger.sources.files import CSV_READ_OPTIONS, parse_power_log_files, power_log_records
from rigledger.sources.feeds import PAYOUT_COLUMNS

# Files that land late are still new files; never skip them for their age.
MAX_FILE_AGE = "36500d"


def power_log_stream(
    spark: SparkSession,
    landing_root: str,
    delivery_folders: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of power log records from files as they land below ``landing_root``.

    Files arrive whole (written elsewhere and moved in).  Each is read as one
    text value and parsed like the batch log reader; the file source's
    checkpointed file log makes every file count exactly once across restarts.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return parse_power_log_files(reader.load(landing_root), landing_root, delivery_folders)


def packed_log_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of power log records from packs (see ``pack_power_logs``) as they land below ``landing_root``.

    Opening a file costs more than reading a small log, so feeds of very many logs should land in packs.
    """
    reader = (
        spark.readStream.schema("log_file string, landed_at timestamp, value string")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return power_log_records(reader.parquet(landing_root))


def payout_export_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of payout export rows, all columns text, from CSV files landing below ``landing_root``."""
    reader = (
        spark.readStream.options(**CSV_READ_OPTIONS)
        .schema(", ".join(f"`{c}` string" for c in PAYOUT_COLUMNS))
        .option("enforceSchema", "false")  # a header in another order is an error
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(landing_root)
