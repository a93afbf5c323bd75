"""Named Parquet tables and small in-memory dimensions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DEVICE_LOOKUP_SCHEMA = "id string, name string"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{tables_dir}/{name}.parquet``.

    Columns a job does not use are pruned at the scan, and filters on the
    result are pushed into the Parquet reader.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def device_lookup(spark: SparkSession, rows: Iterable[tuple[str | None, str | None]]) -> DataFrame:
    """The nullable (id, name) device dimension from a list of pairs."""
    return spark.createDataFrame(list(rows), DEVICE_LOOKUP_SCHEMA)
