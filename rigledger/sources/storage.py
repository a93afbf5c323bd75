"""Shared storage locations taken from the session's configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, registering it with the context if needed.

    Uses the context's folder when set, else ``spark.checkpoint.dir``.  Only
    a local-mode session without either falls back to a ``_checkpoints``
    folder under its SQL warehouse; on a cluster the folder must be shared
    storage, so there an unset ``spark.checkpoint.dir`` is an error.
    Checkpoints there survive the loss of executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A named folder for intermediate tables beside the session's checkpoints."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}"


def stored(df: DataFrame, **options: str) -> DataFrame:
    """``df`` written to a new Parquet folder beside the checkpoints, and read back.

    Cuts the lineage: later steps start from files that every executor can
    read, so a lost executor costs no recomputation of what came before.
    ``options`` go to the Parquet writer.
    """
    path = f"{work_dir(df.sparkSession, 'tables')}/{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def partition_files_open(spark: SparkSession, most: int = 16) -> Iterator[None]:
    """Within this block, a task that writes to folders by partition keeps a file open for each of its partitions.

    Otherwise Spark first sorts the rows of the task by partition, and for that holds them all in memory or spills them.
    This is for rows that were dealt out by partition, so that a task has few.  One with more than ``most`` sorts the rest.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)
