"""Keeping stored reports current as new data lands.

* :func:`export_report_by_month` writes a report partitioned by year and
  month and rewrites only the months whose rows changed.
* :class:`IncrementalDailyReport` maintains the daily mining report batch by
  batch: each batch of newly landed log files recomputes only the
  device-days it touches, from all readings landed so far.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigledger.functions.columns import device_id_from_path, utc_day_of_millis, written_day
from rigledger.operators import mining
from rigledger.sources.files import read_table_or_none
from rigledger.sources.snapshots import SnapshotTable, month_of
from rigledger.sources.storage import partition_files_open, stored

PARTITION_COLUMNS = ["year", "month"]
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null


def with_month_partition(report: DataFrame) -> DataFrame:
    return report.withColumns({"year": F.year("day"), "month": F.month("day")})


def partition_fingerprints(rows: DataFrame) -> DataFrame:
    """Order-insensitive fingerprint of each (year, month) partition: row count and hash sum."""
    data_cols = [c for c in rows.columns if c not in PARTITION_COLUMNS]
    # The hash skips nulls, so which columns are null is hashed too.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in data_cols])
    h = F.xxhash64(nulls, *[F.col(c) for c in data_cols]).cast("decimal(38,0)")
    return rows.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h"))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def changed_partitions(fresh: DataFrame, old: DataFrame | None) -> DataFrame:
    """(year, month) partitions whose fresh fingerprint differs from the stored one."""
    if old is None:
        return fresh.select(*PARTITION_COLUMNS)
    old = old.select(
        *[F.col(c).alias(f"o_{c}") for c in PARTITION_COLUMNS], F.col("n").alias("o_n"), F.col("h").alias("o_h")
    )
    cond = reduce(lambda a, b: a & b, [fresh[c].eqNullSafe(old[f"o_{c}"]) for c in PARTITION_COLUMNS])
    same = cond & (fresh["n"] == old["o_n"]) & (fresh["h"] == old["o_h"])
    return fresh.join(old, same, "left_anti").select(*PARTITION_COLUMNS)


FINGERPRINT_SCHEMA = "year int, month int, n long, h decimal(38,0)"


def export_report_by_month(report: DataFrame, root: str) -> DataFrame:
    """Write ``report`` under ``root`` partitioned by year and month of ``day``, touching only changed months.

    Each partition's fingerprint (row count and a sum of row hashes, which
    does not depend on row order) is kept in ``root/_fingerprints`` after
    every write, so the next export compares against it without rereading
    the stored rows.  Partitions whose rows are unchanged keep their files.  A stored
    month that has no rows any more is overwritten with an empty file.
    Rows with a null day go to the partition with null year and month.
    Returns the folder read back.
    """
    spark = report.sparkSession
    rows = stored(with_month_partition(report))  # computed once for the fingerprints and the write
    # One row per month, so the fingerprints are held on the driver once and
    # reused for the comparison and for the sidecar written afterwards.
    fresh = spark.createDataFrame(partition_fingerprints(rows).collect(), FINGERPRINT_SCHEMA)
    old = read_table_or_none(spark, f"{root}/_fingerprints")
    if old is None:
        before = read_table_or_none(spark, root)
        old = None if before is None else partition_fingerprints(before)
    if old is not None:
        old = spark.createDataFrame(old.collect(), FINGERPRINT_SCHEMA)
    gone = [] if old is None else old.join(fresh, _null_safe_on(old, fresh, PARTITION_COLUMNS), "left_anti").collect()
    changed = changed_partitions(fresh, old)
    changed_rows = rows.join(F.broadcast(changed), _null_safe_on(rows, changed, PARTITION_COLUMNS), "left_semi")
    (
        changed_rows.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(root)
    )
    # A dynamic overwrite leaves partitions alone for which it has no rows.
    for month in gone:
        folder = "/".join(f"{c}={NULL_PARTITION if month[c] is None else month[c]}" for c in PARTITION_COLUMNS)
        rows.where("false").drop(*PARTITION_COLUMNS).write.mode("overwrite").parquet(f"{root}/{folder}")
    fresh.write.mode("overwrite").parquet(f"{root}/_fingerprints")
    return spark.read.parquet(root)


REPORT_KEYS = ["day", "device_id"]


def _month_text(day: F.Column) -> F.Column:
    """'yyyy-MM' of a date (null stays null)."""
    return F.date_format(day, "yyyy-MM")


class IncrementalDailyReport:
    """The daily mining report kept current batch by batch, restartable at any point.

    State under ``state_root``:

    * ``readings/batch=<k>`` -- the raw readings of each applied batch;
    * ``report`` -- the report as committed snapshots partitioned by month, one
      per batch; a batch rewrites only the months its device-days fall in.

    Batch 0 computes the whole report.  Batch k > 0 stores its readings,
    finds the (day, device_id) keys they touch, recomputes the report rows of
    just those keys from all readings stored so far and the payouts, and
    replaces them.  Re-running a batch rewrites the same readings partition
    and skips a report snapshot that is already committed, so a run stopped
    anywhere and started again ends with the same rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_root: str,
        payouts: DataFrame,
        prices: DataFrame,
        devices: DataFrame,
    ):
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.payouts = payouts
        self.prices = prices
        self.devices = devices
        self.report = SnapshotTable(spark, f"{self.root}/report", month_of("day"))

    def applied_batches(self) -> int:
        v = self.report.latest_version()
        return 0 if v is None else v + 1

    def _store_readings(self, batch: int, readings: DataFrame) -> None:
        """Store a batch's raw readings, partitioned by reading month and batch number.

        Rewriting the same batch replaces exactly its own partitions, so a
        re-run after a stop adds nothing twice.
        """
        rows = (
            readings.select("log_file", "line_no", "ts", "pw", "landed_at")
            .withColumns({"reading_month": _month_text(utc_day_of_millis("ts")), "batch": F.lit(batch)})
            .hint("rebalance", "reading_month")
        )
        with partition_files_open(self.spark):
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("reading_month", "batch")
                .parquet(f"{self.root}/readings")
            )

    def _landed(self, batch: int, months: list[str | None] | None = None) -> DataFrame:
        """Readings of batches up to ``batch``, only from ``months`` when given (partition pruning)."""
        landed = self.spark.read.parquet(f"{self.root}/readings").where(F.col("batch") <= batch)
        if months is not None:
            named = [m for m in months if m is not None]
            cond = F.col("reading_month").isin(named) if named else F.lit(False)
            if None in months:
                cond = cond | F.col("reading_month").isNull()
            landed = landed.where(cond)
        return landed.drop("reading_month", "batch")

    def apply(self, batch: int, readings: DataFrame) -> None:
        """Apply batch number ``batch`` (0, 1, 2, ... in order) of newly landed readings."""
        if batch < self.applied_batches():
            return
        self._store_readings(batch, readings)
        if batch == 0:
            landed = self._landed(batch)
            self.report.commit(mining.daily_mining_report(landed, self.payouts, self.prices, self.devices), 0)
            return
        # Read back from storage, so that the batch isn't sought in its source again for every step.
        own = self.spark.read.parquet(f"{self.root}/readings").where(F.col("batch") == batch)
        keys = stored(
            own.select(utc_day_of_millis("ts").alias("day"), device_id_from_path("log_file").alias("device_id")).distinct()
        )
        # The months a batch touches are few (bounded by the calendar), so they
        # are listed on the driver and prune the stored readings to those months.
        months = [r[0] for r in keys.select(_month_text(F.col("day"))).distinct().collect()]
        landed = self._landed(batch, months)
        keyed_readings = landed.withColumns(
            {"day": utc_day_of_millis("ts"), "device_id": device_id_from_path("log_file")}
        )
        touched_readings = keyed_readings.join(
            keys, _null_safe_on(keyed_readings, keys, REPORT_KEYS), "left_semi"
        ).drop("day", "device_id")
        keyed_payouts = self.payouts.withColumns(
            {"day": written_day("date"), "device_id": F.col("rig_id")}
        )
        touched_payouts = keyed_payouts.join(
            keys, _null_safe_on(keyed_payouts, keys, REPORT_KEYS), "left_semi"
        ).drop("day", "device_id")
        rows = mining.daily_mining_report(touched_readings, touched_payouts, self.prices, self.devices)
        self.report.replace_keys(keys, rows, REPORT_KEYS, batch)

    def read(self) -> DataFrame | None:
        return self.report.read()
