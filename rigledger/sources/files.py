"""File sources and sinks: CSV exports, JSON documents, trees of JSON power logs.

Readers declare their schemas, so no job pays for an inference pass over the
input, and text stays text: CSV columns are read as strings with surrounding
spaces kept, so that the operators decide how to parse them.
"""

from __future__ import annotations

import csv
import os
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rigledger.functions.columns import device_id_from_path
from rigledger.sources.feeds import OTHER_COLUMN_NAMES
from rigledger.sources.storage import stored

# One record of a power log file.
POWER_LOG_RECORD = "struct<ts:bigint,pw:string>"

# Headed CSV with values as they are (no trimming) and quotes doubled.  Null is an empty field and
# an empty text is "", so both survive a round trip, as does any other text.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}

# Names of compressed files, which Spark's text reader unpacks.
COMPRESSED = ["gz", "bz2", "deflate", "lz4", "snappy", "zst"]

# A log tree is read by at most this many tasks, or four a core if that is more.
LOG_TREE_TASKS = 200

# Quoted texts may hold line breaks.  Readers also take null for a marker text, which must
# differ from the empty text and from all texts that an export can hold.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\0null"}


def _column_key(name: str) -> str:
    """What stays of a column name without case, spaces, punctuation and a unit in brackets."""
    return re.sub(r"\([^)]*\)|[^a-z0-9]", "", name.lower())


def csv_layouts(spark: SparkSession, path: str | list[str], columns: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The different headers of the CSV files at ``path``, each with its files.

    Every header must name all ``columns``, as ``_column_key`` or ``OTHER_COLUMN_NAMES`` spell them.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"))
    # Only lines that hold every name can be headers; a file's first such line is its header.
    keys = [_column_key(OTHER_COLUMN_NAMES.get(column, column)) for column in columns]
    # Squeezing every line of an export would take longer than reading it, so most are ruled out by a plain search.
    gap = r"(?:\([^)]*\)|[^A-Za-z0-9])*+"
    likely = F.col("value").rlike("(?is)^" + "".join(f"(?=.*{gap.join(key)})" for key in keys))
    squeezed = F.lower(F.regexp_replace("value", r"\([^)]*\)|[^A-Za-z0-9]", ""))
    lines = lines.where(likely & squeezed.rlike("^" + "".join(f"(?=.*{key})" for key in keys)))
    found: dict[tuple[str, ...], list[str]] = {}
    headers = dict(lines.groupBy("file").agg(F.min_by("value", "at")).collect())
    for file, header in headers.items():
        names = tuple(_column_key(name) for name in next(csv.reader([header])))
        found.setdefault(names, []).append(_as_path(file))
    read = {_path_part(file) for file in headers}
    others = [file for file in spark.read.text(path).inputFiles() if _path_part(file) not in read]
    if others and not spark.read.text([_as_path(file) for file in others]).isEmpty():
        raise ValueError(f"no header with the columns {', '.join(columns)} in {', '.join(others)}")
    return found


def _as_path(uri: str) -> str:
    """A file's URI as a path that Spark takes for this very file."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(uri))


def _read_csv(spark: SparkSession, files: str | list[str], schema: str | StructType, **options: str) -> DataFrame:
    """Headed CSV files, those in which every line is a whole record split over several tasks.

    Only a file with a line break in a quoted text, or with quotes or line ends that might hide one, is read by one task.
    """
    value = F.col("value")
    # What is left without its quoted fields holds a quote only where one stays open or stands inside a field.
    unquoted = F.regexp_replace(F.replace(value, F.lit('""'), F.lit("")), r'(^|,)"[^"]*"(?=,|$)', "$1")
    unsure = (value.contains('"') & unquoted.contains('"')) | value.contains("\r") | value.rlike(r"^[\x00-\x20]+$")
    lines = spark.read.option("lineSep", "\n").text(files)
    whole = {_path_part(r[0]) for r in lines.where(unsure).select("_metadata.file_path").distinct().collect()}
    reader = spark.read.options(**CSV_READ_OPTIONS).options(**options).schema(schema)
    if not whole:
        return reader.options(multiLine="false", lineSep="\n").csv(files)
    every = lines.inputFiles()
    rows = reader.csv([_as_path(f) for f in every if _path_part(f) in whole])
    others = [_as_path(f) for f in every if _path_part(f) not in whole]
    return rows.union(reader.options(multiLine="false", lineSep="\n").csv(others)) if others else rows


def read_csv_text(
    spark: SparkSession, path: str | list[str], columns: list[str] | None = None, optional: tuple[str, ...] = ()
) -> DataFrame:
    """Headed CSV files as all-string columns, each file read by its own header.

    With ``columns`` exactly those are returned, in that order whatever theirs in the
    files.  Case, spaces and a unit in brackets don't matter in a header, and
    ``OTHER_COLUMN_NAMES`` lists further names.  A column that a file lacks is an error, or null if it is one
    of ``optional``.  An empty field is null, a quoted empty one an empty text.  Quoted texts may hold
    line breaks; a file with such texts is read by one task.
    """
    if columns is None:
        return spark.read.options(**CSV_READ_OPTIONS).csv(path)
    parts = []
    for names, files in csv_layouts(spark, path, [c for c in columns if c not in optional]).items():
        rows = _read_csv(spark, files, ", ".join(f"_c{i} string" for i in range(len(names))))
        keys = {c: [_column_key(c), OTHER_COLUMN_NAMES.get(c, "")] for c in columns}
        places = {c: next((names.index(k) for k in keys[c] if k in names), None) for c in columns}
        missing = [c for c, place in places.items() if place is None and c not in optional]
        if missing:
            raise ValueError(f"no column {', '.join(missing)} in {files[0]}")
        parts.append(
            rows.select(*(F.lit(None).cast("string").alias(c) if at is None else F.col(f"_c{at}").alias(c) for c, at in places.items()))
        )
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))


def read_csv_typed(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Headed CSV files read with a declared schema (dates as 'yyyy-MM-dd')."""
    return _read_csv(spark, path, schema, dateFormat="yyyy-MM-dd")


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV, replacing whatever the target folder held; one part file per partition."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("dateFormat", "yyyy-MM-dd").csv(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Exactly one headed CSV part file, replacing whatever the target folder held.

    The rows are first stored by parallel tasks; only the final write runs as
    one task.  It reads compressed columns, which are far smaller than the rows
    that a shuffle would bring it.
    """
    write_csv(in_one_partition(df), path)


def in_one_partition(df: DataFrame) -> DataFrame:
    """``df`` computed and stored by parallel tasks, to be read back by a single one."""
    return stored(df, compression="zstd").coalesce(1)


def read_json_documents(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """JSON files holding one document each; a top-level array gives one row per element."""
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def _path_part(uri: str) -> str:
    """The path of a URI or local path, without scheme, authority or trailing slash."""
    p = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", uri)
    return p.rstrip("/")


def relative_file_path(file_uri: F.Column, root: str) -> F.Column:
    """Path of a file below ``root``, decoded, from the URI Spark reports for it.

    Works at any depth and keeps spaces and case; the root's own location is
    not part of the result.
    """
    root_path = _path_part(root if "://" in root or root.startswith("file:") else os.path.abspath(root))
    decoded = F.url_decode(F.regexp_replace(file_uri, r"\+", "%2B"))
    path = F.regexp_replace(decoded, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    prefix = root_path + "/"
    return F.when(F.startswith(path, F.lit(prefix)), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def parse_power_log_files(raw: DataFrame, root: str, delivery_folders: bool = False) -> DataFrame:
    """Records of whole-text log files (``value`` plus Spark's ``_metadata``), one row per record.

    Each file holds one JSON array of ``{"ts": epoch_ms, "pw": power}``
    objects, parsed with a declared schema; ``posexplode`` gives each record
    its 0-based position in the file.  The file's modification time is when it
    landed.  With ``delivery_folders`` every file sits in a delivery folder
    directly below ``root`` (one folder per upload), which is not part of the
    log path.  A file that does not parse as an array gives one row with null
    line_no, ts and pw, so it can be quarantined; an empty file or array gives none.

    Columns: log_file (path below the root), line_no, ts, pw, landed_at,
    device_id (from the file name).
    """
    rel = relative_file_path(F.col("_metadata.file_path"), root)
    if delivery_folders:
        rel = F.regexp_replace(rel, r"^[^/]*/", "")
    return power_log_records(raw.select(rel.alias("log_file"), F.col("_metadata.file_modification_time").alias("landed_at"), "value"))


def power_log_records(logs: DataFrame) -> DataFrame:
    """One row per record of whole log files (log_file, landed_at, value), as :func:`parse_power_log_files` describes."""
    parsed = logs.where(F.trim("value") != "").select(
        "log_file", "landed_at", F.from_json("value", f"array<{POWER_LOG_RECORD}>").alias("records")
    )
    parsed = parsed.where("records is null or size(records) > 0")
    exploded = parsed.select(
        "log_file", "landed_at", F.posexplode_outer("records").alias("line_no", "record")
    )
    return exploded.select(
        "log_file",
        F.col("line_no").cast("int").alias("line_no"),
        F.col("record.ts").alias("ts"),
        F.col("record.pw").alias("pw"),
        "landed_at",
        device_id_from_path("log_file").alias("device_id"),
    )


def _log_lines(*order: str) -> Column:
    """Aggregate: the group's records, sorted by the columns ``order``."""
    # Of records in one place, those without a time or power come last.
    missing = F.isnull("ts").alias("no_ts"), F.isnull("pw").alias("no_pw")
    return F.sort_array(F.collect_list(F.struct(*order, *missing, "ts", "pw")))


def log_file_text(*order: str) -> Column:
    """Aggregate: the text of a log file made of the group's records (ts, pw), sorted by the columns ``order``."""
    return _as_log_text(_log_lines(*order))


def _as_log_text(lines: Column) -> Column:
    array = F.transform(lines, lambda line: F.struct(line["ts"].alias("ts"), line["pw"].alias("pw")))
    return F.to_json(array, {"ignoreNullFields": "false"})


def pack_power_logs(records: DataFrame) -> DataFrame:
    """Whole log files from their records (log_file, line_no, ts, pw, landed_at), one row for each path and landing.

    Stored as Parquet, such packs spare a feed of many small files the cost of opening each.  ``power_log_records``
    reads them back.  Records that come twice make a second copy of their file.
    """
    # Records are gathered before they are dealt out, so that their path travels once for the whole file.
    logs = records.groupBy("log_file", "landed_at").agg(_log_lines("line_no").alias("lines"))
    lines = F.col("lines")
    repeated = F.exists(F.sequence(F.lit(1), F.size(lines)), lambda i: F.get(lines, i) == F.get(lines, i - 1))
    # How often each record has come up to its place, itself included; equal ones are neighbours.
    nth = F.transform(lines, lambda x, i: (i + 2 - F.array_position(lines, x)).cast("int"))
    logs = logs.withColumn("nth", F.when(repeated, nth))
    copies = logs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.coalesce(F.array_max("nth"), F.lit(1)))))
    own = F.filter(lines, lambda x, i: F.get(F.col("nth"), i) == F.col("copy"))
    return copies.select("log_file", "landed_at", _as_log_text(F.when(F.col("nth").isNull(), lines).otherwise(own)).alias("value"))


def read_power_log_tree(
    spark: SparkSession, root: str | list[str], glob: str | None = None, delivery_folders: bool = False
) -> DataFrame:
    """Every record of every JSON power log file below ``root``, at any depth.

    Each file is read whole (log files are small and never split) and
    parsed by :func:`parse_power_log_files`.  ``root`` may also be a list of
    landing roots (for example a primary and a re-delivery area); paths are
    then relative to each file's own root.
    """
    if isinstance(root, list):
        parts = [read_power_log_tree(spark, r, glob, delivery_folders) for r in root]
        return reduce(lambda a, b: a.unionByName(b), parts)
    compressed = F.col("_metadata.file_path").rlike(rf"\.({'|'.join(COMPRESSED)})$")
    # The text reader spends far more time on opening a small file than the binary one, so it only gets those to unpack.
    binary = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        binary = binary.option("pathGlobFilter", glob)
    plain = binary.load(root).where(~compressed).withColumn("value", F.col("content").cast("string"))
    text = spark.read.option("recursiveFileLookup", "true").option("wholetext", "true")
    packed = text.option("pathGlobFilter", glob or f"*.{{{','.join(COMPRESSED)}}}").text(root).where(compressed)
    # Spark gives a task only a few dozen small files.
    tasks = max(LOG_TREE_TASKS, 4 * spark.sparkContext.defaultParallelism)
    logs = parse_power_log_files(plain, root, delivery_folders).coalesce(tasks)
    return logs.unionByName(parse_power_log_files(packed, root, delivery_folders))


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table at ``path``, or None when nothing is stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
