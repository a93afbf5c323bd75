"""A store of token ids with constant-time access by document key.

Layout below one folder, all little-endian:

* ``ids-*.bin``    the ids of a range of keys, one document after another, as
  unsigned 16-bit numbers if the vocabulary fits, else 32-bit;
* ``index-*.npz``  a minimal perfect hash over the keys of one bucket, and for each slot a
  fingerprint of its key, the number of its ids file, the first id there and the count;
* ``files``        a Parquet table of the ids files in key order, each with the ids before it;
* ``indexes``      a Parquet table of the index files by bucket.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigledger.llm.tokens import default_vocabulary, document_encoder

KEYS_PER_INDEX = 1 << 16
BLOCK = 8 << 20
NULL_KEY = "\0null"


def _hashes(keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each key."""
    both = np.frombuffer(b"".join(xxhash.xxh3_128_digest(k) for k in keys), "<u8").reshape(-1, 2)
    return both[:, 0].copy(), both[:, 1].copy()


def _places(one: np.ndarray, two: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (one + np.uint64(level) * two) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)


class PerfectHash:
    """Numbers distinct keys 0 to n-1 without storing them.

    Each level is a bit table of about twice the keys that are left.  Keys that are
    alone at their place stay there and the others go on to the next level; a
    key's number is the count of set bits before its place.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self._starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self._set = np.unpackbits(bits, count=int(self._starts[-1])).astype(bool)
        self._before = np.cumsum(self._set) - self._set

    @classmethod
    def build(cls, keys: list[str]) -> PerfectHash:
        one, two = _hashes(keys)
        sizes, tables = [], []
        while len(one):
            size = 2 * len(one) + 1
            places = _places(one, two, len(sizes), size)
            alone = np.bincount(places.astype(np.int64), minlength=size) == 1
            sizes.append(size)
            tables.append(alone)
            left = ~alone[places]
            one, two = one[left], two[left]
        flat = np.concatenate(tables) if tables else np.zeros(0, bool)
        return cls(np.array(sizes, np.int64), np.packbits(flat))

    def numbers(self, keys: list[str]) -> np.ndarray:
        """The number of each key; -1 or that of another key for one that was not built in."""
        one, two = _hashes(keys)
        out = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            places = self._starts[level] + _places(one[open_], two[open_], level, int(size)).astype(np.int64)
            found = self._set[places]
            out[open_[found]] = self._before[places[found]]
            open_ = open_[~found]
        return out


def _fingerprints(keys: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh32_intdigest(k) for k in keys], np.uint32)


def _key(column: str = "doc_id") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_KEY))


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _open(root: str) -> tuple[fs.FileSystem, str]:
    files, path = fs.FileSystem.from_uri(root)
    files.create_dir(path, recursive=True)
    return files, path


def write_token_store(docs: DataFrame, root: str, vocabulary: str | None = None) -> None:
    """Write the ids of every document's text, each followed by one end id, to a new folder ``root``.

    ``root`` must be storage that all executors share.  Documents are stored in
    ascending order of ``doc_id``, a null key first.  A null text is empty.
    Rows that repeat a key make one stored document, their ids one after
    another in the order of their texts.  Other columns are ignored.  An empty
    table gives a store without files.

    Tasks write files under names of their own and only report them when they
    are complete, so one that is lost and run again leaves no trace in the tables.
    """
    spark, path = docs.sparkSession, vocabulary or default_vocabulary()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = document_encoder(path)
        width = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        files, folder = _open(root)
        part, out, at = TaskContext.get().partitionId(), None, 0
        name = f"ids-{part:05d}-{uuid.uuid4().hex}.bin"
        for batch in batches:
            keys, starts, counts = [], [], []
            documents = encoder.documents(batch.column("text").to_pylist())
            for key, ids in zip(batch.column("key").to_pylist(), documents, strict=True):
                out = out or files.open_output_stream(f"{folder}/{name}")
                out.write(ids.astype(width).tobytes())
                keys.append(key)
                starts.append(at)
                counts.append(len(ids))
                at += len(ids)
            yield pa.RecordBatch.from_pydict(
                {
                    "key": pa.array(keys, pa.string()),
                    "part": pa.array([part] * len(keys), pa.int32()),
                    "file": pa.array([name] * len(keys), pa.string()),
                    "start": pa.array(starts, pa.int64()),
                    "n": pa.array(counts, pa.int64()),
                }
            )
        if out:
            out.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = ordered.select(_key().alias("key"), "text").mapInArrow(
        write, "key string, part int, file string, start long, n long"
    )
    rows.write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    files = rows.groupBy("part", "file").agg(F.sum("n").alias("n_ids"), F.countDistinct("key").alias("n_keys"))
    before = "coalesce(sum({}) over (order by part rows between unbounded preceding and 1 preceding), 0)"
    files.select("part", "file", "n_ids", "n_keys", F.expr(before.format("n_ids")).alias("ids_before")).write.parquet(
        f"{root}/files"
    )
    n_keys = spark.read.parquet(f"{root}/files").agg(F.sum("n_keys")).first()[0] or 0
    buckets = -(-n_keys // KEYS_PER_INDEX) or 1

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _open(root)
        for bucket, table in _by_value(batches, "bucket"):
            keys = table.column("key").to_pylist()
            hashed = PerfectHash.build(keys)
            slots = hashed.numbers(keys)
            columns = {"fingerprint": _fingerprints(keys)}
            columns |= {c: table.column(c).to_numpy() for c in ("part", "start", "n")}
            data = io.BytesIO()
            order = np.argsort(slots)
            np.savez(data, sizes=hashed.sizes, bits=hashed.bits, **{k: v[order] for k, v in columns.items()})
            name = f"index-{bucket:05d}-{uuid.uuid4().hex}.npz"
            with files.open_output_stream(f"{folder}/{name}") as out:
                out.write(data.getvalue())
            yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32()), "file": [name]})

    (
        rows.groupBy("key", "part")
        .agg(F.min("start").alias("start"), F.sum("n").alias("n"))
        .withColumn("bucket", _bucket(F.col("key"), buckets))
        .repartition(buckets, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(index, "bucket int, file string")
        .write.parquet(f"{root}/indexes")
    )


def _by_value(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[int, pa.Table]]:
    """The rows of each value of a column by which the rows are sorted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(column).to_numpy()
        cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
        for start, end in zip([0, *cuts], [*cuts, len(values)], strict=True):
            if start == end:
                continue
            if held and held[0].column(column)[0].as_py() != values[start]:
                yield held[0].column(column)[0].as_py(), pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield held[0].column(column)[0].as_py(), pa.Table.from_batches(held)


class _Index:
    """One index file, loaded."""

    def __init__(self, files: fs.FileSystem, path: str):
        with files.open_input_file(path) as f:
            data = np.load(io.BytesIO(f.read()))
        self._columns = {c: data[c] for c in ("fingerprint", "part", "start", "n")}
        self._hash = PerfectHash(data["sizes"], data["bits"])

    def find(self, keys: list[str]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Which keys are stored, and the places of those."""
        slots = self._hash.numbers(keys)
        known = slots >= 0
        known[known] = self._columns["fingerprint"][slots[known]] == _fingerprints(keys)[known]
        return known, {c: self._columns[c][slots[known]] for c in ("part", "start", "n")}


def read_token_store(spark: SparkSession, root: str, keys: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the stored documents among the distinct ``keys.doc_id``.

    ``start`` counts the ids of all documents stored before; ``ids`` are
    little-endian unsigned 32-bit.  Keys that are not stored give no row (a
    32-bit fingerprint tells them apart).  Each key costs one probe of its
    bucket's index; tasks read the ids files in order.
    """
    kind = dict(keys.dtypes)["doc_id"]
    files = spark.read.parquet(f"{root}/files")
    indexes = {r["bucket"]: r["file"] for r in spark.read.parquet(f"{root}/indexes").collect()}
    names = {r["part"]: r["file"] for r in files.select("part", "file").collect()}
    buckets = max(indexes, default=0) + 1
    wide = (files.agg(F.sum("n_keys")).first()[0] or 0) and _id_width(root, files)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open(root)
        opened: tuple[int, _Index | None] = (-1, None)
        for batch in batches:
            for bucket, table in _by_value(iter([batch]), "bucket"):
                if bucket not in indexes:
                    continue
                if opened[0] != bucket:
                    opened = bucket, _Index(store, f"{folder}/{indexes[bucket]}")
                known, places = opened[1].find(table.column("key").to_pylist())
                rows = table.column("doc_id").combine_chunks().filter(pa.array(known))
                kinds = {"part": pa.int32(), "start": pa.int64(), "n": pa.int64()}
                yield pa.RecordBatch.from_arrays(
                    [rows, *(pa.array(places[c], t) for c, t in kinds.items())], ["doc_id", *kinds]
                )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open(root)
        part, source, at, block = None, None, 0, b""
        for batch in batches:
            ids = []
            for p, start, n in zip(*(batch.column(c).to_pylist() for c in ("part", "start", "n")), strict=True):
                if p != part:
                    part, source, at, block = p, store.open_input_file(f"{folder}/{names[p]}"), 0, b""
                first, last = start * wide, (start + n) * wide
                if not at <= first <= last <= at + len(block):
                    at, block = first, source.read_at(max(BLOCK, last - first), first)
                ids.append(np.frombuffer(block[first - at : last - at], f"<u{wide}").astype("<u4").tobytes())
            for i in range(0, len(ids), 2000):
                rows = batch.slice(i, 2000)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("doc_id", "part", "start", "n")), pa.array(ids[i : i + 2000], pa.binary())],
                    ["doc_id", "part", "start", "n_tokens", "ids"],
                )

    found = (
        keys.select("doc_id")
        .distinct()
        .select("doc_id", _key().alias("key"))
        .withColumn("bucket", _bucket(F.col("key"), buckets))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find, f"doc_id {kind}, part int, start long, n long")
    )
    return (
        found.repartitionByRange("part", "start")
        .sortWithinPartitions("part", "start")
        .mapInArrow(read, f"doc_id {kind}, part int, start long, n_tokens long, ids binary")
        .join(F.broadcast(files.select("part", "ids_before")), "part")  # one row per file
        .select("doc_id", (F.col("ids_before") + F.col("start")).alias("start"), "n_tokens", "ids")
    )


def _id_width(root: str, files: DataFrame) -> int:
    """Bytes per id: the size of any ids file over its number of ids."""
    store, folder = _open(root)
    row = files.first()
    return store.get_file_info(f"{folder}/{row['file']}").size // row["n_ids"]
