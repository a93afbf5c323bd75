"""A trie of conversations: which beginnings they share, and what storing each shared turn once would save.

Conversations are sorted by the digests of their turns and cut into ranges.  Each range
becomes a ternary search tree over its own dictionary of turns.  Beginnings that cross
from one range into the next are added up afterwards.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rigledger.sources.storage import stored

DIGEST = 16
SHARD_CONVERSATIONS = 50_000
ROWS_AT_ONCE = 20_000
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = "conv_id long, depth long, parent_conv_id long, " + "".join(f"{c} long, " for c in COUNTS) + "ends_sha256 string"
PART = f"{NODE}, shard int, name binary, parent binary, ends string"


def turn_lists(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): the turns of each conversation as (role, text), ordered by ``turn``, null first.

    A null role or text becomes empty.  Turns of equal number are ordered by role and text.
    """
    filled = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    lists = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(filled)).alias("turns"))
    return lists.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


class Trie:
    """A ternary search tree over sequences of turn numbers; node 0 stands for the empty beginning.

    ``low`` and ``high`` lead to the siblings before and after a node, ``down`` to the middle one of
    its children.  ``up`` is the node one turn shorter, which is always older.
    """

    def __init__(self) -> None:
        self.turn, self.up, self.depth = [-1], [-1], [0]
        self.low, self.high, self.down = [0], [0], [0]

    def insert(self, turns: Iterable[int]) -> int:
        """The node of a sequence, made if need be."""
        turn, low, high, down = self.turn, self.low, self.high, self.down
        node = 0
        for wanted in turns:
            links, at, child = down, node, down[node]
            while child and turn[child] != wanted:
                links, at = (low if wanted < turn[child] else high), child
                child = links[at]
            if not child:
                child = links[at] = len(turn)
                turn.append(wanted)
                self.up.append(node)
                self.depth.append(self.depth[node] + 1)
                for each in (low, high, down):
                    each.append(0)
            node = child
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        found = []
        while node >= 0:
            found.append(node)
            node = self.up[node]
        return found[::-1]


def _middle_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every range before its halves."""
    ranges = [(0, n)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(middle + 1, end), (start, middle)]


def _shard_nodes(shard: int, before: int, after: int, rows: list[tuple[int, bytes, list[int]]]) -> Iterator[tuple]:
    """Rows of PART for one range of conversations (conv_id, path, sizes), sorted by path and conv_id.

    The first ``before`` turns of the range's first conversation also begin the last one of the range before it, and
    the first ``after`` turns of its last one begin the next range's first; -1 if there is none.
    All counts are sums over a range's members, so those of one node add up over its ranges.
    """
    digests = [[path[i : i + DIGEST] for i in range(0, len(path), DIGEST)] for _, path, _ in rows]
    number = {digest: i for i, digest in enumerate(sorted({d for path in digests for d in path}))}
    starts = [i for i in range(len(rows)) if not i or rows[i][1] != rows[i - 1][1]]
    trie, node_of = Trie(), [0] * len(starts)
    for i in _middle_first(len(starts)):
        node_of[i] = trie.insert(number[d] for d in digests[starts[i]])
    n, up = len(trie.turn), trie.up
    size, members, first = [0] * n, [0] * n, [None] * n
    ends: list[list[int]] = [[] for _ in range(n)]
    for i, (start, end) in enumerate(zip(starts, [*starts[1:], len(rows)], strict=True)):
        node = node_of[i]
        ends[node] = [row[0] for row in rows[start:end]]
        members[node], first[node] = end - start, ends[node][0]
        for at, turn_size in zip(reversed(trie.path(node)[1:]), reversed(rows[start][2]), strict=True):
            if size[at]:
                break
            size[at] = turn_size + 1  # counted from 1, so that empty texts are seen as set
    head, tail = trie.path(node_of[0]), trie.path(node_of[-1])
    known, shared = set(head[: before + 1]), {*head[: before + 1], *tail[: after + 1]}
    goes_on = node_of[-1] if after == len(tail) - 1 else -1
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for node in reversed(range(n)):
        new = node not in known
        leaves[node] += not trie.down[node] and node != goes_on
        saved[node] += (members[node] - new) * (size[node] - 1 if node else 0)
        parent = up[node]
        if parent >= 0:
            members[parent] += members[node]
            first[parent] = first[node] if first[parent] is None else min(first[parent], first[node])
            children[parent] += new
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    names = {}
    for path, row in ((head, digests[0]), (tail, digests[-1])):
        digest = hashlib.blake2b(digest_size=DIGEST)
        for node, turn in zip(path, [b"", *row], strict=True):
            digest.update(turn)
            if node in shared:
                names[node] = digest.digest()
    for node in range(n):
        parent, listed = up[node], ",".join(map(str, ends[node]))
        yield (
            first[node],
            trie.depth[node],
            first[parent] if parent >= 0 and parent not in shared else None,
            members[node],
            children[node],
            leaves[node],
            saved[node],
            None if node in shared else hashlib.sha256(listed.encode()).hexdigest(),
            shard,
            names.get(node),
            names.get(parent),
            listed if node in shared else None,
        )


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(","))])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """PART rows of all ranges in sorted rows (shard, before, after, conv_id, path, sizes)."""

    def nodes() -> Iterator[tuple]:
        held, key = [], None
        for *here, conv_id, path, sizes in _rows(batches):
            if here != key and held:
                yield from _shard_nodes(*key, held)
                held = []
            key = here
            held.append((conv_id, path, sizes))
        if held:
            yield from _shard_nodes(*key, held)

    return _batches(nodes(), _arrow(PART))


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shard, before, after) from rows (shard, first, last, previous, next) of the ranges' outermost paths."""

    def turns(a: bytes | None, b: bytes | None) -> int:
        return -1 if a is None or b is None else len(os.path.commonprefix([a, b])) // DIGEST

    rows = ((shard, turns(a, previous), turns(b, following)) for shard, a, b, previous, following in _rows(batches))
    return _batches(rows, _arrow("shard int, before int, after int"))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node from its parts (name, parent, depth, conv_id, counts, ends), sorted by name and range."""

    def nodes() -> Iterator[tuple]:
        total = digest = None
        for name, parent, depth, conv_id, *counts, ends in _rows(batches):
            if total is None or total[0] != name:
                if total:
                    yield (*total, digest.hexdigest())
                total, digest, listed = [name, parent, depth, conv_id, *counts], hashlib.sha256(), False
            else:
                total[3:] = [min(total[3], conv_id), *(a + b for a, b in zip(total[4:], counts, strict=True))]
            if ends:
                digest.update(b"," * listed + ends.encode())
                listed = True
        if total:
            yield (*total, digest.hexdigest())

    return _batches(nodes(), _arrow(MERGED))


MERGED = "name binary, parent binary, depth long, conv_id long, " + "".join(f"{c} long, " for c in COUNTS) + "ends_sha256 string"


def conversation_tree(conversations: DataFrame, shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row for each distinct beginning of ``conversations`` (conv_id, turns as (role, text)), the empty one included.

    A node is a sequence of turns with which at least one conversation starts; those are its
    members.  The result names it by ``conv_id``, its smallest member, and ``depth``, its number of turns.
    ``parent_conv_id`` names the node one turn shorter (null for the root); ``n_convs``
    counts members, ``n_children`` the nodes one turn longer and ``n_leaves`` the childless nodes of the
    subtree.  ``saved_tokens`` adds up (members - 1) times the UTF-8 bytes of the last text over the
    subtree, each node's top included.  ``ends_sha256`` is the digest of the conv_ids that end here, ascending and joined by commas.

    A conversation without turns, or with null for them, is a member of the root only.  Rows without a conv_id are left out; repeated
    ones count once each.  An empty table gives an empty result.  The digests of one
    conversation's turns (16 bytes each) must fit into a task; members of a node need not.
    """
    spark = conversations.sparkSession
    turn = F.col("turns")
    marks = F.transform(turn, lambda t: F.substring(F.sha2(F.concat(F.sha2(t["role"], 256), t["text"]), 256), 1, 2 * DIGEST))
    encoded = conversations.where("conv_id is not null").select(
        "conv_id",
        F.coalesce(F.unhex(F.array_join(marks, "")), F.lit(b"")).alias("path"),
        F.coalesce(F.transform(turn, lambda t: F.octet_length(t["text"])), F.array().cast("array<int>")).alias("sizes"),
    )
    encoded = stored(encoded)
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(encoded.count() / shard_conversations))
    ranged = stored(encoded.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id()))
    # One row for each range goes through this window.
    outermost = ranged.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("shard")
    outermost = outermost.select("shard", "first", "last", F.lag("last").over(order), F.lead("first").over(order))
    borders = stored(outermost.mapInArrow(_common, "shard int, before int, after int"))
    sorted_rows = ranged.join(borders, "shard").repartition(shards, "shard").sortWithinPartitions("shard", "path", "conv_id")
    parts = stored(sorted_rows.select("shard", "before", "after", "conv_id", "path", "sizes").mapInArrow(_shards, PART))

    shared = parts.where("name is not null")
    by_name = shared.repartition("name").sortWithinPartitions("name", "shard")
    merged = stored(by_name.select("name", "parent", "depth", "conv_id", *COUNTS, "ends").mapInArrow(_merged, MERGED))
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    names = merged.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tops = merged.join(names, "parent", "left").select(columns)
    # Children look their parent up within their range, so that those of a busy parent spread.
    local = shared.select("shard", F.col("name").alias("parent")).join(names, "parent")
    inner = parts.where("name is null")
    below = inner.where("parent is not null").drop("parent_conv_id").join(local, ["shard", "parent"]).select(columns)
    return inner.where("parent is null").select(columns).union(below).union(tops)
