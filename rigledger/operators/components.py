"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigledger.sources.storage import stored


def _ranked(turn: int, node: Column) -> Column:
    return F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), node.alias("node"))


def _merged_in_one_task(edges: DataFrame) -> DataFrame:
    """(a, into): each node of a small graph and the smallest node of its component."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above = {}

        def top(node):
            while (up := above.setdefault(node, node)) != node:
                above[node] = node = above[up]
            return node

        for batch in batches:
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
                a, b = sorted((top(a), top(b)))
                above[b] = a
        if above:
            nodes, kind = list(above), batch.schema.field("a").type
            yield pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array(map(top, nodes), kind)], ["a", "into"])

    kind = dict(edges.dtypes)["a"]
    return edges.where("a < b").coalesce(1).mapInArrow(merge, f"a {kind}, into {kind}")


def connected_components(links: DataFrame, small: int = 0) -> DataFrame:
    """(node, component) for every node of ``links``, whose two columns name linked nodes.

    ``component`` is the smallest node of the connected component.  Links with
    a null end are ignored; a link of a node to itself makes a component of one.

    Each turn gives the nodes a fresh random order and merges every node into
    the first of its neighbourhood, which removes a constant share of the
    nodes: the number of turns grows with the logarithm of the graph, also for
    long chains.  A node's neighbourhood is reduced by a map-side minimum, and
    the joins read stored tables, whose busy keys adaptive execution can split.

    Once at most ``small`` links are left, one task merges them all: each turn
    costs several jobs, however few links it has.
    """
    ends = links.toDF("a", "b").where("a is not null and b is not null")
    nodes = ends.select(F.col("a").alias("node")).union(ends.select("b")).distinct()
    edges = stored(ends.where("a <> b").union(ends.where("a <> b").select("b", "a")).distinct())
    merges = []
    while not edges.isEmpty():
        if small and edges.count() <= 2 * small:  # each link stands in both directions
            merges.append(stored(_merged_in_one_task(edges)))
            break
        turn = len(merges)
        first = F.least(F.min(_ranked(turn, F.col("b"))), _ranked(turn, F.col("a")))
        merge = stored(edges.groupBy("a").agg(first["node"].alias("into")))
        merges.append(merge)
        edges = stored(
            edges.join(merge, "a")
            .select(F.col("into").alias("to_a"), F.col("b").alias("a"))
            .join(merge, "a")
            .where(F.col("to_a") != F.col("into"))
            .select(F.col("to_a").alias("a"), F.col("into").alias("b"))
            .distinct()
        )
    if not merges:
        return nodes.select("node", F.col("node").alias("component"))
    roots = merges.pop().toDF("node", "root")
    for merge in reversed(merges):
        roots = stored(
            merge.toDF("start", "node")
            .join(roots, "node", "left")
            .select(F.col("start").alias("node"), F.coalesce("root", "node").alias("root"))
        )
    smallest = stored(roots.groupBy("root").agg(F.min("node").alias("component")))
    named = roots.join(smallest, "root").select("node", "component")
    return nodes.join(named, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
