"""Rigs linked through shared payout addresses, grouped into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigledger.operators.components import connected_components

SMALL_GRAPH = 200_000  # links between rigs that one task can merge in a second and some ten MB


def connected_rig_labels(edges: DataFrame) -> DataFrame:
    """(rig_id, label): the smallest rig id of each rig's connected component.

    ``edges`` holds (rig_id, address) pairs.  Each rig is linked to the first rig of each of its addresses, so
    addresses that only one rig uses add nothing to the graph.
    """
    first = edges.groupBy("address").agg(F.min("rig_id").alias("first"))
    return connected_components(edges.join(first, "address").select("rig_id", "first"), SMALL_GRAPH).toDF("rig_id", "label")


def wallet_rig_groups(payouts: DataFrame) -> DataFrame:
    """Per rig: its group (smallest rig id of the component), the group size and its address count."""
    pairs = payouts.where(F.col("rig_id").isNotNull() & F.col("address").isNotNull()).select("rig_id", "address")
    edges = pairs.distinct()
    labels = connected_rig_labels(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    addresses = edges.groupBy("rig_id").agg(F.count(F.lit(1)).alias("addresses"))
    return (
        labels.join(sizes, "label")
        .join(addresses, "rig_id")
        .select("rig_id", F.col("label").alias("group_id"), "group_size", "addresses")
    )
