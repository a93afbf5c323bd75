"""Ordered patterns in user events: what a view led to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigledger.operators.ordered import with_last_before

MICROS_PER_HOUR = 3_600_000_000


def _with_next(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Add ``last``: the user's first of ``others`` later than the row, both placed by ``micros``."""
    # Times count backward, so the next event becomes the last one before, and half a step keeps equal times apart.
    backward = others.withColumn("place", -2 * F.col("micros")).drop("micros")
    return with_last_before(rows.withColumn("place", -2 * F.col("micros") - 1), backward, "user_id", "place").drop("place")


def view_to_purchase_paths(events: DataFrame, hours: int = 24) -> DataFrame:
    """Every view with the user's next click, and the first purchase after that click, if they come within ``hours`` of the view.

    Other events in between don't matter, and one click can serve several views.  Events at the very
    same time are not later.  Repeated events count once; events without time, user or type are left out.
    """
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', ts)")
    known = events.where("ts is not null and user_id is not null").select("event_id", "user_id", "ts", "event_type", micros.alias("micros"))

    def of_type(kind: str) -> DataFrame:
        return known.where(F.col("event_type") == kind).drop("event_type")

    clicks = _with_next(of_type("click").drop("event_id").distinct(), of_type("purchase").drop("event_id").distinct())
    clicks = clicks.select("user_id", "micros", F.col("ts").alias("clicked_at"), F.col("last.ts").alias("purchased_at"))
    paths = _with_next(of_type("view").distinct(), clicks)
    until = F.col("ts") + F.expr(f"interval {hours} hours")
    return paths.select(
        "event_id",
        "user_id",
        F.col("ts").alias("viewed_at"),
        F.when(F.col("last.clicked_at") <= until, F.col("last.clicked_at")).alias("clicked_at"),
        F.when(F.col("last.purchased_at") <= until, F.col("last.purchased_at")).alias("purchased_at"),
    )
