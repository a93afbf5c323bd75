"""Running totals and last-value lookups along an order, however many rows one key holds.

A window over a whole key would put all of its rows into one task.  Here rows
are sorted into ranges first; windows run inside a range, and what a key's
earlier ranges add up to (one row for each key and range) is carried over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigledger.sources.storage import stored


def in_ranges(rows: DataFrame, *order: str) -> DataFrame:
    """The stored rows with ``part``, the number of their range: a range's rows all stand before those of the next."""
    return stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))


def with_running(
    rows: DataFrame,
    key: str,
    order: list[str],
    sums: dict[str, Column] | None = None,
    highest: dict[str, Column] | None = None,
    before: bool = False,
) -> DataFrame:
    """Add running totals (``sums``) and running maxima (``highest``) per ``key`` to rows that ``in_ranges`` sorted by key and order.

    Each column covers the key's rows up to the current one, or with ``before`` those before it.  Sums keep the type of
    what they add, which must hold them, and are 0 where nothing is added; maxima ignore null.  ``key`` must not be null.
    """
    sums, highest = sums or {}, highest or {}
    rows = rows.withColumns({f"_{name}": column for name, column in {**sums, **highest}.items()})
    here = Window.partitionBy(key, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    steps = [(name, F.sum) for name in sums] + [(name, F.max) for name in highest]
    totals = rows.groupBy(key, "part").agg(*(step(f"_{name}").alias(name) for name, step in steps))
    carried = totals.select(key, "part", *(step(name).over(earlier).alias(f"_carried_{name}") for name, step in steps))
    kinds = dict(rows.dtypes)

    def joined(name: str, step) -> Column:
        local, rest = step(f"_{name}").over(here), F.col(f"_carried_{name}")
        if name in highest:
            return F.greatest(local, rest)
        kind = kinds[f"_{name}"]
        return (F.coalesce(local.cast(kind), F.lit(0).cast(kind)) + F.coalesce(rest.cast(kind), F.lit(0).cast(kind))).cast(kind)

    helpers = [f"_{name}" for name, _ in steps] + [f"_carried_{name}" for name, _ in steps]
    return rows.join(carried, [key, "part"]).withColumns({name: joined(name, step) for name, step in steps}).drop(*helpers)


def with_last_before(rows: DataFrame, others: DataFrame, key: str, at: str) -> DataFrame:
    """Add ``last``: of the ``others`` with the row's ``key``, the one with the largest ``at`` that is not above the row's.

    ``last`` is a struct of all columns of ``others`` but the key, null if there is none; of equal ``at`` the largest struct
    counts.  Rows with a null ``key`` or ``at`` find nothing.
    """
    found = F.struct(at, *(c for c in others.columns if c not in (key, at)))
    usable = F.col(key).isNotNull() & F.col(at).isNotNull()
    left = rows.where(usable).select(key, at, F.lit(1).alias("turn"), F.struct("*").alias("row"))
    right = others.where(usable).select(key, at, F.lit(0).alias("turn"), found.alias("found"))
    both = in_ranges(left.unionByName(right, allowMissingColumns=True), key, at, "turn")
    matched = with_running(both, key, [at, "turn"], highest={"last": F.col("found")}).where("turn = 1").select("row.*", "last")
    return matched.unionByName(rows.where(~usable), allowMissingColumns=True)
