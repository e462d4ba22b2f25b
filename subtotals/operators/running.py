"""Running totals within groups of any size.

A window over a whole group sorts it in one task, which a counterparty with a third of all
invoices would overload. Here the rows are range-partitioned by group and order, so that such
a group is spread over many partitions. Each partition adds up its own part, and what a
group's earlier partitions held is added to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtotals.config import checkpoint_root

_PART = "_part"


def running_totals(rows: DataFrame, keys, order, totals: dict[str, Column], position: str = "position") -> DataFrame:
    """Add each row's ``position`` (from 1) in its group and the sums of ``totals`` up to it.

    ``order`` must order the rows of a group totally. Null is a key of its own; a null
    amount adds nothing. The partitioned rows are checkpointed, since two steps must see
    them in the same partitions.
    """
    checkpoint_root(rows.sparkSession)
    amounts = {position: F.lit(1).cast("long"), **totals}
    names = {name: f"_{name}_amount" for name in amounts}
    measured = rows.select("*", *[F.coalesce(a, F.lit(0)).cast("long").alias(names[n]) for n, a in amounts.items()])
    parted = measured.repartitionByRange(*keys, *order).withColumn(_PART, F.spark_partition_id()).checkpoint()

    in_part = Window.partitionBy(_PART, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = parted.select(*rows.columns, _PART, *[F.sum(a).over(in_part).alias(n) for n, a in names.items()])

    # Only the first group of a partition can have begun in an earlier one, so `earlier` has
    # one row for each partition at most and is safe to broadcast.
    before = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    sums = parted.groupBy(_PART, *keys).agg(*[F.sum(a).alias(a) for a in names.values()])
    earlier = sums.select(_PART, *keys, *[F.sum(a).over(before).alias(a) for a in names.values()]).where(
        F.col(names[position]).isNotNull()
    )
    same_group = F.col(f"w.{_PART}") == F.col(f"e.{_PART}")
    for key in keys:
        same_group &= F.col(f"w.{key}").eqNullSafe(F.col(f"e.{key}"))
    joined = within.alias("w").join(F.broadcast(earlier.alias("e")), same_group, "left")
    return joined.select(
        *[f"w.{c}" for c in rows.columns],
        *[(F.col(f"w.{n}") + F.coalesce(F.col(f"e.{a}"), F.lit(0))).alias(n) for n, a in names.items()],
    )
