"""Global row positions without funnelling rows through one task.

A window ``row_number()`` without ``partitionBy`` moves every row into a single
partition. Instead the rows are range-partitioned and sorted in parallel, tagged
with ``monotonically_increasing_id`` (partition index in the upper bits, position
within the partition in the lower 33), and the tagged rows are checkpointed so the
tags are fixed. Per-partition row counts (one row per partition, a bounded table)
give each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subtotals.config import checkpoint_root

_LOW_BITS = 33
_LOW_MASK = (1 << _LOW_BITS) - 1


def with_row_position(df: DataFrame, order, name: str = "row_position") -> DataFrame:
    """Add ``name`` = 1..n following ``order``; ``order`` must be a total order."""
    spark = df.sparkSession
    checkpoint_root(spark)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_rid"), _LOW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0).cast("bigint"),
        ).alias("_offset"),
    )
    joined = tagged.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    position = F.col("_offset") + F.col("_rid").bitwiseAND(F.lit(_LOW_MASK)) + F.lit(1)
    return joined.select(*df.columns, position.cast("bigint").alias(name))
