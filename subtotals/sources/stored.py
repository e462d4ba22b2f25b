"""Parquet tables that jobs keep and add to.

Each kind of table is repeated safely by writing a whole folder again:

- *batches*: a micro-batch overwrites its own folder ``batch_id=<n>``, so a batch that
  runs again after a stop replaces what it wrote before;
- *partitions*: only the partitions (days, for example) among the new rows are replaced;
- *versions*: a keyed table is written whole to ``through=<microseconds>``, named by the
  last delivery in it. Readers take the newest folder that Spark finished (``_SUCCESS``).
  Older ones stay until you delete them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subtotals.sources.storage import finished_folders, path_exists

_VERSION = "through="


def write_batch(rows: DataFrame, path: str, batch_id: int, partition: str | None = None) -> None:
    """Write the rows of one micro-batch, in place of an earlier try; by ``partition``, if given.

    Each task writes its own rows, so ``partition`` should have few values in a task.
    """
    writer = rows.write.mode("overwrite")
    (writer.partitionBy(partition) if partition else writer).parquet(f"{path}/batch_id={batch_id}")


def write_partitions(rows: DataFrame, path: str, column: str) -> None:
    """Write ``rows``, replacing the partitions of ``column`` that they belong to."""
    by_value = rows.hint("rebalance", column)
    by_value.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of the batches or partitions under ``path``; none before the first write."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def partition_values(spark: SparkSession, path: str, column: T.StructField) -> list:
    """The values that a table is partitioned by, such as the days in it."""
    return [r[0] for r in read_stored(spark, path, T.StructType([column])).distinct().collect()]


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Arrival time (in microseconds) of the last delivery in the stored table."""
    names = finished_folders(spark, path)
    return max((int(n.removeprefix(_VERSION)) for n in names if n.startswith(_VERSION)), default=None)


def merge_deliveries(
    deliveries: DataFrame, path: str, schema: T.StructType, build: Callable[[DataFrame, int], DataFrame], fold: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge deliveries later than those in the stored table, and return the table.

    ``build`` makes the new rows from them (it also gets the version's number) and ``fold``
    keeps one row per key of new and stored rows. Merging again changes nothing. Run it on
    complete deliveries: one that shows up late, with an earlier ``received_at``, is not
    looked for.
    """
    spark = deliveries.sparkSession
    through = latest_version(spark, path)
    arrival = F.coalesce(F.unix_micros("received_at"), F.lit(0))
    new = deliveries if through is None else deliveries.where(F.col("received_at") > F.timestamp_micros(F.lit(through)))
    last = new.agg(F.max(arrival)).first()[0]
    if last is not None:
        rows = build(new, last)
        if through is not None:
            rows = rows.unionByName(spark.read.schema(schema).parquet(f"{path}/{_VERSION}{through}"))
        fold(rows).select(*schema.fieldNames()).write.mode("overwrite").parquet(f"{path}/{_VERSION}{last}")
        through = last
    if through is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{_VERSION}{through}")
