"""The detail report over current invoices, kept right while restatements arrive on a stream.

Each invoice counts once, with its highest revision. When a higher one arrives, the
report must lose what the older one gave, also if the legal entity or counterparty changed.
So every micro-batch stores signed changes: the new revision's amounts, and the old one's
taken back. A maximum can't be taken back by itself. The changes therefore keep a count of
invoices for each rating, and the largest rating that still has an invoice is the maximum.

A batch looks up older revisions only in those ranges of invoice ids that it has rows for.
Ids rise with time, so most of the stored invoices aren't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from subtotals.functions.measures import status_value
from subtotals.operators.aggregates import keyed_invoices
from subtotals.operators.joins import KEY, usable_tiers
from subtotals.schema import ACCR, ARAP, DETAIL_SCHEMA, DIMENSIONS, LEDGER_INVOICES_SCHEMA, MEASURES
from subtotals.sources.stored import partition_values, read_stored, write_batch

_COLUMNS = ["invoice_id", "revision", "legal_entity", KEY, "rating", "status", "value"]
_RANGE = T.StructField("id_range", T.LongType())
_BATCH = T.StructField("batch_id", T.LongType())
_INVOICES = T.StructType([*(LEDGER_INVOICES_SCHEMA[c] for c in _COLUMNS), _RANGE, _BATCH])
_COUNTS = ["invoices", "arap_value", "accr_value"]
_CHANGES = T.StructType(
    [*(DETAIL_SCHEMA[c] for c in DIMENSIONS), *(T.StructField(c, T.LongType()) for c in ("rating", *_COUNTS))]
)


def signed_changes(before: DataFrame, arrived: DataFrame) -> DataFrame:
    """What ``arrived`` invoices change per legal entity, counterparty and rating.

    ``before`` holds earlier revisions of the same invoices, if any. A revision that
    isn't higher than these changes nothing. Most invoices have one row, so nothing is
    merged before the shuffle, and each invoice's rows are sorted once.
    """
    known = before.select(*_COLUMNS, F.lit(True).alias("known"))
    rows = known.unionByName(arrived.select(*_COLUMNS, F.lit(False).alias("known"))).where("revision is not null")
    newest_first = Window.partitionBy("invoice_id").orderBy(F.desc("revision"), F.desc("known"))
    so_far = newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumns({"place": F.row_number().over(newest_first), "known_so_far": F.count_if("known").over(so_far)})
    added = (F.col("place") == 1) & ~F.col("known")
    taken_back = (F.col("place") > 1) & F.col("known") & (F.col("known_so_far") == 1)
    signed = placed.withColumn("sign", F.when(added, 1).when(taken_back, -1)).where("sign is not null")

    def total(value):
        return F.coalesce(F.sum(F.col("sign") * value), F.lit(0).cast("bigint"))

    changes = keyed_invoices(signed).groupBy("legal_entity", KEY, "rating").agg(
        F.sum("sign").alias("invoices"),
        total(status_value(ARAP)).alias("arap_value"),
        total(status_value(ACCR)).alias("accr_value"),
    )
    return changes.where(" or ".join(f"{c} <> 0" for c in _COUNTS))


def start_current_detail_report(
    invoices: DataFrame, tiers: DataFrame, table_path: str, checkpoint: str, range_bits: int = 27, trigger: dict | None = None
) -> StreamingQuery:
    """Store what each micro-batch changes in the detail report over current invoices.

    ``range_bits``: stored invoices are kept in ranges of two to the power of so many ids.
    A batch that runs again after a stop replaces what it wrote.
    """
    stored = f"{table_path}/invoices"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*_COLUMNS, F.shiftright("invoice_id", range_bits).alias(_RANGE.name))
        write_batch(rows, stored, batch_id, _RANGE.name)
        ranges = partition_values(spark, f"{stored}/batch_id={batch_id}", _RANGE)
        kept = read_stored(spark, stored, _INVOICES).where(F.col(_RANGE.name).isin(ranges))
        arrived = kept.where(F.col("batch_id") == batch_id)
        before = kept.where(F.col("batch_id") < batch_id).join(arrived.select("invoice_id"), "invoice_id", "left_semi")
        tiered = signed_changes(before, arrived).join(usable_tiers(tiers), KEY).withColumnRenamed(KEY, "counterparty")
        write_batch(tiered.select(*_CHANGES.fieldNames()), f"{table_path}/changes", batch_id)

    return (
        invoices.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .queryName("current_detail_report")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_current_detail_report(spark: SparkSession, table_path: str) -> DataFrame:
    """The detail report over current invoices as of the latest processed batch.

    A row whose last invoice was taken back is gone.
    """
    changes = read_stored(spark, f"{table_path}/changes", _CHANGES)
    by_rating = changes.groupBy(*DIMENSIONS, "rating").agg(*(F.sum(c).alias(c) for c in _COUNTS))
    report = by_rating.groupBy(*DIMENSIONS).agg(
        F.max(F.when(F.col("invoices") > 0, F.col("rating"))).alias("max_rating"), *(F.sum(c).alias(c) for c in _COUNTS)
    )
    return report.where("invoices > 0").select(*DIMENSIONS, *MEASURES)
