"""Stored tables refreshed from the feed by what arrived since the last run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subtotals.config import work_dir
from subtotals.functions.dates import utc_date
from subtotals.operators.aggregates import detail_report, reaggregate
from subtotals.operators.dedup import current_invoices
from subtotals.schema import DETAIL_SCHEMA, DIMENSIONS, LEDGER_INVOICES_SCHEMA
from subtotals.sources.stored import merge_deliveries, partition_values, read_stored, write_partitions
from subtotals.sources.tables import counterparty_tiers, ledger_invoices

RECEIVED_DATE = T.StructField("received_date", T.DateType())


def merge_days(invoices: DataFrame, tiers: DataFrame, path: str) -> None:
    """Add the detail report of each UTC received date that the table at ``path`` lacks.

    A date is a partition of the table, written whole, so merging it again changes
    nothing. All missing dates take one pass over the feed. Run it on complete days: rows
    that reach a merged date later are not looked for.
    """
    merged = partition_values(invoices.sparkSession, path, RECEIVED_DATE)
    dated = invoices.withColumn("received_date", utc_date(F.col("received_at")))
    missing = dated.where(F.col("received_date").isNull() | ~F.col("received_date").isin(merged))
    write_partitions(detail_report(missing, tiers, extra_keys=("received_date",)), path, "received_date")


def merged_detail_report(spark: SparkSession, path: str) -> DataFrame:
    """The detail report over all merged dates: maximum of maxima and sum of sums."""
    return reaggregate(read_stored(spark, path, DETAIL_SCHEMA), DIMENSIONS)


def incremental_detail_merge(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Refresh a stored detail report from the feed, one batch per UTC received date.

    With a ``store_path`` kept between runs only new dates are merged. Returns the stored
    table, which equals the detail report over the feed.
    """
    path = store_path or work_dir(spark, "incremental_detail_merge")
    merge_days(ledger_invoices(spark, tables_dir), counterparty_tiers(spark, tables_dir), path)
    return merged_detail_report(spark, path)


def current_invoice_table(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge the feed into a table of one row per invoice: its highest revision.

    With a ``store_path`` kept between runs only rows received since the last one are
    merged into the stored table.
    """
    path = store_path or work_dir(spark, "current_invoices")
    feed = ledger_invoices(spark, tables_dir)
    return merge_deliveries(feed, path, LEDGER_INVOICES_SCHEMA, lambda new, _: new, current_invoices)
