"""Redeliveries and restatements of the invoice feed.

A redelivery repeats a row identically; a restatement is a higher ``revision`` of
the same ``invoice_id``. Every operator here is an aggregation that Spark combines
map-side, so only one row per key and task crosses a shuffle; none sorts a whole
key group with a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicated_invoices(invoices: DataFrame) -> DataFrame:
    """Each distinct row once, comparing every column (nulls equal, text exact)."""
    return invoices.distinct()


def repeated_invoice_rows(invoices: DataFrame) -> DataFrame:
    """Distinct rows that occur two or more times, with their number of ``copies``."""
    cols = list(invoices.columns)
    return (
        invoices.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def current_invoices(invoices: DataFrame, key: str = "invoice_id", version: str = "revision") -> DataFrame:
    """One row per ``key``: its row with the highest ``version``.

    ``max_by`` keeps, per key, the whole row of the highest version and merges
    partial results, so redelivered copies collapse and a lower revision never
    replaces a higher one, whatever the arrival order. Rows sharing key and version
    are identical, so the pick among them is immaterial.
    """
    cols = list(invoices.columns)
    latest = invoices.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_row"))
    return latest.select("_row.*")


def restated_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices with two or more revisions, comparing their first and latest versions.

    One aggregation per invoice: the set of its revision numbers (at most a few per
    invoice) gives the count, and ``min_by`` / ``max_by`` give the status and value of
    its lowest and highest revision. Copies of a revision are identical, so they
    do not change either pick. ``status_changed`` treats null as a value.
    """
    per_invoice = invoices.groupBy("invoice_id").agg(
        F.size(F.collect_set("revision")).cast("bigint").alias("revisions"),
        F.min_by(F.struct("status", "value"), "revision").alias("first"),
        F.max_by(F.struct("status", "value"), "revision").alias("last"),
    )
    return per_invoice.where(F.col("revisions") >= 2).select(
        "invoice_id",
        "revisions",
        F.col("first.status").alias("first_status"),
        F.col("last.status").alias("last_status"),
        F.col("first.value").alias("first_value"),
        F.col("last.value").alias("last_value"),
        (F.col("last.value") - F.col("first.value")).alias("value_change"),
        (~F.col("first.status").eqNullSafe(F.col("last.status"))).alias("status_changed"),
    )
