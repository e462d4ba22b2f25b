"""Readers for the three input tables.

Each reader selects the declared columns by name, so a scan reads only what the
query uses (Catalyst prunes further) and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subtotals.schema import (
    COUNTERPARTY_TIERS_SCHEMA,
    CSV_EXTRACTS_SCHEMA,
    LEDGER_INVOICES_SCHEMA,
)


def _read(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def ledger_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice feed: one row per delivered invoice record, copies and revisions kept."""
    return _read(spark, tables_dir, "ledger_invoices", LEDGER_INVOICES_SCHEMA)


def counterparty_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tier lookup extract: one row per line of the tier file."""
    return _read(spark, tables_dir, "counterparty_tiers", COUNTERPARTY_TIERS_SCHEMA)


def csv_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV files, one row per file with its whole text in ``body``."""
    return _read(spark, tables_dir, "csv_extracts", CSV_EXTRACTS_SCHEMA)
