"""Value that moves between tiers when delivered tier files replace the lookup."""

from __future__ import annotations

from pyspark.sql import functions as F

from subtotals.plans import csv_jobs, reports


def test_moves_between_tiers(spark):
    values = [("stays", 1), ("moves", 2), ("moves", 2), ("leaves", 4), ("enters", 8), ("Moves", 16), (None, 32), ("never", 64)]
    rows = [(c, v, "ARAP", 1) for c, v in values] + [("moves", None, "ACCR", 1), ("stays", 5, "ACCR", 1), ("stays", 9, "arap", 1)]
    invoices = spark.createDataFrame(rows, "counter_party string, value long, status string, rating long")
    lookup = [("stays", 1, 1), ("moves", 1, 2), ("moves", 7, 3), ("leaves", 1, 4), ("no invoices", 5, 5), ("never", None, 6)]
    tiers = spark.createDataFrame(lookup, "counter_party string, tier long, line_no long")
    files = [("moves", 3, 2, 10), ("moves", 2, 3, 10), ("moves", 9, 9, 5), ("leaves", None, 1, 10), ("leaves", 1, 1, 5), ("enters", 2, 1, 1)]
    listed = spark.createDataFrame(files, "counter_party string, tier long, extract_id long, day int").select(
        "counter_party", "tier", "extract_id", F.expr("timestamp_seconds(day)").alias("received_at")
    )
    moves = {tuple(r) for r in csv_jobs.value_by_tier_change(invoices, tiers, listed).collect()}
    assert moves == {(1, 1, 1, 1, 5), (1, 2, 1, 4, 0), (1, None, 1, 4, 0), (None, 2, 1, 8, 0)}


def test_old_tiers_add_up_to_the_first_match_report(spark, tables_small):
    moved = csv_jobs.tier_change_impact(spark, tables_small).where("old_tier is not null")
    by_tier = moved.groupBy(F.col("old_tier").cast("string")).agg(F.sum("arap_value"), F.sum("accr_value"))
    totals = reports.totals_report_first_match(spark, tables_small)
    expected = totals.where("legal_entity = 'Total' and counterparty = 'Total'").select("tier", "arap_value", "accr_value")
    assert sorted(map(tuple, by_tier.collect())) == sorted(map(tuple, expected.collect()))
