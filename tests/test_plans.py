"""Physical plan shape: pruned scans, pushed filters, one expansion, no Python, no pair explosions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from subtotals.functions.dates import utc_date
from subtotals.operators.aggregates import detail_report
from subtotals.plans import csv_jobs, feed, reports
from subtotals.plans.history import report_history
from subtotals.schema import LEDGER_INVOICES_SCHEMA
from subtotals.streaming.current_report import signed_changes


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detail_report_pre_aggregates_and_prunes(spark, tables_small):
    text = plan(reports.detail_report(spark, tables_small))
    assert "invoice_id" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(counter_party), IsNotNull(legal_entity)]" in text
    assert "partial_max(rating" in text
    assert "Python" not in text
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "legal_entity" in exchanges[0]


def test_totals_report_expands_once(spark, tables_small):
    text = plan(reports.totals_report(spark, tables_small))
    assert text.count("Expand [") == 1
    assert "Python" not in text


def test_groups_by_month_are_added_up_once(spark, tables_small):
    text = plan(reports.monthly_detail_report(spark, tables_small))
    assert text.count("HashAggregate(keys=[booking_month") == 2  # in part, then whole


def test_monthly_totals_add_the_detail_up_once(spark, tables_small):
    text = plan(reports.monthly_totals_report(spark, tables_small))
    assert text.count("HashAggregate(keys=[booking_month") == 4  # the detail, then its totals


def test_groups_by_arrival_are_added_up_once(spark, tables_small):
    invoices = feed.ledger_invoices(spark, tables_small).withColumn("received_date", utc_date(F.col("received_at")))
    text = plan(detail_report(invoices, feed.counterparty_tiers(spark, tables_small), extra_keys=("received_date",)))
    assert text.count("HashAggregate(keys=[received_date") == 2


def test_stream_sorts_the_revisions_of_an_invoice_once(spark, tables_small):
    invoices = feed.ledger_invoices(spark, tables_small)
    text = plan(signed_changes(invoices.where("revision = 1"), invoices))
    assert "SortAggregate" not in text  # sorts before the shuffle and after it
    assert text.count("Exchange hashpartitioning(invoice_id") == 1
    assert text.count("Sort [invoice_id") == 1


def test_history_takes_more_tasks_for_more_accounts(spark):
    first, later = (dt.datetime(2025, 1, day, 12, tzinfo=dt.timezone.utc) for day in (1, 3))
    rows = [(n, 1, "LE1", f"CP{n}", 3, "ARAP", 10, first, first) for n in range(40)]
    rows += [(n, 2, "LE1", f"CP{n}", 2, "ARAP", 7, first, later) for n in range(40)]
    invoices = spark.createDataFrame(rows, LEDGER_INVOICES_SCHEMA)
    tiers = spark.createDataFrame([(f"CP{n}", 1, n) for n in range(40)], "counter_party string, tier long, line_no long")
    found = report_history(invoices, tiers, task_rows=10).withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in found}) > 5
    days = (first.date(), later.date())
    assert sorted(tuple(r)[1:-1] for r in found) == sorted(
        (f"CP{n}", 1, *run) for n in range(40) for run in ((*days, 3, 10, 0), (days[1], None, 2, 7, 0))
    )


def test_csv_parsing_stays_in_the_jvm(spark, tables_small):
    files = csv_jobs.csv_extracts(spark, tables_small)
    for parsed in (csv_jobs.parsed_invoices(files), csv_jobs.csv_extract_summary(spark, tables_small)):
        text = plan(parsed)
        assert text.count("Scan parquet") == 1
        assert "Python" not in text
        assert "regexp_extract_all" in text


LAZY = [
    "detail_report", "totals_report", "detail_report_first_match", "totals_report_first_match",
    "entity_tier_subtotals", "monthly_detail_report", "top_counterparties_by_arap", "report_reconciliation",
    "report_csv_lines", "joined_invoices", "first_match_tiers", "first_match_join", "unmatched_invoices",
    "tier_conflicts", "counterparty_cogroup", "status_columns", "keyed_invoices", "floored_max_rating",
    "status_sums_by_entity", "invoice_quality_checks", "repeated_invoice_rows", "deduplicated_invoices",
    "current_invoices", "restated_invoices", "detail_report_current", "totals_report_current",
    "restatement_impact", "status_values", "near_miss_counterparties", "hot_counterparties",
    "approx_counterparties_per_entity", "approx_value_quantiles_by_status", "sampled_totals_estimate",
    "arrival_lateness", "report_coverage", "monthly_totals_report", "lookup_quality_checks",
    "csv_invoice_records", "csv_invoice_rejects", "csv_tier_records", "csv_tier_rejects", "csv_extract_summary",
    "report_version_differences", "counterparty_tier_history", "detail_report_as_booked",
]


@pytest.mark.parametrize("name", LAZY)
def test_no_pair_explosion_or_python(spark, tables_small, name):
    module = next(m for m in (reports, feed, csv_jobs) if hasattr(m, name))
    text = plan(getattr(module, name)(spark, tables_small))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "Python" not in text
    assert "LocalTableScan" not in text
