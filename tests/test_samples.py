"""The reports on small hand-built tables: a worked sample and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import multiset
from subtotals.operators import aggregates, grouping, joins

INVOICE_SCHEMA = "invoice_id long, legal_entity string, counter_party string, rating long, status string, value long"

# A worked sample: 18 invoices with bare counterparty and entity codes.
SAMPLE_INVOICES = [
    (1, "L1", "C1", 1, "ARAP", 10),
    (2, "L2", "C2", 2, "ARAP", 20),
    (3, "L3", "C3", 4, "ACCR", 30),
    (4, "L1", "C4", 6, "ARAP", 40),
    (5, "L2", "C5", 4, "ACCR", 50),
    (6, "L3", "C6", 6, "ACCR", 60),
    (7, "L1", "C1", 2, "ARAP", 10),
    (8, "L2", "C2", 3, "ACCR", 40),
    (9, "L3", "C3", 3, "ACCR", 80),
    (10, "L1", "C4", 5, "ACCR", 100),
    (11, "L2", "C5", 6, "ARAP", 1000),
    (12, "L3", "C6", 4, "ARAP", 80),
    (13, "L1", "C1", 3, "ARAP", 20),
    (14, "L2", "C3", 2, "ACCR", 52),
    (15, "L3", "C3", 4, "ACCR", 35),
    (16, "L1", "C3", 6, "ARAP", 5),
    (17, "L2", "C5", 3, "ACCR", 65),
    (18, "L3", "C6", 5, "ARAP", 65),
]
# The sample's counterparty -> tier lookup (6 rows).
SAMPLE_TIERS = [("C1", 1), ("C2", 2), ("C3", 3), ("C4", 4), ("C5", 5), ("C6", 6)]

# The sample's expected detail report.
SAMPLE_DETAIL = [
    ("L1", "C1", 1, 3, 40, 0),
    ("L1", "C3", 3, 6, 5, 0),
    ("L1", "C4", 4, 6, 40, 100),
    ("L2", "C2", 2, 3, 20, 40),
    ("L2", "C3", 3, 2, 0, 52),
    ("L2", "C5", 5, 6, 1000, 115),
    ("L3", "C3", 3, 4, 0, 145),
    ("L3", "C6", 6, 6, 145, 60),
]
# The sample's expected totals report.
SAMPLE_TOTALS = [
    ("L1", "Total", "Total", 6, 85, 100),
    ("L2", "Total", "Total", 6, 1020, 207),
    ("L3", "Total", "Total", 6, 145, 205),
    ("L1", "C1", "Total", 3, 40, 0),
    ("L1", "C3", "Total", 6, 5, 0),
    ("L1", "C4", "Total", 6, 40, 100),
    ("L2", "C2", "Total", 3, 20, 40),
    ("L2", "C3", "Total", 2, 0, 52),
    ("L2", "C5", "Total", 6, 1000, 115),
    ("L3", "C3", "Total", 4, 0, 145),
    ("L3", "C6", "Total", 6, 145, 60),
    ("Total", "C1", "Total", 3, 40, 0),
    ("Total", "C2", "Total", 3, 20, 40),
    ("Total", "C3", "Total", 6, 5, 197),
    ("Total", "C4", "Total", 6, 40, 100),
    ("Total", "C5", "Total", 6, 1000, 115),
    ("Total", "C6", "Total", 6, 145, 60),
    ("Total", "Total", "1", 3, 40, 0),
    ("Total", "Total", "2", 3, 20, 40),
    ("Total", "Total", "3", 6, 5, 197),
    ("Total", "Total", "4", 6, 40, 100),
    ("Total", "Total", "5", 6, 1000, 115),
    ("Total", "Total", "6", 6, 145, 60),
]

# Made-up edge cases: other and lower-case statuses, a key with two tiers, a
# negative rating, unknown and null keys, null measures, a null tier, an entity
# literally named Total, and a repeated row.
EDGE_INVOICES = [
    (1, "E1", "K1", 2, "ARAP", 10),
    (2, "E1", "K1", 9, "VOID", 500),
    (3, "E1", "K1", 1, "arap", 70),
    (4, "E1", "K2", -3, "ACCR", -5),
    (5, "E2", "K9", 4, "ARAP", 11),
    (6, None, "K1", 5, "ARAP", 100),
    (7, "E2", None, 5, "ARAP", 13),
    (8, "E2", "K3", None, "ACCR", None),
    (9, "E2", "K4", 3, "ARAP", 17),
    (10, "Total", "K3", 1, "ACCR", 4),
    (10, "Total", "K3", 1, "ACCR", 4),
]
EDGE_TIERS = [
    (1, "K1", 1),
    (2, "K2", 10),
    (3, "K2", 2),
    (4, "K3", 1),
    (5, "K4", None),
    (6, "K5", 7),
    (7, None, 8),
]


@pytest.fixture(scope="module")
def sample(spark):
    inv = spark.createDataFrame(SAMPLE_INVOICES, INVOICE_SCHEMA)
    tiers = spark.createDataFrame(SAMPLE_TIERS, "counter_party string, tier long")
    return inv, tiers


@pytest.fixture(scope="module")
def edge(spark):
    inv = spark.createDataFrame(EDGE_INVOICES, INVOICE_SCHEMA)
    tiers = spark.createDataFrame(EDGE_TIERS, "line_no long, counter_party string, tier long")
    return inv, tiers


def test_sample_detail(sample):
    detail = aggregates.detail_report(*sample)
    assert detail.columns == ["legal_entity", "counterparty", "tier", "max_rating", "arap_value", "accr_value"]
    assert multiset(detail.collect()) == multiset(SAMPLE_DETAIL)


def test_sample_totals(sample):
    totals = grouping.totals_report(aggregates.detail_report(*sample))
    assert dict(totals.dtypes)["tier"] == "string"
    assert multiset(totals.collect()) == multiset(SAMPLE_TOTALS)


def test_sample_first_match_equals_all_match_without_duplicate_keys(sample):
    inv, tiers = sample
    ordered = tiers.withColumn("line_no", F.monotonically_increasing_id())
    first = aggregates.first_match_detail_report(inv, ordered, rating_floor=None)
    assert multiset(first.collect()) == multiset(SAMPLE_DETAIL)


def test_edge_detail_defaults(edge):
    detail = aggregates.detail_report(*edge)
    assert multiset(detail.collect()) == multiset(
        [
            ("E1", "K1", 1, 9, 10, 0),
            ("E1", "K2", 2, -3, 0, -5),
            ("E1", "K2", 10, -3, 0, -5),
            ("E2", "K3", 1, None, 0, 0),
            ("Total", "K3", 1, 1, 0, 8),
        ]
    )


def test_edge_totals_defaults_in_report_order(spark, edge):
    raw = grouping.grouping_sets_measures(aggregates.detail_report(*edge))
    ordered = grouping.label_totals(raw.orderBy(*grouping.report_order_columns()))
    rows = [tuple(r) for r in ordered.select("legal_entity", "counterparty", "tier", "max_rating", "arap_value", "accr_value").collect()]
    assert rows == [
        ("E1", "Total", "Total", 9, 10, -10),
        ("E2", "Total", "Total", None, 0, 0),
        ("Total", "Total", "Total", 1, 0, 8),
        ("E1", "K1", "Total", 9, 10, 0),
        ("E1", "K2", "Total", -3, 0, -10),
        ("E2", "K3", "Total", None, 0, 0),
        ("Total", "K3", "Total", 1, 0, 8),
        ("Total", "K1", "Total", 9, 10, 0),
        ("Total", "K2", "Total", -3, 0, -10),
        ("Total", "K3", "Total", 1, 0, 8),
        ("Total", "Total", "1", 9, 10, 8),
        ("Total", "Total", "2", -3, 0, -5),
        ("Total", "Total", "10", -3, 0, -5),
    ]


def test_edge_detail_first_match_floored_keeps_null_entity(edge):
    detail = aggregates.first_match_detail_report(*edge, rating_floor=0)
    assert multiset(detail.collect()) == multiset(
        [
            (None, "K1", 1, 5, 100, 0),
            ("E1", "K1", 1, 9, 10, 0),
            ("E1", "K2", 10, 0, 0, -5),
            ("E2", "K3", 1, 0, 0, 0),
            ("Total", "K3", 1, 1, 0, 8),
        ]
    )


def test_unmatched_reasons(edge):
    rows = joins.unmatched_invoices(*edge).select("invoice_id", "reason").collect()
    assert multiset(rows) == multiset([(5, "no_lookup_row"), (7, "null_key"), (9, "null_tier")])


def test_first_match_join_never_multiplies(edge):
    inv, tiers = edge
    joined = joins.first_match_join(inv, tiers)
    assert joined.count() <= inv.count()
    assert multiset(joined.select("invoice_id", "tier").collect()) == multiset(
        [(1, 1), (2, 1), (3, 1), (4, 10), (6, 1), (8, 1), (10, 1), (10, 1)]
    )


def test_first_match_tiers_keeps_null_first_tier(spark):
    tiers = spark.createDataFrame(
        [(1, "A", None), (2, "A", 5), (3, "B", 4), (4, "B", 4)], "line_no long, counter_party string, tier long"
    )
    rows = joins.first_match_tiers(tiers).collect()
    assert multiset(rows) == multiset([("A", None, 1, 2, 1), ("B", 4, 3, 2, 1)])


def test_cogroup_null_key_is_one_row(edge):
    rows = {r.counter_party: r for r in joins.cogroup_counterparties(*edge).collect()}
    assert rows[None].invoice_rows == 1 and rows[None].tier_rows == 1 and rows[None].tiers == [8]
    assert rows["K2"].tiers == [2, 10]
    assert rows["K4"].tiers == [None]
    assert rows["K5"].invoice_rows == 0 and rows["K5"].value_sum is None
    assert rows["K9"].tier_rows == 0 and rows["K9"].tiers == []


def test_repeated_grouping_set_is_rejected(sample):
    detail = aggregates.detail_report(*sample)
    with pytest.raises(ValueError):
        grouping.totals_report(detail, grouping_sets=[("tier",), ("tier",)])


def test_custom_label_and_sets(sample):
    totals = grouping.totals_report(
        aggregates.detail_report(*sample), grouping_sets=[(), ("tier",)], label="ALL", with_set=True
    )
    rows = {tuple(r[:3]): r for r in totals.collect()}
    assert rows[("ALL", "ALL", "ALL")].arap_value == 1250
    assert rows[("ALL", "ALL", "ALL")].grouping_set == 1
    assert rows[("ALL", "ALL", "5")].accr_value == 115
