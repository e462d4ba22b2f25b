"""Properties of the reports on generated tables, checked against plain Python."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import multiset
from subtotals.operators import aggregates, dedup, grouping, joins

INVOICE_SCHEMA = "invoice_id long, legal_entity string, counter_party string, rating long, status string, value long"
TIER_SCHEMA = "counter_party string, tier long, line_no long"

texts = st.sampled_from(["A", "B", "a", " A", "Total", ""]) | st.none()
statuses = st.sampled_from(["ARAP", "ACCR", "OPEN", "arap", "ACCR "]) | st.none()
numbers = st.integers(-5, 9) | st.none()
invoice_rows = st.lists(
    st.tuples(st.integers(1, 6), texts, texts, numbers, statuses, st.integers(-1000, 1000) | st.none()),
    max_size=25,
)
tier_rows = st.lists(st.tuples(texts, st.integers(1, 4) | st.none()), max_size=8)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _detail_brute(invoices, tiers):
    groups = defaultdict(list)
    for _, le, cp, rating, status, value in invoices:
        if le is None or cp is None:
            continue
        for tcp, tier, _ in tiers:
            if tcp == cp and tier is not None:
                groups[(le, cp, tier)].append((rating, status, value))
    out = []
    for (le, cp, tier), rows in groups.items():
        ratings = [r for r, _, _ in rows if r is not None]
        arap = sum(v for _, s, v in rows if s == "ARAP" and v is not None)
        accr = sum(v for _, s, v in rows if s == "ACCR" and v is not None)
        out.append((le, cp, tier, max(ratings) if ratings else None, arap, accr))
    return out


def _tables(spark, invoices, tiers):
    tier_rows_numbered = [(cp, tier, i) for i, (cp, tier) in enumerate(tiers)]
    inv = spark.createDataFrame(invoices, INVOICE_SCHEMA)
    tie = spark.createDataFrame(tier_rows_numbered, TIER_SCHEMA)
    return inv, tie, tier_rows_numbered


@SETTINGS
@given(invoices=invoice_rows, tiers=tier_rows)
def test_detail_matches_brute_force(spark, invoices, tiers):
    inv, tie, numbered = _tables(spark, invoices, tiers)
    assert multiset(aggregates.detail_report(inv, tie).collect()) == multiset(_detail_brute(invoices, numbered))


@SETTINGS
@given(invoices=invoice_rows, tiers=tier_rows)
def test_every_grouping_set_adds_up_to_the_detail(spark, invoices, tiers):
    inv, tie, _ = _tables(spark, invoices, tiers)
    detail = aggregates.detail_report(inv, tie)
    raw = grouping.grouping_sets_measures(detail)
    whole = detail.agg(F.max("max_rating"), F.sum("arap_value"), F.sum("accr_value")).collect()[0]
    per_set = raw.groupBy("grouping_set").agg(F.max("max_rating"), F.sum("arap_value"), F.sum("accr_value"))
    for row in per_set.collect():
        assert tuple(row[1:]) == tuple(whole)


@SETTINGS
@given(invoices=invoice_rows, tiers=tier_rows)
def test_first_match_join_never_adds_rows_and_repartitioning_changes_nothing(spark, invoices, tiers):
    inv, tie, _ = _tables(spark, invoices, tiers)
    joined = joins.first_match_join(inv, tie)
    assert joined.count() <= inv.count()
    detail = aggregates.detail_report(inv, tie)
    shuffled = aggregates.detail_report(inv.repartition(7), tie.repartition(3))
    assert multiset(detail.collect()) == multiset(shuffled.collect())


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 4), st.integers(1, 3), statuses, numbers), max_size=20))
def test_current_invoices_takes_highest_revision(spark, rows):
    data = [(i, rev, "L", "C", 1, s, v) for i, rev, s, v in rows]
    # Rows sharing invoice and revision are identical copies, as in the feed.
    first = {}
    for r in data:
        first.setdefault((r[0], r[1]), r)
    data = [first[(r[0], r[1])] for r in data]
    df = spark.createDataFrame(
        data, "invoice_id long, revision int, legal_entity string, counter_party string, rating long, status string, value long"
    )
    expected = {}
    for r in data:
        if r[0] not in expected or r[1] > expected[r[0]][1]:
            expected[r[0]] = r
    assert multiset(dedup.current_invoices(df).collect()) == multiset(expected.values())
