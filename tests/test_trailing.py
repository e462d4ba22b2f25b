"""Profiles from stored summaries stay within their error of the exact answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import duck
from subtotals.plans import trailing
from subtotals.sources.stored import merge_deliveries
from subtotals.sources.tables import counterparty_tiers, ledger_invoices

# Every joined row of a group in the year up to each month that the group has rows in.
YEARS_SQL = """
WITH joined AS (
  SELECT CAST(date_trunc('month', timezone('UTC', booked_at)) AS DATE) AS month, legal_entity, CAST(tier AS VARCHAR) AS tier, counter_party, value
  FROM ledger_invoices JOIN counterparty_tiers USING (counter_party)
  WHERE legal_entity IS NOT NULL AND tier IS NOT NULL
), grouped AS (
  SELECT month, 1 AS grouping_set, legal_entity, 'Total' AS tier, counter_party, value FROM joined
  UNION ALL SELECT month, 4, 'Total', tier, counter_party, value FROM joined
), months AS (SELECT DISTINCT month AS booking_month, grouping_set, legal_entity, tier FROM grouped)
SELECT booking_month, grouping_set, legal_entity, tier, COUNT(*), COUNT(DISTINCT counter_party), LIST(value) FILTER (value IS NOT NULL)
FROM months JOIN grouped USING (grouping_set, legal_entity, tier)
WHERE month <= booking_month AND month > booking_month - INTERVAL 12 MONTH
GROUP BY ALL
"""


def near(value, values, q) -> bool:
    if not values:
        return value is None
    below, up_to = sum(v < value for v in values), sum(v <= value for v in values)
    return value in values and below / len(values) <= q + 0.01 and up_to / len(values) >= q - 0.01


@pytest.mark.parametrize("which", ["small", "odd"])
def test_profile_is_near_the_exact_one(spark, tables_small, tables_odd, which):
    tables = tables_small if which == "small" else tables_odd
    exact = {r[:4]: r[4:] for r in duck(tables).execute(YEARS_SQL).fetchall()}
    found = {tuple(r)[:4]: r for r in trailing.trailing_year_profile(spark, tables).collect()}
    assert found.keys() == exact.keys()
    for group, (rows, counterparties, values) in exact.items():
        assert found[group].joined_rows == rows
        assert abs(found[group].counterparties - counterparties) <= 0.05 * counterparties
        assert near(found[group].p50, values, 0.5) and near(found[group].p99, values, 0.99)


def test_later_invoices_are_merged_into_stored_summaries(spark, tables_small, tmp_path):
    feed, tiers = ledger_invoices(spark, tables_small), counterparty_tiers(spark, tables_small)
    middle = feed.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    seen = []

    def refresh(invoices):
        def build(new, _):
            seen.append(new.count())
            return trailing.monthly_summaries(new, tiers)

        return merge_deliveries(invoices, str(tmp_path), trailing.SUMMARY_SCHEMA, build, trailing.merge_summaries)

    refresh(feed.where(F.unix_micros("received_at") <= middle))
    counts = ["booking_month", "grouping_set", "legal_entity", "tier", "joined_rows"]
    merged = refresh(feed).select(*counts).collect()
    assert sum(seen) == feed.count() and len(seen) == 2
    assert sorted(merged, key=repr) == sorted(trailing.monthly_summaries(feed, tiers).select(*counts).collect(), key=repr)
