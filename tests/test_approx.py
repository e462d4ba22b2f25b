"""Approximate answers against exact ones, within their stated bounds."""

from __future__ import annotations

import pytest
from subtotals.sources.tables import counterparty_tiers, ledger_invoices


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, tables_small, tables_odd):
    return tables_small if request.param == "small" else tables_odd


def test_sampling_unit_is_the_callers_choice(spark, tables_small):
    from subtotals.plans import feed

    for unit, name in (("row", "row"), ("file", "cluster")):
        est = feed.sampled_totals_estimate(spark, tables_small, fraction=1.0, unit=unit)
        assert {r.sampling_unit for r in est.select("sampling_unit").distinct().collect()} == {name}
    with pytest.raises(ValueError):
        feed.sampled_totals_estimate(spark, tables_small, unit="table")
