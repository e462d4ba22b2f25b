"""Each job with a plain-SQL statement gives the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from conftest import duck, multiset, sql_rows
from subtotals.plans import feed, history, reports, rollforward, statements

PAIRS = [
    (module, name)
    for module in (reports, feed, history, rollforward, statements)
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(module, name[: -len("_SQL")].lower())
]


def test_every_statement_has_a_job():
    assert len(PAIRS) >= 30


@pytest.mark.parametrize("module,name", PAIRS, ids=[n for _, n in PAIRS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_statement(spark, tables_small, tables_odd, module, name, which):
    tables = tables_small if which == "small" else tables_odd
    job = getattr(module, name[: -len("_SQL")].lower())
    df = job(spark, tables)
    got = multiset(df.collect())
    expected = sql_rows(duck(tables), getattr(module, name), df.columns)
    assert got == expected
