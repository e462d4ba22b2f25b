"""Running totals equal plain sums, also when one group spans many partitions."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from subtotals.operators.running import running_totals
from subtotals.plans.statements import open_value_by_age, statement_pages
from subtotals.schema import LEDGER_INVOICES_SCHEMA


@pytest.fixture
def many_partitions(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_a_group_over_many_partitions(spark, many_partitions):
    draw = random.Random(5)
    groups = ["hot"] * 300 + [None] * 40 + ["a", "b", "zz"] * 5
    rows = [(g, i, draw.choice([None, *range(-9, 10)])) for i, g in enumerate(groups)]
    table = spark.createDataFrame(draw.sample(rows, len(rows)), "g string, i int, v long")
    result = running_totals(table, ("g",), ("i",), {"total": F.col("v")})
    expected = []
    for group in set(groups):
        members = [r for r in rows if r[0] == group]
        totals = accumulate(r[2] or 0 for r in members)
        expected += [(*r, n, t) for n, (r, t) in enumerate(zip(members, totals), 1)]
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(expected, key=repr)


def test_pages_of_one_long_account(spark, many_partitions):
    instant = "timestamp_seconds(id div 7)"
    columns = ["id", "1", "'E'", "'C'", "1L", "if(id % 3 = 0, 'ARAP', 'ACCR')", "id", instant, instant]
    feed = spark.range(1, 1051).selectExpr(*[f"{c} as {n}" for c, n in zip(columns, LEDGER_INVOICES_SCHEMA.fieldNames())])
    pages = statement_pages(feed.union(feed)).orderBy("page").collect()
    assert [len(p.invoices) for p in pages] == [100] * 10 + [50]
    assert [i.invoice_id for p in pages for i in p.invoices] == list(range(1, 1051))
    assert pages[-1].arap_closing == sum(range(3, 1051, 3))
    assert pages[-1].accr_closing + pages[-1].arap_closing == sum(range(1051))


def test_credit_pays_the_oldest_first(spark):
    def invoices(*booked):
        rows = [(i, 1, "E", "C", None, "ARAP", value, day) for i, (day, value) in enumerate(booked)]
        table = spark.createDataFrame(rows, "invoice_id long, revision int, legal_entity string, counter_party string, rating long, status string, value long, day int")
        return table.selectExpr("*", "timestamp_seconds(day * 86400L) as booked_at", "timestamp_seconds(0) as received_at").drop("day")

    def ages(*booked):
        return tuple(open_value_by_age(invoices(*booked)).first())[2:]

    assert ages((0, 50), (20, 40), (50, 30), (70, 20), (100, 10)) == (30, 30, 40, 50, 0)
    assert ages((0, 50), (20, 40), (50, 30), (100, -60)) == (0, 30, 30, 0, 0)
    assert ages((0, 50), (100, -60)) == (0, 0, 0, 0, 10)
    assert ages((100, -1), (100, 0)) == (0, 0, 0, 0, 1)
