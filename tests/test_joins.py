"""Joins of invoices whose counterparty holds most rows, without a broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import multiset
from subtotals.operators import joins

TIERS = [("HOT", 1, 1), ("HOT", 2, 2), ("GONE", None, 3), *[(f"K{i}", i, 10 + i) for i in range(1, 50)]]


@pytest.fixture()
def no_broadcast(spark):
    # With AQE off, each shuffle partition is one task, which the test can see.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("hot", ["HOT", "GONE", None])
def test_no_task_gets_a_hot_counterparty_whole(no_broadcast, hot):
    spark = no_broadcast
    key = F.when(F.col("id") % 10 < 8, F.lit(hot)).otherwise(F.concat(F.lit("K"), F.col("id") % 50))
    invoices = spark.range(20_000).select(F.col("id").alias("invoice_id"), key.alias("counter_party"))
    tiers = spark.createDataFrame(TIERS, "counter_party string, tier long, line_no long")
    join = joins.first_match_join if hot == "HOT" else joins.unmatched_invoices
    joined = join(invoices, tiers)
    per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) >= 16_000
    assert max(per_task) <= 2 * sum(per_task) / 4


def test_salted_joins_keep_copies_and_every_reason(no_broadcast):
    spark = no_broadcast
    invoices = spark.createDataFrame(
        [(1, "HOT"), (1, "HOT"), (2, "GONE"), (3, None), (4, "UNKNOWN"), (5, "K1")],
        "invoice_id long, counter_party string",
    )
    tiers = spark.createDataFrame(TIERS, "counter_party string, tier long, line_no long")
    assert multiset(joins.first_match_join(invoices, tiers).collect()) == [(1, "HOT", 1), (1, "HOT", 1), (5, "K1", 1)]
    assert multiset(joins.unmatched_invoices(invoices, tiers).collect()) == [
        (2, "GONE", "null_tier"), (3, None, "null_key"), (4, "UNKNOWN", "no_lookup_row"),
    ]


@pytest.mark.parametrize("join", [joins.unmatched_invoices, joins.first_match_join])
def test_repeated_lookup_is_not_broadcast_by_the_size_of_the_plain_one(no_broadcast, join):
    spark = no_broadcast
    text = F.col("id").cast("string")
    invoices = spark.range(10_000).select(F.col("id").alias("invoice_id"), text.alias("counter_party"))
    tiers = spark.range(10_000).select(text.alias("counter_party"), F.col("id").alias("tier"), F.col("id").alias("line_no"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")  # the lookup has less, 16 copies of it have more
    joined = join(invoices, tiers)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert joined.count() == (10_000 if join is joins.first_match_join else 0)
