"""Profiles of the trailing year from small monthly summaries.

Distinct counts and quantiles of a year don't follow from those of its months, but sketches
merge. Each group keeps one summary for each booking month: a row count, a sketch of its
counterparties and one of its invoice values. New invoices are merged into these summaries, so
no old invoice is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subtotals.config import work_dir
from subtotals.functions.dates import utc_month
from subtotals.functions.labels import set_number
from subtotals.operators.aggregates import keyed_invoices
from subtotals.operators.grouping import GID, label_totals
from subtotals.operators.joins import KEY, usable_tiers
from subtotals.schema import DIMENSIONS, REPORT_GROUPING_SETS
from subtotals.sources.stored import merge_deliveries
from subtotals.sources.tables import counterparty_tiers, ledger_invoices

# Sketch sizes: counts are off by about 0.8 %, quantiles by about 0.3 % of the rows.
COUNT_BITS = 14
QUANTILE_SIZE = 1024

PROFILE_SETS = (("legal_entity",), ("tier",))

_GROUP = ("booking_month", "grouping_set", GID, "legal_entity", "counterparty", "tier")

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("booking_month", T.DateType()),
        T.StructField("grouping_set", T.IntegerType()),
        T.StructField(GID, T.LongType()),
        T.StructField("legal_entity", T.StringType()),
        T.StructField("counterparty", T.StringType()),
        T.StructField("tier", T.LongType()),
        T.StructField("joined_rows", T.LongType()),
        T.StructField("valued_rows", T.LongType()),
        T.StructField("counterparties", T.BinaryType()),
        T.StructField("amounts", T.BinaryType()),
    ]
)


def _merged():
    return [
        F.sum("joined_rows").alias("joined_rows"),
        F.sum("valued_rows").alias("valued_rows"),
        F.kll_merge_agg_bigint("amounts", QUANTILE_SIZE).alias("amounts"),
    ]


def monthly_summaries(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """One mergeable summary per booking month and legal entity, and per month and tier.

    Invoices are summarised by counterparty before they meet the lookup, so no invoice row is
    shuffled and a hot counterparty sends one row per task. A counterparty on two lookup lines
    counts twice, as in the detail report.
    """
    by_counterparty = (
        keyed_invoices(invoices)
        .groupBy(utc_month(F.col("booked_at")).alias("booking_month"), "legal_entity", KEY)
        .agg(
            F.count(F.lit(1)).alias("joined_rows"),
            F.count("value").alias("valued_rows"),
            F.kll_sketch_agg_bigint("value", QUANTILE_SIZE).alias("amounts"),
        )
    )
    tiered = by_counterparty.join(usable_tiers(tiers), KEY).withColumn("counterparty", F.col(KEY))
    sets = [[F.col("booking_month"), *[F.col(c) for c in s]] for s in PROFILE_SETS]
    counterparties = F.hll_sketch_agg(KEY, COUNT_BITS).alias("counterparties")
    summaries = tiered.groupingSets(sets, "booking_month", *DIMENSIONS).agg(*_merged(), counterparties, F.grouping_id().alias(GID))
    return summaries.withColumn("grouping_set", set_number(F.col(GID), REPORT_GROUPING_SETS, DIMENSIONS))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per month and group out of several."""
    return summaries.groupBy(*_GROUP).agg(*_merged(), F.hll_union_agg("counterparties").alias("counterparties"))


def profile_years(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Each group's profile over every month that it has rows in and the ``months - 1`` before.

    ``p50`` and ``p99`` are null when all values are.
    """
    until = F.add_months("booking_month", months - 1)
    covered = summaries.withColumn("own_month", F.col("booking_month")).withColumn(
        "booking_month", F.explode(F.sequence("booking_month", until, F.expr("interval 1 month")))
    )
    years = covered.groupBy(*_GROUP).agg(
        *_merged(),
        F.hll_sketch_estimate(F.hll_union_agg("counterparties")).cast("double").alias("distinct"),
        F.max("own_month").alias("last_month"),
    )
    quantiles = F.when(
        F.col("valued_rows") > 0, F.kll_sketch_get_quantile_bigint("amounts", F.array(F.lit(0.5), F.lit(0.99)))
    )
    shown = label_totals(years.where("last_month = booking_month").withColumn("quantiles", quantiles))
    return shown.select(
        "booking_month",
        "grouping_set",
        "legal_entity",
        "tier",
        "joined_rows",
        F.col("distinct").alias("counterparties"),
        F.col("quantiles")[0].alias("p50"),
        F.col("quantiles")[1].alias("p99"),
    )


def trailing_year_profile(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Counterparties and typical invoice values of the past year, for each month.

    With a ``store_path`` kept between runs only invoices received since the last one are read.
    Stored summaries keep the tiers of the lookup they were made with.
    """
    path = store_path or work_dir(spark, "trailing_year_profile")
    tiers = counterparty_tiers(spark, tables_dir)
    summaries = merge_deliveries(
        ledger_invoices(spark, tables_dir), path, SUMMARY_SCHEMA, lambda new, _: monthly_summaries(new, tiers), merge_summaries
    )
    return profile_years(summaries)
