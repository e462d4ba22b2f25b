"""Grouped report measures: detail reports and roll-ups.

The detail report is computed in three steps so that raw invoice rows never cross
a shuffle and a hot counterparty cannot overload one task:

1. aggregate invoices to (legal_entity, counter_party) with partial (map-side)
   aggregation, so each task sends at most one row per group it saw;
2. join those rows to the usable lookup rows on the counterparty;
3. roll the result up to (legal_entity, counterparty, tier) by merging measures.

Step 3 needs no new shuffle: the data is already hash-partitioned by a subset of
its grouping keys. A key listed with the same tier twice contributes twice, exactly
as a row-level join would.

Groups by period are nearly as many as the invoices, so adding them up again in step 3
would hold most rows of a task in memory three times. There the lookup is reduced to one row
per counterparty and tier instead, with its number of lines, by which the sums are multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtotals.functions.measures import merged_measures, report_measures
from subtotals.operators.joins import KEY, first_match_tiers, tier_lines, usable_tiers


def keyed_invoices(invoices: DataFrame, keys=("legal_entity", KEY)) -> DataFrame:
    """Drop rows whose grouping keys are null; empty or blank strings stay."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return invoices.where(cond)


def group_measures(df: DataFrame, keys, rating_floor: int | None = None) -> DataFrame:
    """The three report measures per group of ``keys`` over invoice rows."""
    return df.groupBy(*keys).agg(*report_measures(rating_floor))


def reaggregate(report: DataFrame, keys, extra: list[Column] | None = None) -> DataFrame:
    """Roll an aggregated report up to ``keys``: maximum of maxima, sum of sums."""
    return report.groupBy(*keys).agg(*merged_measures(), *(extra or []))


def _rename_key(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(KEY, "counterparty")


def detail_report(
    invoices: DataFrame,
    tiers: DataFrame,
    extra_keys=(),
    keep_null_entities: bool = False,
) -> DataFrame:
    """Per legal entity, counterparty and tier: max rating and ARAP / ACCR sums.

    Every invoice row counts, copies and revisions included. An invoice pairs with
    every lookup row whose key equals its counterparty and whose tier is not null.
    Rows with a null legal entity drop out unless ``keep_null_entities``.
    ``extra_keys`` (for example a booking month) lead the grouping.
    """
    inv = invoices.where(F.col(KEY).isNotNull())
    if not keep_null_entities:
        inv = inv.where(F.col("legal_entity").isNotNull())
    pre = group_measures(inv, [*extra_keys, "legal_entity", KEY])
    if extra_keys:
        sums = {c: F.col(c) * F.col("lines") for c in ("arap_value", "accr_value")}
        detail = pre.join(tier_lines(tiers), KEY, "inner").withColumns(sums)
    else:
        joined = pre.join(usable_tiers(tiers), KEY, "inner")
        detail = reaggregate(joined, ["legal_entity", KEY, "tier"])
    return _rename_key(detail).select(
        *extra_keys, "legal_entity", "counterparty", "tier", "max_rating", "arap_value", "accr_value"
    )


def first_match_detail_report(
    invoices: DataFrame,
    tiers: DataFrame,
    rating_floor: int | None = 0,
    order: str = "line_no",
) -> DataFrame:
    """Detail report under the first-match rule, null legal entities kept as a group.

    Each counterparty takes the tier on its first listed line (none if that tier is
    null); ratings are floored at ``rating_floor``. As in ``detail_report`` the
    invoices are aggregated to (legal_entity, counterparty) before the join; the
    reduced lookup has one row per key, so the join cannot multiply rows.
    """
    first = first_match_tiers(tiers, order).where(F.col("tier").isNotNull()).select(KEY, "tier")
    pre = group_measures(invoices.where(F.col(KEY).isNotNull()), ["legal_entity", KEY])
    joined = pre.join(first, KEY, "inner")
    detail = reaggregate(joined, ["legal_entity", KEY, "tier"])
    if rating_floor is not None:
        detail = detail.withColumn(
            "max_rating", F.greatest(F.col("max_rating"), F.lit(rating_floor).cast("bigint"))
        )
    return _rename_key(detail).select(
        "legal_entity", "counterparty", "tier", "max_rating", "arap_value", "accr_value"
    )


def floored_max_rating(invoices: DataFrame, floor: int = 0) -> DataFrame:
    """Maximum rating per (legal_entity, counter_party), never below ``floor``.

    Null is a group value in either column; all-null ratings give ``floor``.
    """
    return invoices.groupBy("legal_entity", KEY).agg(
        F.greatest(F.max("rating"), F.lit(floor).cast("bigint")).alias("max_rating")
    )


def status_sums_by_entity(invoices: DataFrame) -> DataFrame:
    """ARAP and ACCR value sums per legal entity (null is a group), plus other rows."""
    measures = report_measures()
    counted = F.col("status").isin("ARAP", "ACCR")
    return invoices.groupBy("legal_entity").agg(
        measures[1],
        measures[2],
        F.count_if(F.coalesce(~counted, F.lit(True))).alias("other_rows"),
    )


def entity_tier_subtotals(detail: DataFrame) -> DataFrame:
    """Roll the detail report up to (legal_entity, tier) with its counterparty count.

    Detail rows are unique per (legal_entity, counterparty, tier), so counting rows
    counts distinct counterparties without a distinct aggregate.
    """
    return reaggregate(
        detail,
        ["legal_entity", "tier"],
        extra=[F.count(F.lit(1)).alias("counterparties")],
    ).select("legal_entity", "tier", "counterparties", "max_rating", "arap_value", "accr_value")
