"""Checks and profiles of the inputs, run before reporting.

Every check aggregates first and joins only aggregated rows: a counterparty that
holds a tenth of all invoices contributes one row per task to any shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtotals.functions.codes import normal_code
from subtotals.operators.joins import KEY, lookup_key_status
from subtotals.schema import REPORT_STATUSES


def _rule_rows(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One (rule, rows) row per rule from a one-row frame of counts."""
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    counts = df.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for n, c in rules.items()])
    return counts.select(F.expr(f"stack({len(rules)}, {stack}) AS (rule, rows)"))


def invoice_quality_checks(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Rows of the feed breaking each input rule; all ten rules, 0 when none break it.

    Rules that look at one row are counted where the feed is read, per counterparty, so that
    only one row per task and counterparty is shuffled; the lookup then tells which
    counterparties are ``unmatched``. Rows that share ``invoice_id`` and ``revision`` are
    copies of one another, so ``repeated_row`` and ``superseded`` (all copies of revisions
    below the invoice's highest) need these two columns only.
    """
    rules = {
        "null_legal_entity": F.col("legal_entity").isNull(),
        "null_counter_party": F.col(KEY).isNull(),
        "null_rating": F.col("rating").isNull(),
        "null_status": F.col("status").isNull(),
        "null_value": F.col("value").isNull(),
        "negative_rating": F.col("rating") < 0,
        "other_status": ~F.col("status").isin(*REPORT_STATUSES),
    }
    per_key = invoices.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), *[F.count_if(c).alias(r) for r, c in rules.items()])
    keyed = per_key.join(lookup_key_status(tiers), KEY, "left")
    is_unmatched = ~F.coalesce(F.col("usable"), F.lit(False))
    row_rules = _rule_rows(keyed, {**{r: F.sum(r) for r in rules}, "unmatched": F.sum(F.when(is_unmatched, F.col("n")))})

    copies = invoices.groupBy("invoice_id", "revision").agg(F.count(F.lit(1)).alias("n"))
    per_invoice = copies.groupBy("invoice_id").agg(
        F.sum(F.col("n") - 1).alias("repeated"), (F.sum("n") - F.max_by("n", "revision")).alias("below_latest")
    )
    delivered = _rule_rows(per_invoice, {"repeated_row": F.sum("repeated"), "superseded": F.sum("below_latest")})
    return row_rules.unionByName(delivered)


def lookup_quality_checks(tiers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Rows of the tier lookup breaking each lookup rule; all six rules, 0 when none do.

    ``null_counter_party`` and ``null_tier`` count rows with that column null;
    ``repeated_key`` counts rows beyond the first of each non-null key;
    ``conflicting_key`` counts rows of keys listed with two or more distinct tiers;
    ``case_variant`` counts rows whose key differs from another key only by case or
    white space or hyphens (normal form shared with another key); ``unused_key`` counts
    rows whose key no invoice names. Every rule aggregates per key first; the
    invoice side contributes one row per distinct counterparty.
    """
    per_key = (
        tiers.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.size(F.collect_set("tier")).alias("tiers"),
        )
        .withColumn("_norm", normal_code(F.col(KEY)))
    )
    variants = per_key.groupBy("_norm").agg(F.count(F.lit(1)).alias("keys"))
    used = invoices.where(F.col(KEY).isNotNull()).select(KEY).distinct().withColumn("used", F.lit(True))
    keyed = per_key.join(variants, "_norm", "left").join(used, KEY, "left")

    def rows_where(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0)))

    key_rules = _rule_rows(
        keyed,
        {
            "repeated_key": F.sum(F.col("n") - 1),
            "conflicting_key": rows_where(F.col("tiers") > 1),
            "case_variant": rows_where(F.col("keys") > 1),
            "unused_key": rows_where(F.col("used").isNull()),
        },
    )
    row_rules = _rule_rows(
        tiers,
        {
            "null_counter_party": F.count_if(F.col(KEY).isNull()),
            "null_tier": F.count_if(F.col("tier").isNull()),
        },
    )
    return row_rules.unionByName(key_rules)


def status_values(invoices: DataFrame) -> DataFrame:
    """One row per raw status (null included): rows, value sum and whether it is counted."""
    return invoices.groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("value").alias("value_sum"),
    ).select(
        "status",
        "rows",
        "value_sum",
        F.coalesce(F.col("status").isin(*REPORT_STATUSES), F.lit(False)).alias("counted"),
    )


def near_miss_counterparties(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Invoice codes that miss the lookup only through case, white space or hyphens.

    Invoice codes are counted per distinct code, codes with an exact lookup match are
    removed with an anti join, and the rest join the distinct lookup keys on their
    normal form. ``candidates`` lists the matching lookup keys by code point.
    """
    codes = (
        invoices.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("invoice_rows"))
    )
    keys = tiers.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    misses = codes.join(keys, KEY, "left_anti").withColumn("_norm", normal_code(F.col(KEY)))
    lookup = keys.select(F.col(KEY).alias("candidate"), normal_code(F.col(KEY)).alias("_norm"))
    return (
        misses.join(lookup, "_norm", "inner")
        .groupBy(KEY, "invoice_rows")
        .agg(F.array_sort(F.collect_set("candidate")).alias("candidates"))
    )


def hot_counterparties(invoices: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Counterparties holding at least ``min_share`` of all invoice rows.

    Rows are counted per key once (null key included); the total is the sum of
    those counts, taken as a scalar subquery over the same aggregate, so the feed
    is scanned and shuffled once. The threshold compares exactly, in decimals.
    """
    per_key = invoices.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"))
    total = per_key.select(F.sum("rows")).scalar()
    return per_key.where(
        F.col(KEY).isNotNull() & (F.col("rows") >= F.lit(Decimal(str(min_share))) * total)
    ).select(KEY, "rows", (F.col("rows") / total).cast("double").alias("share"))


def tier_conflicts(tiers: DataFrame, order: str = "line_no") -> DataFrame:
    """Counterparties listed on two or more lookup rows, with their distinct tiers."""
    return (
        tiers.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.array_sort(F.collect_set("tier")).alias("tiers"),
            F.bool_or(F.col("tier").isNull()).alias("has_null_tier"),
            F.min_by("tier", order).alias("first_tier"),
        )
        .where(F.col("listings") >= 2)
        .select("*", (F.size("tiers") > 1).alias("conflicting"))
    )
