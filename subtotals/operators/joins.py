"""Joins of invoice rows to the counterparty -> tier lookup.

Two join rules exist:

- *every match* (``tier_join``): an invoice pairs with every lookup row of its
  counterparty, so a key listed with two tiers yields two rows;
- *first match* (``first_match_join``): the lookup is first reduced to the tier on
  each counterparty's lowest ``line_no``, so invoice rows never multiply.

Keys compare exactly as stored (Spark string equality is binary) and a null key
never matches. No join here forces a broadcast: the lookup grows with the data, so
the planner broadcasts it only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merge joins. AQE splits
the partition of a hot counterparty in ``tier_join``. It cannot do so where the
lookup was aggregated on the join key, so those joins add a salt to the key
(``join_per_key``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "counter_party"

# Parts that the invoices of each counterparty are dealt over when they meet a lookup
# with one row per counterparty.
SALTS = 16


def usable_tiers(tiers: DataFrame) -> DataFrame:
    """Lookup rows the reports can use: non-null key and non-null tier."""
    return tiers.where(F.col(KEY).isNotNull() & F.col("tier").isNotNull()).select(KEY, "tier")


def tier_lines(tiers: DataFrame) -> DataFrame:
    """Each counterparty's usable tiers once, with the number of ``lines`` that list them."""
    return usable_tiers(tiers).groupBy(KEY, "tier").agg(F.count(F.lit(1)).alias("lines"))


def tier_join(invoices: DataFrame, tiers: DataFrame, lookup_columns=("tier", "line_no")) -> DataFrame:
    """Inner equi-join on the counterparty, keeping every matching lookup row.

    Lookup rows with a null tier still pair (and give a null tier); use
    ``usable_tiers`` first to drop them.
    """
    lookup = tiers.where(F.col(KEY).isNotNull()).select(KEY, *lookup_columns)
    return invoices.join(lookup, KEY, "inner").select(*invoices.columns, *lookup_columns)


def first_match_tiers(tiers: DataFrame, order: str = "line_no") -> DataFrame:
    """One row per non-null counterparty with the tier of its first listed line.

    ``tier`` is the tier on the lowest ``order`` value (possibly null), ``line_no``
    that line, ``listings`` the key's row count and ``tiers`` its number of distinct
    non-null tiers. A distributed table has no first row, so the order column is
    required; ``min_by`` merges partial results, so no key's rows are gathered.
    """
    return (
        tiers.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.min_by("tier", order).alias("tier"),
            F.min(order).alias("line_no"),
            F.count(F.lit(1)).alias("listings"),
            F.size(F.collect_set("tier")).cast("bigint").alias("tiers"),
        )
    )


def join_per_key(invoices: DataFrame, per_key: DataFrame, how: str, salts: int = SALTS) -> DataFrame:
    """Join invoices to ``per_key`` (one row per counterparty), hot keys spread out.

    A hash of the whole invoice row deals each counterparty's invoices over
    ``salts`` parts and every lookup row is repeated once per part, so a
    counterparty (or the null key) holding a third of all rows is shared by many
    tasks. The hash depends on the row alone, so a task that runs again sends its
    rows to the same place.

    The planner takes the repeated lookup for no larger than the plain one and would
    broadcast more than the driver can hold, so both sides are shuffled.
    """
    salt = F.pmod(F.xxhash64(*invoices.columns), F.lit(salts)).cast("int")
    repeated = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return invoices.withColumn("_salt", salt).join(repeated.hint("merge"), [KEY, "_salt"], how)


def first_match_join(invoices: DataFrame, tiers: DataFrame, order: str = "line_no") -> DataFrame:
    """Attach to each invoice the first listed tier of its counterparty.

    Invoices whose key is null, unknown, or whose first tier is null drop out. The
    reduced lookup has one row per key, so the output never has more rows than
    ``invoices``.
    """
    first = (
        first_match_tiers(tiers, order).where(F.col("tier").isNotNull()).select(KEY, "tier")
    )
    keyed = invoices.where(F.col(KEY).isNotNull())
    return join_per_key(keyed, first, "inner").select(*invoices.columns, "tier")


def lookup_key_status(tiers: DataFrame) -> DataFrame:
    """One row per non-null lookup key; ``usable`` is true when some row has a tier."""
    return (
        tiers.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.bool_or(F.col("tier").isNotNull()).alias("usable"))
    )


def unmatched_invoices(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Invoice rows the report join drops, with the reason.

    ``reason`` is ``null_key`` (no counterparty), ``no_lookup_row`` (the key is not in
    the lookup) or ``null_tier`` (every lookup row of the key has a null tier). The
    lookup is reduced to one row per key before the join, so rows never multiply.
    """
    status = lookup_key_status(tiers)
    joined = join_per_key(invoices, status, "left")
    reason = (
        F.when(F.col(KEY).isNull(), F.lit("null_key"))
        .when(F.col("usable").isNull(), F.lit("no_lookup_row"))
        .otherwise(F.lit("null_tier"))
    )
    return (
        joined.where(F.col("usable").isNull() | ~F.col("usable"))
        .select(*invoices.columns, reason.alias("reason"))
    )


def cogroup_counterparties(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """One row per counterparty found on either side, each side summarised.

    ``invoice_rows`` and ``value_sum`` summarise the invoices of the key (sum null
    when it has no non-null value); ``tier_rows`` counts its lookup rows and
    ``tiers`` lists their tiers ascending with repeats, nulls last. Null is a key of
    its own. Each side is aggregated before the full outer join, so only one row
    per key and side crosses the shuffle; the lookup list of a key is as long as
    its lookup rows.
    """
    inv = invoices.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("invoice_rows"), F.sum("value").alias("value_sum")
    )
    look = tiers.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("tier_rows"),
        F.concat(
            F.array_sort(F.collect_list("tier")),
            F.array_repeat(F.lit(None).cast("bigint"), F.count_if(F.col("tier").isNull()).cast("int")),
        ).alias("tiers"),
    )
    joined = inv.alias("i").join(
        look.alias("t"), F.col(f"i.{KEY}").eqNullSafe(F.col(f"t.{KEY}")), "full"
    )
    return joined.select(
        F.coalesce(F.col(f"i.{KEY}"), F.col(f"t.{KEY}")).alias(KEY),
        F.coalesce(F.col("invoice_rows"), F.lit(0).cast("bigint")).alias("invoice_rows"),
        F.col("value_sum"),
        F.coalesce(F.col("tier_rows"), F.lit(0).cast("bigint")).alias("tier_rows"),
        F.coalesce(F.col("tiers"), F.array().cast("array<bigint>")).alias("tiers"),
    )
