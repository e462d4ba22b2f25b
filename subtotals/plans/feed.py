"""Jobs over the invoice feed and the lookup: joins, cleaning, checks and estimates.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. SQL constants
state the same results in plain SQL over tables of the same names (run in DuckDB by
the tests).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtotals.functions.dates import utc_month
from subtotals.functions.measures import status_sum, status_value
from subtotals.operators import aggregates, approx, dedup, grouping, joins, profiling
from subtotals.schema import ACCR, ARAP, INVOICE_COLUMNS
from subtotals.sources.tables import counterparty_tiers, ledger_invoices


def _inputs(spark: SparkSession, tables_dir: str):
    return ledger_invoices(spark, tables_dir), counterparty_tiers(spark, tables_dir)


def joined_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice row paired with every lookup row of its counterparty."""
    inv, tiers = _inputs(spark, tables_dir)
    return joins.tier_join(inv, tiers)


def first_match_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup reduced to the tier on each counterparty's first listed line."""
    return joins.first_match_tiers(counterparty_tiers(spark, tables_dir))


def first_match_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invoice row with its counterparty's first listed tier; rows never multiply."""
    inv, tiers = _inputs(spark, tables_dir)
    return joins.first_match_join(inv, tiers)


def unmatched_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice rows the report join drops, with the reason, for reconciliation."""
    inv, tiers = _inputs(spark, tables_dir)
    return joins.unmatched_invoices(inv, tiers)


def tier_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counterparties listed on several lookup lines, with their distinct tiers."""
    return profiling.tier_conflicts(counterparty_tiers(spark, tables_dir))


def counterparty_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counterparty found on either side: invoice count and sum, lookup tiers."""
    inv, tiers = _inputs(spark, tables_dir)
    return joins.cogroup_counterparties(inv, tiers)


def status_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice rows with one value column per report status (value if exact match, else 0)."""
    inv = ledger_invoices(spark, tables_dir)
    return inv.withColumns({"arap_value": status_value(ARAP), "accr_value": status_value(ACCR)})


def keyed_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice rows whose legal entity and counterparty are both present."""
    return aggregates.keyed_invoices(ledger_invoices(spark, tables_dir))


def floored_max_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum rating per legal entity and counterparty, never below zero."""
    return aggregates.floored_max_rating(ledger_invoices(spark, tables_dir))


def status_sums_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ARAP and ACCR sums per legal entity, with the count of other rows."""
    return aggregates.status_sums_by_entity(ledger_invoices(spark, tables_dir))


def invoice_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each of the ten input rules."""
    inv, tiers = _inputs(spark, tables_dir)
    return profiling.invoice_quality_checks(inv, tiers)


def lookup_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the tier lookup breaking each of the six lookup rules."""
    inv, tiers = _inputs(spark, tables_dir)
    return profiling.lookup_quality_checks(tiers, inv)


def repeated_invoice_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered more than once, identical in every column, with their copies."""
    return dedup.repeated_invoice_rows(ledger_invoices(spark, tables_dir))


def deduplicated_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with each distinct row once."""
    return dedup.deduplicated_invoices(ledger_invoices(spark, tables_dir))


def current_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per invoice: its highest revision."""
    return dedup.current_invoices(ledger_invoices(spark, tables_dir))


def restated_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices with several revisions, first and latest versions compared."""
    return dedup.restated_invoices(ledger_invoices(spark, tables_dir))


# Invoice columns the reports read; selecting them before picking current rows keeps
# the unused timestamps out of the per-invoice aggregation buffers.
REPORT_INPUT_COLUMNS = ("invoice_id", "revision", "legal_entity", "counter_party", "rating", "status", "value")


def detail_report_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail report over current invoices (latest revision, copies once)."""
    inv, tiers = _inputs(spark, tables_dir)
    return aggregates.detail_report(dedup.current_invoices(inv.select(*REPORT_INPUT_COLUMNS)), tiers)


def totals_report_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled subtotals of the detail report over current invoices."""
    return grouping.totals_report(detail_report_current(spark, tables_dir))


def restatement_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How counting every delivered row instead of current invoices changes the detail.

    The excess is the value of superseded revisions and extra copies, so one pass over the
    feed finds it: rows are grouped by revision with their number of copies, the latest
    revision of each invoice gives up one copy, and only what is left is added up per
    (legal_entity, counterparty) and spread over the lookup rows, as the detail report
    would. Pairs whose two sums agree are dropped before the lookup join.
    """
    inv, tiers = _inputs(spark, tables_dir)
    columns = [c for c in REPORT_INPUT_COLUMNS if c not in ("invoice_id", "revision")]
    copies = inv.groupBy("invoice_id", "revision").agg(
        F.first(F.struct(*columns)).alias("row"), F.count(F.lit(1)).alias("copies")
    )
    # Revisions of an invoice are few.
    by_invoice = copies.groupBy("invoice_id").agg(
        F.max("revision").alias("latest"), F.collect_list(F.struct("revision", "copies", "row")).alias("found")
    )
    extra = F.col("found.copies") - F.when(F.col("found.revision") == F.col("latest"), 1).otherwise(0)
    surplus = (
        by_invoice.select("latest", F.explode("found").alias("found"))
        .select("found.row.*", extra.alias("extra"))
        .where((F.col("extra") > 0) & F.col("legal_entity").isNotNull() & F.col(joins.KEY).isNotNull())
        .withColumn("value", F.col("value") * F.col("extra"))
    )
    excess = [F.col("arap_value").alias("arap_excess"), F.col("accr_value").alias("accr_excess")]
    pairs = aggregates.group_measures(surplus, ["legal_entity", joins.KEY])
    diff = pairs.select("legal_entity", joins.KEY, *excess).where("arap_excess <> 0 or accr_excess <> 0")
    spread = diff.join(joins.usable_tiers(tiers), joins.KEY, "inner")
    return (
        spread.groupBy("legal_entity", joins.KEY, "tier")
        .agg(F.sum("arap_excess").alias("arap_excess"), F.sum("accr_excess").alias("accr_excess"))
        .withColumnRenamed(joins.KEY, "counterparty")
    )


def status_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw status codes with their row counts, value sums and whether the report counts them."""
    return profiling.status_values(ledger_invoices(spark, tables_dir))


def near_miss_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice codes that miss the lookup only through case, white space or hyphens."""
    inv, tiers = _inputs(spark, tables_dir)
    return profiling.near_miss_counterparties(inv, tiers)


def hot_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counterparties holding at least one percent of invoice rows (skewed join keys)."""
    return profiling.hot_counterparties(ledger_invoices(spark, tables_dir))


def approx_counterparties_per_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct counterparties per legal entity, within a few percent."""
    return approx.approx_counterparties_per_entity(ledger_invoices(spark, tables_dir))


def approx_value_quantiles_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile value per report status."""
    return approx.approx_value_quantiles_by_status(ledger_invoices(spark, tables_dir))


def sampled_totals_estimate(
    spark: SparkSession, tables_dir: str, fraction: float = 0.1, unit: str = "row"
) -> DataFrame:
    """The totals report estimated from a ``fraction`` sample of the invoice feed.

    ``unit="row"`` samples invoice rows. ``unit="file"`` samples whole files and
    never reads the others, so it costs about ``fraction`` of a full scan; use it on
    a feed of many files. Estimates come with standard errors (see
    ``approx.sampled_totals_estimate``).
    """
    if unit not in ("row", "file"):
        raise ValueError(f"unit must be 'row' or 'file', not {unit!r}")
    tiers = counterparty_tiers(spark, tables_dir)
    if unit == "row":
        return approx.sampled_totals_estimate(ledger_invoices(spark, tables_dir), tiers, fraction=fraction)
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/ledger_invoices.parquet")
    sample = approx.sample_files(table, fraction).select(*INVOICE_COLUMNS, "_unit")
    return approx.sampled_totals_estimate(sample, tiers, fraction=fraction, unit="_unit")


def report_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each legal entity's feed the detail report covers, and why not the rest.

    Per legal entity (null is a group): all rows, the rows that reach the report
    (entity present and a lookup row with a tier), the rows lost for each join
    reason (null key, key not in the lookup, key only with null tiers), and the
    ARAP / ACCR value of all rows against that of the reported rows, each invoice
    row counted once whatever its number of tiers. Invoices are aggregated to
    (entity, counterparty) before they meet the per-key lookup status.
    """
    inv, tiers = _inputs(spark, tables_dir)
    pairs = inv.groupBy("legal_entity", joins.KEY).agg(
        F.count(F.lit(1)).alias("n"),
        status_sum(ARAP).alias("arap"),
        status_sum(ACCR).alias("accr"),
    )
    keyed = pairs.join(joins.lookup_key_status(tiers), joins.KEY, "left")
    usable = F.coalesce(F.col("usable"), F.lit(False))
    reported = usable & F.col("legal_entity").isNotNull()

    def total(c, cond=None):
        v = F.col(c) if cond is None else F.when(cond, F.col(c)).otherwise(F.lit(0))
        return F.coalesce(F.sum(v), F.lit(0)).cast("bigint")

    return keyed.groupBy("legal_entity").agg(
        total("n").alias("rows"),
        total("n", reported).alias("reported_rows"),
        total("n", F.col(joins.KEY).isNull()).alias("null_key_rows"),
        total("n", F.col(joins.KEY).isNotNull() & F.col("usable").isNull()).alias("no_lookup_rows"),
        total("n", F.col("usable") == F.lit(False)).alias("null_tier_rows"),
        total("arap").alias("arap_value"),
        total("arap", reported).alias("arap_reported"),
        total("accr").alias("accr_value"),
        total("accr", reported).alias("accr_reported"),
    )


# Upper bounds of the arrival-delay classes, in days (inclusive), with their names.
LATENESS_CLASSES = ((1, "within_1_day"), (7, "within_7_days"), (30, "within_30_days"), (90, "within_90_days"))


def arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late invoice rows arrive, per UTC booking month and delay class.

    The delay is ``received_at - booked_at``. Classes are cumulative-exclusive: a
    row falls in the first class whose bound it does not exceed, ``later`` past
    the last bound, ``before_booking`` if it arrived before it was booked. Per
    class: rows, and the ARAP and ACCR value sums they carry, so the share of
    value a lateness cut-off (such as the daily stream's seven days) leaves out is
    visible per month.
    """
    inv = ledger_invoices(spark, tables_dir)
    delay = F.unix_micros("received_at") - F.unix_micros("booked_at")
    day = 86_400_000_000
    cls = F.when(delay < 0, F.lit("before_booking"))
    for bound, name in LATENESS_CLASSES:
        cls = cls.when(delay <= F.lit(bound * day), F.lit(name))
    cls = cls.otherwise(F.lit("later"))
    return inv.groupBy(utc_month(F.col("booked_at")).alias("booking_month"), cls.alias("delay_class")).agg(
        F.count(F.lit(1)).alias("rows"),
        status_sum(ARAP).alias("arap_value"),
        status_sum(ACCR).alias("accr_value"),
    )


_INV = ", ".join(INVOICE_COLUMNS)
_INV_I = ", ".join(f"i.{c}" for c in INVOICE_COLUMNS)

JOINED_INVOICES_SQL = f"""
SELECT {_INV_I}, t.tier, t.line_no
FROM ledger_invoices i JOIN counterparty_tiers t ON i.counter_party = t.counter_party
"""

FIRST_MATCH_TIERS_SQL = """
SELECT counter_party, arg_min_null(tier, line_no) AS tier, MIN(line_no) AS line_no,
       COUNT(*) AS listings, COUNT(DISTINCT tier) AS tiers
FROM counterparty_tiers WHERE counter_party IS NOT NULL GROUP BY counter_party
"""

FIRST_MATCH_JOIN_SQL = f"""
WITH f AS ({FIRST_MATCH_TIERS_SQL})
SELECT {_INV_I}, f.tier
FROM ledger_invoices i JOIN f ON i.counter_party = f.counter_party
WHERE f.tier IS NOT NULL
"""

UNMATCHED_INVOICES_SQL = f"""
WITH k AS (
  SELECT counter_party, bool_or(tier IS NOT NULL) AS usable
  FROM counterparty_tiers WHERE counter_party IS NOT NULL GROUP BY counter_party
)
SELECT {_INV_I},
       CASE WHEN i.counter_party IS NULL THEN 'null_key'
            WHEN k.usable IS NULL THEN 'no_lookup_row' ELSE 'null_tier' END AS reason
FROM ledger_invoices i LEFT JOIN k ON i.counter_party = k.counter_party
WHERE k.usable IS NULL OR NOT k.usable
"""

TIER_CONFLICTS_SQL = """
SELECT counter_party, COUNT(*) AS listings,
       COALESCE(list_sort(list_distinct(list(tier))), []) AS tiers,
       bool_or(tier IS NULL) AS has_null_tier,
       arg_min_null(tier, line_no) AS first_tier,
       len(list_distinct(list(tier))) > 1 AS conflicting
FROM counterparty_tiers WHERE counter_party IS NOT NULL
GROUP BY counter_party HAVING COUNT(*) >= 2
"""

COUNTERPARTY_COGROUP_SQL = """
WITH i AS (
  SELECT counter_party, COUNT(*) AS invoice_rows, CAST(SUM(value) AS BIGINT) AS value_sum
  FROM ledger_invoices GROUP BY counter_party
), t AS (
  SELECT counter_party, COUNT(*) AS tier_rows, list(tier ORDER BY tier NULLS LAST) AS tiers
  FROM counterparty_tiers GROUP BY counter_party
)
SELECT COALESCE(i.counter_party, t.counter_party) AS counter_party,
       COALESCE(i.invoice_rows, 0) AS invoice_rows, i.value_sum,
       COALESCE(t.tier_rows, 0) AS tier_rows, COALESCE(t.tiers, []) AS tiers
FROM i FULL JOIN t ON i.counter_party IS NOT DISTINCT FROM t.counter_party
"""

STATUS_COLUMNS_SQL = f"""
SELECT {_INV},
       CASE WHEN status = 'ARAP' THEN value ELSE 0 END AS arap_value,
       CASE WHEN status = 'ACCR' THEN value ELSE 0 END AS accr_value
FROM ledger_invoices
"""

KEYED_INVOICES_SQL = f"""
SELECT {_INV} FROM ledger_invoices WHERE legal_entity IS NOT NULL AND counter_party IS NOT NULL
"""

FLOORED_MAX_RATING_SQL = """
SELECT legal_entity, counter_party, GREATEST(COALESCE(MAX(rating), 0), 0) AS max_rating
FROM ledger_invoices GROUP BY legal_entity, counter_party
"""

STATUS_SUMS_BY_ENTITY_SQL = """
SELECT legal_entity,
       CAST(COALESCE(SUM(CASE WHEN status = 'ARAP' THEN value END), 0) AS BIGINT) AS arap_value,
       CAST(COALESCE(SUM(CASE WHEN status = 'ACCR' THEN value END), 0) AS BIGINT) AS accr_value,
       COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('ARAP', 'ACCR')) AS other_rows
FROM ledger_invoices GROUP BY legal_entity
"""

INVOICE_QUALITY_CHECKS_SQL = f"""
WITH usable AS (
  SELECT DISTINCT counter_party FROM counterparty_tiers
  WHERE counter_party IS NOT NULL AND tier IS NOT NULL
), copies AS (
  SELECT COUNT(*) AS n FROM ledger_invoices GROUP BY ALL_COLUMNS_PLACEHOLDER
), latest AS (
  SELECT invoice_id, MAX(revision) AS top FROM ledger_invoices GROUP BY invoice_id
)
SELECT 'null_legal_entity' AS rule, COUNT(*) FILTER (WHERE legal_entity IS NULL) AS rows FROM ledger_invoices
UNION ALL SELECT 'null_counter_party', COUNT(*) FILTER (WHERE counter_party IS NULL) FROM ledger_invoices
UNION ALL SELECT 'null_rating', COUNT(*) FILTER (WHERE rating IS NULL) FROM ledger_invoices
UNION ALL SELECT 'null_status', COUNT(*) FILTER (WHERE status IS NULL) FROM ledger_invoices
UNION ALL SELECT 'null_value', COUNT(*) FILTER (WHERE value IS NULL) FROM ledger_invoices
UNION ALL SELECT 'negative_rating', COUNT(*) FILTER (WHERE rating < 0) FROM ledger_invoices
UNION ALL SELECT 'other_status', COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('ARAP', 'ACCR')) FROM ledger_invoices
UNION ALL SELECT 'unmatched', COUNT(*) FROM ledger_invoices i
  WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.counter_party = i.counter_party)
UNION ALL SELECT 'repeated_row', CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) FROM copies
UNION ALL SELECT 'superseded', COUNT(*) FROM ledger_invoices i JOIN latest l USING (invoice_id)
  WHERE i.revision < l.top
""".replace("ALL_COLUMNS_PLACEHOLDER", _INV)

REPEATED_INVOICE_ROWS_SQL = f"""
SELECT {_INV}, COUNT(*) AS copies FROM ledger_invoices GROUP BY {_INV} HAVING COUNT(*) >= 2
"""

DEDUPLICATED_INVOICES_SQL = f"SELECT DISTINCT {_INV} FROM ledger_invoices"

CURRENT_INVOICES_SQL = f"""
SELECT {_INV} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY invoice_id ORDER BY revision DESC) AS rn
  FROM ledger_invoices
) WHERE rn = 1
"""

RESTATED_INVOICES_SQL = """
WITH v AS (
  SELECT invoice_id, revision, any_value(status) AS status, any_value(value) AS value
  FROM ledger_invoices GROUP BY invoice_id, revision
)
SELECT invoice_id, COUNT(*) AS revisions,
       arg_min_null(status, revision) AS first_status, arg_max_null(status, revision) AS last_status,
       arg_min_null(value, revision) AS first_value, arg_max_null(value, revision) AS last_value,
       arg_max_null(value, revision) - arg_min_null(value, revision) AS value_change,
       arg_min_null(status, revision) IS DISTINCT FROM arg_max_null(status, revision) AS status_changed
FROM v GROUP BY invoice_id HAVING COUNT(*) >= 2
"""

_DETAIL_OVER = """
SELECT i.legal_entity, i.counter_party AS counterparty, t.tier,
       MAX(i.rating) AS max_rating,
       CAST(COALESCE(SUM(CASE WHEN i.status = 'ARAP' THEN i.value END), 0) AS BIGINT) AS arap_value,
       CAST(COALESCE(SUM(CASE WHEN i.status = 'ACCR' THEN i.value END), 0) AS BIGINT) AS accr_value
FROM SOURCE_PLACEHOLDER i JOIN counterparty_tiers t ON i.counter_party = t.counter_party
WHERE i.legal_entity IS NOT NULL AND t.tier IS NOT NULL
GROUP BY i.legal_entity, i.counter_party, t.tier
"""

DETAIL_REPORT_CURRENT_SQL = f"""
WITH cur AS ({CURRENT_INVOICES_SQL})
{_DETAIL_OVER.replace("SOURCE_PLACEHOLDER", "cur")}
"""

TOTALS_REPORT_CURRENT_SQL = f"""
WITH cur AS ({CURRENT_INVOICES_SQL}),
d AS ({_DETAIL_OVER.replace("SOURCE_PLACEHOLDER", "cur")})
SELECT CASE WHEN GROUPING(legal_entity) = 1 THEN 'Total' ELSE legal_entity END AS legal_entity,
       CASE WHEN GROUPING(counterparty) = 1 THEN 'Total' ELSE counterparty END AS counterparty,
       CASE WHEN GROUPING(tier) = 1 THEN 'Total' ELSE CAST(tier AS VARCHAR) END AS tier,
       MAX(max_rating) AS max_rating,
       CAST(SUM(arap_value) AS BIGINT) AS arap_value,
       CAST(SUM(accr_value) AS BIGINT) AS accr_value
FROM d
GROUP BY GROUPING SETS ((legal_entity), (legal_entity, counterparty), (counterparty), (tier))
"""

RESTATEMENT_IMPACT_SQL = f"""
WITH cur AS ({CURRENT_INVOICES_SQL}),
a AS ({_DETAIL_OVER.replace("SOURCE_PLACEHOLDER", "ledger_invoices")}),
b AS ({_DETAIL_OVER.replace("SOURCE_PLACEHOLDER", "cur")})
SELECT COALESCE(a.legal_entity, b.legal_entity) AS legal_entity,
       COALESCE(a.counterparty, b.counterparty) AS counterparty,
       COALESCE(a.tier, b.tier) AS tier,
       CAST(COALESCE(a.arap_value, 0) - COALESCE(b.arap_value, 0) AS BIGINT) AS arap_excess,
       CAST(COALESCE(a.accr_value, 0) - COALESCE(b.accr_value, 0) AS BIGINT) AS accr_excess
FROM a FULL JOIN b USING (legal_entity, counterparty, tier)
WHERE COALESCE(a.arap_value, 0) <> COALESCE(b.arap_value, 0)
   OR COALESCE(a.accr_value, 0) <> COALESCE(b.accr_value, 0)
"""

STATUS_VALUES_SQL = """
SELECT status, COUNT(*) AS rows, CAST(SUM(value) AS BIGINT) AS value_sum,
       COALESCE(status IN ('ARAP', 'ACCR'), false) AS counted
FROM ledger_invoices GROUP BY status
"""

NEAR_MISS_COUNTERPARTIES_SQL = """
WITH keys AS (SELECT DISTINCT counter_party FROM counterparty_tiers WHERE counter_party IS NOT NULL),
codes AS (
  SELECT counter_party, COUNT(*) AS invoice_rows FROM ledger_invoices
  WHERE counter_party IS NOT NULL GROUP BY counter_party
)
SELECT c.counter_party, c.invoice_rows, list_sort(list(DISTINCT k.counter_party)) AS candidates
FROM codes c JOIN keys k
  ON upper(regexp_replace(c.counter_party, '[\\s\\-]', '', 'g'))
   = upper(regexp_replace(k.counter_party, '[\\s\\-]', '', 'g'))
WHERE c.counter_party NOT IN (SELECT counter_party FROM keys)
GROUP BY c.counter_party, c.invoice_rows
"""

HOT_COUNTERPARTIES_SQL = """
WITH c AS (SELECT counter_party, COUNT(*) AS rows FROM ledger_invoices GROUP BY counter_party),
t AS (SELECT COUNT(*) AS total FROM ledger_invoices)
SELECT counter_party, rows, rows / total AS share
FROM c, t WHERE counter_party IS NOT NULL AND rows * 100 >= total
"""

ARRIVAL_LATENESS_SQL = """
WITH d AS (
  SELECT *, epoch_us(received_at) - epoch_us(booked_at) AS delay FROM ledger_invoices
)
SELECT CAST(date_trunc('month', timezone('UTC', booked_at)) AS DATE) AS booking_month,
       CASE WHEN delay < 0 THEN 'before_booking'
            WHEN delay <= 1 * 86400000000 THEN 'within_1_day'
            WHEN delay <= 7 * 86400000000 THEN 'within_7_days'
            WHEN delay <= 30 * 86400000000 THEN 'within_30_days'
            WHEN delay <= 90 * 86400000000 THEN 'within_90_days'
            ELSE 'later' END AS delay_class,
       COUNT(*) AS rows,
       CAST(COALESCE(SUM(CASE WHEN status = 'ARAP' THEN value END), 0) AS BIGINT) AS arap_value,
       CAST(COALESCE(SUM(CASE WHEN status = 'ACCR' THEN value END), 0) AS BIGINT) AS accr_value
FROM d GROUP BY 1, 2
"""

REPORT_COVERAGE_SQL = """
WITH k AS (
  SELECT counter_party, bool_or(tier IS NOT NULL) AS usable
  FROM counterparty_tiers WHERE counter_party IS NOT NULL GROUP BY counter_party
), r AS (
  SELECT i.*, k.usable, COALESCE(k.usable, false) AND i.legal_entity IS NOT NULL AS reported,
         CASE WHEN i.status = 'ARAP' THEN i.value END AS arap,
         CASE WHEN i.status = 'ACCR' THEN i.value END AS accr
  FROM ledger_invoices i LEFT JOIN k ON i.counter_party = k.counter_party
)
SELECT legal_entity,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE reported) AS reported_rows,
       COUNT(*) FILTER (WHERE counter_party IS NULL) AS null_key_rows,
       COUNT(*) FILTER (WHERE counter_party IS NOT NULL AND usable IS NULL) AS no_lookup_rows,
       COUNT(*) FILTER (WHERE usable = false) AS null_tier_rows,
       CAST(COALESCE(SUM(arap), 0) AS BIGINT) AS arap_value,
       CAST(COALESCE(SUM(arap) FILTER (WHERE reported), 0) AS BIGINT) AS arap_reported,
       CAST(COALESCE(SUM(accr), 0) AS BIGINT) AS accr_value,
       CAST(COALESCE(SUM(accr) FILTER (WHERE reported), 0) AS BIGINT) AS accr_reported
FROM r GROUP BY legal_entity
"""

LOOKUP_QUALITY_CHECKS_SQL = """
WITH k AS (
  SELECT counter_party, COUNT(*) AS n, COUNT(DISTINCT tier) AS tiers,
         upper(regexp_replace(counter_party, '[\\s\\-]', '', 'g')) AS norm
  FROM counterparty_tiers WHERE counter_party IS NOT NULL GROUP BY counter_party
), v AS (SELECT norm, COUNT(*) AS keys FROM k GROUP BY norm),
u AS (SELECT DISTINCT counter_party FROM ledger_invoices WHERE counter_party IS NOT NULL),
j AS (
  SELECT k.*, v.keys, u.counter_party IS NOT NULL AS used
  FROM k JOIN v USING (norm) LEFT JOIN u ON k.counter_party = u.counter_party
)
SELECT 'null_counter_party' AS rule, COUNT(*) FILTER (WHERE counter_party IS NULL) AS rows FROM counterparty_tiers
UNION ALL SELECT 'null_tier', COUNT(*) FILTER (WHERE tier IS NULL) FROM counterparty_tiers
UNION ALL SELECT 'repeated_key', CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) FROM j
UNION ALL SELECT 'conflicting_key', CAST(COALESCE(SUM(n) FILTER (WHERE tiers > 1), 0) AS BIGINT) FROM j
UNION ALL SELECT 'case_variant', CAST(COALESCE(SUM(n) FILTER (WHERE keys > 1), 0) AS BIGINT) FROM j
UNION ALL SELECT 'unused_key', CAST(COALESCE(SUM(n) FILTER (WHERE NOT used), 0) AS BIGINT) FROM j
"""
