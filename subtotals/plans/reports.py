"""The invoice reports as jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``, reads ``ledger_invoices`` and
``counterparty_tiers`` from that folder and returns a lazy DataFrame. The SQL
constants state the same results in plain SQL over tables of the same names; the
tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subtotals.config import output_dir
from subtotals.functions.csv_format import csv_line
from subtotals.functions.dates import utc_month
from subtotals.operators import aggregates, grouping
from subtotals.operators.positions import with_row_position
from subtotals.plans.outputs import write_both_reports
from subtotals.schema import DIMENSIONS, MEASURES
from subtotals.sources.tables import counterparty_tiers, ledger_invoices


def _inputs(spark: SparkSession, tables_dir: str):
    return ledger_invoices(spark, tables_dir), counterparty_tiers(spark, tables_dir)


def detail_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Max rating and ARAP / ACCR sums per legal entity, counterparty and tier."""
    inv, tiers = _inputs(spark, tables_dir)
    return aggregates.detail_report(inv, tiers)


def totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled subtotals of the detail report over the four report grouping sets."""
    return grouping.totals_report(detail_report(spark, tables_dir))


def totals_report_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals report with its set number and its 1-based position in report order."""
    raw = grouping.grouping_sets_measures(detail_report(spark, tables_dir))
    positioned = with_row_position(raw, grouping.report_order_columns())
    return grouping.label_totals(positioned).select(
        *DIMENSIONS, *MEASURES, "grouping_set", "row_position"
    )


def detail_report_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail report with the first listed tier per counterparty and ratings floored at 0."""
    inv, tiers = _inputs(spark, tables_dir)
    return aggregates.first_match_detail_report(inv, tiers, rating_floor=0)


def report_version_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows on which the detail reports of the two join rules disagree.

    ``all_*`` are the measures with every matching tier, ``first_*`` those with the
    first listed tier only; ``found_in`` says which report has the row. Review this
    list before replacing one report by the other. Both reports are tagged and
    grouped by their key, where a null legal entity is a key like any other.
    """
    keys = ["legal_entity", "counterparty", "tier"]
    versions = {
        "all": detail_report(spark, tables_dir),
        "first": detail_report_first_match(spark, tables_dir),
    }
    tagged = [df.select(*keys, F.lit(v).alias("_version"), F.struct(*MEASURES).alias("_m")) for v, df in versions.items()]
    picked = [F.max(F.when(F.col("_version") == v, F.col("_m"))).alias(v) for v in versions]
    both = tagged[0].unionByName(tagged[1]).groupBy(*keys).agg(*picked)
    found_in = F.when(F.col("first").isNull(), "all").when(F.col("all").isNull(), "first").otherwise("both")
    return both.where(~F.col("all").eqNullSafe(F.col("first"))).select(
        *keys,
        found_in.alias("found_in"),
        *[F.col(f"{v}.{m}").alias(f"{v}_{m}") for v in versions for m in MEASURES],
    )


def totals_report_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled subtotals over the first-match detail report."""
    return grouping.totals_report(detail_report_first_match(spark, tables_dir))


def entity_tier_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail report rolled up to legal entity by tier."""
    return aggregates.entity_tier_subtotals(detail_report(spark, tables_dir))


def monthly_detail_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail report per UTC booking month."""
    inv, tiers = _inputs(spark, tables_dir)
    inv = inv.withColumn("booking_month", utc_month(F.col("booked_at")))
    return aggregates.detail_report(inv, tiers, extra_keys=("booking_month",))


def monthly_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled totals report within each UTC booking month, for period comparison.

    The four report grouping sets are computed per month from the monthly detail
    report in one pass; summing a month's rows of one set gives that month's share
    of the totals report.
    """
    detail = monthly_detail_report(spark, tables_dir)
    return grouping.totals_report(detail, keep=("booking_month",))


def top_counterparties_by_arap(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` counterparties with the largest ARAP sum in the counterparty totals.

    Ties go to the lower counterparty code. ``orderBy().limit()`` plans as a
    per-partition top-n followed by one merge of n rows per partition, so the ranking
    window below sees at most ``n`` rows.
    """
    detail = detail_report(spark, tables_dir)
    per_cp = aggregates.reaggregate(detail, ["counterparty"])
    top = per_cp.orderBy(F.col("arap_value").desc(), F.col("counterparty").asc()).limit(n)
    rank = F.row_number().over(
        Window.orderBy(F.col("arap_value").desc(), F.col("counterparty").asc())
    )
    return top.select(
        rank.cast("int").alias("rank"), "counterparty", "max_rating", "arap_value", "accr_value"
    )


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that each grouping set of the totals report adds up to the detail report.

    The whole-detail figures come from an extra empty grouping set computed in the
    same pass, so the check adds no scan or join: five small rows are compared.
    """
    detail = detail_report(spark, tables_dir)
    sets = (*grouping.REPORT_GROUPING_SETS, ())
    raw = grouping.grouping_sets_measures(detail, grouping_sets=sets)
    per_set = raw.groupBy("grouping_set").agg(
        F.count(F.lit(1)).alias("group_rows"),
        F.max("max_rating").alias("max_rating"),
        F.sum("arap_value").alias("arap_value"),
        F.sum("accr_value").alias("accr_value"),
    )
    whole = Window.partitionBy(F.lit(1))
    grand = len(sets)

    def overall(c):
        return F.max(F.when(F.col("grouping_set") == grand, F.col(c))).over(whole)

    def same(c):
        return F.col(c).eqNullSafe(overall(c))

    checked = per_set.withColumn("balanced", same("max_rating") & same("arap_value") & same("accr_value"))
    # An empty feed has no groups, but each set still gives its row.
    every_set = spark.range(1, grand).withColumnRenamed("id", "grouping_set")

    def or_zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return every_set.join(checked, "grouping_set", "left").select(
        F.col("grouping_set").cast(checked.schema["grouping_set"].dataType).alias("grouping_set"),
        or_zero("group_rows"),
        "max_rating",
        or_zero("arap_value"),
        or_zero("accr_value"),
        F.coalesce("balanced", F.lit(True)).alias("balanced"),
    )


def report_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every totals report row rendered as one comma-separated line, without a header."""
    totals = totals_report(spark, tables_dir)
    return totals.select(csv_line(*[F.col(c) for c in (*DIMENSIONS, *MEASURES)]).alias("line"))


def run_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build both reports in one run and write each as one CSV file with report headers.

    Files go to ``out_dir`` (default: this job's folder under the checkpoint root) as
    ``detail.csv`` and ``totals.csv``, each replaced atomically. Returns the rows of
    both files with ``report`` and ``grouping_set`` (0 for detail rows).
    """
    target = out_dir or output_dir(spark, "run_reports")
    return write_both_reports(detail_report(spark, tables_dir), target)


# Plain-SQL statements of the reports over tables named ledger_invoices and
# counterparty_tiers; they run unchanged in DuckDB.
DETAIL_REPORT_SQL = """
SELECT i.legal_entity, i.counter_party AS counterparty, t.tier,
       MAX(i.rating) AS max_rating,
       CAST(COALESCE(SUM(CASE WHEN i.status = 'ARAP' THEN i.value END), 0) AS BIGINT) AS arap_value,
       CAST(COALESCE(SUM(CASE WHEN i.status = 'ACCR' THEN i.value END), 0) AS BIGINT) AS accr_value
FROM ledger_invoices i JOIN counterparty_tiers t ON i.counter_party = t.counter_party
WHERE i.legal_entity IS NOT NULL AND t.tier IS NOT NULL
GROUP BY i.legal_entity, i.counter_party, t.tier
"""

TOTALS_REPORT_SQL = f"""
WITH d AS ({DETAIL_REPORT_SQL})
SELECT CASE WHEN GROUPING(legal_entity) = 1 THEN 'Total' ELSE legal_entity END AS legal_entity,
       CASE WHEN GROUPING(counterparty) = 1 THEN 'Total' ELSE counterparty END AS counterparty,
       CASE WHEN GROUPING(tier) = 1 THEN 'Total' ELSE CAST(tier AS VARCHAR) END AS tier,
       MAX(max_rating) AS max_rating,
       CAST(SUM(arap_value) AS BIGINT) AS arap_value,
       CAST(SUM(accr_value) AS BIGINT) AS accr_value
FROM d
GROUP BY GROUPING SETS ((legal_entity), (legal_entity, counterparty), (counterparty), (tier))
"""

TOTALS_REPORT_ORDERED_SQL = f"""
WITH d AS ({DETAIL_REPORT_SQL}),
g AS (
  SELECT legal_entity, counterparty, tier,
         MAX(max_rating) AS max_rating,
         CAST(SUM(arap_value) AS BIGINT) AS arap_value,
         CAST(SUM(accr_value) AS BIGINT) AS accr_value,
         CAST(CASE GROUPING(legal_entity, counterparty, tier)
              WHEN 3 THEN 1 WHEN 1 THEN 2 WHEN 5 THEN 3 WHEN 6 THEN 4 END AS INTEGER) AS grouping_set,
         GROUPING(legal_entity) AS gl, GROUPING(counterparty) AS gc, GROUPING(tier) AS gt
  FROM d
  GROUP BY GROUPING SETS ((legal_entity), (legal_entity, counterparty), (counterparty), (tier))
)
SELECT CASE WHEN gl = 1 THEN 'Total' ELSE legal_entity END AS legal_entity,
       CASE WHEN gc = 1 THEN 'Total' ELSE counterparty END AS counterparty,
       CASE WHEN gt = 1 THEN 'Total' ELSE CAST(tier AS VARCHAR) END AS tier,
       max_rating, arap_value, accr_value, grouping_set,
       ROW_NUMBER() OVER (ORDER BY grouping_set, legal_entity NULLS FIRST,
                          counterparty NULLS FIRST, tier NULLS FIRST) AS row_position
FROM g
"""

DETAIL_REPORT_FIRST_MATCH_SQL = """
WITH first AS (
  SELECT counter_party, arg_min_null(tier, line_no) AS tier
  FROM counterparty_tiers WHERE counter_party IS NOT NULL GROUP BY counter_party
)
SELECT i.legal_entity, i.counter_party AS counterparty, f.tier,
       GREATEST(COALESCE(MAX(i.rating), 0), 0) AS max_rating,
       CAST(COALESCE(SUM(CASE WHEN i.status = 'ARAP' THEN i.value END), 0) AS BIGINT) AS arap_value,
       CAST(COALESCE(SUM(CASE WHEN i.status = 'ACCR' THEN i.value END), 0) AS BIGINT) AS accr_value
FROM ledger_invoices i JOIN first f ON i.counter_party = f.counter_party
WHERE f.tier IS NOT NULL
GROUP BY i.legal_entity, i.counter_party, f.tier
"""

REPORT_VERSION_DIFFERENCES_SQL = f"""
WITH a AS ({DETAIL_REPORT_SQL}), f AS ({DETAIL_REPORT_FIRST_MATCH_SQL})
SELECT COALESCE(a.legal_entity, f.legal_entity) AS legal_entity,
       COALESCE(a.counterparty, f.counterparty) AS counterparty,
       COALESCE(a.tier, f.tier) AS tier,
       CASE WHEN f.tier IS NULL THEN 'all' WHEN a.tier IS NULL THEN 'first' ELSE 'both' END AS found_in,
       a.max_rating AS all_max_rating, a.arap_value AS all_arap_value, a.accr_value AS all_accr_value,
       f.max_rating AS first_max_rating, f.arap_value AS first_arap_value, f.accr_value AS first_accr_value
FROM a FULL JOIN f
  ON a.legal_entity = f.legal_entity AND a.counterparty = f.counterparty AND a.tier = f.tier
WHERE a.tier IS NULL OR f.tier IS NULL
   OR (a.max_rating, a.arap_value, a.accr_value) IS DISTINCT FROM (f.max_rating, f.arap_value, f.accr_value)
"""

TOTALS_REPORT_FIRST_MATCH_SQL = f"""
WITH d AS ({DETAIL_REPORT_FIRST_MATCH_SQL})
SELECT CASE WHEN GROUPING(legal_entity) = 1 THEN 'Total' ELSE legal_entity END AS legal_entity,
       CASE WHEN GROUPING(counterparty) = 1 THEN 'Total' ELSE counterparty END AS counterparty,
       CASE WHEN GROUPING(tier) = 1 THEN 'Total' ELSE CAST(tier AS VARCHAR) END AS tier,
       MAX(max_rating) AS max_rating,
       CAST(SUM(arap_value) AS BIGINT) AS arap_value,
       CAST(SUM(accr_value) AS BIGINT) AS accr_value
FROM d
GROUP BY GROUPING SETS ((legal_entity), (legal_entity, counterparty), (counterparty), (tier))
"""

ENTITY_TIER_SUBTOTALS_SQL = f"""
WITH d AS ({DETAIL_REPORT_SQL})
SELECT legal_entity, tier, COUNT(*) AS counterparties, MAX(max_rating) AS max_rating,
       CAST(SUM(arap_value) AS BIGINT) AS arap_value, CAST(SUM(accr_value) AS BIGINT) AS accr_value
FROM d GROUP BY legal_entity, tier
"""

MONTHLY_DETAIL_REPORT_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', i.booked_at)) AS DATE) AS booking_month,
       i.legal_entity, i.counter_party AS counterparty, t.tier,
       MAX(i.rating) AS max_rating,
       CAST(COALESCE(SUM(CASE WHEN i.status = 'ARAP' THEN i.value END), 0) AS BIGINT) AS arap_value,
       CAST(COALESCE(SUM(CASE WHEN i.status = 'ACCR' THEN i.value END), 0) AS BIGINT) AS accr_value
FROM ledger_invoices i JOIN counterparty_tiers t ON i.counter_party = t.counter_party
WHERE i.legal_entity IS NOT NULL AND t.tier IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

TOP_COUNTERPARTIES_BY_ARAP_SQL = f"""
WITH d AS ({DETAIL_REPORT_SQL}),
c AS (
  SELECT counterparty, MAX(max_rating) AS max_rating,
         CAST(SUM(arap_value) AS BIGINT) AS arap_value, CAST(SUM(accr_value) AS BIGINT) AS accr_value
  FROM d GROUP BY counterparty
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY arap_value DESC, counterparty) AS INTEGER) AS rank,
       counterparty, max_rating, arap_value, accr_value
FROM c ORDER BY arap_value DESC, counterparty LIMIT 10
"""

REPORT_RECONCILIATION_SQL = f"""
WITH d AS ({DETAIL_REPORT_SQL}),
t AS (
  SELECT MAX(max_rating) AS max_rating, CAST(SUM(arap_value) AS BIGINT) AS arap_value,
         CAST(SUM(accr_value) AS BIGINT) AS accr_value,
         CAST(CASE GROUPING(legal_entity, counterparty, tier)
              WHEN 3 THEN 1 WHEN 1 THEN 2 WHEN 5 THEN 3 WHEN 6 THEN 4 END AS INTEGER) AS grouping_set
  FROM d
  GROUP BY GROUPING SETS ((legal_entity), (legal_entity, counterparty), (counterparty), (tier))
),
s AS (
  SELECT grouping_set, COUNT(*) AS group_rows, MAX(max_rating) AS max_rating,
         CAST(SUM(arap_value) AS BIGINT) AS arap_value, CAST(SUM(accr_value) AS BIGINT) AS accr_value
  FROM t GROUP BY grouping_set
),
w AS (
  SELECT MAX(max_rating) AS max_rating, CAST(SUM(arap_value) AS BIGINT) AS arap_value,
         CAST(SUM(accr_value) AS BIGINT) AS accr_value FROM d
)
SELECT s.grouping_set, s.group_rows, s.max_rating, s.arap_value, s.accr_value,
       (s.max_rating IS NOT DISTINCT FROM w.max_rating
        AND s.arap_value IS NOT DISTINCT FROM w.arap_value
        AND s.accr_value IS NOT DISTINCT FROM w.accr_value) AS balanced
FROM s, w
"""

REPORT_CSV_LINES_SQL = f"""
WITH t AS ({TOTALS_REPORT_SQL})
SELECT concat_ws(',',
  CASE WHEN regexp_matches(legal_entity, '[,"\\r\\n]') THEN '"' || replace(legal_entity, '"', '""') || '"'
       ELSE COALESCE(legal_entity, '') END,
  CASE WHEN regexp_matches(counterparty, '[,"\\r\\n]') THEN '"' || replace(counterparty, '"', '""') || '"'
       ELSE COALESCE(counterparty, '') END,
  tier, COALESCE(CAST(max_rating AS VARCHAR), ''), CAST(arap_value AS VARCHAR), CAST(accr_value AS VARCHAR)
) AS line
FROM t
"""

RUN_REPORTS_SQL = f"""
WITH d AS ({DETAIL_REPORT_SQL}),
t AS ({TOTALS_REPORT_ORDERED_SQL})
SELECT 'detail' AS report, 0 AS grouping_set, legal_entity, counterparty, CAST(tier AS VARCHAR) AS tier,
       max_rating, arap_value, accr_value FROM d
UNION ALL
SELECT 'totals', grouping_set, legal_entity, counterparty, tier, max_rating, arap_value, accr_value FROM t
"""

MONTHLY_TOTALS_REPORT_SQL = f"""
WITH d AS ({MONTHLY_DETAIL_REPORT_SQL})
SELECT booking_month,
       CASE WHEN GROUPING(legal_entity) = 1 THEN 'Total' ELSE legal_entity END AS legal_entity,
       CASE WHEN GROUPING(counterparty) = 1 THEN 'Total' ELSE counterparty END AS counterparty,
       CASE WHEN GROUPING(tier) = 1 THEN 'Total' ELSE CAST(tier AS VARCHAR) END AS tier,
       MAX(max_rating) AS max_rating,
       CAST(SUM(arap_value) AS BIGINT) AS arap_value,
       CAST(SUM(accr_value) AS BIGINT) AS accr_value
FROM d
GROUP BY GROUPING SETS ((booking_month, legal_entity), (booking_month, legal_entity, counterparty),
                        (booking_month, counterparty), (booking_month, tier))
"""
