"""How the reported positions moved from month to month.

The position at a time is the latest revision of every invoice received before it. Each
revision that becomes the latest takes back what the one before it added and adds its own, so
the feed turns into signed changes per month, entity and counterparty. Running sums of these
give every month's opening and closing in one pass over the feed, whatever the number of
months.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subtotals.functions.dates import utc_month
from subtotals.operators.joins import KEY, usable_tiers
from subtotals.schema import ACCR, ARAP
from subtotals.sources.tables import counterparty_tiers, ledger_invoices

STATUSES = {"arap": ARAP, "accr": ACCR}

MONTH_END_ROLLFORWARD_SQL = """
WITH feed AS (
  SELECT *, timezone('UTC', received_at) AS received,
         MIN(timezone('UTC', received_at)) OVER (PARTITION BY invoice_id) AS first_received
  FROM ledger_invoices
), months AS (
  SELECT UNNEST(generate_series(date_trunc('month', MIN(received)), date_trunc('month', MAX(received)), INTERVAL 1 MONTH)) AS month
  FROM feed
), instants AS (
  SELECT month AS month, month AS instant, 0 AS closing FROM months
  UNION ALL SELECT month, month + INTERVAL 1 MONTH, 1 FROM months
), positions AS (
  SELECT m.month, m.closing, f.* FROM instants m JOIN feed f ON f.received < m.instant
  QUALIFY ROW_NUMBER() OVER (PARTITION BY m.month, m.closing, f.invoice_id ORDER BY f.revision DESC) = 1
), sums AS (
  SELECT p.month, p.legal_entity, t.tier,
         COALESCE(SUM(p.value) FILTER (p.status = 'ARAP' AND closing = 0), 0) AS arap_opening,
         COALESCE(SUM(p.value) FILTER (p.status = 'ARAP' AND closing = 1 AND first_received >= p.month), 0) AS arap_new,
         COALESCE(SUM(p.value) FILTER (p.status = 'ARAP' AND closing = 1), 0) AS arap_closing,
         COALESCE(SUM(p.value) FILTER (p.status = 'ACCR' AND closing = 0), 0) AS accr_opening,
         COALESCE(SUM(p.value) FILTER (p.status = 'ACCR' AND closing = 1 AND first_received >= p.month), 0) AS accr_new,
         COALESCE(SUM(p.value) FILTER (p.status = 'ACCR' AND closing = 1), 0) AS accr_closing
  FROM positions p JOIN counterparty_tiers t ON p.counter_party = t.counter_party
  WHERE p.legal_entity IS NOT NULL AND t.tier IS NOT NULL
  GROUP BY ALL
)
SELECT CAST(month AS DATE) AS month, legal_entity, tier,
       CAST(arap_opening AS BIGINT) AS arap_opening, CAST(arap_new AS BIGINT) AS arap_new,
       CAST(arap_closing - arap_opening - arap_new AS BIGINT) AS arap_restated, CAST(arap_closing AS BIGINT) AS arap_closing,
       CAST(accr_opening AS BIGINT) AS accr_opening, CAST(accr_new AS BIGINT) AS accr_new,
       CAST(accr_closing - accr_opening - accr_new AS BIGINT) AS accr_restated, CAST(accr_closing AS BIGINT) AS accr_closing
FROM sums
"""


def position_changes(
    invoices: DataFrame, period: str = "month", start: Callable[[Column], Column] = utc_month, columns=("status", "value")
) -> DataFrame:
    """Signed changes of the position: (``period``, legal_entity, counter_party, ``columns``, rows, is_new).

    ``start`` gives the first day of the period that a time of arrival falls in.

    ``rows`` is 1 for a version that becomes the latest of its invoice and -1 for the one it
    replaces. Of several versions in a period only the highest counts. A lower revision that
    arrives later changes nothing, nor does a redelivered copy. ``is_new`` marks the first period
    of an invoice.
    """
    version = F.struct("revision", "legal_entity", KEY, *columns)
    dated = invoices.withColumn(period, start(F.col("received_at"))).repartition("invoice_id")
    by_period = dated.groupBy("invoice_id", period).agg(F.max_by(version, "revision").alias("version"))
    # An invoice has a few rows here, so no window grows with the feed.
    in_order = Window.partitionBy("invoice_id").orderBy(period)
    highest = F.max("version.revision").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    latest = by_period.withColumn("before", highest).where("before is null or version.revision > before")
    followed = latest.withColumn("replaced", F.lag("version").over(in_order))

    def change(version: Column, rows: int, is_new: Column) -> Column:
        return F.struct(version.alias("version"), F.lit(rows).alias("rows"), is_new.alias("is_new"))

    first = F.col("replaced").isNull()
    both = F.array(change(F.col("version"), 1, first), change(F.col("replaced"), -1, F.lit(False)))
    changes = followed.select(period, F.explode(both).alias("change")).where("change.version is not null")
    fields = [F.col(f"change.version.{c}").alias(c) for c in ("legal_entity", KEY, *columns)]
    return changes.select(period, *fields, "change.rows", "change.is_new")


def rollforward(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per month, legal entity and tier: opening, new, restated and closing ARAP and ACCR value.

    Every month from the first change of a group has a row while the group holds an invoice
    at its start or end. Invoices pair with every usable lookup row of their counterparty;
    those without a legal entity drop out.
    """
    last_month = invoices.agg(F.max(utc_month(F.col("received_at")))).first()[0]
    changes = position_changes(invoices).where(F.col("legal_entity").isNotNull() & F.col(KEY).isNotNull())

    def total(status: str, new: bool) -> Column:
        counted = F.col("status") == status
        signed = F.when(counted & F.col("is_new") if new else counted, F.col("value") * F.col("rows"))
        return F.coalesce(F.sum(signed), F.lit(0).cast("long"))

    sums = {"rows": F.sum("rows")}
    for name, status in STATUSES.items():
        sums |= {f"{name}_change": total(status, False), f"{name}_new": total(status, True)}
    by_counterparty = changes.groupBy("month", "legal_entity", KEY).agg(*[c.alias(n) for n, c in sums.items()])
    tiered = by_counterparty.join(usable_tiers(tiers), KEY)
    monthly = tiered.groupBy("month", "legal_entity", "tier").agg(*[F.sum(n).alias(n) for n in sums])

    group = Window.partitionBy("legal_entity", "tier").orderBy("month")  # a row for each month at most
    so_far = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = {n: F.sum(c).over(so_far).alias(n) for n, c in [("held", "rows"), *((f"{s}_closing", f"{s}_change") for s in STATUSES)]}
    until = F.coalesce(F.add_months(F.lead("month").over(group), -1), F.lit(last_month))
    running = monthly.select("*", *closing.values(), until.alias("until"))
    months = F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("shown")
    shown = running.select("*", months).withColumn("changed", F.col("shown") == F.col("month"))

    def moved(column: str) -> Column:
        return F.when(F.col("changed"), F.col(column)).otherwise(F.lit(0).cast("long"))

    columns = []
    for name in STATUSES:
        opening = F.col(f"{name}_closing") - moved(f"{name}_change")
        columns += [
            opening.alias(f"{name}_opening"),
            moved(f"{name}_new").alias(f"{name}_new"),
            (moved(f"{name}_change") - moved(f"{name}_new")).alias(f"{name}_restated"),
            f"{name}_closing",
        ]
    held = (F.col("held") > 0) | (F.col("held") - moved("rows") > 0)
    return shown.where(held).select(F.col("shown").alias("month"), "legal_entity", "tier", *columns)


def month_end_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement of each legal entity's ARAP and ACCR value per tier, for the month-end close."""
    return rollforward(ledger_invoices(spark, tables_dir), counterparty_tiers(spark, tables_dir))
