"""Accounts of each legal entity and counterparty: statements and ageing of open value.

Both work on current invoices: the highest revision of each, counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subtotals.config import work_dir
from subtotals.functions.measures import status_value
from subtotals.operators.aggregates import keyed_invoices
from subtotals.operators.dedup import current_invoices
from subtotals.operators.joins import KEY
from subtotals.operators.running import running_totals
from subtotals.schema import ACCR, ARAP
from subtotals.sources.tables import ledger_invoices

PAGE_SIZE = 100

# Upper age limits in days of the open value columns; what is older goes to `open_older`.
AGE_LIMITS = (30, 60, 90)

_MICROS_PER_DAY = 86_400_000_000

COUNTERPARTY_STATEMENTS_SQL = """
WITH latest AS (
  SELECT DISTINCT ON (invoice_id) * FROM ledger_invoices ORDER BY invoice_id, revision DESC
), listed AS (
  SELECT *, ROW_NUMBER() OVER account AS position,
         CAST(COALESCE(SUM(value) FILTER (status = 'ARAP') OVER account, 0) AS BIGINT) AS arap_balance,
         CAST(COALESCE(SUM(value) FILTER (status = 'ACCR') OVER account, 0) AS BIGINT) AS accr_balance
  FROM latest WHERE legal_entity IS NOT NULL AND counter_party IS NOT NULL
  WINDOW account AS (PARTITION BY legal_entity, counter_party ORDER BY booked_at, invoice_id ROWS UNBOUNDED PRECEDING)
)
SELECT legal_entity, counter_party AS counterparty, CAST((position - 1) // 100 + 1 AS INT) AS page,
       LIST((invoice_id, timezone('UTC', booked_at), status, value, arap_balance, accr_balance) ORDER BY position) AS invoices,
       ARG_MAX(arap_balance, position) AS arap_closing, ARG_MAX(accr_balance, position) AS accr_closing
FROM listed GROUP BY ALL
"""

ARAP_AGEING_SQL = """
WITH latest AS (
  SELECT DISTINCT ON (invoice_id) * FROM ledger_invoices ORDER BY invoice_id, revision DESC
), counted AS (
  SELECT legal_entity, counter_party, booked_at, value,
         (SELECT MAX(booked_at) FROM ledger_invoices) - booked_at AS age,
         SUM(GREATEST(-value, 0)) OVER (PARTITION BY legal_entity, counter_party) AS credit,
         SUM(GREATEST(value, 0)) OVER (PARTITION BY legal_entity, counter_party ORDER BY booked_at, invoice_id ROWS UNBOUNDED PRECEDING) AS due
  FROM latest WHERE status = 'ARAP' AND legal_entity IS NOT NULL AND counter_party IS NOT NULL AND value IS NOT NULL
), unpaid AS (
  SELECT *, LEAST(GREATEST(value, 0), GREATEST(due - credit, 0)) AS open FROM counted
)
SELECT legal_entity, counter_party AS counterparty,
       CAST(COALESCE(SUM(open) FILTER (age <= INTERVAL 720 HOUR), 0) AS BIGINT) AS open_30,
       CAST(COALESCE(SUM(open) FILTER (age > INTERVAL 720 HOUR AND age <= INTERVAL 1440 HOUR), 0) AS BIGINT) AS open_60,
       CAST(COALESCE(SUM(open) FILTER (age > INTERVAL 1440 HOUR AND age <= INTERVAL 2160 HOUR), 0) AS BIGINT) AS open_90,
       CAST(COALESCE(SUM(open) FILTER (age > INTERVAL 2160 HOUR), 0) AS BIGINT) AS open_older,
       CAST(GREATEST(MAX(credit) - MAX(due), 0) AS BIGINT) AS unused_credit
FROM unpaid GROUP BY ALL
"""


def statement_pages(invoices: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Current invoices of each legal entity and counterparty with running balances, in pages.

    A page lists ``page_size`` invoices by booking time and id; only the last one of a statement
    may hold fewer. No row or task holds more of an account than a page or a partition.
    """
    accounts = keyed_invoices(current_invoices(invoices))
    balances = {"arap_balance": status_value(ARAP), "accr_balance": status_value(ACCR)}
    listed = running_totals(accounts, ("legal_entity", KEY), ("booked_at", "invoice_id"), balances)
    page = (F.floor((F.col("position") - 1) / F.lit(page_size)) + 1).cast("int")
    line = F.struct("booked_at", "invoice_id", "status", "value", *balances)
    pages = listed.groupBy("legal_entity", F.col(KEY).alias("counterparty"), page.alias("page")).agg(
        F.sort_array(F.collect_list(line)).alias("lines")
    )
    shown = ("invoice_id", "booked_at", "status", "value", *balances)
    last = F.element_at("lines", -1)
    return pages.select(
        "legal_entity",
        "counterparty",
        "page",
        F.transform("lines", lambda i: F.struct(*[i[c].alias(c) for c in shown])).alias("invoices"),
        last["arap_balance"].alias("arap_closing"),
        last["accr_balance"].alias("accr_closing"),
    )


def counterparty_statements(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every statement of account to a new Parquet table at ``out_path`` and return it."""
    path = out_path or work_dir(spark, "counterparty_statements")
    statement_pages(ledger_invoices(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def open_value_by_age(invoices: DataFrame, limits=AGE_LIMITS) -> DataFrame:
    """Open ARAP value of each legal entity and counterparty by age in days.

    Age counts to the latest booking of the feed. Credit (negative values) pays the oldest
    invoices first. So it uses up whole age classes from the oldest on, and the sum of each
    class is all that is needed: one aggregation, and no sorting of invoices.
    """
    latest = invoices.agg(F.max(F.unix_micros("booked_at"))).first()[0]
    age = F.lit(latest).cast("long") - F.unix_micros("booked_at")
    counted = keyed_invoices(current_invoices(invoices)).where((F.col("status") == ARAP) & F.col("value").isNotNull())

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0).cast("long"))

    bounds = [None, *(days * _MICROS_PER_DAY for days in limits), None]
    classes = {}
    for name, above, up_to in zip([*(f"open_{days}" for days in limits), "open_older"], bounds, bounds[1:]):
        aged = F.col("value") > 0
        aged = aged if above is None else aged & (age > above)
        classes[name] = total(F.when(aged if up_to is None else aged & (age <= up_to), F.col("value")))
    sums = counted.groupBy("legal_entity", F.col(KEY).alias("counterparty")).agg(
        *[c.alias(n) for n, c in classes.items()], total(F.when(F.col("value") < 0, -F.col("value"))).alias("credit")
    )
    unpaid, due = {}, F.lit(0).cast("long")
    for name in reversed(classes):
        due = due + F.col(name)
        unpaid[name] = F.greatest(F.least(F.col(name), due - F.col("credit")), F.lit(0).cast("long"))
    unused = F.greatest(F.col("credit") - due, F.lit(0).cast("long"))
    return sums.select("legal_entity", "counterparty", *[unpaid[n].alias(n) for n in classes], unused.alias("unused_credit"))


def arap_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open ARAP value by age after credit notes, to chase what is overdue."""
    return open_value_by_age(ledger_invoices(spark, tables_dir))
