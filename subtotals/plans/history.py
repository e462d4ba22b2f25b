"""The detail report of every past day, kept as rows with the days on which they stood.

Storing each day's report would repeat all rows that did not change. The feed becomes signed
changes per day instead, running sums give the values after each day, and a row is written only
when one of its measures changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subtotals.config import checkpoint_root, work_dir
from subtotals.functions.dates import utc_date
from subtotals.operators.aggregates import keyed_invoices
from subtotals.operators.joins import KEY, tier_lines
from subtotals.plans.rollforward import position_changes
from subtotals.schema import ACCR, ARAP, MEASURES
from subtotals.sources.tables import counterparty_tiers, ledger_invoices

DETAIL_REPORT_HISTORY_SQL = """
WITH feed AS (
  SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS received FROM ledger_invoices
), days AS (
  SELECT received AS day, ROW_NUMBER() OVER (ORDER BY received) AS n, LEAD(received) OVER (ORDER BY received) AS next_day
  FROM (SELECT DISTINCT received FROM feed)
), latest AS (
  SELECT d.*, f.* FROM days d JOIN feed f ON f.received <= d.day
  QUALIFY ROW_NUMBER() OVER (PARTITION BY d.n, f.invoice_id ORDER BY f.revision DESC) = 1
), reports AS (
  SELECT day, n, next_day, legal_entity, counter_party AS counterparty, tier, MAX(rating) AS max_rating,
         CAST(COALESCE(SUM(value) FILTER (status = 'ARAP'), 0) AS BIGINT) AS arap_value,
         CAST(COALESCE(SUM(value) FILTER (status = 'ACCR'), 0) AS BIGINT) AS accr_value
  FROM latest JOIN counterparty_tiers USING (counter_party)
  WHERE legal_entity IS NOT NULL AND tier IS NOT NULL
  GROUP BY ALL
), runs AS (
  SELECT *, n - ROW_NUMBER() OVER (PARTITION BY legal_entity, counterparty, tier, max_rating, arap_value, accr_value ORDER BY n) AS run
  FROM reports
)
SELECT legal_entity, counterparty, tier, MIN(day) AS valid_from, ARG_MAX_NULL(next_day, n) AS valid_to, max_rating, arap_value, accr_value
FROM runs GROUP BY legal_entity, counterparty, tier, run, max_rating, arap_value, accr_value
"""

_ACCOUNT = ("legal_entity", KEY)

# Rows (one for each account, day and rating) that a task sorts and joins in memory.
TASK_ROWS = 200_000


def report_history(invoices: DataFrame, tiers: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Rows of the detail report over current invoices, each with its unbroken run of days.

    ``valid_from`` is the first day of the run and ``valid_to`` the first one after it, null
    while the row stands. Changes are added up for each account (legal entity and counterparty),
    day and rating, so no window holds more than an account's days. Accounts are then dealt
    over tasks of about ``task_rows`` of these rows, so larger feeds take more tasks, not more
    memory in each. The lookup comes last, as a tier only repeats what its counterparty gives.
    """
    checkpoint_root(invoices.sparkSession)
    changes = keyed_invoices(position_changes(invoices, "day", utc_date, ("rating", "status", "value")))
    signed = F.col("value") * F.col("rows")
    sums = {"rows": F.sum("rows")}
    for name, status in {"arap_value": ARAP, "accr_value": ACCR}.items():
        sums[name] = F.coalesce(F.sum(F.when(F.col("status") == status, signed)), F.lit(0).cast("long"))
    daily = changes.groupBy("day", *_ACCOUNT, "rating").agg(*[s.alias(n) for n, s in sums.items()]).checkpoint()
    daily = daily.repartition(daily.count() // task_rows + 1, *_ACCOUNT)

    of_account = Window.partitionBy(*_ACCOUNT).orderBy("day")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    totals = daily.groupBy("day", *_ACCOUNT).agg(*[F.sum(n).alias(n) for n in sums])
    values = totals.select("day", *_ACCOUNT, *[F.sum(n).over(of_account.rowsBetween(*so_far)).alias(n) for n in sums])

    # A maximum can't be taken back, so find the days on which each rating was held.
    of_rating = Window.partitionBy(*_ACCOUNT, "rating").orderBy("day")
    ratings = daily.where("rating is not null").select(
        *_ACCOUNT,
        "rating",
        F.col("day").alias("since"),
        F.lead("day").over(of_rating).alias("until"),
        F.sum("rows").over(of_rating.rowsBetween(*so_far)).alias("held"),
    )
    on_day = " and ".join([*(f"v.{c} = r.{c}" for c in _ACCOUNT), "day >= since", "(until is null or day < until)"])
    rated = values.alias("v").join(ratings.where("held > 0").alias("r"), F.expr(on_day), "left")
    states = rated.groupBy("day", *[F.col(f"v.{c}") for c in _ACCOUNT], *[F.col(f"v.{n}") for n in sums]).agg(
        F.max("rating").alias("max_rating")
    )

    state = F.struct(F.col("rows") > 0, *MEASURES)
    same = state.eqNullSafe(F.lag(state).over(of_account))
    changed = states.withColumn("same", same).where("not same")
    runs = changed.withColumn("valid_to", F.lead("day").over(of_account)).where("rows > 0")
    return runs.join(tier_lines(tiers), KEY).select(
        "legal_entity",
        F.col(KEY).alias("counterparty"),
        "tier",
        F.col("day").alias("valid_from"),
        "valid_to",
        "max_rating",
        *[(F.col(c) * F.col("lines")).alias(c) for c in ("arap_value", "accr_value")],
    )


def detail_report_history(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the history of the detail report to a new Parquet table at ``out_path`` and return it."""
    path = out_path or work_dir(spark, "detail_report_history")
    report_history(ledger_invoices(spark, tables_dir), counterparty_tiers(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)
