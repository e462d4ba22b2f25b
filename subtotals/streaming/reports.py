"""Streaming versions of the reports, the current-invoice table and the exceptions feed.

Each ``start_*`` function takes a streaming DataFrame of invoice rows (for example
``spark.readStream.schema(LEDGER_INVOICES_SCHEMA).parquet(landing)``) and the static
tier lookup, starts a query and returns it. The query turns each micro-batch into
its part of the result with the same operators as the batch reports and writes that
part to the batch's own folder (see ``sources.stored``); the matching ``read_*`` function
folds the parts. So a stream keeps no state but its offsets in ``checkpoint``, and no late
or future-dated row can push another one out. A query stopped at any point resumes
where it stopped, every row counted once.

Invoices are aggregated before they meet the lookup, so a counterparty holding a
third of a batch sends one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from subtotals.functions.dates import utc_date, utc_month
from subtotals.operators import grouping
from subtotals.operators.aggregates import detail_report, reaggregate
from subtotals.operators.dedup import current_invoices
from subtotals.operators.joins import unmatched_invoices
from subtotals.schema import DETAIL_SCHEMA, DIMENSIONS, INVOICE_COLUMNS, LEDGER_INVOICES_SCHEMA, MEASURES, TOTALS_SCHEMA
from subtotals.sources.stored import partition_values, read_stored, write_batch, write_partitions

UNMATCHED_SCHEMA = T.StructType([*LEDGER_INVOICES_SCHEMA.fields, T.StructField("reason", T.StringType())])
DAILY_SCHEMA = T.StructType([T.StructField("booking_date", T.DateType()), *DETAIL_SCHEMA.fields])
MONTHLY_SCHEMA = T.StructType([T.StructField("booking_month", T.DateType()), *DETAIL_SCHEMA.fields])
MONTHLY_TOTALS_SCHEMA = T.StructType(
    [T.StructField("booking_month", T.DateType()), T.StructField("grouping_set", T.IntegerType()), *TOTALS_SCHEMA.fields]
)
_ARRIVALS_SCHEMA = T.StructType([T.StructField("received_through", T.TimestampType())])


def start_batches(
    stream: DataFrame,
    build: Callable[[DataFrame], dict[str, DataFrame]],
    table_path: str,
    checkpoint: str,
    name: str,
    trigger: dict | None = None,
    after: Callable[[SparkSession], None] | None = None,
) -> StreamingQuery:
    """Store the tables that ``build`` makes of each micro-batch, once per batch, under ``table_path``.

    ``after`` runs when a batch is stored, and again if the batch is repeated.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        for table, rows in build(batch).items():
            write_batch(rows, f"{table_path}/{table}", batch_id)
        if after:
            after(batch.sparkSession)

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .queryName(name)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_detail_report(
    invoices: DataFrame, tiers: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Store the detail report of each micro-batch; the totals are read from it too."""
    return start_batches(
        invoices, lambda batch: {"rows": detail_report(batch, tiers)}, table_path, checkpoint, "detail_report", trigger
    )


def read_detail_report(spark: SparkSession, table_path: str) -> DataFrame:
    """The detail report as of the latest processed batch."""
    return reaggregate(read_stored(spark, f"{table_path}/rows", DETAIL_SCHEMA), DIMENSIONS)


def read_totals_report(spark: SparkSession, table_path: str) -> DataFrame:
    """The labelled totals report over the detail stored by ``start_detail_report``.

    Maxima of maxima and sums of sums do not depend on how rows were batched, so the
    parts go straight into the grouping sets.
    """
    return grouping.totals_report(read_stored(spark, f"{table_path}/rows", DETAIL_SCHEMA))


def start_current_invoices(
    invoices: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Store the highest revision of each invoice in a micro-batch."""
    return start_batches(
        invoices, lambda batch: {"rows": current_invoices(batch)}, table_path, checkpoint, "current_invoices", trigger
    )


def read_current_invoices(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per invoice: its highest revision as of the latest processed batch.

    A lower revision or a redelivered copy that arrives later changes nothing.
    """
    return current_invoices(read_stored(spark, f"{table_path}/rows", LEDGER_INVOICES_SCHEMA))


def start_unmatched_invoices(
    invoices: DataFrame, tiers: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append arriving rows that cannot be tiered, with the reason, to an exceptions table."""

    def build(batch: DataFrame) -> dict[str, DataFrame]:
        return {"rows": unmatched_invoices(batch.select(*INVOICE_COLUMNS), tiers)}

    return start_batches(invoices, build, table_path, checkpoint, "unmatched_invoices", trigger)


def read_unmatched_invoices(spark: SparkSession, table_path: str) -> DataFrame:
    """The exceptions table as of the latest processed batch."""
    return read_stored(spark, f"{table_path}/rows", UNMATCHED_SCHEMA)


def start_daily_detail_report(
    invoices: DataFrame,
    tiers: DataFrame,
    table_path: str,
    checkpoint: str,
    lateness_days: int = 7,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Detail report by UTC booking date, counting rows at most ``lateness_days`` late.

    A row counts when ``received_at - booked_at`` is at most that delay. This depends
    on the row alone, so an invoice booked far ahead loses no other row.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("booked_at")

    def build(batch: DataFrame) -> dict[str, DataFrame]:
        on_time = batch.where(delay <= F.lit(lateness_days * 86_400_000_000))
        dated = on_time.withColumn("booking_date", utc_date(F.col("booked_at")))
        return {
            "rows": detail_report(dated, tiers, extra_keys=("booking_date",)),
            "arrivals": batch.agg(F.max("received_at").alias("received_through")),
        }

    return start_batches(invoices, build, table_path, checkpoint, "daily_detail_report", trigger)


def read_daily_detail_report(spark: SparkSession, table_path: str) -> DataFrame:
    """The daily detail report as of the latest processed batch, open days included."""
    rows = read_stored(spark, f"{table_path}/rows", DAILY_SCHEMA)
    return reaggregate(rows, ["booking_date", *DIMENSIONS])


def _received_through(spark: SparkSession, table_path: str) -> int | None:
    """When the latest row so far arrived, in microseconds."""
    arrivals = read_stored(spark, f"{table_path}/arrivals", _ARRIVALS_SCHEMA)
    return arrivals.agg(F.max(F.unix_micros("received_through"))).first()[0]


def write_final_days(
    spark: SparkSession, table_path: str, final_path: str, lateness_days: int = 7, stream_ended: bool = False
) -> None:
    """Write the days that can no longer change to the table at ``final_path``, once each.

    A day is final when rows received more than ``lateness_days`` after its end have
    been processed, as rows come in order of arrival. ``stream_ended`` makes every
    day final. Call it after a run of the daily stream, or on a schedule.
    """
    written = partition_values(spark, final_path, DAILY_SCHEMA["booking_date"])
    days = read_daily_detail_report(spark, table_path).where(~F.col("booking_date").isin(written))
    if not stream_ended:
        through = _received_through(spark, table_path)
        if through is None:
            return
        arrived = utc_date(F.timestamp_micros(F.lit(through)))
        days = days.where(F.col("booking_date") < F.date_sub(arrived, lateness_days))
    write_partitions(days, final_path, "booking_date")


def read_final_days(spark: SparkSession, final_path: str) -> DataFrame:
    """The days written so far by ``write_final_days``."""
    return read_stored(spark, final_path, DAILY_SCHEMA)


def _closing_time(month: Column, lateness_days: int) -> Column:
    """The instant (in microseconds) from which rows of a booking month are too late."""
    return F.unix_date(F.add_months(month, 1) + F.lit(lateness_days)).cast("long") * F.lit(86_400_000_000)


def start_monthly_totals(
    invoices: DataFrame,
    tiers: DataFrame,
    table_path: str,
    checkpoint: str,
    lateness_days: int = 7,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Totals report of each UTC booking month, final once late rows can't change it.

    A month closes ``lateness_days`` after its end. Rows of it that are received from then on
    are dropped, whatever batch they come in; all others count. Once a row received at or
    after that instant has been processed, the month's totals are written to the table
    ``final``, and its details aren't read again. Invoices booked ahead close no month, as only
    arrival times count.
    """
    month = utc_month(F.col("booked_at"))
    in_time = F.unix_micros("received_at") < _closing_time(month, lateness_days)

    def build(batch: DataFrame) -> dict[str, DataFrame]:
        dated = batch.where(in_time).withColumn("booking_month", month)
        return {
            "rows": detail_report(dated, tiers, extra_keys=("booking_month",)),
            "arrivals": batch.agg(F.max("received_at").alias("received_through")),
        }

    def close(spark: SparkSession) -> None:
        through = _received_through(spark, table_path)
        if through is None:
            return
        closed = _closing_time(F.col("booking_month"), lateness_days) <= F.lit(through)
        final = _open_months(spark, table_path).where(closed)
        if not final.isEmpty():
            write_partitions(_monthly_totals(final), f"{table_path}/final", "booking_month")

    return start_batches(invoices, build, table_path, checkpoint, "monthly_totals", trigger, close)


def _open_months(spark: SparkSession, table_path: str) -> DataFrame:
    """Detail rows of the months that aren't final."""
    written = partition_values(spark, f"{table_path}/final", MONTHLY_SCHEMA["booking_month"])
    rows = read_stored(spark, f"{table_path}/rows", MONTHLY_SCHEMA)
    return rows.where(~F.col("booking_month").isin(written))


def _monthly_totals(detail: DataFrame) -> DataFrame:
    totals = grouping.totals_report(detail, with_set=True, keep=("booking_month",))
    return totals.select("booking_month", "grouping_set", *DIMENSIONS, *MEASURES)


def read_monthly_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The totals of every booking month as of the latest processed batch, with ``final``."""
    closed = read_stored(spark, f"{table_path}/final", MONTHLY_TOTALS_SCHEMA)
    still_open = _monthly_totals(_open_months(spark, table_path))
    return closed.withColumn("final", F.lit(True)).unionByName(still_open.withColumn("final", F.lit(False)))
