"""Jobs over delivered CSV files: typed records, quarantine, audit, upserts, reports.

``csv_extracts`` holds one row per delivered file with its whole text. The jobs
parse each file once with ``sources.csv_text`` (in the JVM, by the task that reads
its row) and store good records beside a quarantine of the bad ones. The reports read
the stored records. Jobs that write take an output folder; their
``(spark, tables_dir)`` forms write under the session's checkpoint folder. A rerun
replaces the output of the last one. The upserts keep a stored table and apply each
delivered file once.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subtotals.config import checkpoint_root, output_dir, work_dir
from subtotals.operators import aggregates, grouping
from subtotals.operators.joins import first_match_tiers, join_per_key
from subtotals.operators.upsert import latest_per_key
from subtotals.plans.outputs import write_both_reports
from subtotals.sources import csv_text
from subtotals.sources.csv_text import INVOICE_LAYOUT, LAYOUTS, TIER_PAIRS_LAYOUT
from subtotals.sources.large_csv import split_csv_files
from subtotals.sources.report_files import write_report_csv
from subtotals.sources.stored import merge_deliveries
from subtotals.sources.tables import counterparty_tiers, csv_extracts, ledger_invoices
from subtotals.streaming.csv_ingest import parsed_once

FILE_ORDER = ("received_at", "extract_id", "record_no")


def file_order():
    """Columns that order records by delivery: file time, file id, position in file."""
    return [F.col(c) for c in FILE_ORDER]


def parsed_invoices(files: DataFrame, keep=("extract_id",)) -> DataFrame:
    """Every record of the invoice files, validated (see ``csv_text.parse_files``)."""
    return csv_text.parse_files(files.where(F.col("kind") == INVOICE_LAYOUT.kind), INVOICE_LAYOUT, keep)


def parsed_tiers(files: DataFrame, keep=("extract_id",)) -> DataFrame:
    """Every record of the tier files, validated."""
    return csv_text.parse_files(files.where(F.col("kind") == TIER_PAIRS_LAYOUT.kind), TIER_PAIRS_LAYOUT, keep)


def store_records(files: DataFrame, out_dir: str, layouts, keep=("extract_id",)) -> dict[str, DataFrame]:
    """Parse the files of each layout and store their good and bad records.

    Writes the tables ``<kind>`` and ``<kind>_rejects`` under ``out_dir``, in place of those
    of an earlier run. Returns them as stored, by name.
    """
    spark = files.sparkSession
    stored = {}
    for layout in layouts:
        with parsed_once(files, layout, keep) as (good, rejected):
            for name, rows in ((layout.kind, good), (f"{layout.kind}_rejects", rejected)):
                rows.write.mode("overwrite").parquet(f"{out_dir}/{name}")
                stored[name] = spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}")
    return stored


def csv_invoice_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the records of all invoice files; return the table of good, typed ones."""
    out = output_dir(spark, "csv_invoice_records")
    return store_records(csv_extracts(spark, tables_dir), out, [INVOICE_LAYOUT])["invoices"]


def csv_invoice_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the records of all invoice files; return the quarantine with reason and raw text."""
    out = output_dir(spark, "csv_invoice_rejects")
    return store_records(csv_extracts(spark, tables_dir), out, [INVOICE_LAYOUT])["invoices_rejects"]


def csv_tier_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the records of all tier files; return the table of good, typed ones."""
    out = output_dir(spark, "csv_tier_records")
    return store_records(csv_extracts(spark, tables_dir), out, [TIER_PAIRS_LAYOUT])["tiers"]


def csv_tier_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the records of all tier files; return the quarantine with reason and raw text."""
    out = output_dir(spark, "csv_tier_rejects")
    return store_records(csv_extracts(spark, tables_dir), out, [TIER_PAIRS_LAYOUT])["tiers_rejects"]


def csv_extract_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: records, good and bad records, and whether the header is right."""
    return csv_text.file_summary(csv_extracts(spark, tables_dir))


def ingest_files(files: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store the records of invoice and tier files; return the good ones of each.

    Bad records of both kinds stay under ``<out_dir>/records`` with their file id,
    position, reason and raw text. All keep ``received_at`` for file-order rules.
    """
    stored = store_records(files, f"{out_dir}/records", [INVOICE_LAYOUT, TIER_PAIRS_LAYOUT], ("extract_id", "received_at"))
    return stored["invoices"], stored["tiers"]


def detail_report_job(files: DataFrame, out_dir: str) -> DataFrame:
    """CSV files in, detail report CSV out (every matching tier, null entities dropped).

    Writes ``<out_dir>/detail.csv`` with the report header, replacing any earlier
    file atomically, and returns the rows written. The report is checkpointed
    first, so the file and the returned rows come from one computation.
    """
    invoices, tiers = ingest_files(files, out_dir)
    checkpoint_root(files.sparkSession)
    detail = aggregates.detail_report(invoices, tiers).checkpoint(eager=True)
    write_report_csv(detail, f"{out_dir}/detail.csv")
    return detail


def totals_report_job(files: DataFrame, out_dir: str) -> DataFrame:
    """CSV files in, labelled totals report CSV out; returns the rows written."""
    invoices, tiers = ingest_files(files, out_dir)
    checkpoint_root(files.sparkSession)
    totals = grouping.totals_report(aggregates.detail_report(invoices, tiers)).checkpoint(eager=True)
    write_report_csv(totals, f"{out_dir}/totals.csv")
    return totals


def first_match_reports_job(files: DataFrame, out_dir: str) -> DataFrame:
    """CSV files in; first tier per counterparty, ratings floored at 0; both reports out.

    A counterparty's tier is the one on its first good tier record in file order
    (received_at, extract_id, record_no); null means none. The detail is
    checkpointed once and feeds both files. Returns the rows of both files with
    ``report`` and ``grouping_set`` (0 for detail rows).
    """
    invoices, tiers = ingest_files(files, out_dir)
    ordered = tiers.withColumn("_order", F.struct(*FILE_ORDER))
    detail = aggregates.first_match_detail_report(invoices, ordered, rating_floor=0, order="_order")
    return write_both_reports(detail, out_dir)


def reports_job(files: DataFrame, out_dir: str, first_match: bool = False) -> DataFrame:
    """CSV files in, ``detail.csv`` and ``totals.csv`` out, computed once for both.

    Default rule: every matching tier, null legal entities dropped, true maximum.
    ``first_match``: the first tier in file order, null entities kept, ratings
    floored at 0.
    """
    if first_match:
        return first_match_reports_job(files, out_dir)
    invoices, tiers = ingest_files(files, out_dir)
    return write_both_reports(aggregates.detail_report(invoices, tiers), out_dir)


def path_reports_job(
    spark: SparkSession, invoice_path: str, tier_path: str, out_dir: str, first_match: bool = False
) -> DataFrame:
    """Both reports from an invoice CSV and a tier CSV of any size, named by path.

    A path may name a file, a folder or a pattern. Large files are split between tasks, also
    when quoted fields hold line breaks. See ``reports_job`` for the rules and the output.
    """
    invoices = split_csv_files(spark, invoice_path, INVOICE_LAYOUT.kind)
    tiers = split_csv_files(spark, tier_path, TIER_PAIRS_LAYOUT.kind)
    return reports_job(invoices.unionByName(tiers), out_dir, first_match)


# The column that keys the stored table of each kind of file.
UPSERT_KEYS = {"invoices": "invoice_id", "tiers": "counter_party"}


def merge_files(files: DataFrame, kind: str, path: str) -> DataFrame:
    """Merge the delivered files of ``kind`` into the keyed table at ``path``; return the table.

    Per key, the good record latest in file order (received_at, extract_id, record_no)
    wins, so the table does not depend on how files are grouped into runs. Files
    delivered since the last run are merged in one step. Their bad records go to
    ``<path>/rejects``, each step to its own folder.
    """
    layout, key = LAYOUTS[kind], UPSERT_KEYS[kind]
    position = [
        T.StructField("extract_id", T.LongType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    schema = T.StructType([*layout.fields, *position])
    with ExitStack() as stack:

        def build(new: DataFrame, version: int) -> DataFrame:
            good, rejected = stack.enter_context(parsed_once(new, layout, ("extract_id", "received_at")))
            rejected.write.mode("overwrite").parquet(f"{path}/rejects/step={version}")
            return good.where(F.col(key).isNotNull()).select(*schema.fieldNames())

        of_kind = files.where(F.col("kind") == kind)
        return merge_deliveries(of_kind, path, schema, build, lambda rows: latest_per_key(rows, [key], file_order()))


def _merge_delivered(spark: SparkSession, tables_dir: str, kind: str, path: str) -> DataFrame:
    merged = merge_files(csv_extracts(spark, tables_dir), kind, path)
    return merged.select(*LAYOUTS[kind].order, "extract_id", "record_no")


def csv_detail_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail report job over the delivered files of ``tables_dir``."""
    return detail_report_job(csv_extracts(spark, tables_dir), output_dir(spark, "csv_detail_report_job"))


def csv_totals_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals report job over the delivered files of ``tables_dir``."""
    return totals_report_job(csv_extracts(spark, tables_dir), output_dir(spark, "csv_totals_report_job"))


def csv_first_match_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-match reports job over the delivered files of ``tables_dir``."""
    return first_match_reports_job(
        csv_extracts(spark, tables_dir), output_dir(spark, "csv_first_match_reports_job")
    )


def current_tier_lookup(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """The tier lookup maintained from delivered tier files: the latest record per key wins.

    A good record with a non-null counterparty sets its tier, null included. Name a
    ``store_path`` to keep the table and merge only new files next time.
    """
    return _merge_delivered(spark, tables_dir, "tiers", store_path or work_dir(spark, "current_tier_lookup"))


def csv_invoice_upsert(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """The invoice table keyed by invoice_id, loaded from delivered files; later ones win.

    Files merge as in ``current_tier_lookup``.
    """
    return _merge_delivered(spark, tables_dir, "invoices", store_path or work_dir(spark, "csv_invoice_upsert"))


def listed_tiers(files: DataFrame) -> DataFrame:
    """The tier each tier file gives a counterparty: that of its last good record there."""
    keep = ("extract_id", "received_at")
    good = csv_text.good_records(parsed_tiers(files, keep), TIER_PAIRS_LAYOUT, keep)
    return (
        good.where(F.col("counter_party").isNotNull())
        .groupBy("counter_party", *keep)
        .agg(F.max_by("tier", "record_no").alias("tier"))
    )


def counterparty_tier_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each counterparty's tier over time, with the period in which it was valid.

    A tier file sets the tiers it lists from its ``received_at`` on, until the next
    file that lists the counterparty (``valid_to``, null while it still holds). The
    window sorts one row per file and counterparty, so no key grows with the invoices.
    """
    order = Window.partitionBy("counter_party").orderBy("received_at", "extract_id")
    listed = listed_tiers(csv_extracts(spark, tables_dir))
    return listed.withColumn("valid_to", F.lead("received_at").over(order)).select(
        "counter_party", "tier", "extract_id", F.col("received_at").alias("valid_from"), "valid_to"
    )


def detail_report_as_booked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail report with each invoice under the tier valid when it was booked.

    Later tier changes leave past periods as they were. Each counterparty's tiers
    become one list in order of validity, so an invoice meets one lookup row and
    picks the last tier not after its booking; the invoices of a hot counterparty are
    spread over tasks. Invoices booked before the first listing, or under a null
    tier, drop out.
    """
    listed = listed_tiers(csv_extracts(spark, tables_dir))
    listing = F.struct("received_at", "extract_id", "tier")
    history = listed.groupBy("counter_party").agg(F.array_sort(F.collect_list(listing)).alias("_history"))
    invoices = aggregates.keyed_invoices(ledger_invoices(spark, tables_dir))
    before = F.filter("_history", lambda t: t["received_at"] <= F.col("booked_at"))
    tiered = join_per_key(invoices, history, "inner").withColumn("tier", F.get(before, F.size(before) - 1)["tier"])
    report = aggregates.group_measures(
        tiered.where(F.col("tier").isNotNull()), ["legal_entity", "counter_party", "tier"]
    )
    return report.withColumnRenamed("counter_party", "counterparty")


def value_by_tier_change(invoices: DataFrame, tiers: DataFrame, listed: DataFrame) -> DataFrame:
    """Counterparties with invoices and their value by tier before and after ``listed`` applies.

    ``old_tier`` is the first listed one of the lookup, ``new_tier`` that of the last file that
    lists the counterparty, or the old one if none does. Null is no tier; counterparties
    without either are left out. Invoices are added up by counterparty before any join.
    """
    old = first_match_tiers(tiers).select("counter_party", F.col("tier").alias("old_tier"))
    last = F.max_by(F.struct("tier"), F.struct("received_at", "extract_id"))
    new = listed.groupBy("counter_party").agg(last.alias("listing"))
    new_tier = F.when(F.col("listing").isNull(), F.col("old_tier")).otherwise(F.col("listing.tier"))
    changes = old.join(new, "counter_party", "full").select("counter_party", "old_tier", new_tier.alias("new_tier"))
    totals = aggregates.group_measures(invoices.where(F.col("counter_party").isNotNull()), ["counter_party"])
    return (
        totals.join(changes.where("old_tier is not null or new_tier is not null"), "counter_party")
        .groupBy("old_tier", "new_tier")
        .agg(
            F.count(F.lit(1)).alias("counterparties"),
            F.sum("arap_value").alias("arap_value"),
            F.sum("accr_value").alias("accr_value"),
        )
    )


def tier_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much value the delivered tier files would move between tiers, before they are applied."""
    listed = listed_tiers(csv_extracts(spark, tables_dir))
    return value_by_tier_change(ledger_invoices(spark, tables_dir), counterparty_tiers(spark, tables_dir), listed)
