"""Names, schemas and constants shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Statuses whose values the report sums, matched exactly (case, spaces, Unicode).
ARAP = "ARAP"
ACCR = "ACCR"
REPORT_STATUSES = (ARAP, ACCR)

# Text placed in a rolled-up column of the totals report.
TOTAL_LABEL = "Total"

# Dimensions of the detail report, in report column order.
DIMENSIONS = ("legal_entity", "counterparty", "tier")

# Grouping sets of the totals report, in report order: by entity; by entity and
# counterparty; by counterparty; by tier. No grand total.
REPORT_GROUPING_SETS = (
    ("legal_entity",),
    ("legal_entity", "counterparty"),
    ("counterparty",),
    ("tier",),
)

# Measure columns of both reports, in report column order.
MEASURES = ("max_rating", "arap_value", "accr_value")

# Header line of the written report files: plain names inside the library,
# expression-like names in the files.
REPORT_HEADERS = {
    "legal_entity": "legal_entity",
    "counterparty": "counterparty",
    "tier": "tier",
    "max_rating": "max(rating by counterparty)",
    "arap_value": "sum(value where status=ARAP)",
    "accr_value": "sum(value where status=ACCR)",
}

INVOICE_COLUMNS = (
    "invoice_id",
    "revision",
    "legal_entity",
    "counter_party",
    "rating",
    "status",
    "value",
    "booked_at",
    "received_at",
)

LEDGER_INVOICES_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.LongType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("legal_entity", T.StringType()),
        T.StructField("counter_party", T.StringType()),
        T.StructField("rating", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("booked_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

COUNTERPARTY_TIERS_SCHEMA = T.StructType(
    [
        T.StructField("counter_party", T.StringType()),
        T.StructField("tier", T.LongType()),
        T.StructField("line_no", T.LongType()),
    ]
)

CSV_EXTRACTS_SCHEMA = T.StructType(
    [
        T.StructField("extract_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("legal_entity", T.StringType()),
        T.StructField("counterparty", T.StringType()),
        T.StructField("tier", T.LongType()),
        T.StructField("max_rating", T.LongType()),
        T.StructField("arap_value", T.LongType()),
        T.StructField("accr_value", T.LongType()),
    ]
)

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("legal_entity", T.StringType()),
        T.StructField("counterparty", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("max_rating", T.LongType()),
        T.StructField("arap_value", T.LongType()),
        T.StructField("accr_value", T.LongType()),
    ]
)
