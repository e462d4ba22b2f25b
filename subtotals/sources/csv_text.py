"""Parse delivered CSV files held as text, one file per row, with JVM-side expressions.

The files arrive as whole bodies in a column. They are split with Java regular
expressions inside Spark (``regexp_extract_all``) rather than in Python, so parsing
stays in the JVM and each file is handled by the task that reads its row.

Rules (RFC 4180 quoting, any line ending; the same reading as Python's ``csv``):

- a record ends at CR, LF or CRLF outside double quotes; empty records are skipped;
- a quote opens a quoted part only at the start of a field. The part may hold commas,
  line breaks and ``""`` for a quote; text between its end and the next comma is kept.
  A quote anywhere else is ordinary text (``5" pipe``);
- an empty field is null, quoted or not; ``NA`` is ordinary text; spaces are kept;
- the first record is the header and binds columns by name, in any order;
- a record is bad with reason ``field_count`` when its field count differs from the
  header's (or from the layout's ``record_fields``), else ``bad_integer`` when an integer field is
  neither null nor an optional '-' followed by digits within signed 64-bit range.

An unterminated quote runs to the end of the file, as in other CSV readers. The
possessive quantifiers keep the Java matcher from backtracking or recursing per
character, so a large file cannot exhaust the stack.

Each file is parsed by the task that reads its row. Repartition the files first if
few partitions hold many large files.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subtotals.functions.codes import int64_or_bad

# The quoted part that may start a field, up to its closing quote or the end of the file.
QUOTED_PART = r'(?:"(?:[^"]++|"")*+(?:"|\z))?+'
# One record: fields and commas up to a line break outside quoted parts.
RECORD_PATTERN = rf"(?=[^\r\n]){QUOTED_PART}[^,\r\n]*+(?:,{QUOTED_PART}[^,\r\n]*+)*+"
# One field, captured in group 1, of a record that has a comma put before it. With the
# comma no match is empty, so the matcher never skips a character.
FIELD_PATTERN = rf",({QUOTED_PART}[^,]*+)"
# A quoted field: the text inside the quotes and the text after them.
QUOTED_FIELD = r'(?s)\A"((?:[^"]++|"")*+)"?+(.*+)\z'


@dataclass(frozen=True)
class CsvLayout:
    """The fixed schema of one kind of delivered file.

    ``record_fields`` is the number of fields a record must have, whatever the header
    says; without it the header's number counts.
    """

    kind: str
    integer_columns: tuple[str, ...]
    order: tuple[str, ...]
    record_fields: int | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return self.order

    @property
    def fields(self) -> list[T.StructField]:
        """The typed columns in file order."""
        return [T.StructField(c, T.LongType() if c in self.integer_columns else T.StringType()) for c in self.order]


INVOICE_LAYOUT = CsvLayout(
    kind="invoices",
    integer_columns=("invoice_id", "rating", "value"),
    order=("invoice_id", "legal_entity", "counter_party", "rating", "status", "value"),
)

TIER_LAYOUT = CsvLayout(
    kind="tiers",
    integer_columns=("tier",),
    order=("counter_party", "tier"),
)

# Tier files of which each record must have two fields, whatever the header says.
TIER_PAIRS_LAYOUT = replace(TIER_LAYOUT, record_fields=2)

LAYOUTS = {INVOICE_LAYOUT.kind: INVOICE_LAYOUT, TIER_LAYOUT.kind: TIER_LAYOUT}


def split_records(body: Column) -> Column:
    """Array of the non-empty records of a file body, terminators removed.

    A body without quotes cannot hold a quoted line break, so it is split on the
    line terminators directly (cheaper than matching records); empty records are
    dropped either way.
    """
    plain = F.array_remove(F.split(body, r"\r\n|\r|\n", -1), "")
    quoted = F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 0)
    return F.when(F.instr(body, '"') == 0, plain).otherwise(quoted)


def raw_fields(record: Column) -> Column:
    """Array of the raw field texts of one record, quotes still on.

    A record without quotes is split on commas directly; otherwise the field
    pattern keeps quoted commas inside their field.
    """
    return F.when(F.instr(record, '"') == 0, F.split(record, ",", -1)).otherwise(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    )


def field_value(field: Column) -> Column:
    """The value of one raw field: null when empty, unquoted when quoted, else as is."""
    inside = F.replace(F.regexp_extract(field, QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
    quoted = F.nullif(F.concat(inside, F.regexp_extract(field, QUOTED_FIELD, 2)), F.lit(""))
    return (
        F.when(F.length(field) == 0, F.lit(None).cast("string")).when(field.startswith('"'), quoted).otherwise(field)
    )


def split_fields(record: Column) -> Column:
    """Array of the field values of one record: unquoted, null for empty fields."""
    return F.transform(raw_fields(record), field_value)


def _bind(fields: Column, position: Column) -> Column:
    """Value of the raw field at 1-based header ``position`` (0 when absent).

    Null when out of range. Unquoting is applied to the bound field only, as a
    plain expression, so it stays inside generated code.
    """
    return field_value(F.get(fields, position - 1))


def _positions(header: Column, layout: CsvLayout) -> dict[str, Column]:
    return {c: F.array_position(header, F.lit(c)).cast("int") for c in layout.columns}


def _record_reason(field_count: Column, expected: Column, integers: list[Column]) -> Column:
    """``field_count``, ``bad_integer`` or null (good), from a record's bound values."""
    ints_ok = F.lit(True)
    for value in integers:
        ints_ok = ints_ok & int64_or_bad(value)
    return (
        F.when(field_count != expected, F.lit("field_count"))
        .when(~ints_ok, F.lit("bad_integer"))
        .otherwise(F.lit(None).cast("string"))
    )


def _header_ok(header: Column, layout: CsvLayout) -> Column:
    expected = F.array_sort(F.array(*[F.lit(c) for c in layout.columns]))
    return F.coalesce(F.array_sort(header) == expected, F.lit(False))


def _expected_fields(header: Column, layout: CsvLayout) -> Column:
    return F.lit(layout.record_fields) if layout.record_fields else F.coalesce(F.size(header), F.lit(0))


def _data_records(files: DataFrame, keep, per_file: dict[str, Column], keep_empty: bool = False) -> DataFrame:
    """One row per data record with its raw ``_fields``, beside file-level columns.

    ``per_file`` expressions read the split ``_header`` once per file.
    """
    split = files.select(*keep, split_records(F.col("body")).alias("_records")).select(
        *keep,
        F.slice(F.col("_records"), 2, F.greatest(F.size("_records") - 1, F.lit(0))).alias("_data"),
        split_fields(F.get(F.col("_records"), 0)).alias("_header"),
    )
    bound = split.select(*keep, "_data", *[c.alias(name) for name, c in per_file.items()])
    explode = F.posexplode_outer if keep_empty else F.posexplode
    records = bound.select(*keep, *per_file, explode("_data").alias("_pos", "record"))
    return records.withColumn("_fields", raw_fields(F.col("record")))


def parse_files(files: DataFrame, layout: CsvLayout, keep=("extract_id",)) -> DataFrame:
    """One row per data record of each file, validated and bound to ``layout``.

    Columns: ``keep`` (file-level columns carried along), ``record_no`` (1-based after
    the header), ``record`` (raw text), ``reason`` (null for a good record) and one
    column per layout field, typed (``bigint`` for integer fields; null where the
    record is bad or the field is empty).
    """
    header = F.col("_header")
    per_file = {"_expected": _expected_fields(header, layout)}
    per_file |= {f"_pos_{c}": p for c, p in _positions(header, layout).items()}
    records = _data_records(files.select(*keep, "body"), keep, per_file)
    # Bind each layout column once, in its own projection; the checks and the typed
    # values below read these columns instead of repeating the unquoting.
    bound = records.select(
        *keep,
        "_expected",
        "_pos",
        "record",
        F.size("_fields").alias("_field_count"),
        *[_bind(F.col("_fields"), F.col(f"_pos_{c}")).alias(f"_v_{c}") for c in layout.columns],
    )
    integers = [F.col(f"_v_{c}") for c in layout.integer_columns]
    checked = bound.withColumn("reason", _record_reason(F.col("_field_count"), F.col("_expected"), integers))
    typed = []
    for c in layout.columns:
        v = F.col(f"_v_{c}")
        v = v.try_cast("bigint") if c in layout.integer_columns else v
        typed.append(F.when(F.col("reason").isNull(), v).alias(c))
    return checked.select(*keep, (F.col("_pos") + 1).cast("bigint").alias("record_no"), "record", "reason", *typed)


def good_records(parsed: DataFrame, layout: CsvLayout, keep=("extract_id",)) -> DataFrame:
    """Typed good records: ``keep``, ``record_no`` and the layout columns in file order."""
    return parsed.where(F.col("reason").isNull()).select(*keep, "record_no", *layout.order)


def rejected_records(parsed: DataFrame, keep=("extract_id",)) -> DataFrame:
    """Bad records with their reason and raw text, for the quarantine table."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "record_no", "reason", "record")


def file_summary(files: DataFrame) -> DataFrame:
    """Per file: records after the header, good and bad records, and header check.

    One pass over the files of every kind: the file's kind picks the integer columns
    to check. Counts are combined in the task that parses the file, so one row per
    file crosses the shuffle. Header-only and empty files still give a row.
    """
    keep = ("extract_id", "kind", "file_name")
    header = F.col("_header")

    def by_kind(per_layout):
        chosen = F.lit(None)
        for layout in LAYOUTS.values():
            chosen = F.when(F.col("kind") == layout.kind, per_layout(layout)).otherwise(chosen)
        return chosen

    def integer_position(i):
        def position(layout):
            names = layout.integer_columns
            return F.array_position(header, F.lit(names[i])).cast("int") if i < len(names) else F.lit(0)

        return by_kind(position)

    checks = range(max(len(layout.integer_columns) for layout in LAYOUTS.values()))
    per_file = {
        "header_ok": by_kind(lambda layout: _header_ok(header, layout)),
        "_expected": by_kind(lambda layout: _expected_fields(header, layout)),
        **{f"_pos_{i}": integer_position(i) for i in checks},
    }
    known = files.where(F.col("kind").isin(*LAYOUTS)).select(*keep, "body")
    records = _data_records(known, keep, per_file, keep_empty=True)
    integers = [_bind(F.col("_fields"), F.col(f"_pos_{i}")) for i in checks]
    checked = records.select(
        *keep,
        "header_ok",
        F.col("record").isNotNull().alias("_is_record"),
        _record_reason(F.size("_fields"), F.col("_expected"), integers).isNull().alias("_good"),
    )
    return checked.groupBy(*keep, "header_ok").agg(
        F.count_if("_is_record").alias("records"),
        F.count_if(F.col("_is_record") & F.col("_good")).alias("good_records"),
        F.count_if(F.col("_is_record") & ~F.col("_good")).alias("bad_records"),
    ).select(*keep, "records", "good_records", "bad_records", "header_ok")
