"""Parsing delivered CSV files, writing report files, and the CSV jobs."""

from __future__ import annotations

import os
import uuid

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute_csv
from conftest import multiset
from subtotals.config import checkpoint_root
from subtotals.plans import csv_jobs
from subtotals.schema import CSV_EXTRACTS_SCHEMA, LEDGER_INVOICES_SCHEMA
from subtotals.sources import csv_text
from subtotals.sources.csv_text import INVOICE_LAYOUT, TIER_LAYOUT, TIER_PAIRS_LAYOUT
from subtotals.functions.csv_format import csv_line

INV_HEADER = "invoice_id,legal_entity,counter_party,rating,status,value"

# Made-up file bodies covering the parsing rules: line endings, quoting, empty
# fields, reordered headers, bad numbers and field counts, text "NA".
MADE_UP_BODIES = [
    ("invoices", INV_HEADER + "\r1,L1,C1,3,ARAP,10\r2,L2,C2,4,ACCR,20\r\n"),
    ("invoices", INV_HEADER + "\n1,L1,C1,3,ARAP,10\n\n\n2,L2,C2,4,ACCR,20"),
    ("invoices", INV_HEADER + '\r\n1,"L1, Branch ""East""",C1,3,ARAP,10\r\n'),
    ("invoices", INV_HEADER + '\n1,"multi\nline",C1,3,ARAP,10\n2,L,C,x,ARAP,1\n'),
    ("invoices", INV_HEADER + "\n,L1,C1,,ARAP,\n3,NA,NA,1,NA,2\n3,L,C,NA,ARAP,1\n"),
    ("invoices", INV_HEADER + "\n4, L1 ,C1 , 3,ARAP,7 \n5,L1,C1,4.5,ARAP,1e3\n6,L1,C1,+3,ARAP,12\n"),
    ("invoices", INV_HEADER + "\n7,L1,C1,1,ARAP,9223372036854775807\n8,L1,C1,1,ARAP,9223372036854775808\n"),
    ("invoices", INV_HEADER + "\n9,L1,C1,1,ARAP\n10,L1,C1,1,ARAP,5,extra\n11,L1,C1,-0,ARAP,-5\n"),
    ("invoices", "invoice_id,counter_party,legal_entity,rating,value,status\n12,C9,L9,2,30,ACCR\n"),
    ("invoices", INV_HEADER),
    ("invoices", INV_HEADER + '\n13,"L1",C1,1,ARAP,"15"\n14,"",C1,1,ARAP,1\n15,L1,"unterminated,1,ARAP,1\n16,L1,C1,1,ARAP,1\n'),
    ("invoices", ""),
    ("tiers", "counter_party,tier\rC1,1\rC2,2\r\n"),
    ("tiers", "counter_party,tier\nNA,1\n,2\nC3,x\nC4,\nC5,1,2\n"),
    ("tiers", "tier,counter_party\n1,C1\n"),
    ("invoices", INV_HEADER + '\n17,5" pipe,"C"1,1,ARAP,1\n18,L,C,"7\n",ARAP,1\n19,a"b","c"d"e,1,ARAP,1\n'),
    ("tiers", "counter_party,tier,note\nC6,1\nC7,2,x\n"),
]


@pytest.fixture(scope="module")
def made_up_files(spark):
    rows = [(i + 1, kind, f"file_{i}.csv", None, body) for i, (kind, body) in enumerate(MADE_UP_BODIES)]
    return spark.createDataFrame(rows, CSV_EXTRACTS_SCHEMA)


def _expected(files):
    good, bad, summary = [], [], []
    for eid, kind, name, _, body in files:
        layout = INVOICE_LAYOUT if kind == "invoices" else TIER_PAIRS_LAYOUT
        for no, rec, reason, vals in brute_csv.parse(body, layout.order, layout.integer_columns, layout.record_fields):
            if reason is None:
                good.append((kind, eid, no, *[vals[c] for c in layout.order]))
            else:
                bad.append((kind, eid, no, reason, rec))
        by_header = [reason for _, _, reason, _ in brute_csv.parse(body, layout.order, layout.integer_columns)]
        n, g = len(by_header), by_header.count(None)
        recs = brute_csv.records(body)
        header = brute_csv.fields(recs[0]) if recs else []
        summary.append((eid, kind, name, n, g, n - g, sorted(h or "" for h in header) == sorted(layout.order)))
    return good, bad, summary


def _check_against_brute_force(spark, files_df, file_rows):
    good, bad, summary = _expected(file_rows)
    inv = csv_jobs.parsed_invoices(files_df)
    tiers = csv_jobs.parsed_tiers(files_df)
    got_good = [("invoices", *r) for r in csv_text.good_records(inv, INVOICE_LAYOUT).collect()] + [
        ("tiers", *r) for r in csv_text.good_records(tiers, TIER_LAYOUT).collect()
    ]
    got_bad = [("invoices", *r) for r in csv_text.rejected_records(inv).collect()] + [
        ("tiers", *r) for r in csv_text.rejected_records(tiers).collect()
    ]
    assert multiset(got_good) == multiset(good)
    assert multiset(got_bad) == multiset(bad)
    assert multiset(csv_text.file_summary(files_df).collect()) == multiset(summary)


def test_made_up_files_match_brute_force(spark, made_up_files):
    rows = [tuple(r) for r in made_up_files.collect()]
    _check_against_brute_force(spark, made_up_files, rows)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_delivered_files_match_brute_force(spark, which):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    path = f"{tables}/csv_extracts.parquet"
    rows = duckdb.sql(f"SELECT extract_id, kind, file_name, received_at, body FROM '{path}'").fetchall()
    files = csv_jobs.csv_extracts(spark, tables)
    _check_against_brute_force(spark, files, rows)


def test_parsing_rules(spark, made_up_files):
    recs = {
        (r.extract_id, r.record_no): r
        for r in csv_text.good_records(csv_jobs.parsed_invoices(made_up_files), INVOICE_LAYOUT).collect()
    }
    assert recs[(1, 2)].value == 20
    assert recs[(2, 2)].invoice_id == 2
    assert recs[(3, 1)].legal_entity == 'L1, Branch "East"'
    assert recs[(4, 1)].legal_entity == "multi\nline"
    assert recs[(5, 1)].invoice_id is None and recs[(5, 1)].rating is None
    assert recs[(5, 2)].legal_entity == "NA" and recs[(5, 2)].status == "NA"
    assert recs[(7, 1)].value == 9223372036854775807
    assert recs[(8, 3)].rating == 0 and recs[(8, 3)].value == -5
    assert (recs[(9, 1)].legal_entity, recs[(9, 1)].counter_party, recs[(9, 1)].value) == ("L9", "C9", 30)
    assert recs[(11, 1)].value == 15 and recs[(11, 2)].legal_entity is None
    bad = {(r.extract_id, r.record_no): r.reason for r in csv_text.rejected_records(csv_jobs.parsed_invoices(made_up_files)).collect()}
    assert bad[(5, 3)] == "bad_integer"
    assert bad[(6, 1)] == "bad_integer" and bad[(6, 2)] == "bad_integer" and bad[(6, 3)] == "bad_integer"
    assert bad[(7, 2)] == "bad_integer"
    assert bad[(8, 1)] == "field_count" and bad[(8, 2)] == "field_count"
    assert bad[(11, 3)] == "field_count"
    assert (recs[(16, 1)].legal_entity, recs[(16, 1)].counter_party) == ('5" pipe', "C1")
    assert bad[(16, 2)] == "bad_integer"


def test_tier_parsing(spark, made_up_files):
    good = multiset(csv_text.good_records(csv_jobs.parsed_tiers(made_up_files), TIER_LAYOUT).collect())
    assert (13, 1, "C1", 1) in good and (13, 2, "C2", 2) in good
    assert (14, 1, "NA", 1) in good and (14, 2, None, 2) in good and (14, 4, "C4", None) in good
    assert (15, 1, "C1", 1) in good
    reasons = {(r.extract_id, r.record_no): r.reason for r in csv_text.rejected_records(csv_jobs.parsed_tiers(made_up_files)).collect()}
    assert reasons == {(14, 3): "bad_integer", (14, 5): "field_count", (17, 2): "field_count"}


def test_large_file_with_unterminated_quote(spark):
    body = INV_HEADER + "\n" + "\n".join(f"{i},L,C,1,ARAP,{i}" for i in range(20000)) + '\n1,"open,C,1,ARAP,1\n' + "x" * 500_000
    files = spark.createDataFrame([(1, "invoices", "big.csv", None, body)], CSV_EXTRACTS_SCHEMA)
    summary = csv_text.file_summary(files).collect()[0]
    assert summary.records == 20001 and summary.bad_records == 1


def test_csv_line_quotes_only_when_needed(spark):
    df = spark.createDataFrame([("x,y", None, 'q"z', " pad ", 5)], "a string, b string, c string, d string, e long")
    line = df.select(csv_line(*[F.col(c) for c in df.columns]).alias("line")).collect()[0].line
    assert line == '"x,y",,"q""z", pad ,5'


def test_first_match_job_takes_first_tier_in_file_order(spark):
    out = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1)
    files = spark.createDataFrame(
        [
            (3, "tiers", "t2.csv", t0 + dt.timedelta(days=2), "counter_party,tier\nC1,9\nC2,\n"),
            (2, "tiers", "t1.csv", t0 + dt.timedelta(days=1), "counter_party,tier\nC1,4\nC1,5\nC2,\nC3,7\n"),
            (1, "invoices", "i.csv", t0, INV_HEADER + "\n1,L1,C1,-2,ARAP,10\n2,,C3,1,ACCR,5\n3,L1,C2,1,ARAP,1\n"),
        ],
        CSV_EXTRACTS_SCHEMA,
    )
    rows = multiset(csv_jobs.first_match_reports_job(files, out).collect())
    assert ("detail", 0, "L1", "C1", "4", 0, 10, 0) in rows
    assert ("detail", 0, None, "C3", "7", 1, 0, 5) in rows
    assert ("totals", 1, None, "Total", "Total", 1, 0, 5) in rows
    assert len([r for r in rows if r[0] == "detail"]) == 2
    lookup = csv_jobs.merge_files(files, "tiers", f"{out}/lookup").drop("received_at")
    assert multiset(lookup.collect()) == multiset([("C1", 9, 3, 1), ("C2", None, 3, 2), ("C3", 7, 2, 4)])


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_upserts_keep_the_last_good_record_in_file_order(spark, which):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    path = f"{tables}/csv_extracts.parquet"
    rows = duckdb.sql(f"SELECT extract_id, kind, file_name, received_at, body FROM '{path}'").fetchall()
    invoices, tiers = {}, {}
    for eid, kind, _, received, body in sorted(rows, key=lambda r: (r[3], r[0])):
        layout = INVOICE_LAYOUT if kind == "invoices" else TIER_LAYOUT
        for no, _, reason, vals in brute_csv.parse(body, layout.order, layout.integer_columns, layout.record_fields):
            if reason is not None:
                continue
            if kind == "invoices" and vals["invoice_id"] is not None:
                invoices[vals["invoice_id"]] = (*[vals[c] for c in layout.order], eid, no)
            if kind == "tiers" and vals["counter_party"] is not None:
                tiers[vals["counter_party"]] = (vals["counter_party"], vals["tier"], eid, no)
    root = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"
    for _ in range(2):
        got = csv_jobs.csv_invoice_upsert(spark, tables, f"{root}/invoices")
        assert multiset(got.collect()) == multiset(invoices.values())
        got = csv_jobs.current_tier_lookup(spark, tables, f"{root}/tiers")
        assert multiset(got.collect()) == multiset(tiers.values())


def test_field_count_of_tier_files_with_three_columns(spark):
    """The lookup and the summary count fields by the header, the tier records ask for two."""
    import datetime as dt

    body = "counter_party,tier,note\nC1,1,made up\nC2,2\n"
    files = spark.createDataFrame([(1, "tiers", "t.csv", dt.datetime(2025, 1, 1), body)], CSV_EXTRACTS_SCHEMA)
    root = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"
    assert [r.counter_party for r in csv_jobs.merge_files(files, "tiers", root).collect()] == ["C1"]
    assert csv_text.file_summary(files).select("good_records", "bad_records", "header_ok").collect() == [(1, 1, False)]
    assert [r.counter_party for r in csv_text.good_records(csv_jobs.parsed_tiers(files), TIER_PAIRS_LAYOUT).collect()] == ["C2"]


def test_tier_history_and_report_as_booked(spark):
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1)
    day = lambda n: t0 + dt.timedelta(days=n)
    root = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"
    files = [
        (1, "tiers", "a.csv", day(10), "counter_party,tier\nC1,1\nC1,2\nC2,5\n,9\nC3,x\n"),
        (2, "tiers", "b.csv", day(20), "counter_party,tier\nC2,\n"),
        (3, "tiers", "c.csv", day(30), "counter_party,tier\nC1,3\nC2,5\n"),
    ]
    booked = [("C1", 5), ("C1", 10), ("C1", 29), ("C1", 30), ("C2", 19), ("C2", 25), ("C3", 40), (None, 40)]
    invoices = [(i, 1, "L", cp, i, "ARAP", 10**i, day(n), day(n + 1)) for i, (cp, n) in enumerate(booked)]
    spark.createDataFrame(files, CSV_EXTRACTS_SCHEMA).write.parquet(f"{root}/csv_extracts.parquet")
    spark.createDataFrame(invoices, LEDGER_INVOICES_SCHEMA).write.parquet(f"{root}/ledger_invoices.parquet")
    assert multiset(csv_jobs.counterparty_tier_history(spark, root).collect()) == multiset([
        ("C1", 2, 1, day(10), day(30)), ("C1", 3, 3, day(30), None),
        ("C2", 5, 1, day(10), day(20)), ("C2", None, 2, day(20), day(30)), ("C2", 5, 3, day(30), None),
    ])
    # The invoice older than the first file and the one under a null tier drop out.
    assert multiset(csv_jobs.detail_report_as_booked(spark, root).collect()) == [
        ("L", "C1", 2, 2, 110, 0), ("L", "C1", 3, 3, 1000, 0), ("L", "C2", 5, 4, 10000, 0),
    ]


# Made-up file bodies drawn from the characters that matter to the CSV rules.
body_text = st.text(alphabet=['a', '1', '7', '-', ' ', '"', ',', '\r', '\n', 'N'], max_size=80)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(header=st.sampled_from(["invoice_id,legal_entity,counter_party,rating,status,value",
                               "value,status,rating,counter_party,legal_entity,invoice_id",
                               'invoice_id,"legal_entity",counter_party,rating,status,value']),
       newline=st.sampled_from(["\r", "\n", "\r\n"]),
       rest=body_text)
def test_parser_agrees_with_brute_force_on_generated_bodies(spark, header, newline, rest):
    body = header + newline + rest
    files = spark.createDataFrame([(1, "invoices", "g.csv", None, body)], CSV_EXTRACTS_SCHEMA)
    _check_against_brute_force(spark, files, [(1, "invoices", "g.csv", None, body)])
