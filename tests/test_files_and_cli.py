"""CSV files on disk, the command line, and the set operations."""

from __future__ import annotations

import os
import uuid

from conftest import multiset
from subtotals.config import checkpoint_root
from subtotals.plans import csv_jobs
from subtotals.sources import csv_text
from subtotals.sources.csv_files import read_csv_files
from subtotals.sources.csv_text import INVOICE_LAYOUT
from subtotals.sources.large_csv import split_csv_files
from test_samples import SAMPLE_INVOICES, SAMPLE_TIERS


def _write(path, text):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        fh.write(text)


def _sample_files(folder):
    header = "invoice_id,legal_entity,counter_party,rating,status,value"
    body = "\r".join([header] + [",".join(map(str, r)) for r in SAMPLE_INVOICES]) + "\r\n"
    _write(f"{folder}/dataset1.csv", body)
    tiers = "\r".join(["counter_party,tier"] + [f"{c},{t}" for c, t in SAMPLE_TIERS]) + "\r\n"
    _write(f"{folder}/dataset2.csv", tiers)


def test_read_csv_files_one_row_per_file(spark):
    folder = f"{checkpoint_root(spark)}/tests/files-{uuid.uuid4().hex}"
    os.makedirs(folder)
    _sample_files(folder)
    files = read_csv_files(spark, f"{folder}/dataset2.csv", "tiers")
    row = files.collect()[0]
    assert row.kind == "tiers" and row.file_name == "dataset2.csv" and row.body.startswith("counter_party,tier\r")


HEADER = "invoice_id,legal_entity,counter_party,rating,status,value"
# Made-up records: quoted line breaks, commas and quotes, text with a quote inside, empty records.
RECORDS = ["1,L1,C1,4,ARAP,10", '2,"a~b, ""c""~",C1,2,ACCR,5', "", '3,"~~~~~~~~~~~~~~~~~~~~~~~~~",5" pipe,1,OPEN,7', '4,"""~""",C,x,"A~",1', "5,é,漢字,1,ARAP,1"]


def _with_parts_of(spark, size, run):
    """Run with files split into parts of ``size`` bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": size, "spark.sql.files.openCostInBytes": 0}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        return run()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_split_files_equal_whole_files_wherever_they_are_cut(spark):
    folder = f"{checkpoint_root(spark)}/tests/split-{uuid.uuid4().hex}"
    os.makedirs(folder)
    for name, newline, inside in (("a.csv", "\r", "\n"), ("b.csv", "\n", "\r\n"), ("c.csv", "\r\n", "\r")):
        _write(f"{folder}/{name}", newline.join([HEADER, *(r.replace("~", inside) for r in RECORDS)]) + newline)

    def parsed(files):
        keep = ("file_name",)
        rows = csv_text.parse_files(files, INVOICE_LAYOUT, keep).select(*keep, "record", "reason", *INVOICE_LAYOUT.order)
        return multiset(rows.collect())

    expected = parsed(read_csv_files(spark, folder, "invoices"))
    assert len(expected) == 15
    for size in (5, 16, 31, 100):
        assert _with_parts_of(spark, size, lambda: parsed(split_csv_files(spark, folder, "invoices"))) == expected, size


def test_split_files_keep_the_order_of_records(spark):
    folder = f"{checkpoint_root(spark)}/tests/split-{uuid.uuid4().hex}"
    os.makedirs(folder)
    _write(f"{folder}/t.csv", "counter_party,tier\r" + "\r".join(f"C{i},{i}" for i in range(500)) + "\r\n")

    def rows():
        files = split_csv_files(spark, f"{folder}/t.csv", "tiers")
        return csv_jobs.parsed_tiers(files).orderBy("extract_id", "record_no").collect()

    found = _with_parts_of(spark, 500, rows)
    assert [r.tier for r in found] == list(range(500)) and len({r.extract_id for r in found}) > 5
