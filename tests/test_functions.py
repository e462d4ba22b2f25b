"""Column expressions: dates, codes, integer text, grouping ids and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from subtotals.functions.codes import is_int64_text, normal_code
from subtotals.functions.dates import utc_date, utc_month
from subtotals.functions.labels import grouping_id_of, set_number
from subtotals.functions.measures import status_sum, status_value
from subtotals.schema import DIMENSIONS, REPORT_GROUPING_SETS


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 31, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(utc_date(F.col("ts")).alias("d"), utc_month(F.col("ts")).alias("m")).collect()[0]
            assert row.d == dt.date(2025, 3, 31) and row.m == dt.date(2025, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_normal_code_removes_unicode_space_and_hyphens(spark):
    codes = ["CP-001", " cp001 ", "c p 001", "CP001", None]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    assert [r.n for r in df.select(normal_code(F.col("c")).alias("n")).collect()] == ["CP001"] * 4 + [""]


def test_int64_text(spark):
    cases = {
        "7\n": False,
        "0": True, "-0": True, "42": True, "007": True,
        "9223372036854775807": True, "-9223372036854775808": True,
        "9223372036854775808": False, "-9223372036854775809": False,
        " 3": False, "7 ": False, "+3": False, "4.5": False, "1e3": False, "12,50": False, "x": False,
        "NA": False, "": False, "-": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ok for r in df.select("t", is_int64_text(F.col("t")).alias("ok")).collect()}
    assert got == cases


def test_grouping_ids_of_report_sets():
    assert [grouping_id_of(s, DIMENSIONS) for s in REPORT_GROUPING_SETS] == [3, 1, 5, 6]
    assert grouping_id_of((), DIMENSIONS) == 7


def test_set_number_follows_declared_order(spark):
    df = spark.createDataFrame([(3,), (1,), (5,), (6,)], "g long")
    got = [r.n for r in df.select(set_number(F.col("g"), REPORT_GROUPING_SETS, DIMENSIONS).alias("n")).collect()]
    assert got == [1, 2, 3, 4]


def test_status_value_and_sum_match_exactly(spark):
    rows = [("ARAP", 5), ("arap", 7), (" ARAP", 11), ("ARAP", None), (None, 13), ("ACCR", 17)]
    df = spark.createDataFrame(rows, "status string, value long")
    values = [r.v for r in df.select(status_value("ARAP").alias("v")).collect()]
    assert values == [5, 0, 0, None, 0, 0]
    sums = df.agg(status_sum("ARAP").alias("a"), status_sum("ACCR").alias("c"), status_sum("VOID").alias("v")).collect()[0]
    assert (sums.a, sums.c, sums.v) == (5, 17, 0)
