"""Streaming reports on hand-built arrival files, including a stop and restart."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import multiset
from subtotals.config import checkpoint_root
from subtotals.operators import aggregates, dedup, grouping, joins
from subtotals.plans import refresh
from subtotals.schema import LEDGER_INVOICES_SCHEMA
from subtotals.sources.stored import latest_version, merge_deliveries, partition_values
from subtotals.streaming import current_report, reports

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def _row(i, rev, le, cp, rating, status, value, booked_days, late_days):
    booked = T0 + dt.timedelta(days=booked_days)
    return (i, rev, le, cp, rating, status, value, booked, booked + dt.timedelta(days=late_days))


# Made-up arrivals: restatements, a redelivered copy, a lower revision arriving
# after a higher one, null keys, unknown keys, rows 3 and 30 days late.
ROWS = [
    _row(1, 1, "E1", "K1", 2, "ARAP", 10, 0, 0.1),
    _row(2, 1, "E1", "K2", 5, "ACCR", 7, 0, 0.2),
    _row(3, 1, "E2", "K1", 1, "ARAP", 4, 1, 3),
    _row(1, 2, "E1", "K1", 3, "ACCR", 11, 0, 5),
    _row(3, 1, "E2", "K1", 1, "ARAP", 4, 1, 3),
    _row(4, 1, None, "K1", 9, "ARAP", 100, 2, 0.5),
    _row(5, 1, "E2", None, 1, "ARAP", 1, 2, 0.5),
    _row(6, 1, "E2", "K9", 1, "ARAP", 1, 2, 0.5),
    _row(7, 1, "E3", "K3", 1, "ARAP", 1, 3, 30),
    _row(2, 3, "E1", "K2", 6, "ARAP", 8, 0, 6.5),
    _row(2, 2, "E1", "K2", 5, "ACCR", 9, 0, 40),
    _row(8, 1, "E1", "K2", None, "OPEN", None, 10, 0.3),
]
TIERS = [("K1", 1, 1), ("K2", 2, 2), ("K2", 3, 3), ("K3", None, 4)]


@pytest.fixture()
def setup(spark):
    root = f"{checkpoint_root(spark)}/tests/stream-{uuid.uuid4().hex}"
    data = spark.createDataFrame(ROWS, LEDGER_INVOICES_SCHEMA)
    tiers = spark.createDataFrame(TIERS, "counter_party string, tier long, line_no long")
    return root, data, tiers


def _land_in_order(data, landing, parts):
    """Write rows as arrival files in received_at order, one file per part."""
    ordered = sorted(data.collect(), key=lambda r: r.received_at)
    size = (len(ordered) + parts - 1) // parts
    chunks = [ordered[i : i + size] for i in range(0, len(ordered), size)]
    spark = data.sparkSession
    for chunk in chunks:
        spark.createDataFrame(chunk, LEDGER_INVOICES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _stream(spark, landing):
    return spark.readStream.schema(LEDGER_INVOICES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)


def _run_with_restart(spark, data, root, start):
    """Land half, run, stop; land the rest, restart on the same checkpoint."""
    cut = T0 + dt.timedelta(days=4)
    first = data.where(F.col("received_at") < cut)
    rest = data.where(F.col("received_at") >= cut)
    _land_in_order(first, f"{root}/landing", 3)
    start(_stream(spark, f"{root}/landing")).awaitTermination()
    _land_in_order(rest, f"{root}/landing", 2)
    start(_stream(spark, f"{root}/landing")).awaitTermination()
    start(_stream(spark, f"{root}/landing")).awaitTermination()


def test_stream_detail_report_survives_restart(spark, setup):
    root, data, tiers = setup
    _run_with_restart(
        spark, data, root, lambda s: reports.start_detail_report(s, tiers, f"{root}/t", f"{root}/c")
    )
    got = reports.read_detail_report(spark, f"{root}/t")
    assert multiset(got.collect()) == multiset(aggregates.detail_report(data, tiers).collect())


def test_stream_totals_report(spark, setup):
    root, data, tiers = setup
    _run_with_restart(
        spark, data, root, lambda s: reports.start_detail_report(s, tiers, f"{root}/t", f"{root}/c")
    )
    got = reports.read_totals_report(spark, f"{root}/t")
    expected = grouping.totals_report(aggregates.detail_report(data, tiers))
    assert multiset(got.collect()) == multiset(expected.collect())


def test_stream_current_invoices_keeps_highest_revision(spark, setup):
    root, data, _ = setup
    _run_with_restart(spark, data, root, lambda s: reports.start_current_invoices(s, f"{root}/t", f"{root}/c"))
    got = reports.read_current_invoices(spark, f"{root}/t")
    assert multiset(got.collect()) == multiset(dedup.current_invoices(data).collect())
    assert {r.invoice_id: r.revision for r in got.collect()}[2] == 3


def test_stream_unmatched_invoices(spark, setup):
    root, data, tiers = setup
    _run_with_restart(
        spark, data, root, lambda s: reports.start_unmatched_invoices(s, tiers, f"{root}/t", f"{root}/c")
    )
    got = reports.read_unmatched_invoices(spark, f"{root}/t")
    assert multiset(got.collect()) == multiset(joins.unmatched_invoices(data, tiers).collect())


def _daily(rows, tiers):
    on_time = rows.where(F.col("received_at") <= F.col("booked_at") + F.expr("INTERVAL 7 DAYS"))
    dated = on_time.withColumn("booking_date", F.to_date("booked_at"))
    return aggregates.detail_report(dated, tiers, extra_keys=("booking_date",))


def test_stream_daily_detail_report_drops_rows_over_a_week_late(spark, setup):
    root, data, tiers = setup
    _run_with_restart(
        spark, data, root, lambda s: reports.start_daily_detail_report(s, tiers, f"{root}/t", f"{root}/c")
    )
    got = reports.read_daily_detail_report(spark, f"{root}/t")
    assert multiset(got.collect()) == multiset(_daily(data, tiers).collect())


def test_future_dated_invoice_loses_no_other_row(spark, setup):
    root, data, tiers = setup
    # Made-up arrival: booked 400 days ahead, received before most other rows.
    booked = T0 + dt.timedelta(days=400)
    ahead = spark.createDataFrame([(99, 1, "E1", "K1", 1, "ARAP", 1, booked, T0)], LEDGER_INVOICES_SCHEMA)
    rows = data.unionByName(ahead)
    _run_with_restart(
        spark, rows, root, lambda s: reports.start_daily_detail_report(s, tiers, f"{root}/t", f"{root}/c")
    )
    assert multiset(reports.read_daily_detail_report(spark, f"{root}/t").collect()) == multiset(_daily(rows, tiers).collect())


def test_merged_days_count_once(spark, setup):
    root, data, tiers = setup
    path, cut = f"{root}/store", dt.datetime(2025, 3, 6)
    for some in (data.where(F.col("received_at") < cut), data, data):
        refresh.merge_days(some, tiers, path)
    expected = multiset(aggregates.detail_report(data, tiers).collect())
    assert multiset(refresh.merged_detail_report(spark, path).collect()) == expected
    usable = {r[0] for r in data.where("legal_entity is not null and counter_party in ('K1', 'K2')").select(F.to_date("received_at")).collect()}
    assert set(partition_values(spark, path, refresh.RECEIVED_DATE)) == usable


def test_merged_deliveries_replace_older_versions(spark, setup):
    root, data, _ = setup
    path, cut = f"{root}/invoices", dt.datetime(2025, 3, 6)

    def merge(rows):
        return merge_deliveries(rows, path, LEDGER_INVOICES_SCHEMA, lambda new, _: new, dedup.current_invoices)

    assert merge(data.limit(0)).count() == 0 and latest_version(spark, path) is None
    assert multiset(merge(data.where(F.col("received_at") < cut)).collect()) == multiset(
        dedup.current_invoices(data.where(F.col("received_at") < cut)).collect()
    )
    # A version that was not written to the end is not read, and is written again.
    data.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/through=9999999999999999")
    for _ in range(2):
        assert multiset(merge(data).collect()) == multiset(dedup.current_invoices(data).collect())


def test_monthly_totals_close_by_arrival(spark, setup):
    root, data, tiers = setup
    # Made-up arrivals: one booked far ahead, one a moment before March closes, one at that moment.
    closes = dt.datetime(2025, 4, 8)
    more = [
        (20, 1, "E1", "K1", 1, "ARAP", 1, T0 + dt.timedelta(days=400), T0),
        (21, 1, "E1", "K1", 9, "ARAP", 1000, T0, closes - dt.timedelta(microseconds=1)),
        (22, 1, "E1", "K1", 9, "ARAP", 7000, T0, closes),
    ]
    rows = data.unionByName(spark.createDataFrame(more, LEDGER_INVOICES_SCHEMA))
    seen = []

    def start(stream):
        query = reports.start_monthly_totals(stream, tiers, f"{root}/t", f"{root}/c")
        query.awaitTermination()
        seen.append({r.booking_month for r in reports.read_monthly_totals(spark, f"{root}/t").where("final").collect()})
        return query

    _run_with_restart(spark, rows, root, start)
    march = dt.date(2025, 3, 1)
    assert seen == [set(), {march}, {march}]
    counted = rows.where((F.month("booked_at") != 3) | (F.col("received_at") < closes)).withColumn("booking_month", F.trunc("booked_at", "month"))
    detail = aggregates.detail_report(counted, tiers, extra_keys=("booking_month",))
    expected = grouping.totals_report(detail, with_set=True, keep=("booking_month",)).withColumn("final", F.col("booking_month") == march)
    got = reports.read_monthly_totals(spark, f"{root}/t").select(*expected.columns)
    assert multiset(got.collect()) == multiset(expected.collect())


@pytest.mark.parametrize("batches", [2, 7])
def test_current_detail_report_takes_back_older_revisions(spark, setup, batches):
    root, _, tiers = setup
    r = random.Random(batches)
    versions = {
        (i, rev): _row(i, rev, r.choice(["E1", "E2", None]), r.choice(["K1", "K2", "K3", None]), r.choice([None, -2, 3, 9]), r.choice(["ARAP", "ACCR", "OPEN", None]), r.choice([None, -5, 10, 400]), 0, 1)
        for i in range(60)
        for rev in range(1, r.randint(2, 5))
    }
    # Only restated invoices here: a row that loses its last one, and a maximum that falls.
    versions |= {(100, 1): _row(100, 1, "E9", "K1", 5, "ARAP", 1, 0, 1), (100, 2): _row(100, 2, "E8", "K1", 5, "ARAP", 1, 0, 1)}
    versions |= {(101, 1): _row(101, 1, "E8", "K1", 99, "ARAP", 1, 0, 1), (101, 2): _row(101, 2, "E8", "K1", 1, "ACCR", 1, 0, 1)}
    rows = [*versions.values(), *r.choices(list(versions.values()), k=40)]
    r.shuffle(rows)  # lower revisions and copies arrive after higher ones too
    rows += [versions[100, 1], versions[101, 1]]
    size = -(-len(rows) // batches)
    for at in range(0, len(rows), size):
        part = spark.createDataFrame(rows[at : at + size], LEDGER_INVOICES_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = _stream(spark, f"{root}/landing")
        current_report.start_current_detail_report(stream, tiers, f"{root}/t", f"{root}/c", range_bits=4).awaitTermination()
        got = current_report.read_current_detail_report(spark, f"{root}/t")
        so_far = spark.createDataFrame(rows[: at + size], LEDGER_INVOICES_SCHEMA)
        assert multiset(got.collect()) == multiset(aggregates.detail_report(dedup.current_invoices(so_far), tiers).collect())


def test_repeated_batch_counts_once(spark, setup, monkeypatch):
    """A stream that stops after writing a batch, before its checkpoint knows, runs it again."""
    root, data, tiers = setup
    _land_in_order(data, f"{root}/landing", 2)
    write, stops = reports.write_batch, [1]

    def write_then_stop(*args):
        write(*args)
        if stops:
            stops.pop()
            raise RuntimeError("stopped")

    monkeypatch.setattr(reports, "write_batch", write_then_stop)

    def run():
        reports.start_detail_report(_stream(spark, f"{root}/landing"), tiers, f"{root}/t", f"{root}/c").awaitTermination()

    with pytest.raises(Exception, match="stopped"):
        run()
    run()
    got = reports.read_detail_report(spark, f"{root}/t")
    assert multiset(got.collect()) == multiset(aggregates.detail_report(data, tiers).collect())


def test_final_days_are_written_once_and_only_when_closed(spark, setup):
    root, data, tiers = setup

    def run(rows):
        _land_in_order(rows, f"{root}/landing", 2)
        stream = _stream(spark, f"{root}/landing")
        reports.start_daily_detail_report(stream, tiers, f"{root}/t", f"{root}/c").awaitTermination()
        reports.write_final_days(spark, f"{root}/t", f"{root}/final")
        return {r.booking_date for r in reports.read_final_days(spark, f"{root}/final").collect()}

    cut = T0 + dt.timedelta(days=8)
    assert run(data.where(F.col("received_at") < cut)) == set()
    # Rows received up to April 10 close the days of early March.
    assert run(data.where(F.col("received_at") >= cut)) == {dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 11)}
    reports.write_final_days(spark, f"{root}/t", f"{root}/final", stream_ended=True)
    final = reports.read_final_days(spark, f"{root}/final")
    assert multiset(final.collect()) == multiset(_daily(data, tiers).collect())
