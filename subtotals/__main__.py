"""Command line: build the detail and totals reports from CSV files.

    python -m subtotals --invoices invoices/ --tiers tiers/ --out reports/ [--first-match]

Reads every invoice and tier file under the given paths (any size, any line ending, header
bound by name), quarantines bad records under ``<out>/records`` and writes
``<out>/detail.csv`` and ``<out>/totals.csv`` with the report headers. Submit it with
``spark-submit -m subtotals ...`` or run it with a local master.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from subtotals.config import recommended_conf
from subtotals.plans.csv_jobs import path_reports_job


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m subtotals", description=__doc__.splitlines()[0])
    parser.add_argument("--invoices", required=True, help="invoice CSV file or folder")
    parser.add_argument("--tiers", required=True, help="tier CSV file or folder")
    parser.add_argument("--out", required=True, help="output folder for the report files")
    parser.add_argument("--first-match", action="store_true", help="first listed tier, ratings floored at 0")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    parser.add_argument(
        "--checkpoint-dir", default=None, help="shared folder for lineage cuts (default <out>/_checkpoints)"
    )
    args = parser.parse_args(argv)

    existing = SparkSession.getActiveSession()
    builder = SparkSession.builder.appName("subtotals-reports")
    if args.master:
        builder = builder.master(args.master)
    for k, v in recommended_conf().items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir or f"{args.out.rstrip('/')}/_checkpoints")
    out = args.out.rstrip("/")
    rows = path_reports_job(spark, args.invoices, args.tiers, out, args.first_match)
    print(f"wrote {rows.count()} report rows to {args.out}")
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
