"""Command-line entry for the batch jobs.

    python -m tallyspark.jobs region-average  <register-csv> <output>
    python -m tallyspark.jobs word-count      <text-path> <output>
    python -m tallyspark.jobs ingest-register <register-csv> <output-root>
    python -m tallyspark.jobs clean-register  <register-csv> <output> <set-aside>
    python -m tallyspark.jobs daily-merge     <lines-parquet> <table-root> [YYYY-MM-DD ...]
    python -m tallyspark.jobs reconcile       <actual-parquet> <expected-parquet> <output> [--scale N] [--key COLUMN]

Each job takes its input and output paths (local, HDFS or object-store URIs)
and leaves the master to ``spark-submit``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from tallyspark.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyspark.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("region-average", "word-count", "ingest-register"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
    p = sub.add_parser("clean-register")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("set_aside")
    p = sub.add_parser("daily-merge")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("days", nargs="*", type=dt.date.fromisoformat)
    p = sub.add_parser("reconcile")
    p.add_argument("actual")
    p.add_argument("expected")
    p.add_argument("output")
    p.add_argument("--scale", type=int, default=None)
    p.add_argument("--key", default=None)
    args = parser.parse_args(argv)

    spark = build_session(f"tallyspark-{args.job}")
    if args.job == "region-average":
        from tallyspark.jobs.region_average import region_average_job

        region_average_job(spark, args.input, args.output)
    elif args.job == "word-count":
        from tallyspark.jobs.word_count import word_count_job

        word_count_job(spark, args.input, args.output)
    elif args.job == "ingest-register":
        from tallyspark.jobs.register_ingest import ingest_register
        from tallyspark.sources.register import read_register_csv

        # Lines that do not parse keep their missing fields null, so they fail
        # the validation rules and land in quarantine instead of stopping the job.
        register = read_register_csv(spark, args.input, mode="PERMISSIVE")
        ingest_register(spark, register, args.output)
    elif args.job == "clean-register":
        from tallyspark.jobs.register_master import register_master_job

        register_master_job(spark, args.input, args.output, args.set_aside)
    elif args.job == "reconcile":
        from tallyspark.jobs.reconcile_tables import reconcile_tables

        actual, expected = spark.read.parquet(args.actual), spark.read.parquet(args.expected)
        reconcile_tables(spark, actual, expected, args.output, scale=args.scale, key=args.key)
    else:
        from tallyspark.jobs.daily_merge import merge_days

        lines = spark.read.parquet(args.input)
        merge_days(spark, lines, args.output, args.days or None)


if __name__ == "__main__":
    main()
