"""Run a named job from the command line.

    python -m moodscope list
    python -m moodscope run JOB --root TABLES [--out PATH] [--format parquet|csv] [--show N]

With ``spark-submit`` the session takes its settings from the submit
command; ``--out`` writes the job's result, ``--show`` prints rows.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from moodscope.jobs import all_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="moodscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding the input tables")
    run.add_argument("--out", help="write the result here")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    jobs = all_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m moodscope list'")
    spark = SparkSession.builder.appName(f"moodscope-{args.job}").getOrCreate()
    df = jobs[args.job](spark, args.root)
    if args.out:
        writer = df.write.mode("errorifexists")
        (writer.option("header", "true").csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
