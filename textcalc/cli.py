"""Command-line entry points for the file jobs.

    python -m textcalc.cli word-count [--replace] INPUT OUTPUT
    python -m textcalc.cli inverted-index [--replace] INPUT OUTPUT
    python -m textcalc.cli max-number INPUT OUTPUT
    python -m textcalc.cli sort-numbers INPUT OUTPUT

INPUT is a folder (read recursively) or a glob; OUTPUT is a new folder. The
exit status is 0 on success, 2 on a usage error and 1 when the job fails.
"""

from __future__ import annotations

import argparse
import sys

JOBS = ("word-count", "inverted-index", "max-number", "sort-numbers")


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="textcalc")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("input", help="input folder or glob")
    parser.add_argument("output", help="output folder")
    parser.add_argument("--replace", action="store_true", help="set an existing output folder aside and take its place")
    return parser.parse_args(argv)


def run(args: argparse.Namespace) -> None:
    from pyspark.sql import SparkSession

    from textcalc.plans import file_jobs

    owned = SparkSession.getActiveSession() is None
    spark = SparkSession.builder.appName(f"textcalc-{args.job}").getOrCreate()
    try:
        if args.job == "word-count":
            file_jobs.word_count_files(spark, args.input, args.output, replace=args.replace)
        elif args.job == "inverted-index":
            file_jobs.inverted_index_files(spark, args.input, args.output, replace=args.replace)
        elif args.job == "max-number":
            file_jobs.max_number_files(spark, args.input, args.output, replace=args.replace)
        else:
            file_jobs.sort_numbers_files(spark, args.input, args.output, replace=args.replace)
    finally:
        if owned:
            spark.stop()


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    try:
        run(args)
    except Exception as exc:
        print(f"textcalc {args.job} failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
