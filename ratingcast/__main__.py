"""Command-line entry points for scheduled runs (``spark-submit -m ratingcast ...`` or
``python -m ratingcast ...``); the session comes from the submit configuration.

    python -m ratingcast files RATINGS_PATH REQUESTS_PATH OUTPUT_DIR [--model user_cf|als]
    python -m ratingcast tables DATA_DIR OUTPUT_DIR [--model user_cf|als]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ratingcast.plans.file_jobs import run_file_job, run_table_job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ratingcast")
    sub = parser.add_subparsers(dest="command", required=True)
    files = sub.add_parser("files", help="predict requests read from uploaded text files")
    files.add_argument("ratings_path")
    files.add_argument("requests_path")
    files.add_argument("output_dir")
    files.add_argument("--model", choices=["user_cf", "als"], default="user_cf")
    tables = sub.add_parser("tables", help="predict the requests table from the rating feed")
    tables.add_argument("data_dir")
    tables.add_argument("output_dir")
    tables.add_argument("--model", choices=["user_cf", "als"], default="user_cf")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ratingcast-{args.command}").getOrCreate()
    if args.command == "files":
        run_file_job(spark, args.ratings_path, args.requests_path, args.output_dir, args.model)
    else:
        run_table_job(spark, args.data_dir, args.output_dir, args.model)


if __name__ == "__main__":
    main()
