"""Reading the typed input tables.

Tables are Parquet files or folders named ``<name>.parquet`` under one base location.
Reads are lazy: Catalyst prunes the columns and pushes filters into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "ratings",
    "requests",
    "rating_lines",
    "request_lines",
    "saved_models",
    "user_factors",
    "movie_factors",
    "submitted_predictions",
)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))
