"""Published tables that are replaced in one step.

Every version of a table is a folder of its own. Spark marks a folder as complete when all of
its files are written; readers take the newest complete one. So a reader never meets half a
table, and a run that fails leaves the published version as it was.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

_DONE = "_SUCCESS"


def versions(spark: SparkSession, root: str) -> list[int]:
    """The numbers of the complete versions under ``root``, oldest first."""
    return [n for n, complete in _folders(spark, root) if complete]


def _folders(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(path(root)):
        return []
    names = [entry.getPath().getName() for entry in store.listStatus(path(root))]
    numbers = sorted(int(name.split("=")[1]) for name in names if name.startswith("version="))
    return [(n, store.exists(path(os.path.join(version_folder(root, n), _DONE)))) for n in numbers]


def version_folder(root: str, version: int) -> str:
    """Where the given version of the table lies."""
    return os.path.join(root, f"version={version}")


def publish(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table and return its number. ``df`` may read
    earlier versions. One job at a time may publish to a table."""
    taken = _folders(df.sparkSession, root)
    version = taken[-1][0] + 1 if taken else 1
    df.write.parquet(version_folder(root, version))
    return version


def read_published(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    """The newest complete version, or the given one; None if there is none."""
    complete = versions(spark, root)
    version = version or (complete[-1] if complete else None)
    return spark.read.parquet(version_folder(root, version)) if version in complete else None
