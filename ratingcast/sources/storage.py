"""Shared storage locations and lineage cuts.

Intermediate tables are written as Parquet to the folder the cluster names in
``spark.checkpoint.dir``; a lost executor then costs a re-read, not a recomputation of the
whole upstream plan, and Spark plans the next step with the real size of the table. Job
outputs and streaming state live under the same shared folder unless the caller passes
explicit locations.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Where a local-mode session without a shared folder keeps its temporary one.
LOCAL_SHARED_CONF = "spark.ratingcast.localSharedDir"

# Spark then deletes the shuffle files of a query when it ends, not when memory runs short.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Set to false, Spark joins two tables that were dealt to tasks by some of the join's columns
# where they lie, instead of dealing them again by all of the columns.
JOIN_IN_PLACE_CONF = "spark.sql.requireAllClusterKeysForCoPartition"

# Folders of intermediate tables that the innermost ``scratch_tables`` block will remove.
_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session without one (a test or a laptop run) gets a temporary
    folder, created once and recorded in the session under ``LOCAL_SHARED_CONF``
    (``spark.checkpoint.dir`` itself cannot change after start-up); a cluster session
    without a shared folder is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(
        CHECKPOINT_CONF, None
    )
    if configured:
        return configured
    local = spark.conf.get(LOCAL_SHARED_CONF, None)
    if local:
        return local
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="ratingcast-shared-")
    spark.conf.set(LOCAL_SHARED_CONF, local)
    return local


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A location under the shared folder for job outputs and streaming state.

    It does not depend on the session, so a restarted job finds its earlier outputs and
    stream checkpoints.
    """
    return os.path.join(shared_dir(spark), "ratingcast", *parts)


def source_token(path: str) -> str:
    """A short stable name for an input location, so outputs and state derived from
    different inputs never share a folder."""
    return hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, data_dir: str, *parts: str) -> str:
    """The output folder of ``job`` run over the tables in ``data_dir``."""
    return work_dir(spark, job, source_token(data_dir), *parts)


def fresh_work_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique location under the shared folder."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself, in whatever store it lies."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Remove the intermediate tables made inside the block when it ends.

    A DataFrame that is still to be computed after the block would miss them. The block gets
    a function that writes such a result to a table that stays.
    """
    made: list[str] = []
    outer = _scratch.get()
    token = _scratch.set(made)
    try:
        yield lambda df: _written_copy(df, outer)
    finally:
        _scratch.reset(token)
        for path in made:
            remove(spark, path)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give the session another setting for the duration of the block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and continue from the written copy.

    Used where one relation feeds many branches of a plan (the training set) or where
    the rows must not change between two reads (id indexes). The copy stays until the
    surrounding ``scratch_tables`` block ends; without one, the results of a lazy query
    may still need it.
    """
    return _written_copy(df, _scratch.get())


def _written_copy(df: DataFrame, scratch: list[str] | None) -> DataFrame:
    spark = df.sparkSession
    path = fresh_work_dir(spark, "intermediate")
    if scratch is not None:
        scratch.append(path)
    with setting(spark, SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
