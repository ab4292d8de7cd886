"""Salted equi-joins for keys that hold a large share of the rows.

A plain shuffle join sends every row of one key to one task. For the movie self join
the output of a key with n raters is n * n rows, so a single featured movie can turn
one task into most of the job; adaptive execution splits skewed *inputs* but cannot
see join fan-out. Here the hot keys are found with an exact count (a partial
aggregation), each hot key is given ``ceil(count / hot_rows)`` salt values, rows of the
large side pick a salt from a hash of a stable column, and rows of the other side are
copied once per salt. Every (key, salt) group then produces at most about
``hot_rows * other_side_rows`` output rows, and the result is identical to the plain
join: salting only changes where rows meet, never which rows meet.

The salt is a hash, not ``rand()``, so a recomputed partition (after a lost executor)
routes each row exactly as before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.sources.storage import materialize

# Keys with more rows than this on the large side are split. A session can override it
# with the Spark conf key below, e.g. to size tasks for a cluster.
DEFAULT_HOT_ROWS = 2000
HOT_ROWS_CONF = "spark.ratingcast.hotKeyRows"

def hot_rows_setting(spark: SparkSession, hot_rows: int | None = None) -> int:
    if hot_rows is not None:
        return int(hot_rows)
    return int(spark.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS)))


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key, one row per key (a partial aggregation)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))


def hot_keys(
    df: DataFrame, key: str, hot_rows: int, counts: DataFrame | None = None
) -> DataFrame | None:
    """Keys of ``df`` with more than ``hot_rows`` rows and their salt counts.

    The per-key counts are a partial aggregation and the result is a stored table, however
    many keys are hot: joins with it are broadcast if its size on disk allows, and shuffled
    otherwise. Returns None when no key is hot, so callers can keep a plain join. ``counts``
    may pass precomputed ``key_counts`` of ``df``.
    """
    if counts is None:
        counts = key_counts(df, key)
    # More salts than reduce partitions add copies without adding parallelism.
    max_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = F.least(F.ceil(F.col("_n") / F.lit(hot_rows)), F.lit(max_salts)).cast("int")
    hot = materialize(counts.where(F.col("_n") > hot_rows).select(key, salts.alias("_salts")))
    return None if hot.isEmpty() else hot


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    salt_by: Column,
    hot: DataFrame | None,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """``big.join(small, key, how)`` with the hot keys of ``big`` spread over tasks.

    ``hot`` comes from ``hot_keys`` (None means a plain join). ``salt_by`` is a column
    of ``big`` that varies within a key (e.g. the user id), used to pick each big row's
    salt. ``how`` may be any join that keeps ``big`` on the left and does not need
    unmatched rows of ``small`` (inner, left, left_semi, left_anti). ``tasks`` deals the join
    to so many tasks, for joins whose output is much larger than their input.
    """
    dealt = lambda df, *keys: df.repartition(tasks, *keys) if tasks else df
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"salted_join does not support how={how!r}")
    if hot is None:
        return dealt(big, key).join(dealt(small, key), key, how)
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    big_s = (
        big.join(hot, key, "left")
        .withColumn("_salt", F.pmod(F.xxhash64(salt_by), salts.cast("long")).cast("int"))
        .drop("_salts")
    )
    small_s = (
        small.join(hot, key, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
        .drop("_salts")
    )
    on = [key, "_salt"]
    return dealt(big_s, *on).join(dealt(small_s, *on), on, how).drop("_salt")
