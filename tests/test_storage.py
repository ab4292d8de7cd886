"""Intermediate tables: their contents, and what is left of them."""

import os

from pyspark.sql import functions as F

from ratingcast.sources.storage import materialize, scratch_tables, work_dir


def _tables(spark):
    folder = work_dir(spark, "intermediate")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_block_removes_only_its_own_tables(spark):
    outside = materialize(spark.range(5).withColumn("x", F.rand()))
    before = _tables(spark)
    with scratch_tables(spark) as keep:
        inner = materialize(outside.where("id > 1"))
        with scratch_tables(spark):
            materialize(inner)
        assert inner.count() == 3
        kept = keep(inner.where("id > 2"))
    assert len(_tables(spark) - before) == 1 and before <= _tables(spark)
    assert kept.count() == 2 and outside.select("x").collect() == outside.select("x").collect()


def test_empty_table(spark):
    table = materialize(spark.range(0))
    assert table.columns == ["id"] and table.count() == 0
