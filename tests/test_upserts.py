"""Upsert tables: newest row per key over batches, repeats and snapshots; written job tables."""

import os
import re

from ratingcast.plans import file_jobs, rating_jobs
from ratingcast.sources.upserts import UpsertTable


def _table(scratch):
    return UpsertTable(scratch, "k long, part string, v double, at int", ("k", "part"), ("at",), "k", 4, batches_per_snapshot=3)


def test_newest_rows_over_batches(spark, scratch):
    table, truth = _table(scratch), {}
    assert table.read(spark).count() == 0
    for batch in range(8):
        # Batch 5 is late: its rows are older than those of earlier batches.
        rows = [(k, p, float(batch), 0 if batch == 5 else batch) for k in range(batch, batch + 9) for p in "ab"]
        frame = spark.createDataFrame(rows + rows[:1], "k long, part string, v double, at int")
        written = table.upsert(frame, batch)
        assert sorted(map(tuple, written.collect())) == sorted(rows)
        table.upsert(frame, batch)  # repeated after a failure
        for k, p, v, at in rows:
            truth[k, p] = max(truth.get((k, p), (-1, 0.0)), (at, v))
    expected = sorted((k, p, v, at) for (k, p), (at, v) in truth.items())
    assert sorted(map(tuple, table.read(spark).collect())) == expected
    assert len([n for n in os.listdir(os.path.join(scratch, "snapshots")) if n.startswith("version")]) == 2
    few = table.read(spark, among=spark.createDataFrame([(3,), (3,), (99,)], "k long"))
    assert sorted(map(tuple, few.collect())) == [r for r in expected if r[0] == 3]


def test_only_needed_buckets_are_read(spark, scratch):
    table = _table(scratch)
    table.upsert(spark.range(100).selectExpr("id AS k", "'a' AS part", "0.0D AS v", "1 AS at"), 0)
    few = table.read(spark, among=spark.range(7, 8).withColumnRenamed("id", "k"))
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*bucket", plan) and few.count() == 1


def test_jobs_write_their_tables(spark, small_dir, scratch):
    jobs = [
        (rating_jobs.current_ratings, "ratings", rating_jobs.invalid_ratings),
        (file_jobs.ingest_rating_files, "ratings", file_jobs.rejected_rating_lines),
        (file_jobs.ingest_request_files, "requests", file_jobs.rejected_request_lines),
    ]
    for number, (job, name, rejected) in enumerate(jobs):
        output = os.path.join(scratch, str(number))
        for _ in range(2):
            rows = job(spark, small_dir, output=output).count()
            assert spark.read.parquet(os.path.join(output, name)).count() == rows > 0
            assert spark.read.parquet(os.path.join(output, "quarantine")).count() == rejected(spark, small_dir).count()


def test_buckets_are_shared_by_tasks(spark, scratch):
    table = _table(scratch)
    table.upsert(spark.range(400).selectExpr("id AS k", "'a' AS part", "0.0D AS v", "1 AS at"), 0)
    written = [n for _, _, names in os.walk(scratch) for n in names if n.startswith("part-")]
    assert len(written) > table.buckets
