import os

import pytest
from ratingcast.sources.textfiles import read_text_lines, write_prediction_text

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def lines(spark, files):
    rows = [(name, i + 1, text) for name, content in files.items() for i, text in enumerate(content)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_line_numbers_across_file_blocks(spark, scratch):
    # Tiny blocks force each file to be read by several tasks.
    expected = {}
    for k in range(2):
        rows = [f"{i},{k},{i % 5}" + ("\r" if i % 7 == 0 else "") for i in range(1200)]
        rows[3] = ""
        with open(os.path.join(scratch, f"f{k}.csv"), "w", newline="") as f:
            f.write("\n".join(rows) + "\n")
        expected[f"f{k}.csv"] = rows
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file_name), {})[r.line_no] = r.line
    for name, rows in expected.items():
        assert len(by_file[name]) == len(rows)
        assert [by_file[name][i + 1] for i in range(len(rows))] == rows


def test_single_file_prediction_text(spark, scratch):
    preds = spark.createDataFrame(
        [(10, 1, 4.0), (2, 5, 3.5), (2, 1, 1.25)], "user_id bigint, movie_id bigint, prediction double"
    )
    out = os.path.join(scratch, "one")
    write_prediction_text(preds, out, single_file=True)
    parts = [n for n in os.listdir(out) if n.startswith("part-")]
    assert len(parts) == 1
    assert open(os.path.join(out, parts[0])).read().splitlines() == [
        "UserId,MovieId,Pred_rating ", "2,1,1.25", "2,5,3.5", "10,1,4.0"
    ]


def test_number_lines_per_group_across_partitions(spark):
    from pyspark.sql import functions as F

    from ratingcast.sources.textfiles import number_lines

    df = spark.range(0, 3000, numPartitions=9).select(
        (F.col("id") % 3).cast("string").alias("run_id"),
        (F.col("id") * 7919 % 3001).alias("user_id"),
    )
    rows = number_lines(df, ["run_id"], ["user_id"]).collect()
    for run in ("0", "1", "2"):
        mine = sorted((r._seq, r.user_id) for r in rows if r.run_id == run)
        assert [s for s, _ in mine] == list(range(1000))
        assert [u for _, u in mine] == sorted(u for _, u in mine)
