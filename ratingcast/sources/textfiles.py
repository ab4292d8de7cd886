"""Uploaded text files in, prediction text files out.

``read_text_lines`` turns a folder (or glob) of text files into one row per line with
the file's path and the 1-based line number. Files are split into blocks like any large
text input, so one huge upload is read by many tasks; only '\\n' ends a line, so a
trailing CR stays part of its line, exactly as uploaded.

``write_prediction_text`` writes predictions under the header
``UserId,MovieId,Pred_rating `` (with its trailing space), rows in numeric user, movie,
prediction order. Line numbers come from ``number_lines``: a global range-partitioned
sort, per-partition counts, and offsets from a table of one row per partition, so no
group is numbered inside a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingcast.operators.ingest import read_rating_files_strict, read_request_files_strict
from ratingcast.sources.storage import materialize

# Header line of a prediction text file (the trailing space is part of it).
PREDICTION_HEADER = "UserId,MovieId,Pred_rating "


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) for every line of the text files at ``path``.

    Files are read splittably, one task per file block, with '\n' as the only line
    separator so a trailing CR stays part of its line. Within a block Spark returns
    lines in file order; each line's number is its position in the block plus the line
    count of the file's earlier blocks, taken from a table of one row per block.
    """
    raw = materialize(
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mid"),
            F.col("value").alias("line"),
        )
    )
    blocks = raw.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.select(
        "file_name",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    line_no = F.col("_offset") + F.col("_mid") - F.col("_first") + 1
    return raw.join(offsets, ["file_name", "_block"]).select(
        "file_name", line_no.cast("long").alias("line_no"), "line"
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """(user_id, movie_id, rating) of every data line of the rating files at ``path``.

    Each file's header and its copies are dropped; the read fails on any malformed line
    (see ``ingest.read_rating_files_strict``).
    """
    return read_rating_files_strict(read_text_lines(spark, path))


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """(user_id, movie_id) of every data line of the request files at ``path``."""
    return read_request_files_strict(read_text_lines(spark, path))


def number_lines(df: DataFrame, group: list[str], order: list[Column | str]) -> DataFrame:
    """Add ``_seq``: the 0-based position of each row within its group, by ``order``.

    Rows are range-partitioned and sorted globally by (group, order) and written once,
    so positions are stable. Each partition reports its first position and row count
    per group; a running sum over those few rows gives every group's offset in each
    partition.
    """
    sort_cols = [*group, *order]
    ordered = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    per_part = ordered.groupBy(*group, "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    running = Window.partitionBy(*group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_part.select(
        *group,
        "_pid",
        "_first",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
    )
    return (
        ordered.join(offsets, [*group, "_pid"])
        .withColumn("_seq", F.col("_offset") + F.col("_mid") - F.col("_first"))
        .drop("_pid", "_mid", "_first", "_offset")
    )


def prediction_lines(predictions: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Numbered lines of prediction text: line 1 the header, then one line
    'user,movie,prediction' per row with a prediction, in numeric order.

    Predictions are rendered by casting the double to text, which gives the shortest
    decimal that parses back to the same value.
    """
    group = group or []
    rows = predictions.where(
        F.col("prediction").isNotNull() & ~F.isnan("prediction")
    ).select(*group, "user_id", "movie_id", "prediction")
    numbered = number_lines(rows, group, ["user_id", "movie_id", "prediction"])
    text = F.concat_ws(
        ",",
        F.col("user_id").cast("string"),
        F.col("movie_id").cast("string"),
        F.col("prediction").cast("string"),
    )
    data = numbered.select(
        *group, (F.col("_seq") + 2).cast("long").alias("line_no"), text.alias("line")
    )
    if group:
        heads = predictions.select(*group).distinct()
    else:
        heads = predictions.sparkSession.range(1).select()
    header = heads.select(
        *group, F.lit(1).cast("long").alias("line_no"), F.lit(PREDICTION_HEADER).alias("line")
    )
    return header.unionByName(data)


def write_lines(
    lines: DataFrame,
    path: str,
    group: list[str] | None = None,
    single_file: bool = False,
) -> None:
    """Write numbered lines as text in line order, one folder per group value,
    replacing any earlier output.

    By default the lines are range-partitioned, so part files follow each other in line
    order. ``single_file`` writes one part file per folder from one task; use it only
    for outputs small enough for a single task.
    """
    group = group or []
    if single_file:
        out = lines.coalesce(1).sortWithinPartitions(*group, "line_no")
    else:
        out = lines.repartitionByRange(*group, "line_no").sortWithinPartitions(
            *group, "line_no"
        )
    writer = out.select(*group, "line").write.mode("overwrite")
    if group:
        writer = writer.partitionBy(*group)
    writer.text(path)


def write_prediction_text(
    predictions: DataFrame,
    path: str,
    group: list[str] | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write prediction text under ``path`` and return its numbered lines."""
    lines = materialize(prediction_lines(predictions, group))
    write_lines(lines, path, group, single_file)
    return lines
