"""Structured Streaming jobs: scoring, ingestion and upkeep while data arrives.

Every job reads its input with ``readStream``, keeps its progress in a checkpoint under
the shared folder, and writes idempotently:

* sinks that append use Spark's Parquet file sink, whose commit log makes each batch
  visible exactly once;
* ``foreachBatch`` writers put each batch's rows in a folder named by the batch id and
  overwrite it, so a batch replayed after a failure replaces its own output instead of
  adding to it.

The jobs run with ``trigger(availableNow=True)``: they process everything present and
stop, which makes a scheduled run, a restart after a stop and a continuous run give the
same final tables. Tables that change by key (latest rating per pair, stats per user) are
``sources.upserts.UpsertTable``s; the few rows per run of the report are a log of updates.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.functions import clamp, is_undefined, is_valid_rating
from ratingcast.operators import factors, ingest
from ratingcast.operators.cleaning import KEY, current_ratings
from ratingcast.operators.evaluation import bucket_aggregates, unpivot_report
from ratingcast.operators.stats import user_rating_stats
from ratingcast.sources.storage import source_token, work_dir
from ratingcast.sources.tables import read_table, table_path
from ratingcast.sources.upserts import UpsertTable
from ratingcast.sources.versions import publish

DEFAULT_SAVED_MODEL = "mf-2026-06-r2"


# Files taken into one micro-batch: large enough that a big folder is not one batch per
# file, small enough that one batch stays a bounded amount of work.
FILES_PER_BATCH = 1000


def read_stream_table(
    spark: SparkSession, base: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet table ``<base>/<name>.parquet`` (a folder or a single file)."""
    path = table_path(base, name)
    static = spark.read.parquet(path)
    files = static.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith("/" + f"{name}.parquet")
    reader = spark.readStream.schema(static.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if not single_file:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def _read_log(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batch folders under ``root``; empty before the first batch is written."""
    empty = spark.createDataFrame([], schema)
    try:
        # The batch folders also appear as a partition column; keep the logged columns.
        return spark.read.schema(schema).parquet(root).select(*empty.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty


# -- scoring requests with a saved model -------------------------------------------------


def score_request_stream(
    requests: DataFrame, model: factors.FactorModel
) -> DataFrame:
    """Each distinct request once, scored with the model's clamped dot product."""
    keys = requests.select(*KEY).dropDuplicates(KEY)
    uf = model.user_factors.select("user_id", F.col("features").alias("_uf"))
    mf = model.movie_factors.select("movie_id", F.col("features").alias("_mf"))
    joined = keys.join(uf, "user_id", "left").join(mf, "movie_id", "left")
    usable = (
        F.col("_uf").isNotNull()
        & F.col("_mf").isNotNull()
        & (F.size("_uf") == F.size("_mf"))
    )
    value = F.when(usable, clamp(factors.dot("_uf", "_mf")))
    return joined.select(
        *KEY,
        value.alias("prediction"),
        F.when(usable, F.lit("model")).otherwise(F.lit("none")).alias("source"),
    )


def _append_scores(scored: DataFrame, root: str) -> DataFrame:
    """Append everything that ``scored`` yields now to the table under ``root``; return the table."""
    query = (
        scored.writeStream.format("parquet")
        .outputMode("append")
        .option("path", os.path.join(root, "scores"))
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return scored.sparkSession.read.schema(scored.schema).parquet(os.path.join(root, "scores"))


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    model_id: str = DEFAULT_SAVED_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Score requests as they arrive with a loadable saved model; append each
    distinct pair once to the output table."""
    model = saved_model_of(spark, data_dir, model_id)
    root = output or work_dir(
        spark, "stream_score_requests", model_id, source_token(data_dir)
    )
    return _append_scores(score_request_stream(read_stream_table(spark, data_dir, "requests"), model), root)


def saved_model_of(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_SAVED_MODEL) -> factors.FactorModel:
    """A saved model from its static tables, checked to be loadable."""
    tables = (read_table(spark, data_dir, name) for name in ("saved_models", "user_factors", "movie_factors"))
    return factors.saved_model(*tables, model_id)


def score_new_request_files(
    spark: SparkSession,
    folder: str,
    model: factors.FactorModel,
    root: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """One run of a job that scores the request files (Parquet) arriving under ``folder``.

    The run handles all files that no earlier run has, then stops. Pairs scored before are
    skipped, in whatever file they return. Progress, the pairs seen and the list of written
    files lie under ``root``, so a run after a stop or a failure goes on from there: a batch
    that was written but not recorded as done is not added again. Returns the whole table,
    with the number of the run that scored each pair in ``run``.
    """
    run = publish(spark.range(1), os.path.join(root, "runs"))
    files = (
        spark.readStream.schema("user_id bigint, movie_id bigint")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )
    return _append_scores(score_request_stream(files, model).withColumn("run", F.lit(run)), root)


# -- ingesting rating files ---------------------------------------------------------------

_HEADER_SCHEMA = "file_name string, header string"
_REJECT_SCHEMA = "file_name string, line_no bigint, line string, reason string"


def _uploaded_ratings(root: str) -> UpsertTable:
    """The last valid line of each pair."""
    return UpsertTable(
        os.path.join(root, "ratings"),
        "user_id bigint, movie_id bigint, rating double, file_name string, line_no bigint",
        keys=("user_id", "movie_id"),
        newest=("file_name", "line_no"),
        bucket_by="user_id",
    )


def _ingest_batch(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.select(*ingest.LINE_COLUMNS)
        ingest.file_headers(lines).write.mode("overwrite").parquet(
            _batch_dir(os.path.join(root, "headers"), batch_id)
        )
        # Headers of files first seen in earlier batches count as well.
        headers = _read_log(spark, os.path.join(root, "headers"), _HEADER_SCHEMA)
        parsed = ingest.parse_rating_lines(lines, headers.select("file_name", "header"))
        valid = parsed.where(~F.col("is_header") & F.col("reason").isNull())
        _uploaded_ratings(root).upsert(valid.select("user_id", "movie_id", "rating", "file_name", "line_no"), batch_id)
        parsed.where(F.col("reason").isNotNull()).select(
            *ingest.LINE_COLUMNS, "reason"
        ).write.mode("overwrite").parquet(_batch_dir(os.path.join(root, "quarantine"), batch_id))

    return write


def ingested_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The upserted ratings table: the last valid line per pair over all batches."""
    return _uploaded_ratings(root).read(spark)


def ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """All rejected lines appended so far."""
    return _read_log(spark, os.path.join(root, "quarantine"), _REJECT_SCHEMA)


def run_rating_file_ingest(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Process every available batch of streamed rating lines into ``root``."""
    query = (
        lines.writeStream.foreachBatch(_ingest_batch(root))
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def stream_ingest_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest rating lines as they land; returns the upserted ratings table."""
    root = output or work_dir(spark, "stream_ingest_rating_files", source_token(data_dir))
    run_rating_file_ingest(spark, read_stream_table(spark, data_dir, "rating_lines"), root)
    return ingested_ratings(spark, root)


# -- per-user statistics of the feed ------------------------------------------------------

def _feed_ratings(root: str) -> UpsertTable:
    """The current rating of each pair."""
    return UpsertTable(
        os.path.join(root, "current"),
        "user_id bigint, movie_id bigint, rating double, rated_at timestamp, received_at timestamp",
        keys=("user_id", "movie_id"),
        newest=("rated_at", "received_at", "rating"),
        bucket_by="user_id",
    )


def _user_stats(root: str) -> UpsertTable:
    return UpsertTable(
        os.path.join(root, "stats"),
        "user_id bigint, rating_count bigint, rating_sum double, rating_mean double, batch_id bigint",
        keys=("user_id",),
        newest=("batch_id",),
        bucket_by="user_id",
    )


def _stats_batch(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        columns = [*KEY, "rating", "rated_at", "received_at"]
        changed = _feed_ratings(root).upsert(batch.select(*columns), batch_id)
        # Computed anew from the stored ratings (not by increments), so a repeated batch
        # cannot count anything twice.
        current = _feed_ratings(root).read(batch.sparkSession, among=changed)
        stats = user_rating_stats(current).withColumn("batch_id", F.lit(batch_id).cast("long"))
        _user_stats(root).upsert(stats, batch_id)

    return write


def user_stats_table(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the statistics written by the newest batch that touched the user."""
    return _user_stats(root).read(spark).drop("batch_id")


def run_user_stats_stream(spark: SparkSession, ratings: DataFrame, root: str) -> None:
    """Keep the latest valid rating per pair in a stored table and refresh the statistics of
    every user in the batch."""
    query = (
        ratings.where(is_valid_rating("rating"))
        .writeStream.foreachBatch(_stats_batch(root))
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def stream_user_rating_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Per-user count, sum and mean over the current ratings of the streamed feed."""
    root = output or work_dir(spark, "stream_user_rating_stats", source_token(data_dir))
    run_user_stats_stream(spark, read_stream_table(spark, data_dir, "ratings"), root)
    return user_stats_table(spark, root)


# -- evaluation of submitted runs ----------------------------------------------------------

_RUN_AGG_SCHEMA = (
    "run_id string, _n1 bigint, _n2 bigint, _n3 bigint, _n4 bigint, _n5 bigint, "
    "_sse double, _n bigint, batch_id bigint"
)


def _report_batch(root: str):
    def write(updated: DataFrame, batch_id: int) -> None:
        updated.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode(
            "overwrite"
        ).parquet(_batch_dir(os.path.join(root, "runs"), batch_id))

    return write


def run_report_table(spark: SparkSession, root: str) -> DataFrame:
    """Five report rows per run from the newest aggregate of each run."""
    log = _read_log(spark, os.path.join(root, "runs"), _RUN_AGG_SCHEMA)
    cols = ["_n1", "_n2", "_n3", "_n4", "_n5", "_sse", "_n"]
    newest = log.groupBy("run_id").agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("s")
    )
    return unpivot_report(newest.select("run_id", *[F.col(f"s.{c}").alias(c) for c in cols]), ["run_id"])


def run_report_stream(
    spark: SparkSession, submissions: DataFrame, truth: DataFrame, root: str
) -> None:
    """Aggregate streamed submissions (exact repeats once) against static truth."""
    rows = submissions.select("run_id", *KEY, "prediction").dropDuplicates(
        ["run_id", *KEY, "prediction"]
    )
    frame = rows.join(truth.select(*KEY, "rating"), KEY, "left")
    scored = F.col("rating").isNotNull() & ~is_undefined("prediction")
    agg = frame.groupBy("run_id").agg(*bucket_aggregates(scored))
    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_report_batch(root))
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def stream_evaluation_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Each run's error histogram and RMSE, maintained while predictions stream in."""
    root = output or work_dir(spark, "stream_evaluation_report", source_token(data_dir))
    truth = current_ratings(spark.read.parquet(table_path(data_dir, "ratings")))
    run_report_stream(
        spark, read_stream_table(spark, data_dir, "submitted_predictions"), truth, root
    )
    return run_report_table(spark, root)
