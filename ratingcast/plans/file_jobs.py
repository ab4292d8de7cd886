"""Jobs over uploaded text files and the end-to-end prediction jobs.

The neighbour and factor jobs exist in two forms:

* file jobs read rating and request text files (or their line tables), hold the
  requested pairs out, predict, and write sorted prediction text plus a report;
* table jobs read the typed feed, quarantine invalid rows, predict every distinct
  request and store predictions, report and quarantine as tables.

Every output is written with overwrite semantics through Spark's commit protocol, so a
rerun after a stop replaces all outputs and never leaves rows of the broken attempt.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ratingcast.operators import ingest
from ratingcast.operators.cleaning import current_ratings, invalid_ratings
from ratingcast.operators.evaluation import evaluation_report
from ratingcast.plans.factor_jobs import als_predictions_from
from ratingcast.plans.neighbor_jobs import load_current_and_requests, user_cf_predictions_from
from ratingcast.sources.sinks import write_table
from ratingcast.sources.storage import job_dir, materialize
from ratingcast.sources.tables import read_table
from ratingcast.sources.textfiles import read_text_lines, write_prediction_text


OVERRIDE_RATINGS_FROM_FILES_SQL = f"""
WITH p AS ({ingest.INGEST_RATING_FILES_SQL})
SELECT user_id, movie_id, rating, 'file' AS origin FROM p
UNION ALL
SELECT c.user_id, c.movie_id, c.rating, 'feed' AS origin FROM current_ratings c
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = c.user_id AND p.movie_id = c.movie_id)
"""


EXPORT_PREDICTIONS_TEXT_SQL = """
WITH s AS (SELECT DISTINCT run_id, user_id, movie_id, prediction FROM submitted_predictions
           WHERE prediction IS NOT NULL AND NOT isnan(prediction))
SELECT run_id, 1::BIGINT AS line_no, 'UserId,MovieId,Pred_rating ' AS line
FROM (SELECT DISTINCT run_id FROM submitted_predictions) r
UNION ALL
SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY user_id, movie_id, prediction) + 1,
       CAST(user_id AS VARCHAR) || ',' || CAST(movie_id AS VARCHAR) || ','
         || CAST(prediction AS VARCHAR)
FROM s
"""


def over_file_inputs(sql: str) -> str:
    """DuckDB query over the parsed uploads: ``current_ratings`` are the ingested rating
    lines, ``requests`` the ingested request pairs, ``training_ratings`` the rest."""
    return f"""
WITH current_ratings AS (
       SELECT user_id, movie_id, rating FROM ({ingest.INGEST_RATING_FILES_SQL}) r),
     requests AS (SELECT user_id, movie_id FROM ({ingest.INGEST_REQUEST_FILES_SQL}) q),
     training_ratings AS (
       SELECT c.user_id, c.movie_id, c.rating FROM current_ratings c
       WHERE NOT EXISTS (SELECT 1 FROM requests q
                         WHERE q.user_id = c.user_id AND q.movie_id = c.movie_id))
SELECT * FROM ({sql}) result
"""


def _rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines").select(*ingest.LINE_COLUMNS)


def _request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_lines").select(*ingest.LINE_COLUMNS)


def ingest_rating_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes typed ratings from the uploaded lines, the last line per pair winning, to
    ``ratings`` under ``output`` and rejected lines to ``quarantine``. Returns the ratings."""
    output, lines = output or job_dir(spark, "ingested_ratings", data_dir), _rating_lines(spark, data_dir)
    write_table(ingest.rejected_rating_lines(lines), os.path.join(output, "quarantine"))
    return write_table(ingest.ingest_rating_files(lines), os.path.join(output, "ratings"))


def ingest_request_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes the distinct typed requests of the uploaded lines to ``requests`` under ``output``
    and rejected lines to ``quarantine``. Returns the requests."""
    output, lines = output or job_dir(spark, "ingested_requests", data_dir), _request_lines(spark, data_dir)
    write_table(ingest.rejected_request_lines(lines), os.path.join(output, "quarantine"))
    return write_table(ingest.ingest_request_files(lines), os.path.join(output, "requests"))


def rejected_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of rating lines with the reason."""
    return ingest.rejected_rating_lines(_rating_lines(spark, data_dir))


def rejected_request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of request lines."""
    return ingest.rejected_request_lines(_request_lines(spark, data_dir))


def rating_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating file: header and line counts by outcome."""
    return ingest.rating_file_summary(_rating_lines(spark, data_dir))


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines without each file's header and its copies."""
    return ingest.drop_header_lines(_rating_lines(spark, data_dir))


def read_rating_files_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating data line, failing on any malformed line."""
    return ingest.read_rating_files_strict(_rating_lines(spark, data_dir))


def read_request_files_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request data line, failing on any malformed line."""
    return ingest.read_request_files_strict(_request_lines(spark, data_dir))


def override_ratings_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Current feed ratings with the file ratings upserted over them; written as a
    table (rerunning with the same files gives the same table)."""
    base = current_ratings(read_table(spark, data_dir, "ratings"))
    patch = ingest.ingest_rating_files(_rating_lines(spark, data_dir))
    merged = ingest.override_ratings(base, patch)
    return write_table(merged, output or job_dir(spark, "merged_ratings", data_dir))


def export_predictions_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Each submitted run written as prediction text; returns the numbered lines."""
    runs = (
        read_table(spark, data_dir, "submitted_predictions")
        .select("run_id", "user_id", "movie_id", "prediction")
        .distinct()
    )
    path = output or job_dir(spark, "prediction_text", data_dir)
    return write_prediction_text(runs, path, group=["run_id"])


def _run_prediction_job(
    ratings: DataFrame,
    requests: DataFrame,
    output_dir: str,
    model: str,
    quarantine: DataFrame | None = None,
) -> DataFrame:
    """Predict, then write predictions (text or table), report and quarantine."""
    ratings = materialize(ratings)
    requests = materialize(requests.select("user_id", "movie_id"))
    if model == "user_cf":
        predictions = user_cf_predictions_from(ratings, requests)
    elif model == "als":
        predictions = als_predictions_from(ratings, requests)
    else:
        raise ValueError(f"unknown model {model!r}")
    predictions = materialize(predictions)
    if quarantine is not None:
        quarantine.write.mode("overwrite").parquet(os.path.join(output_dir, "quarantine"))
    report = evaluation_report(predictions, ratings)
    report.write.mode("overwrite").parquet(os.path.join(output_dir, "report"))
    return predictions


def run_file_job(
    spark: SparkSession,
    ratings_path: str,
    requests_path: str,
    output_dir: str,
    model: str = "user_cf",
) -> DataFrame:
    """Entry point of the text-file jobs.

    Reads the rating and request text files at the two locations, quarantines rejected
    lines, predicts every distinct requested pair with ``model`` ('user_cf' or 'als'),
    and writes under ``output_dir``: ``predictions`` (text with header), ``report`` and
    ``quarantine_ratings`` / ``quarantine_requests``.
    """
    return run_file_job_on_lines(
        spark,
        read_text_lines(spark, ratings_path),
        read_text_lines(spark, requests_path),
        output_dir,
        model,
    )


def run_file_job_on_lines(
    spark: SparkSession,
    rating_lines: DataFrame,
    request_lines: DataFrame,
    output_dir: str,
    model: str = "user_cf",
) -> DataFrame:
    """The file job on already-split (file_name, line_no, line) tables."""
    ratings = ingest.ingest_rating_files(rating_lines).select(
        "user_id", "movie_id", "rating"
    )
    requests = ingest.ingest_request_files(request_lines).select("user_id", "movie_id")
    ingest.rejected_rating_lines(rating_lines).write.mode("overwrite").parquet(
        os.path.join(output_dir, "quarantine_ratings")
    )
    ingest.rejected_request_lines(request_lines).write.mode("overwrite").parquet(
        os.path.join(output_dir, "quarantine_requests")
    )
    predictions = _run_prediction_job(ratings, requests, output_dir, model)
    write_prediction_text(predictions, os.path.join(output_dir, "predictions"))
    return predictions


def user_cf_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour job over the uploaded rating and request lines."""
    return run_file_job_on_lines(
        spark,
        _rating_lines(spark, data_dir),
        _request_lines(spark, data_dir),
        job_dir(spark, "user_cf_file_job", data_dir),
        "user_cf",
    )


def als_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor-model job over the uploaded rating and request lines."""
    return run_file_job_on_lines(
        spark,
        _rating_lines(spark, data_dir),
        _request_lines(spark, data_dir),
        job_dir(spark, "als_file_job", data_dir),
        "als",
    )


def run_table_job(
    spark: SparkSession, data_dir: str, output_dir: str, model: str = "user_cf"
) -> DataFrame:
    """Scheduled job on the typed tables: quarantine invalid feed rows, de-duplicate,
    predict all distinct requests and store predictions, report and quarantine."""
    feed = read_table(spark, data_dir, "ratings")
    current, requests = load_current_and_requests(spark, data_dir)
    predictions = _run_prediction_job(
        current, requests, output_dir, model, quarantine=invalid_ratings(feed)
    )
    return write_table(predictions, os.path.join(output_dir, "predictions"))


def user_cf_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour table job; outputs under the shared work folder."""
    return run_table_job(
        spark, data_dir, job_dir(spark, "user_cf_table_job", data_dir), "user_cf"
    )


def als_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor-model table job; outputs under the shared work folder."""
    return run_table_job(spark, data_dir, job_dir(spark, "als_table_job", data_dir), "als")
