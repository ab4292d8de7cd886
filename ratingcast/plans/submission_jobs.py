"""Reports over submitted prediction runs, read from the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingcast.operators import submissions as sub
from ratingcast.operators.cleaning import current_ratings
from ratingcast.operators.holdout import training_ratings
from ratingcast.sources.tables import read_table


def _submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submitted_predictions").select(
        *sub.SUBMISSION_COLUMNS
    )


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ratings(read_table(spark, data_dir, "ratings"))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests").select("user_id", "movie_id")


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_ratings(_current(spark, data_dir), _requests(spark, data_dir))


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: five-bucket absolute-error histogram and RMSE against current ratings."""
    return sub.run_report(_submissions(spark, data_dir), _current(spark, data_dir))


def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: number of scored rows and RMSE."""
    return sub.run_rmse(_submissions(spark, data_dir), _current(spark, data_dir))


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: counts of absolute errors in the five buckets."""
    return sub.run_error_histogram(
        _submissions(spark, data_dir), _current(spark, data_dir)
    )


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored submission row: truth, absolute and squared residual."""
    return sub.run_prediction_errors(
        _submissions(spark, data_dir), _current(spark, data_dir)
    )


def scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission rows with a value, joined to the true rating (a bag)."""
    return sub.scored_predictions(_submissions(spark, data_dir), _current(spark, data_dir))


def submission_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: coverage of the requests and counts of defective rows."""
    return sub.submission_coverage(_submissions(spark, data_dir), _requests(spark, data_dir))


def clamp_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission rows clipped to the star scale."""
    return sub.clamp_predictions(_submissions(spark, data_dir))


def undefined_prediction_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, users with NULL or NaN predictions."""
    return sub.undefined_prediction_users(_submissions(spark, data_dir))


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the requests it gave no usable prediction for."""
    return sub.unanswered_requests(_submissions(spark, data_dir), _requests(spark, data_dir))


def fallback_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, users needing a fallback."""
    return sub.fallback_users(_submissions(spark, data_dir), _requests(spark, data_dir))


def fallback_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training histories of all users needing a fallback in some run."""
    return sub.fallback_user_histories(
        _submissions(spark, data_dir), _requests(spark, data_dir), _train(spark, data_dir)
    )


def user_mean_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, unanswered requests filled with the user's training mean."""
    return sub.user_mean_fallback(
        _submissions(spark, data_dir), _requests(spark, data_dir), _train(spark, data_dir)
    )


def fill_missing_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run completed over every request with model or user-mean values."""
    return sub.fill_missing_predictions(
        _submissions(spark, data_dir), _requests(spark, data_dir), _train(spark, data_dir)
    )
