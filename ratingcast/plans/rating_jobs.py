"""Cleaning, hold-out and statistics reports over the typed ``ratings``/``requests``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ratingcast.operators import cleaning, holdout, stats
from ratingcast.sources.sinks import write_table
from ratingcast.sources.storage import job_dir
from ratingcast.sources.tables import read_table


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests").select("user_id", "movie_id")


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout.training_ratings(
        cleaning.current_ratings(_ratings(spark, data_dir)), _requests(spark, data_dir)
    )


def current_ratings(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes one latest valid rating per (user, movie) to ``ratings`` under ``output`` and the
    unusable rows to ``quarantine``; a rerun replaces both. Returns the ratings."""
    output = output or job_dir(spark, "current_ratings", data_dir)
    feed = _ratings(spark, data_dir)
    write_table(cleaning.invalid_ratings(feed), os.path.join(output, "quarantine"))
    return write_table(cleaning.current_ratings(feed), os.path.join(output, "ratings"))


def invalid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined feed rows with the reason."""
    return cleaning.invalid_ratings(_ratings(spark, data_dir))


def rating_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with disagreeing valid ratings and the value kept."""
    return cleaning.rating_key_conflicts(_ratings(spark, data_dir))


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requested pairs with their request counts."""
    return cleaning.distinct_requests(_requests(spark, data_dir))


def training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings without the requested pairs."""
    return _train(spark, data_dir)


def requests_with_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests with their true rating, if any."""
    return holdout.requests_with_truth(
        cleaning.current_ratings(_ratings(spark, data_dir)), _requests(spark, data_dir)
    )


def request_cold_start_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each request's user and movie have training ratings."""
    return holdout.request_cold_start_status(
        _train(spark, data_dir), _requests(spark, data_dir)
    )


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count and mean of each user's training ratings."""
    return stats.user_rating_stats(_train(spark, data_dir))


def user_centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ratings minus the user's mean."""
    return stats.user_centered_ratings(_train(spark, data_dir))


def leave_one_out_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ratings minus the mean of the user's other ratings."""
    return stats.leave_one_out_deviations(_train(spark, data_dir))
