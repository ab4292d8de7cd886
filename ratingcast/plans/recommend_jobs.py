"""Scheduled jobs that write recommendation lists and the history of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingcast.operators import factors, history, recommend
from ratingcast.operators.cleaning import current_ratings
from ratingcast.plans.factor_jobs import DEFAULT_SAVED_MODEL, saved_model_tables
from ratingcast.sources.sinks import write_table
from ratingcast.sources.storage import job_dir, materialize, scratch_tables
from ratingcast.sources.tables import read_table


def similar_movies(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The ten most similar movies of each movie, for 'more like this' lists."""
    output = output or job_dir(spark, "similar_movies", data_dir)
    with scratch_tables(spark):
        return write_table(recommend.similar_movies(current_ratings(read_table(spark, data_dir, "ratings"))), output)


def recommend_movies(
    spark: SparkSession,
    data_dir: str,
    model_id: str = DEFAULT_SAVED_MODEL,
    k: int = recommend.LIST_LENGTH,
    output: str | None = None,
) -> DataFrame:
    """The best unrated movies of every user that a loadable saved model knows. A rerun replaces
    the table."""
    model = factors.saved_model(*saved_model_tables(spark, data_dir), model_id)
    output = output or job_dir(spark, "recommendations", data_dir, model_id)
    with scratch_tables(spark):
        current = materialize(current_ratings(read_table(spark, data_dir, "ratings")).select("user_id", "movie_id"))
        return write_table(recommend.top_movies(model, current, k), output)


def rating_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every rating with its period of validity, to rebuild the training data of past moments."""
    output = output or job_dir(spark, "rating_history", data_dir)
    return write_table(history.rating_history(read_table(spark, data_dir, "ratings")), output)
