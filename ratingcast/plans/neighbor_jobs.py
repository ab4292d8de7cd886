"""Neighbour-model reports over the typed ``ratings`` and ``requests`` tables.

Each function takes (spark, data_dir) and returns a DataFrame. The ``*_from`` forms take
already-loaded current ratings E and requests Q, so the same plan runs on any rating
source (typed tables, parsed text files, a stand-in derived from other tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.operators import sets
from ratingcast.operators.cleaning import current_ratings, request_keys
from ratingcast.operators.evaluation import evaluation_report
from ratingcast.operators.holdout import training_ratings
from ratingcast.operators.neighbors import (
    neighbor_model_parts,
    predict_user_cf,
    predictions_with_cases,
    user_cf_request_cases,
    weighted_sums,
)
from ratingcast.operators.meetings import PLACE
from ratingcast.operators.similarity import (
    centered_co_ratings,
    co_rated_means,
    co_rating_lists,
)
from ratingcast.operators.stats import user_rating_stats
from ratingcast.sources.storage import materialize
from ratingcast.sources.tables import read_table


def load_current_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """E = current ratings of the feed, Q = the raw request table."""
    current = current_ratings(read_table(spark, data_dir, "ratings"))
    requests = read_table(spark, data_dir, "requests").select("user_id", "movie_id")
    return current, requests


def user_cf_predictions_from(
    current: DataFrame, requests: DataFrame, compat: bool = False
) -> DataFrame:
    train = training_ratings(current, requests)
    return predict_user_cf(train, requests, compat=compat)


def user_cf_evaluation_from(
    current: DataFrame, requests: DataFrame, compat: bool = False
) -> DataFrame:
    # The current ratings feed both the training set and the truth: written once.
    current = materialize(current)
    predictions = user_cf_predictions_from(current, requests, compat)
    return evaluation_report(predictions, current)


def user_similarities_from(current: DataFrame, requests: DataFrame) -> DataFrame:
    train = training_ratings(current, requests)
    return neighbor_model_parts(train, requests)["similarities"]


def user_cf_request_cases_from(current: DataFrame, requests: DataFrame) -> DataFrame:
    return user_cf_request_cases(training_ratings(current, requests), requests)


def user_cf_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour predictions with user-mean fallback for every distinct request."""
    return user_cf_predictions_from(*load_current_and_requests(spark, data_dir))


def user_cf_predictions_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour predictions with the legacy arithmetic (see ``operators.neighbors``)."""
    return user_cf_predictions_from(
        *load_current_and_requests(spark, data_dir), compat=True
    )


def user_cf_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and error histogram of the neighbour predictions."""
    return user_cf_evaluation_from(*load_current_and_requests(spark, data_dir))


def user_cf_evaluation_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same report over the legacy arithmetic (-1 values scored)."""
    return user_cf_evaluation_from(
        *load_current_and_requests(spark, data_dir), compat=True
    )


def user_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson weights of exactly the pairs the requests need."""
    return user_similarities_from(*load_current_and_requests(spark, data_dir))


def user_cf_request_cases_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the neighbour model treats each request (cold user, no neighbour, ...)."""
    return user_cf_request_cases_from(*load_current_and_requests(spark, data_dir))


def _train_and_requests(spark: SparkSession, data_dir: str):
    current, requests = load_current_and_requests(spark, data_dir)
    return training_ratings(current, requests), requests


def candidate_neighbors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every other rater of each requested movie."""
    train, requests = _train_and_requests(spark, data_dir)
    return neighbor_model_parts(train, requests)["candidates"]


def needed_user_pairs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (user, neighbour) pairs whose weight some request needs."""
    train, requests = _train_and_requests(spark, data_dir)
    return neighbor_model_parts(train, requests)["pairs"]


def _needed_co(spark: SparkSession, data_dir: str) -> DataFrame:
    train, requests = _train_and_requests(spark, data_dir)
    return neighbor_model_parts(train, requests)["co_ratings"]


def needed_co_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-ratings of the needed pairs only."""
    return _needed_co(spark, data_dir).drop(*PLACE)


def co_rating_lists_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per needed pair, the sorted list of shared movies with both ratings."""
    return co_rating_lists(_needed_co(spark, data_dir))


def co_rated_means_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per needed pair, both users' means over their shared movies."""
    return co_rated_means(_needed_co(spark, data_dir))


def centered_co_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Needed co-ratings centred on the pair's co-rated means."""
    return centered_co_ratings(_needed_co(spark, data_dir))


def neighbor_contributions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request and weighted neighbour: weight, deviation, contribution."""
    train, requests = _train_and_requests(spark, data_dir)
    return neighbor_model_parts(train, requests)["contributions"]


def weighted_predictions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw weighted predictions before clamping and fallback."""
    train, requests = _train_and_requests(spark, data_dir)
    return weighted_sums(train, requests)[0].drop("signed_weight_sum")


def user_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set of movies each user has rated (current ratings)."""
    current, _ = load_current_and_requests(spark, data_dir)
    return sets.user_movie_sets(current)


def common_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each needed pair, the movies both users rated in training."""
    train, requests = _train_and_requests(spark, data_dir)
    return sets.common_movies(neighbor_model_parts(train, requests)["pair_histories"])


def ratings_of_requested_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current ratings of any requested movie."""
    return sets.ratings_of_requested_movies(*load_current_and_requests(spark, data_dir))


def movie_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: raters, co-rating rows, requests and candidate rows."""
    train, requests = _train_and_requests(spark, data_dir)
    return sets.movie_fanout(train, requests)


def user_mean_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of the baseline that predicts every request by the user's training mean."""
    current, requests = load_current_and_requests(spark, data_dir)
    train = training_ratings(current, requests)
    means = user_rating_stats(train).select(
        "user_id", F.col("rating_mean").alias("prediction")
    )
    predictions = request_keys(requests).join(means, "user_id", "left")
    return evaluation_report(predictions, current)


def user_cf_case_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbour evaluation split by request case: five rows per case (cold user,
    no neighbour, all weights zero, lone negative, ordinary), showing which kinds of
    request the model serves well and which fall back."""
    current, requests = load_current_and_requests(spark, data_dir)
    current = materialize(current)
    predictions = predictions_with_cases(training_ratings(current, requests), requests)
    return evaluation_report(predictions, current, ["request_case"])
