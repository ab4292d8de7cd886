"""Stand-alone fallback steps.

The prediction plans fuse these steps into one pass of left joins on the request keys
(``neighbors.finish_predictions``). Each step is also available on its own, for jobs
that receive model rows from elsewhere and need to complete them:

    model rows -> missing_requests -> fallback_users -> ratings_of_users
               -> mean_fallback -> merge_predictions -> sort_predictions

Composing them gives the same rows as the fused form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingcast.functions import is_undefined
from ratingcast.operators.cleaning import KEY, request_keys
from ratingcast.operators.stats import user_rating_stats


def undefined_users(predictions: DataFrame) -> DataFrame:
    """Distinct users with an undefined (NULL or NaN) prediction."""
    return predictions.where(is_undefined("prediction")).select("user_id").distinct()


def missing_requests(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """Distinct requests for which ``predictions`` holds no row (anti join on the key)."""
    return request_keys(requests).join(predictions.select(*KEY), KEY, "left_anti")


def fallback_users(
    missing: DataFrame, undefined: DataFrame | None = None
) -> DataFrame:
    """Distinct users of the missing requests, plus any users with undefined values."""
    users = missing.select("user_id")
    if undefined is not None:
        users = users.unionByName(undefined.select("user_id"))
    return users.distinct()


def ratings_of_users(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """The ratings of the given users; users without any keep one row of NULLs."""
    return users.select("user_id").join(
        ratings.select(*KEY, "rating"), "user_id", "left"
    )


def mean_fallback(missing: DataFrame, history: DataFrame) -> DataFrame:
    """Each missing request with its user's mean rating; users without ratings drop out.

    ``history`` is (user_id, movie_id, rating), e.g. from ``ratings_of_users``.
    """
    means = user_rating_stats(history.where(F.col("rating").isNotNull())).select(
        "user_id", F.col("rating_mean").alias("prediction")
    )
    return missing.select(*KEY).join(means, "user_id").select(*KEY, "prediction")


def merge_predictions(model_rows: DataFrame, fallback_rows: DataFrame) -> DataFrame:
    """Union of model rows and fallback rows (their keys are disjoint)."""
    return model_rows.select(*KEY, "prediction").unionByName(
        fallback_rows.select(*KEY, "prediction")
    )


def override_by_key(base: DataFrame, patch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``patch`` replace rows of ``base`` with the same key."""
    return base.join(patch.select(*keys), keys, "left_anti").unionByName(
        patch.select(*base.columns)
    )


def sort_predictions(predictions: DataFrame) -> DataFrame:
    """Global numeric order by user, then movie (a range-partitioned sort)."""
    return predictions.orderBy(*KEY)
