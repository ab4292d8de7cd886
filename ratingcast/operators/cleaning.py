"""Validation and de-duplication of the rating feed and the request list.

The feed is a bag: exact repeats, re-ratings of the same (user, movie), NULL/NaN and
out-of-scale values. ``current_ratings`` reduces it to one trusted row per pair; every
model and report downstream reads that table, never the raw feed.

All reductions are partial aggregations on the (user, movie) key, so Spark combines rows
map-side before the shuffle and a popular movie or a heavy user never lands in one task
as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingcast.functions import is_valid_rating

KEY = ["user_id", "movie_id"]

# DuckDB form of current_ratings, usable as a test oracle over a view named ``ratings``.
CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id,
       arg_max(rating, (rated_at, received_at, rating)) AS rating,
       max(rated_at) AS rated_at,
       arg_max(received_at, (rated_at, received_at, rating)) AS received_at
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0 AND rating <= 5
GROUP BY user_id, movie_id
"""

INVALID_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at, received_at,
       CASE WHEN rating IS NULL THEN 'null'
            WHEN isnan(rating) THEN 'nan'
            ELSE 'out_of_range' END AS reason
FROM ratings
WHERE rating IS NULL OR isnan(rating) OR rating < 0 OR rating > 5
"""

RATING_KEY_CONFLICTS_SQL = f"""
WITH cur AS ({CURRENT_RATINGS_SQL})
SELECT r.user_id, r.movie_id, count(*) AS n_rows, count(DISTINCT r.rating) AS n_values,
       min(r.rating) AS min_rating, max(r.rating) AS max_rating,
       any_value(cur.rating) AS kept_rating
FROM ratings r JOIN cur USING (user_id, movie_id)
WHERE r.rating IS NOT NULL AND NOT isnan(r.rating) AND r.rating >= 0 AND r.rating <= 5
GROUP BY r.user_id, r.movie_id
HAVING count(DISTINCT r.rating) >= 2
"""

DISTINCT_REQUESTS_SQL = """
SELECT user_id, movie_id, count(*) AS n FROM requests GROUP BY user_id, movie_id
"""


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose rating is defined and on the 0-5 scale."""
    return ratings.where(is_valid_rating("rating"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user, movie): the latest valid rating.

    "Latest" orders by rated_at, then received_at, then rating, so late-arriving rows
    compete by event time and ties resolve deterministically. Invalid rows never win and
    never hide a valid one. The ordering struct holds every output column, so a single
    ``max`` over it returns the whole kept row.
    """
    latest = F.max(F.struct("rated_at", "received_at", "rating")).alias("_kept")
    return (
        valid_ratings(ratings)
        .groupBy(*KEY)
        .agg(latest)
        .select(
            *KEY,
            F.col("_kept.rating").alias("rating"),
            F.col("_kept.rated_at").alias("rated_at"),
            F.col("_kept.received_at").alias("received_at"),
        )
    )


def invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Quarantine: every unusable feed row (a bag) with the reason it was rejected."""
    r = F.col("rating")
    reason = (
        F.when(r.isNull(), F.lit("null"))
        .when(F.isnan(r), F.lit("nan"))
        .otherwise(F.lit("out_of_range"))
    )
    return ratings.where(~is_valid_rating(r)).select(
        "user_id", "movie_id", "rating", "rated_at", "received_at", reason.alias("reason")
    )


def rating_key_conflicts(ratings: DataFrame) -> DataFrame:
    """Pairs whose valid rows disagree, with the value ``current_ratings`` keeps.

    One aggregation computes the spread and the kept value together; no join back.
    """
    return (
        valid_ratings(ratings)
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("rating").alias("n_values"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.max(F.struct("rated_at", "received_at", "rating")).alias("_kept"),
        )
        .where(F.col("n_values") >= 2)
        .select(
            *KEY,
            "n_rows",
            "n_values",
            "min_rating",
            "max_rating",
            F.col("_kept.rating").alias("kept_rating"),
        )
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """The distinct pairs to predict, with how often each was requested.

    Every model predicts this set, so a repeated request yields one prediction.
    """
    return requests.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))


def request_keys(requests: DataFrame) -> DataFrame:
    """Distinct (user_id, movie_id) of a request table, without the count."""
    return requests.select(*KEY).distinct()
