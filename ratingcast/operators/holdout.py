"""Hold-out split and request bookkeeping.

Every model trains on ``training_ratings``: the current ratings minus every requested
(user, movie) pair, so no model ever sees the answer it is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingcast.operators.cleaning import (
    CURRENT_RATINGS_SQL,
    KEY,
    distinct_requests,
    request_keys,
)

TRAINING_RATINGS_SQL = """
SELECT c.user_id, c.movie_id, c.rating
FROM current_ratings c
WHERE NOT EXISTS (SELECT 1 FROM requests q
                  WHERE q.user_id = c.user_id AND q.movie_id = c.movie_id)
"""

def over_base_views(sql: str) -> str:
    """Wrap a DuckDB query so it can name ``current_ratings`` and ``training_ratings``
    over views of the raw ``ratings`` and ``requests`` tables."""
    return f"""
WITH current_ratings AS ({CURRENT_RATINGS_SQL}),
     training_ratings AS ({TRAINING_RATINGS_SQL})
SELECT * FROM ({sql}) result
"""


REQUESTS_WITH_TRUTH_SQL = """
SELECT q.user_id, q.movie_id, c.rating
FROM (SELECT DISTINCT user_id, movie_id FROM requests) q
LEFT JOIN current_ratings c USING (user_id, movie_id)
"""

REQUEST_COLD_START_STATUS_SQL = """
WITH q AS (SELECT DISTINCT user_id, movie_id FROM requests),
     u AS (SELECT user_id, count(*) AS n FROM training_ratings GROUP BY user_id),
     m AS (SELECT movie_id, count(*) AS n FROM training_ratings GROUP BY movie_id)
SELECT q.user_id, q.movie_id,
       coalesce(u.n, 0) AS n_user_ratings, coalesce(m.n, 0) AS n_movie_ratings,
       CASE WHEN coalesce(u.n, 0) > 0 AND coalesce(m.n, 0) > 0 THEN 'warm'
            WHEN coalesce(m.n, 0) > 0 THEN 'cold_user'
            WHEN coalesce(u.n, 0) > 0 THEN 'cold_movie'
            ELSE 'cold_both' END AS status
FROM q LEFT JOIN u USING (user_id) LEFT JOIN m USING (movie_id)
"""


def training_ratings(current: DataFrame, requests: DataFrame) -> DataFrame:
    """Current ratings without any requested pair (anti join on the key)."""
    return current.join(request_keys(requests), KEY, "left_anti").select(
        *KEY, "rating"
    )


def requests_with_truth(current: DataFrame, requests: DataFrame) -> DataFrame:
    """Each distinct requested pair with its true rating, NULL when unrated."""
    return request_keys(requests).join(
        current.select(*KEY, "rating"), KEY, "left"
    )


def request_cold_start_status(train: DataFrame, requests: DataFrame) -> DataFrame:
    """Classify requests by whether their user and movie have training ratings.

    Both counts are partial aggregations (one row per user / movie), so a featured movie
    is combined map-side instead of being shuffled row by row.
    """
    users = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_user_ratings"))
    movies = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_movie_ratings"))
    nu = F.coalesce(F.col("n_user_ratings"), F.lit(0)).cast("long")
    nm = F.coalesce(F.col("n_movie_ratings"), F.lit(0)).cast("long")
    status = (
        F.when((nu > 0) & (nm > 0), F.lit("warm"))
        .when(nm > 0, F.lit("cold_user"))
        .when(nu > 0, F.lit("cold_movie"))
        .otherwise(F.lit("cold_both"))
    )
    return (
        request_keys(requests)
        .join(users, "user_id", "left")
        .join(movies, "movie_id", "left")
        .select(
            *KEY,
            nu.alias("n_user_ratings"),
            nm.alias("n_movie_ratings"),
            status.alias("status"),
        )
    )


__all__ = [
    "distinct_requests",
    "request_cold_start_status",
    "request_keys",
    "requests_with_truth",
    "training_ratings",
]
