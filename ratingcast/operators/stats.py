"""Per-user rating statistics and the deviations built on them.

Statistics are a hash aggregation per user (partial sums combined map-side). The
deviation operators join those one-row-per-user totals back to the ratings instead of
using a window partitioned by user: a window would put a heavy user's whole history in
one task, while the join lets adaptive execution split the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingcast.functions import safe_divide

USER_RATING_STATS_SQL = """
SELECT user_id, sum(rating) AS rating_sum, count(*) AS rating_count,
       sum(rating) / count(*) AS rating_mean
FROM training_ratings GROUP BY user_id
"""

USER_CENTERED_RATINGS_SQL = """
SELECT t.user_id, t.movie_id, t.rating, t.rating - s.rating_sum / s.rating_count AS deviation
FROM training_ratings t
JOIN (SELECT user_id, sum(rating) AS rating_sum, count(*) AS rating_count
      FROM training_ratings GROUP BY user_id) s USING (user_id)
"""

LEAVE_ONE_OUT_DEVIATIONS_SQL = """
SELECT t.user_id, t.movie_id, t.rating,
       CASE WHEN s.rating_count > 1
            THEN t.rating - (s.rating_sum - t.rating) / (s.rating_count - 1) END AS deviation
FROM training_ratings t
JOIN (SELECT user_id, sum(rating) AS rating_sum, count(*) AS rating_count
      FROM training_ratings GROUP BY user_id) s USING (user_id)
"""


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Sum, count and mean of each user's ratings (the basis of every mean fallback)."""
    return (
        ratings.groupBy("user_id")
        .agg(
            F.sum("rating").alias("rating_sum"),
            F.count(F.lit(1)).alias("rating_count"),
        )
        .withColumn("rating_mean", F.col("rating_sum") / F.col("rating_count"))
    )


def user_centered_ratings(ratings: DataFrame) -> DataFrame:
    """Each rating minus its user's mean rating."""
    stats = user_rating_stats(ratings)
    return ratings.join(stats, "user_id").select(
        "user_id",
        "movie_id",
        "rating",
        (F.col("rating") - F.col("rating_mean")).alias("deviation"),
    )


def leave_one_out_expr(rating: str, total: str, count: str) -> F.Column:
    """r - (sum - r) / (count - 1): the rating against the mean of the user's others."""
    others_mean = safe_divide(F.col(total) - F.col(rating), F.col(count) - 1)
    return F.col(rating) - others_mean


def leave_one_out_deviations(ratings: DataFrame) -> DataFrame:
    """Each rating minus the mean of the same user's other ratings (NULL for a lone one)."""
    stats = user_rating_stats(ratings)
    return ratings.join(stats, "user_id").select(
        "user_id",
        "movie_id",
        "rating",
        leave_one_out_expr("rating", "rating_sum", "rating_count").alias("deviation"),
    )
