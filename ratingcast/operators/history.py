"""Ratings with the period in which each was the known one.

The known rating of a (user, movie) pair changes when a row arrives that beats everything
received before: it was rated later, or at the same time and received later, or is higher.
Late rows about an older rating change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingcast.operators.cleaning import KEY, valid_ratings

RATING_HISTORY_SQL = """
WITH v AS (SELECT user_id, movie_id, received_at,
                  max({'rated_at': rated_at, 'received_at': received_at, 'rating': rating}) AS kept
           FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0 AND rating <= 5
           GROUP BY user_id, movie_id, received_at),
     b AS (SELECT *, max(kept) OVER (PARTITION BY user_id, movie_id ORDER BY received_at
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM v)
SELECT user_id, movie_id, kept.rating AS rating, kept.rated_at AS rated_at, received_at AS known_from,
       lead(received_at) OVER (PARTITION BY user_id, movie_id ORDER BY received_at) AS known_until
FROM b WHERE before IS NULL OR kept > before
"""


def rating_history(ratings: DataFrame) -> DataFrame:
    """Every rating that was the current one of its pair at some moment.

    Returns user_id, movie_id, rating, rated_at, known_from (when it was received) and
    known_until (when the row that replaced it was; null while none has). The periods of a pair
    follow each other without gaps. Repeated rows count once, invalid ones never; of several
    rows received at one moment only the one that ``current_ratings`` keeps can become known.
    """
    kept = F.max(F.struct("rated_at", "received_at", "rating")).alias("kept")
    arrived = valid_ratings(ratings).groupBy(*KEY, "received_at").agg(kept)
    in_order = Window.partitionBy(*KEY).orderBy("received_at")
    before = F.max("kept").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    changes = arrived.withColumn("before", before).where("before is null or kept > before")
    return changes.select(
        *KEY,
        F.col("kept.rating").alias("rating"),
        F.col("kept.rated_at").alias("rated_at"),
        F.col("received_at").alias("known_from"),
        F.lead("received_at").over(in_order).alias("known_until"),
    )


def ratings_known_at(history: DataFrame, moment: Column) -> DataFrame:
    """The ratings that were current at ``moment``, one row for each pair rated by then."""
    known = (F.col("known_from") <= moment) & (F.col("known_until").isNull() | (F.col("known_until") > moment))
    return history.where(known).select(*KEY, "rating", "rated_at", F.col("known_from").alias("received_at"))
