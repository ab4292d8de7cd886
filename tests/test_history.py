"""The rating history gives back what was known at any moment; the feed is made up for the test."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ratingcast.operators.cleaning import current_ratings
from ratingcast.operators.history import rating_history, ratings_known_at

SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, received_at timestamp"


def test_history_rebuilds_every_moment(spark):
    draw = random.Random(1)
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    rows = []
    for _ in range(600):
        rated = draw.randrange(12)
        rating = draw.choice([None, float("nan"), -1.0, 7.0, 1.0, 2.0, 3.0, 4.5, 5.0])
        rows.append((draw.randrange(6), draw.randrange(8), rating, day(rated), day(rated + draw.choice([0, 0, 1, 9]))))
    feed = spark.createDataFrame(rows + rows[:50], SCHEMA)
    history = rating_history(feed).cache()
    for n in (-1, 0, 3, 7, 11, 30):
        moment = F.lit(day(n))
        known = ratings_known_at(history, moment)
        expected = current_ratings(feed.where(F.col("received_at") <= moment))
        assert sorted(map(tuple, known.collect())) == sorted(map(tuple, expected.collect()))
    latest = history.where("known_until is null")
    assert latest.count() == current_ratings(feed).count()
