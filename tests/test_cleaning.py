import datetime as dt

from ratingcast.operators.cleaning import (
    current_ratings,
    distinct_requests,
    invalid_ratings,
    rating_key_conflicts,
)
from ratingcast.operators.holdout import request_cold_start_status, training_ratings
from ratingcast.operators.stats import leave_one_out_deviations, user_centered_ratings
from tests.helpers import ratings, requests

FEED_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, rated_at timestamp, received_at timestamp"
)


def t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def feed(spark):
    # Made up for the test: re-ratings, a late row, ties, exact repeats and invalid values.
    rows = [
        (1, 10, 3.0, t(1), t(1)),
        (1, 10, 4.0, t(2), t(2)),          # re-rating, newer: kept
        (1, 10, 2.0, t(1, 5), t(30)),      # late arrival of an older rating: ignored
        (2, 10, 1.0, t(3), t(3)),
        (2, 10, 5.0, t(3), t(4)),          # same rated_at, later received_at: kept
        (3, 10, 2.0, t(3), t(3)),
        (3, 10, 2.0, t(3), t(3)),          # exact repeat
        (3, 11, None, t(5), t(5)),         # NULL only: no current row
        (4, 10, 4.5, t(1), t(1)),
        (4, 10, float("nan"), t(9), t(9)), # newer but NaN: never wins
        (4, 10, 7.0, t(9), t(9)),          # out of range
        (5, 12, -1.0, t(1), t(1)),
        (5, 12, 0.0, t(1), t(1)),          # zero is a valid rating
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_current_ratings_rules(spark):
    cur = {(r.user_id, r.movie_id): r.rating for r in current_ratings(feed(spark)).collect()}
    assert cur == {(1, 10): 4.0, (2, 10): 5.0, (3, 10): 2.0, (4, 10): 4.5, (5, 12): 0.0}


def test_invalid_ratings_is_the_complement(spark):
    bad = invalid_ratings(feed(spark)).collect()
    assert sorted(r.reason for r in bad) == ["nan", "null", "out_of_range", "out_of_range"]
    assert len(bad) + feed(spark).where("rating >= 0 and rating <= 5").count() == 13


def test_conflicts(spark):
    rows = {(r.user_id, r.movie_id): r for r in rating_key_conflicts(feed(spark)).collect()}
    assert set(rows) == {(1, 10), (2, 10)}
    assert rows[(1, 10)].n_rows == 3 and rows[(1, 10)].n_values == 3
    assert rows[(1, 10)].kept_rating == 4.0
    assert rows[(2, 10)].min_rating == 1.0 and rows[(2, 10)].max_rating == 5.0


def test_distinct_requests_and_holdout(spark):
    r = ratings(spark, [(1, 1, 4.0), (1, 2, 3.0), (2, 1, 5.0)])
    q = requests(spark, [(1, 1), (1, 1), (3, 9)])
    counts = {(x.user_id, x.movie_id): x.n for x in distinct_requests(q).collect()}
    assert counts == {(1, 1): 2, (3, 9): 1}
    train = {(x.user_id, x.movie_id) for x in training_ratings(r, q).collect()}
    assert train == {(1, 2), (2, 1)}
    status = {
        (x.user_id, x.movie_id): x.status
        for x in request_cold_start_status(training_ratings(r, q), q).collect()
    }
    assert status == {(1, 1): "warm", (3, 9): "cold_both"}


def test_deviations(spark):
    r = ratings(spark, [(1, 1, 4.0), (1, 2, 2.0), (1, 3, 3.0), (2, 1, 5.0)])
    centered = {(x.user_id, x.movie_id): x.deviation for x in user_centered_ratings(r).collect()}
    assert centered[(1, 1)] == 1.0 and centered[(2, 1)] == 0.0
    loo = {(x.user_id, x.movie_id): x.deviation for x in leave_one_out_deviations(r).collect()}
    assert loo[(1, 1)] == 4.0 - 2.5
    assert loo[(2, 1)] is None
