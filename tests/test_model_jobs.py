"""Fold-in, parameter search and model choice; ratings and vectors are made up for the test."""

import datetime as dt
import os

import numpy as np
import pytest

from ratingcast.operators.factors import FactorModel, load_model, score_pairs
from ratingcast.operators.fold_in import fold_in_users, with_users
from ratingcast.sources.versions import publish, read_published

from .helpers import ratings, requests


def _vectors(spark, rows, name):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows.items()], f"{name} long, features array<float>")


def test_fold_in_minimises_the_regularised_error(spark):
    rng = np.random.default_rng(1)
    movies = {m: rng.normal(size=3).astype(np.float32) for m in range(20)}
    model = FactorModel(3, _vectors(spark, {1: [1, 0, 0]}, "user_id"), _vectors(spark, movies, "movie_id"))
    rows = [(1, 3, 2.0), (2, 4, 5.0), (3, 99, 1.0)] + [(4, m, float(m % 6)) for m in range(25)]
    found = {r.user_id: r for r in fold_in_users(model, ratings(spark, rows)).collect()}
    assert {u: r.n_ratings for u, r in found.items()} == {2: 1, 4: 20}
    y = movies[4].astype(float)
    assert found[2].features == pytest.approx(5 * y / (y @ y + 0.01))
    x, ys = np.array(found[4].features), np.array([movies[m] for m in range(20)], float)
    slope = ys.T @ (ys @ x - np.arange(20) % 6) + 0.01 * 20 * x
    assert np.abs(slope).max() < 1e-8
    vectors = spark.createDataFrame([tuple(r) for r in found.values()], "user_id long, n_ratings long, features array<double>")
    scored = score_pairs(requests(spark, [(2, 4), (1, 4), (3, 4)]), with_users(model, vectors).user_factors, model.movie_factors)
    assert {r.user_id: r.prediction for r in scored.collect()} == pytest.approx({2: float(np.dot(found[2].features, y)), 1: y[0]}, rel=1e-6)


def test_incomplete_version_is_not_read(spark, scratch):
    root = os.path.join(scratch, "table")
    assert read_published(spark, root) is None
    publish(spark.range(2), root)
    os.makedirs(os.path.join(root, "version=2"))  # a run that stopped while writing
    assert read_published(spark, root).count() == 2
    assert publish(read_published(spark, root).limit(1), root) == 3
    assert read_published(spark, root).count() == 1 and read_published(spark, root, 1).count() == 2
