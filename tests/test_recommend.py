"""Recommendation lists against brute force; all ratings and vectors are made up for the test."""

import re

import numpy as np
import pytest

from ratingcast.operators import recommend
from ratingcast.operators.factors import FactorModel
from ratingcast.operators.recommend import similar_movies, top_movies

from .helpers import ratings


def _plain_similar(rows, k):
    users, movies = sorted({u for u, _, _ in rows}), sorted({m for _, m, _ in rows})
    d, has = np.zeros((len(users), len(movies))), np.zeros((len(users), len(movies)))
    for u, m, r in rows:
        mean = np.mean([x for v, _, x in rows if v == u])
        d[users.index(u), movies.index(m)], has[users.index(u), movies.index(m)] = r - mean, 1
    d[np.abs(d) < 1e-12] = 0
    length = np.sqrt((d**2).sum(0))
    found = {}
    for i, movie in enumerate(movies):
        best = []
        for j, other in enumerate(movies):
            if i != j and length[i] * length[j] > 0:
                s = round(d[:, i] @ d[:, j] / (length[i] * length[j]), 9)
                best += [(-s, other, int(has[:, i] @ has[:, j]))] if s > 0 else []
        for rank, (s, other, n) in enumerate(sorted(best)[:k], 1):
            found[movie, rank] = (other, -s, n)
    return found


@pytest.mark.parametrize("hot_rows", [5, 10**9])
def test_similar_movies_with_a_dominant_user_and_movie(spark, hot_rows):
    rng = np.random.default_rng(3)
    rows = {(0, m): rng.integers(1, 11) / 2 for m in range(40)}  # one user rated everything
    rows |= {(u, 7): rng.integers(1, 11) / 2 for u in range(60)}  # everybody rated one movie
    rows |= {(int(u), int(m)): rng.integers(1, 11) / 2 for u, m in rng.integers(0, [60, 40], (300, 2))}
    rows |= {(90, 50): 3.0, (91, 50): 4.0, (92, 51): 3.3, (92, 52): 3.3, (92, 53): 3.3}  # no deviation
    rows = [(u, m, float(r)) for (u, m), r in rows.items()]
    got = similar_movies(ratings(spark, rows), k=4, hot_rows=hot_rows).collect()
    expected = _plain_similar(rows, 4)
    assert {(r.movie_id, r["rank"]) for r in got} == set(expected)
    for r in got:
        other, similarity, n = expected[r.movie_id, r["rank"]]
        assert (r.similar_movie_id, r.n_common) == (other, n) and r.similarity == pytest.approx(similarity, abs=2e-9)


@pytest.mark.parametrize("movies_per_pass", [13, 100_000])
def test_top_movies_equal_a_search_of_everything(spark, movies_per_pass):
    rng = np.random.default_rng(4)
    # Small whole numbers, so that many scores tie.
    users = {u: rng.integers(-2, 3, 3).astype(float) for u in range(50)} | {99: np.zeros(3)}
    movies = {int(m): rng.integers(-2, 3, 3).astype(float) for m in rng.permutation(100)[:60]}
    seen = {(int(u), int(m)) for u, m in rng.integers(0, [50, 100], (900, 2))} | {(1, m) for m in list(movies)[3:]}
    frame = lambda rows, name: spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()], f"{name} long, features array<float>")
    model = FactorModel(3, frame(users, "user_id"), frame(movies, "movie_id"))
    current = spark.createDataFrame([(u, m, 1.0) for u, m in seen], "user_id long, movie_id long, rating double")
    got = sorted(map(tuple, top_movies(model, current, 5, movies_per_pass).collect()))
    expected = []
    for u, x in users.items():
        best = sorted((-float(x @ y), m) for m, y in movies.items() if (u, m) not in seen)[:5]
        expected += [(u, rank, m, -s) for rank, (s, m) in enumerate(best, 1)]
    assert got == sorted(expected)


def test_large_catalogue_is_searched_until_nothing_can_win(spark):
    rng = np.random.default_rng(5)
    users, movies = rng.normal(size=(30, 4)), rng.normal(size=(5000, 4)) * rng.exponential(size=(5000, 1))
    users, movies = users.astype(np.float32), movies.astype(np.float32)
    frame = lambda rows, name: spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], f"{name} long, features array<float>")
    model = FactorModel(4, frame(users, "user_id"), frame(movies, "movie_id"))
    got = top_movies(model, spark.createDataFrame([], "user_id long, movie_id long"), 10).collect()
    best = np.argsort(-(users.astype(float) @ movies.astype(float).T), axis=1)[:, :10]
    assert {(r.user_id, r["rank"]): r.movie_id for r in got} == {(u, k + 1): int(m) for u, row in enumerate(best) for k, m in enumerate(row)}


def test_tasks_follow_the_number_of_movie_pairs(spark, monkeypatch):
    monkeypatch.setattr(recommend, "PAIRS_PER_TASK", 100)
    rated = ratings(spark, [(u, m, float((u + m) % 6)) for u in range(20) for m in range(10)])
    for hot_rows in (5, 1000):
        plan = recommend.similar_movies(rated, hot_rows=hot_rows)._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall(r"hashpartitioning\(user_id#[^)]*, 20\), REPARTITION_BY_NUM", plan)) == 2
