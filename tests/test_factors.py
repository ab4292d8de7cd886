import os
import random

import pytest

from ratingcast.operators import factors
from ratingcast.operators.evaluation import prediction_rmse
from ratingcast.operators.holdout import training_ratings
from ratingcast.operators.stats import user_rating_stats
from tests.helpers import ratings, requests

BIG = 2**40  # ids beyond 32 bits


def planted(spark, big_ids=True):
    rng = random.Random(7)
    users = [(rng.uniform(0.5, 1.5), rng.uniform(-1, 1)) for _ in range(60)]
    movies = [(rng.uniform(1.5, 3.0), rng.uniform(-1, 1)) for _ in range(40)]
    offset = BIG if big_ids else 0
    rows, asked = [], []
    for u, (a, b) in enumerate(users):
        for m, (c, d) in enumerate(movies):
            if rng.random() < 0.6:
                rows.append((u + offset, m + offset, a * c + b * d))
                if rng.random() < 0.1:
                    asked.append((u + offset, m + offset))
    return ratings(spark, rows), requests(spark, asked)


def test_planted_rank_two_is_recovered(spark):
    r, q = planted(spark)
    train = training_ratings(r, q)
    model = factors.fit_als(train)
    keys = q.distinct()
    scored = factors.score_pairs(keys, model.user_factors, model.movie_factors)
    means = user_rating_stats(train).select("user_id", "rating_mean")
    baseline = keys.join(means, "user_id").withColumnRenamed("rating_mean", "prediction")
    model_rmse = prediction_rmse(scored, r).first().rmse
    mean_rmse = prediction_rmse(baseline, r).first().rmse
    assert model_rmse < 0.5 * mean_rmse
    assert {row.user_id for row in model.user_factors.collect()} >= {k.user_id for k in scored.collect()}


def test_prediction_is_the_factor_dot_product(spark):
    r, q = planted(spark, big_ids=False)
    model = factors.fit_als(training_ratings(r, q))
    uf = {row.user_id: row.features for row in model.user_factors.collect()}
    mf = {row.movie_id: row.features for row in model.movie_factors.collect()}
    for row in factors.score_pairs(q.distinct(), model.user_factors, model.movie_factors).collect():
        expected = sum(a * b for a, b in zip(uf[row.user_id], mf[row.movie_id]))
        assert row.prediction == pytest.approx(expected, abs=1e-5)


def test_save_and_load(spark, scratch):
    r, q = planted(spark)
    model = factors.fit_als(training_ratings(r, q))
    path = os.path.join(scratch, "model")
    factors.save_model(model, path)
    loaded = factors.load_model(spark, path)
    assert loaded.rank == 2
    before = {(x.user_id, x.movie_id): x.prediction for x in factors.score_pairs(q, model.user_factors, model.movie_factors).collect()}
    after = {(x.user_id, x.movie_id): x.prediction for x in factors.score_pairs(q, loaded.user_factors, loaded.movie_factors).collect()}
    assert before.keys() == after.keys() and before
    for k in before:
        assert after[k] == pytest.approx(before[k], abs=1e-9)


def test_seeded_fits_agree(spark):
    r, q = planted(spark, big_ids=False)
    train = training_ratings(r, q)
    a = factors.score_pairs(q, *_tables(factors.fit_als(train))).collect()
    b = {(x.user_id, x.movie_id): x.prediction for x in factors.score_pairs(q, *_tables(factors.fit_als(train))).collect()}
    for x in a:
        assert b[(x.user_id, x.movie_id)] == pytest.approx(x.prediction, abs=1e-5)


def _tables(model):
    return model.user_factors, model.movie_factors


def test_saved_model_validation(spark):
    saved = spark.createDataFrame(
        [("ok", '{"class":"FactorModel","version":"1.0","rank":2}'),
         ("empty", '{"class":"FactorModel","version":"1.0","rank":2}'),
         ("bad", '{"rank":2}'),
         ("broken", "not json")],
        "model_id string, metadata string",
    )
    uf = spark.createDataFrame(
        [("ok", 1, [1.0, 2.0]), ("bad", 1, [1.0]), ("broken", 1, [1.0, 1.0])],
        "model_id string, user_id bigint, features array<float>",
    )
    mf = spark.createDataFrame(
        [("ok", 5, [0.5, 0.5]), ("bad", 5, [float("nan"), 1.0]), ("broken", 5, [1.0, 1.0])],
        "model_id string, movie_id bigint, features array<float>",
    )
    rows = {r.model_id: r for r in factors.validate_saved_models(saved, uf, mf).collect()}
    assert rows["ok"].loadable and rows["ok"].rank == 2
    assert not rows["empty"].loadable and rows["empty"].n_user_vectors == 0
    assert rows["bad"].n_bad_vectors == 2 and not rows["bad"].loadable
    assert rows["broken"].rank is None and not rows["broken"].loadable
    dots = factors.factor_dot_predictions(uf, mf, requests(spark, [(1, 5)])).collect()
    assert {(d.model_id, round(d.prediction, 6)) for d in dots} == {("ok", 1.5), ("broken", 2.0)}
    with pytest.raises(ValueError):
        factors.saved_model(saved, uf, mf, "empty")


def test_fit_beats_user_means_on_training(spark, small_dir):
    from ratingcast.plans.factor_jobs import als_fit_quality

    row = als_fit_quality(spark, small_dir).first()
    assert row.n_ratings > 0
    assert row.model_rmse < row.user_mean_rmse


def test_legacy_fallback_mean_includes_held_out(spark):
    from ratingcast.plans.factor_jobs import als_predictions_from
    from tests.helpers import MATRIX_B

    rows = [(u, m, 5.0 if (u, m) == (4, 7) else r) for u, m, r in MATRIX_B]
    r, q = ratings(spark, rows), requests(spark, [(4, 7)])
    default = als_predictions_from(r, q).first()
    assert default.source == "user_mean" and default.prediction == pytest.approx(3.0)
    legacy = als_predictions_from(r, q, compat=True).first()
    assert legacy.source == "user_mean" and legacy.prediction == pytest.approx(3.666667, abs=1e-6)


def test_dense_index_is_contiguous_and_unique(spark):
    ids = spark.range(0, 5000, 7, numPartitions=13).selectExpr("id * 4398046511104 + 3 AS user_id")
    index = factors.dense_index(ids, "user_id", "_u").collect()
    values = sorted(r._u for r in index)
    assert values == list(range(len(values)))
    assert len({r.user_id for r in index}) == len(index) == ids.count()


def test_fit_ignores_id_size_and_partitioning(spark):
    rows = [(u, m, float((u * m) % 6)) for u in range(40) for m in range(25) if (u + m) % 3]
    fits = []
    for shift, partitions in ((0, "8"), (2**33, "16")):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        shifted = [(u + shift, m, r) for u, m, r in rows]
        train = spark.createDataFrame(shifted, "user_id long, movie_id long, rating double")
        model = factors.fit_als(train)
        found = factors.score_pairs(train.select("user_id", "movie_id"), model.user_factors, model.movie_factors)
        fits.append({(r.user_id - shift, r.movie_id): r.prediction for r in found.collect()})
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert fits[0].keys() == fits[1].keys() and len(fits[0]) == len(rows)
    assert all(abs(fits[0][k] - fits[1][k]) < 1e-5 for k in fits[0])
