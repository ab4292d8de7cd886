import pytest

from ratingcast.operators.evaluation import evaluation_report
from ratingcast.operators.holdout import training_ratings
from ratingcast.operators.similarity import user_similarities
from ratingcast.plans.neighbor_jobs import load_current_and_requests
from tests.helpers import MATRIX_A, ratings, requests


def test_worked_example_weights(spark):
    r, q = ratings(spark, MATRIX_A), requests(spark, [(1, 2)])
    sims = user_similarities(training_ratings(r, q), q)
    w = {row.neighbor_id: (row.weight, row.n_common) for row in sims.collect()}
    assert w[2][0] == pytest.approx(-1.0)
    assert w[4] == (0.0, 1)
    assert w[5][0] == pytest.approx(0.755929, abs=1e-6)


def test_weight_laws(spark, small_dir):
    current, asked = load_current_and_requests(spark, small_dir)
    sims = user_similarities(training_ratings(current, asked), asked).collect()
    weights = {(r.user_id, r.neighbor_id): r for r in sims}
    assert weights
    for (u, v), row in weights.items():
        assert -1.0 <= row.weight <= 1.0
        if row.n_common == 1:
            assert row.weight == 0.0
        back = weights.get((v, u))
        if back is not None:
            assert back.weight == pytest.approx(row.weight, abs=1e-12)
            assert back.n_common == row.n_common
