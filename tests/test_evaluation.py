import pytest

from ratingcast.operators.evaluation import evaluation_report, prediction_rmse
from ratingcast.operators.submissions import (
    clamp_predictions,
    fill_missing_predictions,
    run_report,
    submission_coverage,
    unanswered_requests,
)
from tests.helpers import ratings, requests

SUB_SCHEMA = "run_id string, user_id bigint, movie_id bigint, prediction double"


def test_bucket_edges(spark):
    truth = ratings(spark, [(i, 1, 0.0) for i in range(6)])
    preds = spark.createDataFrame(
        [(i, 1, float(e)) for i, e in enumerate([0, 1, 2, 3, 4, 6])],
        "user_id bigint, movie_id bigint, prediction double",
    )
    report = evaluation_report(preds, truth).orderBy("bucket").collect()
    assert [r.n for r in report] == [1, 1, 1, 1, 2]
    assert [r.label for r in report] == [
        ">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4"
    ]


def test_residue_does_not_cross_a_bucket_edge(spark):
    truth = ratings(spark, [(1, 1, 0.3)])
    preds = spark.createDataFrame([(1, 1, 1.3)], "user_id bigint, movie_id bigint, prediction double")
    assert evaluation_report(preds, truth).where("n = 1").first().bucket == 2


def test_nothing_scored(spark):
    truth = ratings(spark, [(1, 1, 3.0)])
    preds = spark.createDataFrame([(2, 2, 1.0)], "user_id bigint, movie_id bigint, prediction double")
    report = evaluation_report(preds, truth).collect()
    assert [r.n for r in report] == [0] * 5
    assert all(r.rmse is None for r in report)
    assert prediction_rmse(preds, truth).first().rmse is None


def submissions(spark):
    # Made-up runs: a repeat, a conflicting value, NULL, NaN and out-of-range values.
    rows = [
        ("a", 1, 1, 4.0), ("a", 1, 1, 4.0), ("a", 1, 2, 9.0), ("a", 2, 1, None),
        ("b", 1, 1, 3.0), ("b", 1, 1, 5.0), ("b", 2, 1, float("nan")), ("b", 7, 7, -2.0),
        ("c", 9, 9, None),
    ]
    return spark.createDataFrame(rows, SUB_SCHEMA)


def test_run_report_and_coverage(spark):
    truth = ratings(spark, [(1, 1, 4.0), (1, 2, 5.0), (2, 1, 1.0)])
    q = requests(spark, [(1, 1), (1, 2), (2, 1)])
    report = {(r.run_id, r.bucket): r for r in run_report(submissions(spark), truth).collect()}
    assert len(report) == 15
    assert report[("a", 1)].n == 1 and report[("a", 5)].n == 1
    assert report[("b", 2)].n == 2  # two different values for one pair count twice
    assert report[("c", 1)].n == 0 and report[("c", 1)].rmse is None
    for run in "abc":
        assert sum(report[(run, b)].n for b in range(1, 6)) in (0, 2)
    cov = {r.run_id: r for r in submission_coverage(submissions(spark), q).collect()}
    assert cov["a"].n_rows == 4 and cov["a"].n_keys == 3 and cov["a"].n_covered == 2
    assert cov["a"].n_missing == 1 and cov["a"].n_null == 1 and cov["a"].n_out_of_range == 1
    assert cov["b"].n_conflicting == 1 and cov["b"].n_nan == 1 and cov["b"].n_unrequested == 1
    assert cov["c"].n_covered + cov["c"].n_missing == 3


def test_clamp_is_idempotent(spark):
    once = clamp_predictions(submissions(spark))
    twice = clamp_predictions(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    values = [r.prediction for r in once.collect() if r.prediction is not None]
    assert min(values) >= 0 and max(values) <= 5


def test_unanswered_and_fill(spark):
    q = requests(spark, [(1, 1), (1, 2), (2, 1), (5, 5)])
    train = ratings(spark, [(1, 3, 2.0), (1, 4, 4.0), (2, 9, 5.0)])
    missing = {(r.run_id, r.user_id, r.movie_id) for r in unanswered_requests(submissions(spark), q).collect()}
    assert ("a", 2, 1) in missing and ("a", 1, 1) not in missing
    assert ("c", 1, 1) in missing and ("b", 2, 1) in missing
    filled = {(r.run_id, r.user_id, r.movie_id): r for r in fill_missing_predictions(submissions(spark), q, train).collect()}
    assert len(filled) == 3 * 4
    assert filled[("a", 1, 2)].prediction == 5.0 and filled[("a", 1, 2)].source == "model"
    assert filled[("b", 1, 1)].prediction == pytest.approx(4.0)
    assert filled[("a", 2, 1)].source == "user_mean" and filled[("a", 2, 1)].prediction == 5.0
    assert filled[("c", 5, 5)].source == "none" and filled[("c", 5, 5)].prediction is None


def test_scored_rows_skip_undefined_and_unrated(spark):
    from ratingcast.operators.evaluation import scored_rows

    truth = ratings(spark, [(1, 1, 4.0), (2, 2, 3.0)])
    preds = spark.createDataFrame(
        [(1, 1, 3.0), (2, 2, None), (2, 2, float("nan")), (3, 3, 1.0)],
        "user_id bigint, movie_id bigint, prediction double",
    )
    assert [tuple(r) for r in scored_rows(preds, truth).collect()] == [(1, 1, 3.0, 4.0)]
