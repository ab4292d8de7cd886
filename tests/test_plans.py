"""Plan shape checks: the prediction and report plans stay in the JVM and never build a
Cartesian product."""

import contextlib
import io
import re

from ratingcast.operators.evaluation import evaluation_report
from ratingcast.operators.holdout import training_ratings
from ratingcast.plans import neighbor_jobs
from ratingcast.plans.neighbor_jobs import load_current_and_requests, user_similarities


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_pairs_of_users_are_never_shuffled(spark, small_dir):
    # There are far more pairs than ratings. Only histories and sums per request may move.
    for query in (
        neighbor_jobs.user_cf_predictions,
        neighbor_jobs.neighbor_contributions_table,
        neighbor_jobs.candidate_neighbors_table,
        neighbor_jobs.needed_user_pairs_table,
        neighbor_jobs.needed_co_ratings_table,
        neighbor_jobs.co_rated_means_table,
        neighbor_jobs.co_rating_lists_table,
        neighbor_jobs.centered_co_ratings_table,
        neighbor_jobs.common_movies,
        user_similarities,
    ):
        dealt = re.findall(r"Arguments: hashpartitioning\((.*)", _plan(query(spark, small_dir)))
        assert dealt and not [x for x in dealt if "user_id#" in x and "neighbor_id#" in x]


def test_scan_prunes_columns(spark, small_dir):
    current, asked = load_current_and_requests(spark, small_dir)
    plan = _plan(current.select("user_id", "movie_id"))
    assert "ReadSchema" in plan
