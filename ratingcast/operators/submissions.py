"""Validating, scoring and completing submitted prediction runs.

A submission table holds (run_id, user_id, movie_id, prediction) rows for several runs.
Runs are scored against the current ratings, checked against the request list, and
completed with user-mean fallbacks, always grouped by run in one aggregation.

The list of run ids is metadata-sized (one entry per submitted run), so where every run
must be paired with every request it is attached as a one-row scalar subquery and
expanded per request; no cross join of two data-sized relations is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingcast.functions import SCALE_MAX, SCALE_MIN, clamp, is_undefined
from ratingcast.operators.cleaning import KEY, request_keys
from ratingcast.operators.evaluation import (
    error_histogram,
    evaluation_report,
    prediction_errors,
    prediction_rmse,
)
from ratingcast.operators.stats import user_rating_stats

RUN = "run_id"
SUBMISSION_COLUMNS = [RUN, "user_id", "movie_id", "prediction"]

USABLE_SUBMISSIONS_SQL = """
SELECT DISTINCT run_id, user_id, movie_id, prediction FROM submitted_predictions
"""

SCORED_SUBMISSIONS_SQL = """
SELECT s.run_id, s.user_id, s.movie_id, s.prediction, c.rating
FROM (SELECT DISTINCT run_id, user_id, movie_id, prediction FROM submitted_predictions) s
JOIN current_ratings c USING (user_id, movie_id)
WHERE s.prediction IS NOT NULL AND NOT isnan(s.prediction)
"""

PREDICTION_ERRORS_SQL = f"""
SELECT run_id, user_id, movie_id, prediction, rating,
       abs(rating - prediction) AS abs_error,
       (rating - prediction) * (rating - prediction) AS squared_error
FROM ({SCORED_SUBMISSIONS_SQL}) s
"""

PREDICTION_RMSE_SQL = f"""
SELECT g.run_id, count(s.rating) AS n_scored,
       sqrt(avg((s.rating - s.prediction) * (s.rating - s.prediction))) AS rmse
FROM (SELECT DISTINCT run_id FROM submitted_predictions) g
LEFT JOIN ({SCORED_SUBMISSIONS_SQL}) s USING (run_id)
GROUP BY g.run_id
"""

SCORED_PREDICTIONS_SQL = """
SELECT s.run_id, s.user_id, s.movie_id, s.prediction, c.rating
FROM submitted_predictions s JOIN current_ratings c USING (user_id, movie_id)
WHERE s.prediction IS NOT NULL
"""

CLAMP_PREDICTIONS_SQL = """
SELECT run_id, user_id, movie_id,
       CASE WHEN prediction IS NULL OR isnan(prediction) THEN NULL
            WHEN prediction > 5 THEN 5.0 WHEN prediction < 0 THEN 0.0
            ELSE prediction END AS prediction
FROM submitted_predictions
"""

UNDEFINED_PREDICTION_USERS_SQL = """
SELECT run_id, user_id, count(*) AS n_undefined FROM submitted_predictions
WHERE prediction IS NULL OR isnan(prediction) GROUP BY run_id, user_id
"""

UNANSWERED_REQUESTS_SQL = """
SELECT r.run_id, q.user_id, q.movie_id
FROM (SELECT DISTINCT run_id FROM submitted_predictions) r
CROSS JOIN (SELECT DISTINCT user_id, movie_id FROM requests) q
WHERE NOT EXISTS (SELECT 1 FROM submitted_predictions s
                  WHERE s.run_id = r.run_id AND s.user_id = q.user_id
                    AND s.movie_id = q.movie_id
                    AND s.prediction IS NOT NULL AND NOT isnan(s.prediction))
"""

FALLBACK_USERS_SQL = f"""
SELECT DISTINCT run_id, user_id FROM ({UNANSWERED_REQUESTS_SQL}) a
UNION
SELECT DISTINCT run_id, user_id FROM ({UNDEFINED_PREDICTION_USERS_SQL}) b
"""

FALLBACK_USER_HISTORIES_SQL = f"""
SELECT u.user_id, t.movie_id, t.rating
FROM (SELECT DISTINCT user_id FROM ({FALLBACK_USERS_SQL}) f) u
LEFT JOIN training_ratings t USING (user_id)
"""

USER_MEAN_FALLBACK_SQL = f"""
SELECT a.run_id, a.user_id, a.movie_id, s.m AS prediction
FROM ({UNANSWERED_REQUESTS_SQL}) a
JOIN (SELECT user_id, avg(rating) AS m FROM training_ratings GROUP BY user_id) s USING (user_id)
"""

FILL_MISSING_PREDICTIONS_SQL = """
WITH r AS (SELECT DISTINCT run_id FROM submitted_predictions),
     q AS (SELECT DISTINCT user_id, movie_id FROM requests),
     v AS (SELECT run_id, user_id, movie_id, avg(DISTINCT prediction) AS p
           FROM submitted_predictions
           WHERE prediction IS NOT NULL AND NOT isnan(prediction)
           GROUP BY run_id, user_id, movie_id),
     m AS (SELECT user_id, avg(rating) AS m FROM training_ratings GROUP BY user_id)
SELECT r.run_id, q.user_id, q.movie_id,
       CASE WHEN v.p IS NOT NULL THEN greatest(0.0, least(5.0, v.p)) ELSE m.m END AS prediction,
       CASE WHEN v.p IS NOT NULL THEN 'model' WHEN m.m IS NOT NULL THEN 'user_mean'
            ELSE 'none' END AS source
FROM r CROSS JOIN q
LEFT JOIN v ON v.run_id = r.run_id AND v.user_id = q.user_id AND v.movie_id = q.movie_id
LEFT JOIN m ON m.user_id = q.user_id
"""

SUBMISSION_COVERAGE_SQL = """
WITH q AS (SELECT DISTINCT user_id, movie_id FROM requests),
     k AS (SELECT run_id, user_id, movie_id, count(*) AS n_rows,
                  count(*) FILTER (WHERE prediction IS NULL) AS n_null,
                  count(*) FILTER (WHERE isnan(prediction)) AS n_nan,
                  count(*) FILTER (WHERE NOT isnan(prediction)
                                   AND (prediction < 0 OR prediction > 5)) AS n_oor,
                  count(DISTINCT prediction) FILTER (WHERE NOT isnan(prediction)) AS n_values
           FROM submitted_predictions GROUP BY run_id, user_id, movie_id)
SELECT k.run_id, sum(k.n_rows)::BIGINT AS n_rows, count(*) AS n_keys,
       count(*) FILTER (WHERE q.user_id IS NOT NULL AND k.n_values > 0) AS n_covered,
       (SELECT count(*) FROM q) - count(*) FILTER (WHERE q.user_id IS NOT NULL AND k.n_values > 0) AS n_missing,
       sum(k.n_null)::BIGINT AS n_null, sum(k.n_nan)::BIGINT AS n_nan,
       sum(k.n_oor)::BIGINT AS n_out_of_range,
       count(*) FILTER (WHERE k.n_values >= 2) AS n_conflicting,
       count(*) FILTER (WHERE q.user_id IS NULL) AS n_unrequested
FROM k LEFT JOIN q USING (user_id, movie_id)
GROUP BY k.run_id
"""


def usable(c: str = "prediction") -> F.Column:
    return ~is_undefined(c)


def distinct_submissions(submissions: DataFrame) -> DataFrame:
    """Exact repeats of a (run, pair, value) row count once."""
    return submissions.select(*SUBMISSION_COLUMNS).distinct()


def run_report(submissions: DataFrame, truth: DataFrame) -> DataFrame:
    """Per run: five-bucket error histogram and RMSE over its distinct rows."""
    return evaluation_report(distinct_submissions(submissions), truth, [RUN])


def run_error_histogram(submissions: DataFrame, truth: DataFrame) -> DataFrame:
    return error_histogram(distinct_submissions(submissions), truth, [RUN])


def run_rmse(submissions: DataFrame, truth: DataFrame) -> DataFrame:
    return prediction_rmse(distinct_submissions(submissions), truth, [RUN])


def run_prediction_errors(submissions: DataFrame, truth: DataFrame) -> DataFrame:
    """Residuals of every distinct, usable, rated submission row."""
    scored = (
        distinct_submissions(submissions)
        .where(usable())
        .join(truth.select(*KEY, "rating"), KEY)
    )
    return prediction_errors(scored).select(
        *SUBMISSION_COLUMNS, "rating", "abs_error", "squared_error"
    )


def scored_predictions(submissions: DataFrame, truth: DataFrame) -> DataFrame:
    """Every submission row (a bag) with a non-NULL value and a true rating."""
    return (
        submissions.where(F.col("prediction").isNotNull())
        .join(truth.select(*KEY, "rating"), KEY)
        .select(*SUBMISSION_COLUMNS, "rating")
    )


def clamp_predictions(submissions: DataFrame) -> DataFrame:
    """Clip every row to [0, 5]; NULL and NaN become NULL."""
    return submissions.select(
        RUN, *KEY, clamp(F.col("prediction")).alias("prediction")
    )


def undefined_prediction_users(submissions: DataFrame) -> DataFrame:
    """Per run, the users with NULL or NaN predictions and how many such rows."""
    return (
        submissions.where(is_undefined("prediction"))
        .groupBy(RUN, "user_id")
        .agg(F.count(F.lit(1)).alias("n_undefined"))
    )


def run_ids(submissions: DataFrame) -> F.Column:
    """A scalar subquery holding the sorted list of run ids (metadata-sized)."""
    return submissions.select(F.sort_array(F.collect_set(RUN))).scalar()


def unanswered_requests(submissions: DataFrame, requests: DataFrame) -> DataFrame:
    """Per run, the distinct requests without a usable prediction in that run.

    For each request the runs that did answer it are gathered (one aggregation keyed by
    the pair), and only the runs missing from that set are emitted, so no run x request
    product is materialised beyond the answer itself.
    """
    answered = (
        submissions.where(usable())
        .groupBy(*KEY)
        .agg(F.collect_set(RUN).alias("_answered"))
    )
    missing = F.array_except(
        run_ids(submissions), F.coalesce(F.col("_answered"), F.array().cast("array<string>"))
    )
    return (
        request_keys(requests)
        .join(answered, KEY, "left")
        .select(F.explode(missing).alias(RUN), *KEY)
    )


def fallback_users(submissions: DataFrame, requests: DataFrame) -> DataFrame:
    """Per run, users with an unanswered request or an undefined prediction."""
    a = unanswered_requests(submissions, requests).select(RUN, "user_id")
    b = undefined_prediction_users(submissions).select(RUN, "user_id")
    return a.unionByName(b).distinct()


def fallback_user_histories(
    submissions: DataFrame, requests: DataFrame, train: DataFrame
) -> DataFrame:
    """Training ratings of every user needing a fallback; users without any kept with
    NULL movie and rating."""
    users = fallback_users(submissions, requests).select("user_id").distinct()
    return users.join(train.select(*KEY, "rating"), "user_id", "left").select(
        *KEY, "rating"
    )


def user_mean_fallback(
    submissions: DataFrame, requests: DataFrame, train: DataFrame
) -> DataFrame:
    """Per run, each unanswered request with its user's training mean."""
    means = user_rating_stats(train).select(
        "user_id", F.col("rating_mean").alias("prediction")
    )
    return unanswered_requests(submissions, requests).join(means, "user_id").select(
        RUN, *KEY, "prediction"
    )


def fill_missing_predictions(
    submissions: DataFrame, requests: DataFrame, train: DataFrame
) -> DataFrame:
    """Every run over every distinct request: the run's clamped value where usable,
    else the user's training mean, else NULL; ``source`` tells which."""
    values = (
        submissions.where(usable())
        .groupBy(RUN, *KEY)
        .agg(
            (F.sum_distinct("prediction") / F.count_distinct("prediction")).alias("_p")
        )
    )
    means = user_rating_stats(train).select("user_id", F.col("rating_mean").alias("_m"))
    grid = request_keys(requests).select(
        F.explode(run_ids(submissions)).alias(RUN), *KEY
    )
    frame = grid.join(values, [RUN, *KEY], "left").join(means, "user_id", "left")
    has_value = F.col("_p").isNotNull()
    return frame.select(
        RUN,
        *KEY,
        F.when(has_value, clamp(F.col("_p"))).otherwise(F.col("_m")).alias("prediction"),
        F.when(has_value, F.lit("model"))
        .when(F.col("_m").isNotNull(), F.lit("user_mean"))
        .otherwise(F.lit("none"))
        .alias("source"),
    )


def submission_coverage(submissions: DataFrame, requests: DataFrame) -> DataFrame:
    """Per run: rows, keys, covered and missing requests, NULL / NaN / out-of-range
    rows, conflicting keys and unrequested keys."""
    p = F.col("prediction")
    per_key = submissions.groupBy(RUN, *KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(p.isNull()).alias("_null"),
        F.count_if(F.isnan(p)).alias("_nan"),
        F.count_if(usable() & ((p < SCALE_MIN) | (p > SCALE_MAX))).alias("_oor"),
        F.count_distinct(F.when(usable(), p)).alias("_values"),
    )
    q = request_keys(requests).withColumn("_requested", F.lit(True))
    requested = F.col("_requested").isNotNull()
    n_q = request_keys(requests).select(F.count(F.lit(1))).scalar()
    covered = F.count_if(requested & (F.col("_values") > 0))
    return (
        per_key.join(q, KEY, "left")
        .groupBy(RUN)
        .agg(
            F.sum("_rows").alias("n_rows"),
            F.count(F.lit(1)).alias("n_keys"),
            covered.alias("n_covered"),
            F.sum("_null").alias("n_null"),
            F.sum("_nan").alias("n_nan"),
            F.sum("_oor").alias("n_out_of_range"),
            F.count_if(F.col("_values") >= 2).alias("n_conflicting"),
            F.count_if(~requested).alias("n_unrequested"),
        )
        .select(
            RUN,
            "n_rows",
            "n_keys",
            "n_covered",
            (n_q - F.col("n_covered")).alias("n_missing"),
            "n_null",
            "n_nan",
            "n_out_of_range",
            "n_conflicting",
            "n_unrequested",
        )
    )
