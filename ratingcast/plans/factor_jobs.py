"""Factor-model (ALS) reports and saved-model jobs over the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.functions import clamp
from ratingcast.operators import factors
from ratingcast.operators.cleaning import KEY, request_keys
from ratingcast.operators.evaluation import evaluation_report
from ratingcast.operators.holdout import training_ratings
from ratingcast.operators.stats import user_rating_stats
from ratingcast.plans.neighbor_jobs import load_current_and_requests
from ratingcast.sources.sinks import write_table
from ratingcast.sources.storage import fresh_work_dir, job_dir, materialize
from ratingcast.sources.tables import read_table

DEFAULT_SAVED_MODEL = "mf-2026-06-r2"

ALS_COVERAGE_SQL = """
WITH q AS (SELECT DISTINCT user_id, movie_id FROM requests),
     u AS (SELECT user_id, sum(rating) / count(*) AS m FROM training_ratings GROUP BY user_id),
     i AS (SELECT DISTINCT movie_id FROM training_ratings)
SELECT q.user_id, q.movie_id,
       CASE WHEN u.m IS NOT NULL AND i.movie_id IS NOT NULL THEN 'model'
            WHEN u.m IS NOT NULL THEN 'user_mean' ELSE 'none' END AS source,
       CASE WHEN u.m IS NOT NULL AND i.movie_id IS NULL THEN u.m END AS fallback
FROM q LEFT JOIN u USING (user_id) LEFT JOIN i USING (movie_id)
"""


def score_with_saved_model_sql(model_id: str = DEFAULT_SAVED_MODEL) -> str:
    """DuckDB form of ``score_with_saved_model`` for one (loadable) model."""
    return f"""
WITH q AS (SELECT DISTINCT user_id, movie_id FROM requests),
     d AS (SELECT user_id, movie_id, prediction
           FROM ({factors.FACTOR_DOT_PREDICTIONS_SQL}) x WHERE model_id = '{model_id}'),
     u AS (SELECT user_id, sum(rating) / count(*) AS m FROM training_ratings GROUP BY user_id)
SELECT q.user_id, q.movie_id,
       CASE WHEN d.prediction IS NOT NULL THEN greatest(0.0, least(5.0, d.prediction))
            ELSE u.m END AS prediction,
       CASE WHEN d.prediction IS NOT NULL THEN 'model' WHEN u.m IS NOT NULL THEN 'user_mean'
            ELSE 'none' END AS source
FROM q LEFT JOIN d USING (user_id, movie_id) LEFT JOIN u USING (user_id)
"""


def coverage_frame(train: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct requests with the user's training mean and whether the movie is known.

    Two small aggregates joined to the request keys: no model is needed to know which
    pairs a factor model can score.
    """
    stats = user_rating_stats(train).select("user_id", "rating_mean")
    movies = train.select("movie_id").distinct().withColumn("_movie_known", F.lit(True))
    return (
        request_keys(requests)
        .join(stats, "user_id", "left")
        .join(movies, "movie_id", "left")
        .withColumn(
            "source",
            F.when(
                F.col("rating_mean").isNotNull() & F.col("_movie_known").isNotNull(),
                F.lit("model"),
            )
            .when(F.col("rating_mean").isNotNull(), F.lit("user_mean"))
            .otherwise(F.lit("none")),
        )
    )


def als_coverage_from(current: DataFrame, requests: DataFrame) -> DataFrame:
    train = training_ratings(current, requests)
    frame = coverage_frame(train, requests)
    fallback = F.when(F.col("source") == "user_mean", F.col("rating_mean"))
    return frame.select(*KEY, "source", fallback.alias("fallback"))


def als_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which requests the factor model can score, and the fallback of the others."""
    return als_coverage_from(*load_current_and_requests(spark, data_dir))


def als_predictions_from(
    current: DataFrame, requests: DataFrame, compat: bool = False
) -> DataFrame:
    """Rank-2 ALS on the training ratings; user-mean fallback.

    With ``compat=True`` the fallback mean covers all of the user's current ratings
    (held-out ones included), users without any rating get no row, and a NaN model
    value becomes 0.
    """
    train = materialize(training_ratings(current, requests))
    model = factors.fit_als(train)
    if not compat:
        means = user_rating_stats(train).select("user_id", "rating_mean")
        return factors.predict_with_fallback(model, requests, means)
    keys = request_keys(requests)
    scored = factors.score_pairs(keys, model.user_factors, model.movie_factors)
    means = user_rating_stats(current.select(*KEY, "rating")).select(
        "user_id", "rating_mean"
    )
    frame = keys.join(scored, KEY, "left").join(means, "user_id", "left")
    has_model = F.col("prediction").isNotNull()
    return frame.where(has_model | F.col("rating_mean").isNotNull()).select(
        *KEY,
        F.when(has_model, clamp(F.col("prediction"), undefined=0.0))
        .otherwise(F.col("rating_mean"))
        .alias("prediction"),
        F.when(has_model, F.lit("model")).otherwise(F.lit("user_mean")).alias("source"),
    )


def als_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS predictions with user-mean fallback for every distinct request."""
    return als_predictions_from(*load_current_and_requests(spark, data_dir))


def als_predictions_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS predictions with the legacy fallback, whose user mean also covers held-out ratings."""
    return als_predictions_from(*load_current_and_requests(spark, data_dir), compat=True)


def als_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and error histogram of the ALS predictions."""
    current, requests = load_current_and_requests(spark, data_dir)
    current = materialize(current)
    return evaluation_report(als_predictions_from(current, requests), current)


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted rank-2 factors of every training user and movie."""
    current, requests = load_current_and_requests(spark, data_dir)
    train = materialize(training_ratings(current, requests))
    return factors.model_factor_rows(factors.fit_als(train))


def als_save_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, load from storage alone, and compare predictions before and after."""
    current, requests = load_current_and_requests(spark, data_dir)
    train = materialize(training_ratings(current, requests))
    model = factors.fit_als(train)
    path = fresh_work_dir(spark, "models", "als")
    factors.save_model(model, path)
    loaded = factors.load_model(spark, path)
    keys = request_keys(requests)
    before = factors.score_pairs(keys, model.user_factors, model.movie_factors)
    after = factors.score_pairs(keys, loaded.user_factors, loaded.movie_factors)
    return before.withColumnRenamed("prediction", "before").join(
        after.withColumnRenamed("prediction", "after"), KEY
    )


def saved_model_tables(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "saved_models"),
        read_table(spark, data_dir, "user_factors"),
        read_table(spark, data_dir, "movie_factors"),
    )


def load_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of every saved model's metadata and vectors."""
    return factors.validate_saved_models(*saved_model_tables(spark, data_dir))


def factor_dot_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw dot products of every saved model for the distinct requests."""
    _, uf, mf = saved_model_tables(spark, data_dir)
    requests = read_table(spark, data_dir, "requests").select(*KEY)
    return factors.factor_dot_predictions(uf, mf, requests)


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_id: str = DEFAULT_SAVED_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Score all distinct requests with a loadable saved model (clamped), falling back
    to the user's training mean; the predictions are written as a table."""
    model = factors.saved_model(*saved_model_tables(spark, data_dir), model_id)
    current, requests = load_current_and_requests(spark, data_dir)
    train = training_ratings(current, requests)
    means = user_rating_stats(train).select("user_id", "rating_mean")
    predictions = factors.predict_with_fallback(model, requests, means)
    output = output or job_dir(spark, "saved_model_scores", data_dir, model_id)
    return write_table(predictions, output)


def fit_quality(train: DataFrame, model: factors.FactorModel) -> DataFrame:
    """One row: training rows, unclamped RMSE of the factor dot products over them, and
    the RMSE of predicting each user's training mean."""
    scored = factors.score_pairs(
        train.select(*KEY), model.user_factors, model.movie_factors
    ).join(train.select(*KEY, "rating"), KEY)
    means = user_rating_stats(train).select("user_id", "rating_mean")
    model_err = F.col("rating") - F.col("prediction")
    mean_err = F.col("rating") - F.col("rating_mean")
    return scored.join(means, "user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sqrt(F.avg(model_err * model_err)).alias("model_rmse"),
        F.sqrt(F.avg(mean_err * mean_err)).alias("user_mean_rmse"),
    )


def als_fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the rank-2 factors fit the training ratings, against the user-mean
    predictor (the factors should do better)."""
    current, requests = load_current_and_requests(spark, data_dir)
    train = materialize(training_ratings(current, requests))
    return fit_quality(train, factors.fit_als(train))
