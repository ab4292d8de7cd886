"""Matrix-factorisation models: fitting with ALS, scoring, persistence and validation.

A factor model is two tables keyed by the original 64-bit ids, ``user_factors``
(user_id, features) and ``movie_factors`` (movie_id, features), plus its rank. Fitting
uses ``pyspark.ml.recommendation.ALS``; scoring is a pair of key joins and a dot product
written with higher-order array functions, so it runs in the JVM for fitted and saved
models alike.

Spark's ALS takes 32-bit ids, so each side gets a dense index. It numbers the ids in sorted
order: the fit then depends neither on how large the ids are nor on how the rows are
partitioned.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingcast.functions import clamp
from ratingcast.operators.cleaning import KEY, request_keys
from ratingcast.sources.storage import materialize

# Metadata written with a saved model, in the same shape as the saved-model table.
MODEL_CLASS = "FactorModel"
MODEL_VERSION = "1.0"

# ALS settings of the factor-model jobs: rank 2, 10 iterations, regularisation 0.01.
ALS_RANK = 2
ALS_MAX_ITER = 10
ALS_REG = 0.01
ALS_SEED = 42

FACTOR_DOT_PREDICTIONS_SQL = """
SELECT u.model_id, q.user_id, q.movie_id,
       list_sum(list_transform(list_zip(u.features, m.features),
                               lambda x: CAST(x[1] AS DOUBLE) * CAST(x[2] AS DOUBLE))) AS prediction
FROM (SELECT DISTINCT user_id, movie_id FROM requests) q
JOIN user_factors u ON u.user_id = q.user_id
JOIN movie_factors m ON m.model_id = u.model_id AND m.movie_id = q.movie_id
WHERE len(u.features) = len(m.features)
"""

LOAD_SAVED_MODELS_SQL = """
WITH s AS (SELECT model_id,
                  TRY_CAST(json_extract_string(TRY_CAST(metadata AS JSON), '$.rank') AS INTEGER) AS rank
           FROM saved_models),
     f AS (SELECT model_id, 'u' AS side, features FROM user_factors
           UNION ALL SELECT model_id, 'm', features FROM movie_factors)
SELECT s.model_id, s.rank,
       count(*) FILTER (WHERE f.side = 'u') AS n_user_vectors,
       count(*) FILTER (WHERE f.side = 'm') AS n_movie_vectors,
       count(*) FILTER (WHERE f.side IS NOT NULL AND (s.rank IS NULL OR len(f.features) <> s.rank
                        OR list_count(f.features) < len(f.features)
                        OR list_bool_or(list_transform(f.features, lambda x: isnan(x))))) AS n_bad_vectors,
       coalesce(s.rank > 0, false)
         AND count(*) FILTER (WHERE f.side = 'u') > 0
         AND count(*) FILTER (WHERE f.side = 'm') > 0
         AND count(*) FILTER (WHERE f.side IS NOT NULL AND (s.rank IS NULL OR len(f.features) <> s.rank
                        OR list_count(f.features) < len(f.features)
                        OR list_bool_or(list_transform(f.features, lambda x: isnan(x))))) = 0 AS loadable
FROM s LEFT JOIN f USING (model_id)
GROUP BY s.model_id, s.rank
"""


@dataclass
class FactorModel:
    """Factor tables keyed by the original ids."""

    rank: int
    user_factors: DataFrame  # user_id bigint, features array<float>
    movie_factors: DataFrame  # movie_id bigint, features array<float>

    def metadata(self) -> str:
        return json.dumps(
            {"class": MODEL_CLASS, "version": MODEL_VERSION, "rank": self.rank},
            separators=(",", ":"),
        )


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two float arrays, accumulated in double precision."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def dense_index(ids: DataFrame, column: str, index_column: str) -> DataFrame:
    """A dense 0..n-1 int index for the distinct values of ``column``.

    Ids are numbered in sorted order: range-partitioned and sorted, numbered within their
    partition and shifted by the running count of earlier partitions. They are written once,
    so that a recomputed partition cannot renumber them. Only
    the per-partition counts, one row per partition, are combined in a single task.
    """
    numbered = materialize(
        ids.select(column)
        .distinct()
        .orderBy(column)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna(0, ["_offset"])
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    index = (F.col("_offset") + position).cast("int")
    return numbered.join(F.broadcast(offsets), "_pid").select(
        column, index.alias(index_column)
    )


@dataclass
class IndexedRatings:
    """Ratings with dense 32-bit ids, and the tables that lead back to the original ones."""

    ratings: DataFrame  # _u int, _i int, rating double
    users: DataFrame  # user_id, _u
    movies: DataFrame  # movie_id, _i


def index_ratings(train: DataFrame) -> IndexedRatings:
    """Prepare (user_id, movie_id, rating) rows for one or more fits."""
    ratings = train.select(*KEY, "rating")
    users = dense_index(ratings, "user_id", "_u")
    movies = dense_index(ratings, "movie_id", "_i")
    indexed = ratings.join(users, "user_id").join(movies, "movie_id").select("_u", "_i", "rating")
    return IndexedRatings(indexed, users, movies)


def fit_als(
    train: DataFrame | IndexedRatings,
    rank: int = ALS_RANK,
    max_iter: int = ALS_MAX_ITER,
    reg: float = ALS_REG,
    seed: int = ALS_SEED,
) -> FactorModel:
    """Fit explicit-feedback ALS to (user_id, movie_id, rating) rows."""
    indexed = train if isinstance(train, IndexedRatings) else index_ratings(train)
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        seed=seed,
        userCol="_u",
        itemCol="_i",
        ratingCol="rating",
        implicitPrefs=False,
        nonnegative=False,
        coldStartStrategy="drop",
    )
    model = als.fit(indexed.ratings)
    uf = model.userFactors.withColumnRenamed("id", "_u")
    mf = model.itemFactors.withColumnRenamed("id", "_i")
    user_factors = uf.join(indexed.users, "_u").select("user_id", "features")
    movie_factors = mf.join(indexed.movies, "_i").select("movie_id", "features")
    # Written once: later joins must see exactly the fitted vectors.
    return FactorModel(rank, materialize(user_factors), materialize(movie_factors))


def model_factor_rows(model: FactorModel) -> DataFrame:
    """Both factor sets as (side, id, features) rows."""
    return model.user_factors.select(
        F.lit("user").alias("side"), F.col("user_id").alias("id"), "features"
    ).unionByName(
        model.movie_factors.select(
            F.lit("movie").alias("side"), F.col("movie_id").alias("id"), "features"
        )
    )


def score_pairs(
    pairs: DataFrame, user_factors: DataFrame, movie_factors: DataFrame
) -> DataFrame:
    """Unclamped dot product for pairs whose user and movie both have equal-length
    vectors; other pairs get no row."""
    uf = user_factors.select("user_id", F.col("features").alias("_uf"))
    mf = movie_factors.select("movie_id", F.col("features").alias("_mf"))
    return (
        pairs.join(uf, "user_id")
        .join(mf, "movie_id")
        .where(F.size("_uf") == F.size("_mf"))
        .select(*pairs.columns, dot("_uf", "_mf").alias("prediction"))
    )


def save_model(model: FactorModel, path: str) -> None:
    """Write metadata (one JSON line) and both factor sets under ``path``, replacing
    any earlier copy."""
    spark = model.user_factors.sparkSession
    spark.createDataFrame([(model.metadata(),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(os.path.join(path, "metadata"))
    model.user_factors.write.mode("overwrite").parquet(os.path.join(path, "user_factors"))
    model.movie_factors.write.mode("overwrite").parquet(os.path.join(path, "movie_factors"))


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Read a model written by ``save_model`` from storage alone."""
    meta = spark.read.text(os.path.join(path, "metadata")).first()
    info = json.loads(meta.value)
    if info.get("class") != MODEL_CLASS:
        raise ValueError(f"not a factor model: {meta.value}")
    return FactorModel(
        int(info["rank"]),
        spark.read.parquet(os.path.join(path, "user_factors")),
        spark.read.parquet(os.path.join(path, "movie_factors")),
    )


def validate_saved_models(
    saved_models: DataFrame, user_factors: DataFrame, movie_factors: DataFrame
) -> DataFrame:
    """One row per saved model: declared rank, vector counts, malformed vectors and
    whether it can be loaded.

    Factor rows are first reduced to counts per (model, side, length, has-undefined),
    so the join to the model list touches a handful of rows per model, not every
    vector under one hot model id.
    """
    rank = F.expr("try_cast(get_json_object(metadata, '$.rank') AS INT)")
    models = saved_models.select("model_id", rank.alias("rank"))

    def shape_counts(factors: DataFrame, side: str) -> DataFrame:
        has_undefined = F.exists("features", lambda x: x.isNull() | F.isnan(x))
        return factors.groupBy(
            "model_id",
            F.size("features").alias("_len"),
            has_undefined.alias("_undef"),
        ).agg(F.count(F.lit(1)).alias("_n")).withColumn("_side", F.lit(side))

    shapes = shape_counts(user_factors, "user").unionByName(
        shape_counts(movie_factors, "movie")
    )
    r = F.col("rank")
    bad = r.isNull() | (F.col("_len") != r) | F.col("_undef")
    joined = models.join(shapes, "model_id", "left")
    present = F.col("_n").isNotNull()
    agg = joined.groupBy("model_id", "rank").agg(
        F.sum(F.when(F.col("_side") == "user", F.col("_n")).otherwise(0)).alias(
            "n_user_vectors"
        ),
        F.sum(F.when(F.col("_side") == "movie", F.col("_n")).otherwise(0)).alias(
            "n_movie_vectors"
        ),
        F.sum(F.when(present & bad, F.col("_n")).otherwise(0)).alias("n_bad_vectors"),
    )
    loadable = (
        F.coalesce(r > 0, F.lit(False))
        & (F.col("n_user_vectors") > 0)
        & (F.col("n_movie_vectors") > 0)
        & (F.col("n_bad_vectors") == 0)
    )
    return agg.select(
        "model_id",
        "rank",
        F.col("n_user_vectors").cast("long").alias("n_user_vectors"),
        F.col("n_movie_vectors").cast("long").alias("n_movie_vectors"),
        F.col("n_bad_vectors").cast("long").alias("n_bad_vectors"),
        loadable.alias("loadable"),
    )


def factor_dot_predictions(
    user_factors: DataFrame, movie_factors: DataFrame, requests: DataFrame
) -> DataFrame:
    """Per saved model, the unclamped dot product of each distinct request that has both
    vectors of equal length."""
    uf = user_factors.select("model_id", "user_id", F.col("features").alias("_uf"))
    mf = movie_factors.select("model_id", "movie_id", F.col("features").alias("_mf"))
    return (
        request_keys(requests)
        .join(uf, "user_id")
        .join(mf, ["model_id", "movie_id"])
        .where(F.size("_uf") == F.size("_mf"))
        .select("model_id", *KEY, dot("_uf", "_mf").alias("prediction"))
    )


def saved_model(
    saved_models: DataFrame,
    user_factors: DataFrame,
    movie_factors: DataFrame,
    model_id: str,
) -> FactorModel:
    """Select one saved model after checking that it is loadable."""
    check = (
        validate_saved_models(
            saved_models.where(F.col("model_id") == model_id),
            user_factors.where(F.col("model_id") == model_id),
            movie_factors.where(F.col("model_id") == model_id),
        )
        .collect()
    )
    if not check:
        raise ValueError(f"no saved model {model_id!r}")
    if not check[0].loadable:
        raise ValueError(f"saved model {model_id!r} is not loadable: {check[0].asDict()}")
    return FactorModel(
        int(check[0].rank),
        user_factors.where(F.col("model_id") == model_id).select("user_id", "features"),
        movie_factors.where(F.col("model_id") == model_id).select("movie_id", "features"),
    )


def predict_with_fallback(
    model: FactorModel, requests: DataFrame, means: DataFrame
) -> DataFrame:
    """Clamped model values where both vectors exist, else the user's mean, else NULL.

    ``means`` is (user_id, rating_mean).
    """
    keys = request_keys(requests)
    scored = score_pairs(keys, model.user_factors, model.movie_factors)
    frame = keys.join(scored, KEY, "left").join(means, "user_id", "left")
    has_model = F.col("prediction").isNotNull()
    return frame.select(
        *KEY,
        F.when(has_model, clamp(F.col("prediction")))
        .otherwise(F.col("rating_mean"))
        .alias("prediction"),
        F.when(has_model, F.lit("model"))
        .when(F.col("rating_mean").isNotNull(), F.lit("user_mean"))
        .otherwise(F.lit("none"))
        .alias("source"),
    )
