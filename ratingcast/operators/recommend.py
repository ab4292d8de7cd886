"""Recommendation lists: similar movies, and the best unseen movies of each user.

``similar_movies`` multiplies the sparse user x movie matrix with itself: every two movies of
one user add the product of their deviations to the pair's sum. Sums are combined before the
shuffle on the pair, so a movie that most users rated costs one row per task and other movie.
Users with many ratings are split over several tasks.

``top_movies`` searches the whole catalogue for each user without a table of users x movies.
Movies are tried from the longest factor vector to the shortest. A dot product is at most the
product of both lengths, so a user is done once no remaining movie can reach the list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingcast.operators.cleaning import CURRENT_RATINGS_SQL
from ratingcast.operators.factors import FactorModel, dot
from ratingcast.operators.skew import hot_keys, hot_rows_setting, key_counts, salted_join
from ratingcast.operators.stats import user_centered_ratings
from ratingcast.sources.storage import materialize
from ratingcast.sources.textfiles import number_lines

LIST_LENGTH = 10
#: Deviations below this are rounding residue of ratings that equal the user's mean.
RESIDUE = 1e-12
SIMILARITY_DECIMALS = 9
#: So many movies are sent to every task at once; a larger catalogue takes several passes.
MOVIES_PER_PASS = 100_000
#: About so many pairs of movies, of one user each, are summed up in one task.
PAIRS_PER_TASK = 2_000_000
_USERS_AT_ONCE = 1024
_MOVIES_AT_ONCE = 2048

SIMILAR_MOVIES_SQL = f"""
WITH e AS ({CURRENT_RATINGS_SQL}),
     d AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM e),
     a AS (SELECT movie_id, sum(d * d) AS a FROM d GROUP BY movie_id HAVING sum(d * d) > 1e-20),
     p AS (SELECT x.movie_id, y.movie_id AS similar_movie_id, sum(x.d * y.d) AS s, count(*) AS n_common
           FROM d x JOIN d y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id GROUP BY ALL),
     r AS (SELECT p.movie_id, similar_movie_id, round(s / sqrt(a1.a * a2.a), 9) AS similarity, n_common
           FROM p JOIN a a1 ON a1.movie_id = p.movie_id JOIN a a2 ON a2.movie_id = similar_movie_id)
SELECT movie_id, CAST(row_number() OVER w AS INTEGER) AS rank, similar_movie_id, similarity, n_common
FROM r WHERE similarity > 0
WINDOW w AS (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id)
QUALIFY row_number() OVER w <= 10
"""


def recommend_movies_sql(model_id: str, k: int = LIST_LENGTH) -> str:
    """DuckDB form of the recommendation lists, scoring every user against every movie."""
    return f"""
WITH e AS ({CURRENT_RATINGS_SQL}),
     s AS (SELECT u.user_id, m.movie_id,
                  list_sum(list_transform(list_zip(u.features, m.features),
                                          lambda x: CAST(x[1] AS DOUBLE) * CAST(x[2] AS DOUBLE))) AS score
           FROM user_factors u JOIN movie_factors m USING (model_id) WHERE model_id = '{model_id}')
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS rank, movie_id, score
FROM s ANTI JOIN e USING (user_id, movie_id)
WINDOW w AS (PARTITION BY user_id ORDER BY score DESC, movie_id)
QUALIFY row_number() OVER w <= {k}
"""


def similar_movies(current: DataFrame, k: int = LIST_LENGTH, hot_rows: int | None = None) -> DataFrame:
    """For each movie the ``k`` most similar ones by how the same users rated both.

    The similarity of two movies is the sum, over their common raters, of the product of both
    ratings' deviations from the rater's mean, divided by the lengths of both movies' vectors of
    deviations. Only positive ones count; ties go to the lower movie_id. ``hot_rows`` is the
    number of ratings of one user that a task takes.
    """
    deviation = F.when(F.abs("deviation") > RESIDUE, F.col("deviation")).otherwise(F.lit(0.0))
    rated = materialize(user_centered_ratings(current).select("user_id", "movie_id", deviation.alias("d")))
    lengths = materialize(
        rated.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("d") * F.col("d"))).alias("length")).where("length > 0")
    )
    side = lambda n: rated.select("user_id", F.col("movie_id").alias(f"movie_{n}"), F.col("d").alias(f"d_{n}"))
    hot = hot_keys(rated, "user_id", hot_rows_setting(rated.sparkSession, hot_rows))
    # Pairs grow with the square of a user's ratings, which the size of the input doesn't show.
    rows = key_counts(rated, "user_id").agg(F.sum(F.col("_n") * F.col("_n"))).first()[0] or 0
    tasks = int(rated.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(tasks, -(-rows // PAIRS_PER_TASK))
    both = salted_join(side("a"), side("b"), "user_id", F.col("movie_a"), hot, tasks=tasks).where("movie_a < movie_b")
    pairs = both.groupBy("movie_a", "movie_b").agg(
        F.sum(F.col("d_a") * F.col("d_b")).alias("product"), F.count(F.lit(1)).alias("n_common")
    )
    length = lambda n: lengths.select(F.col("movie_id").alias(f"movie_{n}"), F.col("length").alias(f"length_{n}"))
    pairs = pairs.where("product > 0").join(length("a"), "movie_a").join(length("b"), "movie_b")
    similarity = F.round(F.col("product") / (F.col("length_a") * F.col("length_b")), SIMILARITY_DECIMALS)
    pairs = pairs.withColumn("similarity", similarity).where("similarity > 0")
    # Each pair counts for both of its movies.
    end = lambda a, b: F.struct(F.col(f"movie_{a}").alias("movie"), F.col(f"movie_{b}").alias("other"))
    listed = pairs.select(F.explode(F.array(end("a", "b"), end("b", "a"))).alias("end"), "similarity", "n_common").select(
        F.col("end.movie").alias("movie_id"), F.col("end.other").alias("similar_movie_id"), "similarity", "n_common"
    )
    best = Window.partitionBy("movie_id").orderBy(F.col("similarity").desc(), "similar_movie_id")
    return (
        listed.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("movie_id", "rank", "similar_movie_id", "similarity", "n_common")
    )


class _Catalogue:
    """Some movies of a model, longest vector first."""

    def __init__(self, movies: pa.Table):
        movies = movies.combine_chunks()
        ids, lengths = np.array(movies["movie_id"]), np.array(movies["length"])
        order = np.lexsort((ids, -lengths))
        self.ids, self.lengths = ids[order], lengths[order]
        self.vectors = np.array(movies["vector"].combine_chunks().flatten()).reshape(len(ids), -1)[order]
        self.by_id = np.argsort(self.ids)

    def places(self, ids: np.ndarray) -> np.ndarray:
        """Where the given movies lie; -1 for others."""
        at = self.by_id[np.minimum(np.searchsorted(self.ids, ids, sorter=self.by_id), len(self.ids) - 1)]
        return np.where(self.ids[at] == ids, at, -1)

    def improve(
        self, users: np.ndarray, rated: tuple[np.ndarray, np.ndarray], best: tuple[np.ndarray, ...], k: int
    ) -> tuple[np.ndarray, ...]:
        """The ``k`` best movies of each user out of these and ``best``, (user, movie, score) in
        the order of the list. ``rated`` holds the (user, movie) pairs to leave out."""
        length = np.sqrt((users**2).sum(1))
        rater, place = rated[0], self.places(rated[1])
        user, movie, score = best
        for begin in range(0, len(self.ids), _MOVIES_AT_ONCE):
            end = min(begin + _MOVIES_AT_ONCE, len(self.ids))
            least = np.full(len(users), -np.inf)
            full = np.flatnonzero(np.bincount(user, minlength=len(users)) == k)
            least[full] = score[np.searchsorted(user, full, "right") - 1]
            # An equal score may still win by a lower id.
            open_ = np.flatnonzero(least <= length * self.lengths[begin] * (1 + 1e-12) + 1e-300)
            if not len(open_):
                break
            # Summed in the order of the elements, so that equal vectors get equal scores.
            scores = sum(users[open_, i, None] * self.vectors[None, begin:end, i] for i in range(users.shape[1]))
            row = np.full(len(users), -1)
            row[open_] = np.arange(len(open_))
            own = (place >= begin) & (place < end) & (row[rater] >= 0)
            scores[row[rater[own]], place[own] - begin] = -np.inf
            most = min(k, end - begin)
            bar = np.maximum(np.partition(scores, -most, axis=1)[:, -most], least[open_])
            found, at = np.nonzero((scores >= bar[:, None]) & (scores > -np.inf))
            user = np.concatenate([user, open_[found]])
            movie, score = np.concatenate([movie, self.ids[begin + at]]), np.concatenate([score, scores[found, at]])
            order = np.lexsort((movie, -score, user))
            user, movie, score = user[order], movie[order], score[order]
            kept = np.arange(len(user)) - np.searchsorted(user, user) < k
            user, movie, score = user[kept], movie[kept], score[kept]
        return user, movie, score


def _pairs(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return np.array(pa.compute.list_parent_indices(lists), np.int64), np.array(pa.compute.list_flatten(lists))


def _search(catalogue, k: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _USERS_AT_ONCE):
                users = batch.slice(start, _USERS_AT_ONCE)
                vectors = np.array(users["vector"].flatten()).reshape(len(users), -1)
                best = (*_pairs(users["movies"]), _pairs(users["scores"])[1])
                user, movie, score = catalogue.value.improve(vectors, _pairs(users["rated"]), best, k)
                bounds = pa.array(np.searchsorted(user, np.arange(len(users) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (movie, score)]
                yield pa.RecordBatch.from_arrays(
                    [*(users[c] for c in ("user_id", "vector", "rated")), *lists],
                    ["user_id", "vector", "rated", "movies", "scores"],
                )

    return scan


def top_movies(
    model: FactorModel, current: DataFrame, k: int = LIST_LENGTH, movies_per_pass: int = MOVIES_PER_PASS
) -> DataFrame:
    """For each user of the model the ``k`` movies with the highest dot product that the user
    has not rated in ``current``, ties by lower movie_id: user_id, rank, movie_id, score.

    Users with fewer unrated movies get them all. At most ``movies_per_pass`` movies are held
    in memory at once.
    """
    spark = current.sparkSession
    vector = F.transform("features", lambda x: x.cast("double")).alias("vector")
    movies = model.movie_factors.select("movie_id", vector).withColumn("length", F.sqrt(dot("vector", "vector")))
    rated = current.groupBy("user_id").agg(F.collect_list("movie_id").alias("rated"))
    users = model.user_factors.select("user_id", vector).join(rated, "user_id", "left").select(
        "user_id",
        "vector",
        F.coalesce("rated", F.array().cast("array<bigint>")).alias("rated"),
        F.array().cast("array<bigint>").alias("movies"),
        F.array().cast("array<double>").alias("scores"),
    )
    passes = -(-movies.count() // movies_per_pass)
    if passes > 1:
        movies = number_lines(movies, [], [F.col("length").desc(), "movie_id"])
        movies = materialize(movies.withColumn("pass", F.expr(f"_seq div {movies_per_pass}")))
    for number in range(passes):
        part = movies.where(F.col("pass") == number) if passes > 1 else movies
        catalogue = spark.sparkContext.broadcast(_Catalogue(part.select("movie_id", "vector", "length").toArrow()))
        if number:
            users = materialize(users)
        users = users.mapInArrow(_search(catalogue, k), users.schema)
    return users.select("user_id", F.posexplode(F.arrays_zip("movies", "scores")).alias("place", "best")).select(
        "user_id",
        (F.col("place") + 1).alias("rank"),
        F.col("best.movies").alias("movie_id"),
        F.col("best.scores").alias("score"),
    )
