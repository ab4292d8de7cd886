"""User-user Pearson similarity over co-rated movies.

For a request (u, i) the neighbour model needs the weight w(u, v) of every user v who
rated i. A weight is the Pearson correlation of u's and v's ratings over the movies
both rated (their co-ratings), each side centred on its own mean over those movies.

The model's own pairs are those of its meetings (see ``meetings``): requests meet the raters
of their movie, each side with its rating history, and no pair is shuffled or stored.

``needed_co_ratings`` gives the co-ratings of any other pairs, in two parts by popularity:

* Ordinary movies (at most ``hot_rows`` raters) use the movie self join, restricted on
  the left to requesting users and filtered to the needed pairs. Each movie's work is
  bounded by ``hot_rows`` squared, and on sparse data this enumerates only triples that
  really exist.
* Hot movies never enter a self join. Each needed pair meets u's ratings of hot movies
  (at most one row per hot movie) and probes v's rating of the same movie by the unique
  (user, movie) key.

The correlation is one hash aggregation of six running sums per pair (map-side
combined), not a grouped list or a second pass. ``corr`` is not used: it raises on a
constant column under ANSI mode and returns NULL for one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingcast.operators.cleaning import KEY
from ratingcast.operators.meetings import PLACE, first_meetings, meet_raters, shared_ratings
from ratingcast.operators.skew import hot_keys, hot_rows_setting

PAIR = ["user_id", "neighbor_id"]

# A variance or covariance whose one-pass value is below this fraction of its uncentred
# term is floating-point residue of a true zero and is treated as 0.
RELATIVE_ZERO = 1e-12

CANDIDATE_NEIGHBORS_SQL = """
SELECT q.user_id, q.movie_id, t.user_id AS neighbor_id, t.rating AS neighbor_rating
FROM (SELECT DISTINCT user_id, movie_id FROM requests) q
JOIN training_ratings t ON t.movie_id = q.movie_id AND t.user_id <> q.user_id
"""

NEEDED_USER_PAIRS_SQL = f"""
SELECT user_id, neighbor_id, count(DISTINCT movie_id) AS n_requests
FROM ({CANDIDATE_NEIGHBORS_SQL}) c GROUP BY user_id, neighbor_id
"""

NEEDED_CO_RATINGS_SQL = f"""
SELECT p.user_id, p.neighbor_id, a.movie_id,
       a.rating AS user_rating, b.rating AS neighbor_rating
FROM (SELECT DISTINCT user_id, neighbor_id FROM ({CANDIDATE_NEIGHBORS_SQL}) c) p
JOIN training_ratings a ON a.user_id = p.user_id
JOIN training_ratings b ON b.user_id = p.neighbor_id AND b.movie_id = a.movie_id
"""

# Pearson weight from the six one-pass sums n, sx, sy, sxx, syy, sxy (DuckDB form).
PEARSON_FROM_SUMS_SQL = """
CASE WHEN n * sxx - sx * sx > 1e-12 * n * sxx
      AND n * syy - sy * sy > 1e-12 * n * syy
      AND abs(n * sxy - sx * sy) > 1e-12 * sqrt((n * sxx) * (n * syy))
     THEN greatest(-1.0, least(1.0,
          (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy))))
     ELSE 0.0 END
"""


def pearson_sql(co_ratings_sql: str) -> str:
    """DuckDB query of pair weights over a co-ratings query."""
    return f"""
SELECT user_id, neighbor_id, n AS n_common, {PEARSON_FROM_SUMS_SQL} AS weight
FROM (SELECT user_id, neighbor_id, count(*) AS n,
             sum(user_rating) AS sx, sum(neighbor_rating) AS sy,
             sum(user_rating * user_rating) AS sxx,
             sum(neighbor_rating * neighbor_rating) AS syy,
             sum(user_rating * neighbor_rating) AS sxy
      FROM ({co_ratings_sql}) co GROUP BY user_id, neighbor_id) s
"""


USER_SIMILARITIES_SQL = pearson_sql(NEEDED_CO_RATINGS_SQL)

CO_RATED_MEANS_SQL = f"""
SELECT user_id, neighbor_id, count(*) AS n_common,
       avg(user_rating) AS user_mean, avg(neighbor_rating) AS neighbor_mean
FROM ({NEEDED_CO_RATINGS_SQL}) co GROUP BY user_id, neighbor_id
"""

CO_RATING_LISTS_SQL = f"""
SELECT user_id, neighbor_id,
       list_sort(list({{'movie_id': movie_id, 'user_rating': user_rating,
                        'neighbor_rating': neighbor_rating}})) AS co_ratings
FROM ({NEEDED_CO_RATINGS_SQL}) co GROUP BY user_id, neighbor_id
"""

COMMON_MOVIES_SQL = f"""
SELECT p.user_id, p.neighbor_id,
       coalesce(list_sort(list(co.movie_id) FILTER (WHERE co.movie_id IS NOT NULL)),
                []::BIGINT[]) AS movies
FROM (SELECT DISTINCT user_id, neighbor_id FROM ({CANDIDATE_NEIGHBORS_SQL}) c) p
LEFT JOIN ({NEEDED_CO_RATINGS_SQL}) co USING (user_id, neighbor_id)
GROUP BY p.user_id, p.neighbor_id
"""

CENTERED_CO_RATINGS_SQL = f"""
SELECT co.*, co.user_rating - m.user_mean AS user_dev,
       co.neighbor_rating - m.neighbor_mean AS neighbor_dev
FROM ({NEEDED_CO_RATINGS_SQL}) co JOIN ({CO_RATED_MEANS_SQL}) m USING (user_id, neighbor_id)
"""


def _as_user_side(train: DataFrame) -> DataFrame:
    return train.select("user_id", "movie_id", F.col("rating").alias("user_rating"))


def _as_neighbor_side(train: DataFrame) -> DataFrame:
    return train.select(
        F.col("user_id").alias("neighbor_id"),
        "movie_id",
        F.col("rating").alias("neighbor_rating"),
    )


def probe_movies(
    train: DataFrame,
    pairs: DataFrame,
    hot_rows: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame | None:
    """Movies whose co-ratings are cheaper to probe pair by pair than to self join.

    For a movie with n raters the self join emits n rows per requesting user who rated
    it; probing emits one row per needed pair of that user. So a movie goes to the probe
    path when n exceeds the average number of needed neighbours per requesting user, and
    always when n exceeds ``hot_rows`` (which bounds every self-joined movie's work).
    """
    sizes = pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_distinct("user_id").alias("n_users")
    ).first()
    if not sizes.n_pairs:
        return None
    per_user = max(1, sizes.n_pairs // sizes.n_users)
    limit = min(hot_rows_setting(train.sparkSession, hot_rows), per_user)
    return hot_keys(train, "movie_id", limit, counts)


def candidate_neighbors(meetings: DataFrame) -> DataFrame:
    """For each distinct request (u, i), every other user v who rated i in training."""
    return meetings.select(
        "user_id", F.col("_via").alias("movie_id"), "neighbor_id", "neighbor_rating"
    )


def needed_user_pairs(meetings: DataFrame) -> DataFrame:
    """Distinct (user, neighbour) pairs some request needs, with how many requests."""
    return first_meetings(meetings).select(*PAIR, "n_requests")


def _ordinary_co_ratings(
    train: DataFrame, pairs: DataFrame, request_users: DataFrame
) -> DataFrame:
    # The join below multiplies its input by the movie's rater count, which adaptive
    # execution cannot see when it sizes partitions from the input alone; an explicit
    # partition count keeps the output spread over the configured parallelism.
    parts = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    users = (
        _as_user_side(train)
        .join(request_users, "user_id", "left_semi")
        .repartition(parts, "movie_id")
    )
    co = users.join(_as_neighbor_side(train), "movie_id").where(
        F.col("user_id") != F.col("neighbor_id")
    )
    return co.join(pairs, PAIR, "left_semi")


def _hot_co_ratings(train_hot: DataFrame, pairs: DataFrame) -> DataFrame:
    with_hot = pairs.join(_as_user_side(train_hot), "user_id")
    return with_hot.join(_as_neighbor_side(train_hot), ["neighbor_id", "movie_id"])


def needed_co_ratings(
    train: DataFrame, pairs: DataFrame, hot: DataFrame | None = None
) -> DataFrame:
    """Co-ratings (u != v) of exactly the given (user, neighbour) pairs.

    ``hot`` lists the movies to probe (see ``probe_movies``); their co-ratings come from
    pair-driven probes, the rest from the bounded self join.
    """
    pair_keys = pairs.select(*PAIR).where(F.col("user_id") != F.col("neighbor_id"))
    request_users = pair_keys.select("user_id").distinct()
    columns = [*PAIR, "movie_id", "user_rating", "neighbor_rating"]
    if hot is None:
        return _ordinary_co_ratings(train, pair_keys, request_users).select(*columns)
    hot_movies = hot.select("movie_id")
    ordinary = train.join(hot_movies, "movie_id", "left_anti")
    popular = train.join(hot_movies, "movie_id", "left_semi")
    return (
        _ordinary_co_ratings(ordinary, pair_keys, request_users)
        .select(*columns)
        .unionByName(_hot_co_ratings(popular, pair_keys).select(*columns))
    )


def _pair_keys(co: DataFrame) -> list[str]:
    """The pair, and where it was computed if ``co`` says so: such a pair lies in one task."""
    return [*PAIR, *(c for c in PLACE if c in co.columns)]


def pair_sums(co: DataFrame, *more: Column) -> DataFrame:
    """The six one-pass sums per pair that Pearson needs, and ``more`` aggregates."""
    x, y = F.col("user_rating"), F.col("neighbor_rating")
    return co.groupBy(*_pair_keys(co)).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(y * y).alias("syy"),
        F.sum(x * y).alias("sxy"),
        *more,
    )


def pearson_weight() -> F.Column:
    """Pearson correlation from the sums; 0 when either variance is 0."""
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    sxx, syy, sxy = F.col("sxx"), F.col("syy"), F.col("sxy")
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    cov = n * sxy - sx * sy
    tol = F.lit(RELATIVE_ZERO)
    defined = (
        (vx > tol * n * sxx)
        & (vy > tol * n * syy)
        & (F.abs(cov) > tol * F.sqrt((n * sxx) * (n * syy)))
    )
    w = cov / F.sqrt(vx * vy)
    return F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), w))).otherwise(
        F.lit(0.0)
    )


def pearson_similarity(co: DataFrame) -> DataFrame:
    """(user_id, neighbor_id, n_common, weight) for every pair present in ``co``."""
    return pair_sums(co).select(
        *PAIR, F.col("n").alias("n_common"), pearson_weight().alias("weight")
    )


def user_similarities(
    train: DataFrame, requests: DataFrame, hot_rows: int | None = None
) -> DataFrame:
    """Weights for exactly the pairs the neighbour predictions need."""
    pairs = first_meetings(meet_raters(train, requests, hot_rows))
    return pearson_similarity(shared_ratings(pairs))


def co_rating_lists(co: DataFrame) -> DataFrame:
    """Per pair, its co-ratings as a list of structs sorted by movie.

    Kept for inspection; the prediction path never materialises these lists, because a
    pair's list can be as long as the shorter user's history.
    """
    lists = co.groupBy(*_pair_keys(co)).agg(
        F.sort_array(
            F.collect_list(F.struct("movie_id", "user_rating", "neighbor_rating"))
        ).alias("co_ratings")
    )
    return lists.select(*PAIR, "co_ratings")


def co_rated_means(co: DataFrame) -> DataFrame:
    """Per pair, each side's mean over the shared movies only."""
    means = co.groupBy(*_pair_keys(co)).agg(
        F.count(F.lit(1)).alias("n_common"),
        F.avg("user_rating").alias("user_mean"),
        F.avg("neighbor_rating").alias("neighbor_mean"),
    )
    return means.select(*PAIR, "n_common", "user_mean", "neighbor_mean")


def centered_co_ratings(co: DataFrame) -> DataFrame:
    """Co-ratings minus the pair's co-rated means. The means are taken over a window, so that
    the co-ratings are computed once."""
    pair = Window.partitionBy(*_pair_keys(co))
    return co.select(
        *PAIR,
        "movie_id",
        "user_rating",
        "neighbor_rating",
        (F.col("user_rating") - F.avg("user_rating").over(pair)).alias("user_dev"),
        (F.col("neighbor_rating") - F.avg("neighbor_rating").over(pair)).alias("neighbor_dev"),
    )


__all__ = [
    "KEY",
    "PAIR",
    "candidate_neighbors",
    "centered_co_ratings",
    "co_rated_means",
    "co_rating_lists",
    "needed_co_ratings",
    "needed_user_pairs",
    "pair_sums",
    "pearson_similarity",
    "pearson_weight",
    "probe_movies",
    "user_similarities",
]
