"""Requests meet the raters of their movie.

The neighbour model compares the user of a request with everyone who rated the requested
movie. The number of such meetings grows faster than the ratings: more requests meet more
raters. So a meeting is never sent over the network or stored. Each side brings along all
that the model needs, its whole rating history as a map from movie to rating, and what is
computed from a meeting is computed in the task where the two sides met. Only ratings with
their histories are shuffled.

Every column set made here keeps ``PLACE``, the columns by which the two sides were dealt to
tasks. Grouping by them too changes no group, and lets Spark group without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingcast.operators.cleaning import request_keys
from ratingcast.operators.skew import hot_rows_setting
from ratingcast.sources.storage import materialize

PLACE = ["_via", "_salt"]

# About so many meetings are worked on in one task.
TASK_ROWS = 2_000_000


def user_histories(train: DataFrame) -> DataFrame:
    """One row per user: ``history`` (movie to rating), sum and count of the ratings.

    ``train`` has one row per user and movie. A history is at most as long as the catalogue.
    """
    rated = F.when(F.col("movie_id").isNotNull(), F.struct("movie_id", "rating"))
    return train.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(rated)).alias("history"),
        F.sum("rating").alias("rating_sum"),
        F.count(F.lit(1)).alias("rating_count"),
    )


def meeting_sides(
    train: DataFrame, requests: DataFrame, hot_rows: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """The raters of requested movies and the distinct requests, each with its user's history
    and dealt to tasks by ``PLACE``.

    The raters of a movie are split into groups of about ``hot_rows``, and its requests are
    copied to each group.
    """
    keys = request_keys(requests)
    limit = hot_rows_setting(train.sparkSession, hot_rows)
    raters = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_raters"))
    wanted = keys.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_wanted"))
    movies = materialize(
        raters.join(wanted, "movie_id").select(
            F.col("movie_id").alias("_via"),
            F.ceil(F.col("_raters") / limit).cast("int").alias("_salts"),
            (F.col("_raters") * F.col("_wanted")).alias("_rows"),
        )
    )
    rows = movies.agg(F.sum("_rows")).first()[0] or 0
    tasks = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(tasks, -(-rows // TASK_ROWS))
    movies = movies.drop("_rows")

    histories = user_histories(train)
    neighbors = histories.select(
        F.col("user_id").alias("neighbor_id"),
        F.col("history").alias("neighbor_history"),
        F.col("rating_sum").alias("neighbor_sum"),
        F.col("rating_count").alias("neighbor_count"),
        F.explode("history").alias("_via", "neighbor_rating"),
    ).join(movies, "_via")
    salt = F.pmod(F.xxhash64("neighbor_id"), F.col("_salts").cast("long")).cast("int")
    users = (
        keys.groupBy("user_id")
        .agg(F.collect_list("movie_id").alias("asked"))
        .join(histories.select("user_id", F.col("history").alias("user_history")), "user_id", "left")
        .withColumn("_via", F.explode("asked"))
        .join(movies, "_via")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
    )
    # Adaptive execution sizes tasks by their input and cannot see how many meetings come out
    # of it, so the number of tasks is given.
    return (
        neighbors.withColumn("_salt", salt).drop("_salts").repartition(tasks, *PLACE),
        users.drop("_salts").repartition(tasks, *PLACE),
    )


def meet(raters: DataFrame, askers: DataFrame) -> DataFrame:
    """One row per distinct request (user_id, _via) and other user (neighbor_id) who rated
    the requested movie, with that rating and both histories."""
    return raters.join(askers.hint("shuffle_hash"), PLACE).where(
        F.col("user_id") != F.col("neighbor_id")
    )


def meet_raters(
    train: DataFrame, requests: DataFrame, hot_rows: int | None = None
) -> DataFrame:
    """The meetings (see ``meet``) of the requests with the raters of their movies."""
    return meet(*meeting_sides(train, requests, hot_rows))


def _asked_and_rated() -> Column:
    return F.array_intersect("asked", F.map_keys("neighbor_history"))


def first_meetings(meetings: DataFrame) -> DataFrame:
    """One meeting per (user, neighbour) pair: that over the smallest movie id. ``n_requests``
    is the number of the user's requests that the neighbour rated."""
    once = F.size("asked") == 1
    return meetings.where(once | (F.array_min(_asked_and_rated()) == F.col("_via"))).withColumn(
        "n_requests", F.when(once, 1).otherwise(F.size(_asked_and_rated())).cast("long")
    )


def shared_ratings(meetings: DataFrame, *keep: str) -> DataFrame:
    """A row for each movie that both sides of a meeting rated, with both ratings."""
    columns = ["user_id", "neighbor_id", *PLACE, *keep]
    return (
        meetings.select(
            *columns, "neighbor_history", F.explode("user_history").alias("movie_id", "user_rating")
        )
        .select(
            *columns,
            "movie_id",
            "user_rating",
            F.try_element_at("neighbor_history", F.col("movie_id")).alias("neighbor_rating"),
        )
        .where(F.col("neighbor_rating").isNotNull())
    )


def shared_other_ratings(
    raters: DataFrame, askers: DataFrame, movie_id: int, *keep: str
) -> DataFrame:
    """The shared ratings of all meetings but those of one movie, found by movie.

    Users who share nothing else never meet here, so with a movie that most users rated this
    takes far fewer steps than there are meetings. Both sides' ratings of that movie come
    along as ``user_common`` and ``neighbor_common``. ``keep`` names columns of ``raters``.
    """
    theirs = raters.select(
        "neighbor_id",
        *PLACE,
        *keep,
        F.try_element_at("neighbor_history", F.lit(movie_id)).alias("neighbor_common"),
        F.explode("neighbor_history").alias("movie_id", "neighbor_rating"),
    )
    own = askers.select(
        "user_id",
        *PLACE,
        F.try_element_at("user_history", F.lit(movie_id)).alias("user_common"),
        F.explode("user_history").alias("movie_id", "user_rating"),
    ).where(F.col("movie_id") != movie_id)
    return (
        theirs.where(F.col("movie_id") != movie_id)
        .join(own.hint("shuffle_hash"), [*PLACE, "movie_id"])
        .where(F.col("user_id") != F.col("neighbor_id"))
    )
