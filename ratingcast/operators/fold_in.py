"""Factor vectors for users whom a fitted model does not know.

With the movie vectors fixed, a user's best vector solves a small linear system whose
coefficients are sums over the user's ratings. Spark adds up the sums, so a user with very
many ratings is combined before the shuffle like any other; each task then solves the systems
of its users together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingcast.operators.factors import ALS_REG, FactorModel


def _solve(rank: int, reg: float):
    upper = np.triu_indices(rank)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.array(batch["sums"].flatten()).reshape(len(batch), len(upper[0]) + rank)
            n = np.array(batch["n_ratings"])
            squares = np.zeros((len(batch), rank, rank))
            squares[:, upper[0], upper[1]] = squares[:, upper[1], upper[0]] = sums[:, : len(upper[0])]
            squares[:, range(rank), range(rank)] += reg * n[:, None]
            found = np.linalg.solve(squares, sums[:, len(upper[0]) :, None])[:, :, 0]
            yield pa.RecordBatch.from_pydict(
                {"user_id": batch["user_id"], "n_ratings": n, "features": pa.array(found.tolist(), pa.list_(pa.float64()))}
            )

    return scan


def fold_in_users(model: FactorModel, train: DataFrame, reg: float = ALS_REG) -> DataFrame:
    """A vector for each user in ``train`` without one in ``model``: user_id, n_ratings, features.

    The vector minimises the squared error over the user's n ratings of movies that the model
    knows, plus ``reg`` * n times its squared length. Users without such a rating get no row.
    """
    new = train.join(model.user_factors.select("user_id"), "user_id", "left_anti")
    known = new.join(model.movie_factors.select("movie_id", "features"), "movie_id")
    y = [F.col("features")[i].cast("double") for i in range(model.rank)]
    sums = [F.sum(y[i] * y[j]) for i in range(model.rank) for j in range(i, model.rank)]
    sums += [F.sum(F.col("rating") * x) for x in y]
    rows = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.array(*sums).alias("sums"))
    return rows.mapInArrow(_solve(model.rank, reg), "user_id long, n_ratings long, features array<double>")


def with_users(model: FactorModel, vectors: DataFrame) -> FactorModel:
    """``model`` with further user vectors, ready for scoring; its own stay as they are."""
    further = vectors.select("user_id", F.col("features").cast("array<float>").alias("features"))
    own = model.user_factors.select("user_id", "features")
    further = further.join(own.select("user_id"), "user_id", "left_anti")
    return FactorModel(model.rank, own.unionByName(further), model.movie_factors)
