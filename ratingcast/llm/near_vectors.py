"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by its ``PREFIX`` nearest reference points (pivots). Each pivot has a
list of the vectors that name it; two vectors are compared if they share a pivot, in the
list of the lowest that they share, and linked if their cosine in double precision reaches
the threshold. The pivots come from a sample of the vectors, about the square root of their
number; every vector is indexed. No two pivots lie within twice the angle of a link: in a
crowded region, vectors would otherwise choose among many pivots that are about as near, and
close ones would share none.

Equal vectors are folded first. A long list is cut into blocks, and each pair of blocks is
a task of its own, so that one crowded region doesn't end up in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.llm.components import component_ids
from ratingcast.sources.storage import materialize
from ratingcast.sources.tables import read_table

LEAST_COSINE = 0.95
PREFIX = 6
#: The sample of reference points has at most so many rows.
MOST_PIVOTS = 2048
BLOCK_ROWS = 300
_INDEXED = "id long, copies long, vector array<float>, pivots array<int>"


def _unit(vectors: pa.Array) -> np.ndarray:
    """The vectors, all of one length, as rows of length 1."""
    flat = np.array(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _spread(points: np.ndarray, least: float) -> np.ndarray:
    """The points without those within twice the angle of ``least`` of an earlier one."""
    most, kept = 2 * least**2 - 1 if least > 0 else -1.0, np.ones(len(points), bool)
    for i in range(len(points)):
        if kept[i]:
            kept[i + 1 :] &= points[i + 1 :] @ points[i] < most
    return points[kept]


def _describe(pivots: dict[int, np.ndarray], prefix: int):
    """Adds the nearest pivots. A length of vectors with under ``prefix`` pivots has shorter
    descriptions, one without any has a single list."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(pa.compute.list_value_length(batch["vector"]))
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                points = pivots.get(int(size))
                if points is None:
                    near = np.zeros((len(rows), 1), int)
                else:
                    near = np.argsort(-(_unit(rows["vector"]) @ points.T), axis=1, kind="stable")[:, :prefix]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(near.tolist(), pa.list_(pa.int32()))], [*rows.schema.names, "pivots"]
                )

    return scan


def _first_reachable(order: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row, the first one in ``order`` that the links a-b (in both senses) reach."""
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    first, a, b = np.arange(len(order)), rank[a], rank[b]
    while True:
        nearer = first.copy()
        np.minimum.at(nearer, a, first[b])
        nearer = nearer[nearer]
        if (nearer == first).all():
            return order[first[rank]]
        first = nearer


def _compare(least: float):
    """Links among the rows of one or two blocks of a pivot's list: for each vector, how many
    rows of the table it links with and the lowest id that these links reach."""

    def scan(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        vectors = _unit(rows["vector"].combine_chunks())
        near = np.array(rows["pivots"].to_pylist())
        ids, copies, block = (np.array(rows[c]) for c in ("id", "copies", "block"))
        pivot, low, high = (rows[c][0].as_py() for c in ("pivot", "low", "high"))
        one, two = np.flatnonzero(block == low), np.flatnonzero(block == high)
        a, b = np.nonzero(vectors[one] @ vectors[two].T >= least)
        a, b = one[a], two[b]
        if low == high:
            a, b = a[a < b], b[a < b]
        in_both = (near[a][:, :, None] == near[b][:, None, :]).any(2)
        first = np.where(in_both, near[a], np.iinfo(np.int32).max).min(1, initial=np.iinfo(np.int32).max)
        found = first == pivot
        a, b = np.concatenate([a[found], b[found]]), np.concatenate([b[found], a[found]])
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, a, copies[b])
        lowest = ids[_first_reachable(np.argsort(ids), a, b)]
        linked = links > 0
        return pa.table({"id": ids[linked], "links": links[linked], "lowest": lowest[linked]})

    return scan


def near_duplicate_vectors(
    embeddings: DataFrame,
    least_cosine: float = LEAST_COSINE,
    prefix: int = PREFIX,
    block_rows: int = BLOCK_ROWS,
    sample_rows: int | None = None,
) -> DataFrame:
    """Links between vectors whose cosine is at least ``least_cosine``, and their components.

    ``embeddings`` has unique ids in vec_id and an embedding. Returns one row for each:
    vec_id, n_links (other vectors linked directly), component_id (lowest vec_id that links
    reach) and kept (whether it is that one). Vectors that are null, empty or zero or hold a
    null, NaN or infinite number link with nothing, nor do vectors of different lengths or
    rows without an id. Other columns are ignored. Pivots are chosen from ``sample_rows``
    vectors, by default about the square root of their number.
    """
    vector = F.col("embedding").cast("array<float>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    rows = embeddings.select("vec_id", vector.alias("vector"))
    rows = rows.select("vec_id", F.when(usable, F.col("vector")).alias("vector"))
    key = F.when(F.col("vector").isNotNull(), F.sha2(F.to_json("vector"), 256))
    rows = materialize(rows.withColumn("vector_key", key))
    distinct = rows.where("vector is not null").groupBy("vector_key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    distinct = materialize(distinct)
    number = sample_rows or min(MOST_PIVOTS, math.isqrt(distinct.count()) + 1)
    sample = distinct.orderBy(F.xxhash64("vector_key"), "vector_key").limit(number).select("vector").toArrow()["vector"]
    sizes = np.array(pa.compute.list_value_length(sample))
    pivots = {
        int(n): _spread(_unit(sample.filter(pa.array(sizes == n)).combine_chunks()), least_cosine) for n in np.unique(sizes)
    }
    indexed = materialize(
        distinct.select("id", "copies", "vector").mapInArrow(_describe(pivots, prefix), _INDEXED)
    )

    length = F.size("vector").alias("length")
    listed = indexed.select("*", length, F.explode("pivots").alias("pivot"))
    blocks = F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")
    listed = listed.join(listed.groupBy("length", "pivot").agg(blocks), ["length", "pivot"])
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = listed.withColumn("block", block).withColumn("other", other).select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    links = materialize(
        tasks.drop("blocks", "other")
        .groupBy("length", "pivot", "low", "high")
        .applyInArrow(_compare(least_cosine), "id long, links long, lowest long")
    )
    classes = component_ids(links.select(F.col("id").alias("a"), F.col("lowest").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (
        distinct.select("vector_key", "id", "copies")
        .join(counts, "id", "left")
        .join(classes, "id", "left")
        .select(
            "vector_key",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, "vector_key", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and class of each stored embedding, whatever its label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
