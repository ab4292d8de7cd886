"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Vectors are cut into equal parts. For each part position a codebook is refined in rounds:
every part goes to its nearest entry, then entries move to the mean of their parts. Between
rounds only the codebooks and the sums of the parts, whose size doesn't depend on the number
of vectors, pass through Spark's driver.

The parts of a block of vectors are held in a tree of balls, built once and read in every
round. Points are first gathered around anchors, points far from each other; from there the
tree is built upwards, by merging the balls that fit best together, and downwards, by
splitting anchors with many points. Each ball keeps the sum and the count of its points. In a
round, a ball takes over the entries that may be nearest to a point of the ball around it and
drops those that can't be for its own; once one is left, all its points count at once.

All arithmetic is in whole numbers, so results don't depend on how rows are partitioned.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.llm.joins import broadcast_if_small
from ratingcast.sources.storage import materialize
from ratingcast.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components are stored as multiples of 1 / SCALE.
SCALE = 4096
#: Larger components count as this, so that squared distances fit in 64 bits.
MOST = 16384.0
BLOCK_ROWS = 4096
LEAF_POINTS = 64

# Columns of a tree's table of balls: first and last row of its points, its two children (0 for
# none), the squared radius, then the centre and the sum of the points.
_BEGIN, _END, _LEFT, _RIGHT, _RADIUS, _VALUES = range(6)


def _squared(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    return ((points - other) ** 2).sum(-1)


def _anchors(points: np.ndarray, number: int) -> list[np.ndarray]:
    """The points in up to ``number`` groups, each nearest to its anchor."""
    owner, far = np.zeros(len(points), int), np.sqrt(_squared(points, points[0]).astype(float))
    anchors = [points[0]]
    while len(anchors) < number and far.max() > 0:
        # The point farthest from its anchor is the next one. It takes over the points that are
        # nearer to it; only those at over half the distance of both anchors can be.
        anchor = points[far.argmax()]
        apart = np.sqrt(_squared(np.array(anchors), anchor).astype(float))
        asked = np.flatnonzero(far > apart[owner] / 2)
        to_new = np.sqrt(_squared(points[asked], anchor).astype(float))
        nearer = to_new < far[asked]
        owner[asked[nearer]], far[asked[nearer]] = len(anchors), to_new[nearer]
        anchors.append(anchor)
    return [rows for k in range(len(anchors)) if len(rows := np.flatnonzero(owner == k))]


def _merge_order(points: np.ndarray, groups: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of groups to merge, the smallest common ball first; merged ones are numbered on."""
    centre = [points[g].mean(0) for g in groups]
    radius = [math.sqrt(_squared(points[g], c).max()) for g, c in zip(groups, centre)]
    size = [len(g) for g in groups]
    total = 2 * len(groups) - 1
    common = np.full((total, total), np.inf)

    def compare(k: int, others: list[int]) -> None:
        if others:
            apart = np.sqrt(_squared(np.array([centre[j] for j in others]), centre[k]))
            n, r = np.array([size[j] for j in others]), np.array([radius[j] for j in others])
            both = n + size[k]
            common[k, others] = np.maximum(apart * n / both + radius[k], apart * size[k] / both + r)

    left, merges = list(range(len(groups))), []
    for k in left:
        compare(k, left[:k])
    while len(left) > 1:
        a, b = divmod(int(common.argmin()), total)
        merges.append((a, b))
        n = size[a] + size[b]
        centre.append((centre[a] * size[a] + centre[b] * size[b]) / n)
        radius.append(common[a, b])
        size.append(n)
        common[[a, b]] = common[:, [a, b]] = np.inf
        left = [j for j in left if j not in (a, b)]
        compare(len(size) - 1, left)
        left.append(len(size) - 1)
    return merges


def build_tree(points: np.ndarray, leaf_points: int = LEAF_POINTS) -> tuple[np.ndarray, np.ndarray]:
    """An order of the points in which those of each ball are neighbours, and the balls, the
    largest first."""
    order, balls = [], []

    def add(rows: np.ndarray, split) -> int:
        """A ball over ``rows``; ``split`` adds its children and orders its points."""
        number, begin = len(balls), len(order)
        balls.append(None)
        children = split()
        own = points[rows]
        total = own.sum(0)
        centre = total // len(rows)
        balls[number] = [begin, begin + len(rows), *children, _squared(own, centre).max(), *centre, *total]
        return number

    def leaf(rows: np.ndarray):
        order.extend(rows.tolist())
        return 0, 0

    def grow(rows: np.ndarray) -> int:
        groups = _anchors(points[rows], max(2, math.isqrt(len(rows)))) if len(rows) > leaf_points else []
        if len(groups) < 2:
            return add(rows, lambda: leaf(rows))
        merges = _merge_order(points[rows], groups)

        def descend(k: int) -> tuple[np.ndarray, object]:
            if k < len(groups):
                return rows[groups[k]], None
            (one, _), (two, _) = (descend(j) for j in merges[k - len(groups)])
            return np.concatenate([one, two]), merges[k - len(groups)]

        def place(k: int) -> int:
            below, pair = descend(k)
            return grow(below) if pair is None else add(below, lambda: (place(pair[0]), place(pair[1])))

        return place(len(groups) + len(merges) - 1)

    if len(points):
        grow(np.arange(len(points)))
    return np.array(order, int), np.array(balls, np.int64).reshape(len(balls), _VALUES + 2 * points.shape[1])


def owned_balls(
    points: np.ndarray, balls: np.ndarray, codebook: np.ndarray
) -> Iterator[tuple[np.ndarray | None, int, int, np.ndarray]]:
    """The nearest entry of every point, ties to the lower number, as (ball, begin, end,
    entries): a ball that one entry owns, or None and an entry for each point of a leaf."""
    width = points.shape[1]
    # Of equal entries only the first can be nearest.
    waiting = [(0, np.sort(np.unique(codebook, axis=0, return_index=True)[1]))] if len(balls) else []
    while waiting:
        number, entries = waiting.pop()
        ball = balls[number]
        begin, end = ball[_BEGIN], ball[_END]
        if len(entries) > 1:
            near = codebook[entries]
            away = _squared(near, ball[_VALUES : _VALUES + width]).astype(float)
            best = away.argmin()
            # No point of the ball is nearer to an entry that lies so far beyond the best one.
            reach = 2 * np.sqrt(float(ball[_RADIUS]) * _squared(near, near[best]).astype(float))
            entries = entries[away - away[best] <= reach * (1 + 1e-9) + away * 1e-12]
        if len(entries) == 1:
            yield ball, begin, end, entries
        elif ball[_LEFT]:
            waiting += [(ball[_LEFT], entries), (ball[_RIGHT], entries)]
        else:
            yield None, begin, end, entries[_squared(points[begin:end, None], codebook[entries]).argmin(1)]


def _whole_numbers(vectors: pa.Array) -> np.ndarray:
    values = np.array(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    return np.floor(SCALE * np.clip(values, -MOST, MOST)).astype(np.int64)


def _cuts(length: int, parts: int) -> list[int]:
    return [length * i // parts for i in range(parts + 1)]


def _build_blocks(cuts: list[int], block_rows: int):
    """Blocks of rows with a tree for each part."""

    def pack(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        vectors, trees = _whole_numbers(rows["vector"].combine_chunks()), []
        for low, high in zip(cuts, cuts[1:]):
            order, balls = build_tree(vectors[:, low:high])
            points = vectors[order, low:high].astype(np.int32)
            trees.append({"place": order.astype(np.int32).tobytes(), "points": points.tobytes(), "balls": balls.tobytes()})
        kept = rows["kept"].combine_chunks()
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays([0, len(kept)], kept), pa.array([trees], _TREES)], ["kept", "trees"]
        )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                piece = batch.slice(start, block_rows)
                waiting, size = [*waiting, piece], size + len(piece)
                if size >= block_rows:
                    yield pack(pa.Table.from_batches(waiting))
                    waiting, size = [], 0
        if size:
            yield pack(pa.Table.from_batches(waiting))

    return scan


_TREES = pa.list_(pa.struct([("place", pa.binary()), ("points", pa.binary()), ("balls", pa.binary())]))


def _trees(block: dict, cuts: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for tree, low, high in zip(block, cuts, cuts[1:]):
        points = np.frombuffer(tree["points"], np.int32).reshape(-1, high - low).astype(np.int64)
        balls = np.frombuffer(tree["balls"], np.int64).reshape(-1, _VALUES + 2 * (high - low))
        yield np.frombuffer(tree["place"], np.int32), points, balls


def _sums(codebooks: list[np.ndarray], cuts: list[int]):
    """Sum and count of the parts nearest to each entry."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(c), c.shape[1] + 1), np.int64) for c in codebooks]
        for batch in batches:
            for block in batch["trees"]:
                for (_, points, balls), codebook, total in zip(_trees(block.as_py(), cuts), codebooks, sums):
                    for ball, begin, end, entry in owned_balls(points, balls, codebook):
                        if ball is not None:
                            total[entry[0], :-1] += ball[_VALUES + points.shape[1] :]
                            total[entry[0], -1] += end - begin
                        else:
                            np.add.at(total[:, :-1], entry, points[begin:end])
                            np.add.at(total[:, -1], entry, 1)
        rows = [(p, e, v, total[e, v]) for p, total in enumerate(sums) for e, v in np.argwhere(total)]
        part, entry, value, n = (np.array(x, np.int64) for x in (zip(*rows) if rows else [[]] * 4))
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "value": value, "n": n})

    return scan


def _encode(codebooks: list[np.ndarray], cuts: list[int], names: list[str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch["trees"]):
                kept = batch["kept"].slice(i, 1).flatten()
                codes, error = np.zeros((len(kept), len(codebooks)), np.int64), np.zeros(len(kept), np.int64)
                for part, ((place, points, balls), codebook) in enumerate(zip(_trees(block.as_py(), cuts), codebooks)):
                    for _, begin, end, entry in owned_balls(points, balls, codebook):
                        codes[place[begin:end], part] = entry
                        error[place[begin:end]] += _squared(points[begin:end], codebook[entry])
                columns = dict(zip(names, kept.flatten()))
                yield pa.RecordBatch.from_pydict(columns | {"codes": pa.array(codes.tolist()), "error": error})

    return scan


def usable_vectors(embeddings: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is not null or empty and holds only finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.where(F.coalesce(~bad & (F.size(vector) > 0), F.lit(False)))


def compress_vectors(
    embeddings: DataFrame,
    keep: tuple[str, ...] = (),
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    block_rows: int = BLOCK_ROWS,
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of the vectors in column ``embedding``, and the codebooks, one array for each part.

    The rows have vec_id, the columns named in ``keep``, codes (an entry number, from 0, for
    each part) and error (squared distance between the vector and its entries, in units of
    1 / SCALE squared). Rows whose vector is null, empty or holds a null, NaN or infinite number
    are left out, as are those of another length than the vector with the lowest vec_id.
    Components beyond MOST count as MOST. A length that ``parts`` doesn't divide makes some parts
    one longer than others. The codebooks start from the vectors of the ``entries`` lowest
    vec_ids (null last, ties by vector), or as many as there are; entries without parts stay.
    """
    names = list(dict.fromkeys(["vec_id", *keep]))
    rows = usable_vectors(embeddings.select(*names, F.col("embedding").cast("array<double>").alias("_vector")), "_vector")
    order = [F.col("vec_id").asc_nulls_last(), "_vector"]
    first = rows.select(F.size("_vector").alias("n"), "vec_id", "_vector").orderBy(*order).limit(1).collect()
    length = first[0].n if first else 1
    cuts = _cuts(length, parts := min(parts, length))
    rows = rows.where(F.size("_vector") == length)
    start = rows.select("vec_id", "_vector").orderBy(*order).limit(entries).select("_vector").toArrow()
    start = _whole_numbers(start["_vector"].combine_chunks()) if first else np.zeros((1, 1), np.int64)
    codebooks = [start[:, low:high] for low, high in zip(cuts, cuts[1:])]

    packed = rows.select(F.struct(*names).alias("kept"), F.col("_vector").alias("vector"))
    kept_type = packed.schema["kept"].dataType.simpleString()
    trees = "trees array<struct<place: binary, points: binary, balls: binary>>"
    blocks = materialize(packed.mapInArrow(_build_blocks(cuts, block_rows), f"kept array<{kept_type}>, {trees}"))
    for _ in range(rounds):
        sums = blocks.select("trees").mapInArrow(_sums(codebooks, cuts), "part long, entry long, value long, n long")
        found = [np.zeros((len(c), c.shape[1] + 1), np.int64) for c in codebooks]
        for row in sums.groupBy("part", "entry", "value").agg(F.sum("n").alias("n")).collect():
            found[row.part][row.entry, row.value] = row.n
        codebooks = [np.where(s[:, -1:] > 0, s[:, :-1] // np.maximum(s[:, -1:], 1), c) for s, c in zip(found, codebooks)]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*names).schema)
    coded = blocks.mapInArrow(_encode(codebooks, cuts, names), f"{schema}, codes array<long>, error long")
    return coded, codebooks


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components of all entries, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(x) for c in codebooks for x in c.flatten().tolist()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of each stored embedding, with its error and that of all embeddings of its label."""
    coded, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"), keep=("label",))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    coded = materialize(coded.select("vec_id", "label", code.alias("code"), "error"))
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(errors), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
