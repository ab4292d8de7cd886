"""Text quality by Bradley-Terry ranking.

Labels say that each good document is preferred to each bad one. A document's strength is a
weighted sum of its features, and the chance that one wins against another grows with the
difference of their strengths; the weights are learned from all such pairs by logistic loss on
feature differences. The pairs are not listed: a document meets the others by classes of about
equal strength. The bar that separates good from bad is a quantile of the strengths:
as many labelled documents lie below as are labelled bad.

The features say how a text looks, not what it says: how often kinds of characters (capital,
small letter, digit, ...) follow each other, and how much of it repeats. They hold in
languages without labels, too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.llm import textarrays as ta
from ratingcast.sources.storage import materialize, scratch_tables
from ratingcast.sources.tables import read_table

#: Classes of strength: so many for each unit, and the number of the last one.
CLASSES, LAST = 8, 1000
PENALTY = 1e-3
#: The score of a document right at the bar.
BAR = 0.7

# Kinds of bytes: separators, capitals, small letters (all letters beyond ASCII count as
# such), digits, marks of ordinary prose, other symbols.
_KINDS = np.full(256, 5)
for _kind, _ranges in enumerate(
    [
        [(0x00, 0x20), (0x7F, 0x7F)],
        [(0x41, 0x5A)],
        [(0x61, 0x7A), (0x80, 0xFF)],
        [(0x30, 0x39)],
        [(0x2C, 0x2E), (0x27, 0x29), (0x3A, 0x3B), (0x3F, 0x3F), (0x21, 0x22)],
    ]
):
    _KINDS[ta.byte_class(*_ranges)] = _kind
_GRAM = 3
SHAPES = 6**_GRAM
FEATURES = SHAPES + 3


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of features for each text; zeros for those without text."""
    data, bounds = ta.text_bytes(texts)
    found = np.zeros((len(texts), FEATURES))
    inside = np.flatnonzero(ta.window_starts(bounds, _GRAM)) if len(data) else np.zeros(0, int)
    kinds = _KINDS[data]
    shape = sum(kinds[inside + i] * 6 ** (_GRAM - 1 - i) for i in range(_GRAM))
    text = ta.owners(bounds)[inside]
    counts = np.bincount(text * SHAPES + shape, minlength=len(texts) * SHAPES).reshape(len(texts), SHAPES)
    found[:, :SHAPES] = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    found[:, SHAPES] = np.log1p(np.diff(bounds)) / 10
    for column, symbols in enumerate([ta.SPACE_SEPARATED, ~ta.byte_class((0x0A, 0x0A))], SHAPES + 1):
        starts, ends, of = ta.split_words(data, bounds, symbols)
        values = ta.mix(ta.word_values(data, starts, ends) + ta.mix(ta.owners(of).astype(np.uint64)))
        _, first = np.unique(values, return_index=True)
        distinct = np.bincount(ta.owners(of)[first], minlength=len(texts))
        found[:, column] = 1 - distinct / np.maximum(np.diff(of), 1)
    found[np.diff(bounds) == 0] = 0
    return found


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bar: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance of each text against one that lies BAR's odds below the bar."""
        over = text_features(texts) @ self.weights - self.bar + np.log(BAR / (1 - BAR))
        return 1 / (1 + np.exp(-np.clip(over, -500, 500)))


def _rows(batch: pa.RecordBatch, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of labelled documents, and for each twice its class of strength, plus its label."""
    features = np.frombuffer(b"".join(batch["features"].to_pylist()), np.float32).reshape(-1, FEATURES).astype(float)
    classes = np.clip(np.rint(features @ weights * CLASSES), -LAST, LAST).astype(int) + LAST
    return features, 2 * classes + batch["quality"].to_numpy()


def _class_sums(labelled: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The classes with documents, their numbers of documents and the sums of their features."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            features, classes = _rows(batch, weights)
            for c in np.unique(classes):
                mine = features[classes == c]
                sums[c] = sums.get(c, 0) + np.append(mine.sum(0), len(mine))
        packed = pa.array([x.tobytes() for x in sums.values()], pa.binary())
        yield pa.RecordBatch.from_pydict({"class": pa.array(list(sums), pa.int64()), "sums": packed})

    parts = labelled.mapInArrow(scan, "class long, sums binary").toArrow()
    classes, of = np.unique(parts["class"].to_numpy(), return_inverse=True)
    sums = np.zeros((len(classes), FEATURES + 1))
    np.add.at(sums, of, np.array([np.frombuffer(x) for x in parts["sums"].to_pylist()]).reshape(-1, FEATURES + 1))
    return classes, sums[:, -1], sums[:, :-1]


def _moments(labelled: DataFrame, weights: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The sum of products of features, each document times the factor of its class."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, FEATURES))
        for batch in batches:
            features, classes = _rows(batch, weights)
            total += (features * factors[classes, None]).T @ features
        yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], pa.binary())})

    parts = labelled.mapInArrow(scan, "total binary").toArrow()["total"].to_pylist()
    return sum(np.frombuffer(x).reshape(FEATURES, FEATURES) for x in parts)


def _fit(labelled: DataFrame, penalty: float) -> np.ndarray:
    """Weights that minimise the mean logistic loss over all pairs of a good and a bad document
    (Newton's method). Only sums over documents come to the driver."""
    weights = np.zeros(FEATURES)
    for _ in range(30):
        classes, sizes, sums = _class_sums(labelled, weights)
        good = classes % 2 == 1
        strength = sums @ weights / sizes
        lost = 1 / (1 + np.exp(np.clip(strength[good][:, None] - strength[~good], -500, 500)))
        pairs = sizes[good].sum() * sizes[~good].sum()
        # Of each class, the mean chance to lose (good) or win (bad), and how fast it changes.
        chance, change = np.zeros(len(classes)), np.zeros(len(classes))
        chance[good], chance[~good] = lost @ sizes[~good], -(sizes[good] @ lost)
        change[good], change[~good] = (lost * (1 - lost)) @ sizes[~good], sizes[good] @ (lost * (1 - lost))
        factors = np.zeros(4 * LAST + 2)
        factors[classes] = change
        across = sums[good].T @ (lost * (1 - lost)) @ sums[~good]
        slope = penalty * weights - chance @ sums / pairs
        curve = penalty * np.eye(FEATURES) + (_moments(labelled, weights, factors) - across - across.T) / pairs
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-3 * (1 + np.abs(weights).max()):
            break
    return weights


def learn_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from the text of ``documents`` and the quality in ``labels`` (1 or 0; rows with
    others or null are left out), matched by doc_id.

    All labelled documents are learned from. Without documents of both labels all texts have
    the same score, at the bar if there are no bad ones, otherwise below.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.pieces(batches):
            packed = pa.array([x.tobytes() for x in text_features(batch["text"]).astype(np.float32)], pa.binary())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "features": packed})

    described = documents.select("doc_id", "text").mapInArrow(scan, "doc_id long, features binary")
    with scratch_tables(documents.sparkSession):
        labelled = materialize(described.join(labels, "doc_id").select("quality", "features"))
        counts = {0: 0, 1: 0} | {r.quality: r["count"] for r in labelled.groupBy("quality").count().collect()}
        if not counts[0] or not counts[1]:
            return QualityModel(np.zeros(FEATURES), 5.0 if counts[0] else 0.0)
        weights = _fit(labelled, PENALTY)

        def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"strength": _rows(batch, weights)[0] @ weights})

        found = labelled.mapInArrow(strengths, "strength double")
        # The bar lies between the last strength that counts as bad and the next one.
        share = counts[0] / (counts[0] + counts[1])
        last = found.agg(F.percentile_approx("strength", share, 100_000)).first()[0]
        following = found.where(F.col("strength") > last).agg(F.min("strength")).first()[0]
        return QualityModel(weights, last if following is None else (last + following) / 2)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The quality of each text, from the text alone: doc_id, score (0 to 1) and predicted (1
    for scores from ``BAR``). Null counts as empty; repeated rows stay; other columns are ignored."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.pieces(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": shared.value.scores(batch["text"])})

    scored = documents.select("doc_id", "text").mapInArrow(scan, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= BAR).cast("int"))


def held_out() -> Column:
    """A fixed quarter of the documents, whose labels are kept to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each stored document, learned from the labels that are not held out."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    known = labels.where(~held_out()).select("doc_id", "quality")
    model = learn_quality(documents, known)
    return score_quality(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
