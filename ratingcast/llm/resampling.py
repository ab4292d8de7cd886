"""Importance resampling: draw the documents that look most like a target text.

Documents and target are compared by how often they use hashed runs of one to three words.
A bucket that the target uses more than the corpus has a positive gain; the weight of a
document is the sum of the gains of all its runs. Noise added to the weights (the Gumbel
trick) turns taking the highest scores into drawing without replacement.

Words are dictionary-encoded for a batch of texts, so that runs of words are combinations of
small numbers and each distinct run is hashed once. The hash of a longer run follows from
that of the run without its last word.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.llm import textarrays as ta
from ratingcast.sources.storage import materialize
from ratingcast.sources.tables import read_table
from ratingcast.sources.textfiles import number_lines

BUCKETS = 10_000
MOST_WORDS = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
#: Everything in ASCII but digits and lower-case letters.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _zero_byte_steps(powers: int) -> np.ndarray:
    """For 1, 2, 4, ... zero bytes, what they do to each byte of a CRC-32 that they follow."""
    one = lambda crc: zlib.crc32(b"\0", crc ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    steps = [np.array([[one(b << 8 * k) for b in range(256)] for k in range(4)], np.uint32)]
    while len(steps) < powers:
        steps.append(_follow(steps[-1], steps[-1]))
    return np.array(steps)


def _follow(step: np.ndarray, crc: np.ndarray) -> np.ndarray:
    result = step[0][crc & 0xFF]
    for k in range(1, 4):
        result = result ^ step[k][(crc >> np.uint32(8 * k)) & 0xFF]
    return result


_STEPS = _zero_byte_steps(31)


def joined_crc(first: np.ndarray, second: np.ndarray, second_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings end to end, from that of each and the length of the second."""
    for power in range(int(second_bytes.max(initial=0)).bit_length()):
        first = np.where(second_bytes >> power & 1, _follow(_STEPS[power], first), first)
    return first ^ second


def word_runs(texts: pa.Array, most_words: int, buckets: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The number of words of each text; and for runs of 1, 2, ... words, the text and the
    bucket of each run. Null texts have no words."""
    parts = pc.split_pattern_regex(pc.ascii_lower(texts), _BETWEEN_WORDS)
    words, text = pc.list_flatten(parts), pc.list_parent_indices(parts)
    filled = pc.greater(pc.binary_length(words), 0)
    words, text = pc.dictionary_encode(words.filter(filled)), np.array(text.filter(filled))
    spelled, word = words.dictionary, np.array(words.indices, np.int64)
    # Each further word follows a space.
    next_crc = np.array([zlib.crc32(b" " + w.encode()) for w in spelled.to_pylist()], np.uint32)
    next_bytes = np.array(pc.binary_length(spelled), np.int64) + 1
    crc = np.array([zlib.crc32(w.encode()) for w in spelled.to_pylist()], np.uint32)
    run, runs = word, []
    for length in range(1, most_words + 1):
        runs.append((text[: len(run)], (crc % np.uint32(buckets)).astype(np.int64)[run]))
        if length == most_words or len(word) <= length:
            break
        # A longer run is a pair of a run and a word; runs that leave their text are dropped last.
        pairs = pc.dictionary_encode(pa.array(run[: len(word) - length] * len(spelled) + word[length:]))
        before, last = np.divmod(np.array(pairs.dictionary), len(spelled))
        crc = joined_crc(crc[before], next_crc[last], next_bytes[last])
        run = np.array(pairs.indices, np.int64)
    inside = lambda of, n: of == text[n : n + len(of)]
    runs = [(of[inside(of, n)], found[inside(of, n)]) for n, (of, found) in enumerate(runs)]
    return np.bincount(text, minlength=len(texts)), runs


def bucket_counts(texts: DataFrame, most_words: int = MOST_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in ta.pieces(batches):
            for _, found in word_runs(batch["text"], most_words, buckets)[1]:
                counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": counts[used]})

    found = texts.select("text").mapInArrow(scan, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows, counts = found.toArrow(), np.zeros(buckets, np.int64)
    counts[np.array(rows["bucket"])] = np.array(rows["n"])
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more often the target uses each bucket than the
    corpus, rounded down. One more run in each bucket keeps unused ones finite."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratio = lambda s, t: (t + 1.0) * in_corpus / ((s + 1.0) * in_target)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())])


def weigh(documents: DataFrame, gains: np.ndarray, most_words: int = MOST_WORDS) -> DataFrame:
    """doc_id, n_words, n_features (runs of words) and weight of each document."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in ta.pieces(batches):
            n_words, runs = word_runs(batch["text"], most_words, len(gains))
            features, weight = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for text, found in runs:
                bounds = np.searchsorted(text, np.arange(len(batch) + 1))
                features += np.diff(bounds)
                weight += np.diff(np.concatenate([[0], np.cumsum(gains[found])])[bounds])
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "n_words": n_words, "n_features": features, "weight": weight}
            )

    return documents.select("doc_id", "text").mapInArrow(scan, "doc_id long, n_words long, n_features long, weight long")


def rank_by_target(
    documents: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    most_words: int = MOST_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Draws ``percent`` % of the documents of ``least_words`` words or more, likelier the
    more they resemble the texts of ``target``.

    Returns one row for each document: doc_id, n_words, n_features, weight, score (weight and
    noise that depends on seed and doc_id alone) and rank (1, 2, ... from the highest score,
    ties by lower doc_id; null for those not drawn). Null and empty texts have weight 0 and
    are never drawn with ``least_words`` above 0. Rows that share an id are drawn each for
    itself; those without one share one noise. Without a target text, frequent words count
    against a document. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(documents, most_words, buckets), bucket_counts(target, most_words, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    scored = materialize(weigh(documents, gains, most_words).withColumn("score", score.cast("long")))
    eligible = scored.where(F.col("n_words") >= least_words)
    drawn = percent * eligible.count() // 100
    ranked = number_lines(eligible, [], [F.col("score").desc(), F.col("doc_id").asc_nulls_last()])
    rank = F.when(F.col("_seq") < drawn, F.col("_seq") + 1).cast("long").alias("rank")
    others = scored.where(F.col("n_words") < least_words)
    return ranked.select(*scored.columns, rank).unionByName(others.withColumn("rank", F.lit(None).cast("long")))


def drawn_documents(documents: DataFrame, ranked: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose id ``rank_by_target`` drew."""
    return documents.join(ranked.where("rank is not null").select("doc_id").distinct(), "doc_id", "left_semi")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents, ranked by a draw towards the texts of the benchmark."""
    documents, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return rank_by_target(documents, benchmark).select("doc_id", "n_features", "weight", "score", "rank")
