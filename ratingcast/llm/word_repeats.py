"""Removal of passages that an earlier document already has, by words.

Level-wise doubling: windows of six words are looked up across the corpus first, and only
those that repeat are extended to about twice their length, the full window of 13 words,
which decides. Most text drops out at the first level. There, winnowing picks the same few
short windows from every copy of a passage, so that level looks up about a fifth of all
positions and still misses no repeated passage.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratingcast.llm import textarrays as ta
from ratingcast.llm.exchange import ask_everywhere, groups_of, in_other_chunks, lower_elsewhere
from ratingcast.sources.tables import read_table

WINDOW_WORDS = 13
SHORT_WORDS = 6
_HIGHEST = np.iinfo(np.uint64).max


def ordered_ids(ids: pa.ChunkedArray) -> np.ndarray:
    """64-bit ids as unsigned values of the same order, null last."""
    signed = np.array(ids.fill_null(np.iinfo(np.int64).max), np.int64)
    return signed.view(np.uint64) ^ np.uint64(1 << 63)


def _scan(window: int, short: int):
    def scan(documents: pa.Table):
        data, bytes_at = ta.text_bytes(documents["text"])
        starts, ends, bounds = ta.split_words(data, bytes_at, ta.SPACE_SEPARATED)
        spans, size = ta.Spans(ta.word_values(data, starts, ends)), len(starts)
        ids = ordered_ids(documents["doc_id"])[ta.owners(bounds)]

        level = spans.grams(short)
        value = ta.order_values(level)
        lowest = ta.window_minima(value, bounds, window, short)
        anchors = ta.sampled(value, lowest, window - short + 1)
        keys, group, count = groups_of(level[anchors])
        elsewhere = yield keys, None
        anchors = anchors[((elsewhere > 0) | (count > 1))[group]]

        extended = np.zeros(size, bool)
        for shift in range(window - short + 1):
            begin = anchors[anchors >= shift] - shift
            extended[begin[lowest[begin] == value[begin + shift]]] = True
        begin = np.flatnonzero(extended)
        keys, group, _ = groups_of(spans(begin, begin + window))
        first = np.full(len(keys), _HIGHEST, np.uint64)
        np.minimum.at(first, group, ids[begin])
        earlier = yield keys, first
        repeated = begin[(earlier[group] > 0) | (ids[begin] > first[group])]
        removed = ta.covered(repeated, window, size)

        kept = []
        for row in range(len(bytes_at) - 1):
            words = data[bytes_at[row] : bytes_at[row + 1]].tobytes().split()
            gone = removed[bounds[row] : bounds[row + 1]]
            kept.append(b" ".join(compress(words, ~gone) if gone.any() else words))
        totals = np.concatenate([[0], np.cumsum(removed)])
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "n_words": np.diff(bounds),
                "n_removed": np.diff(totals[bounds]),
                "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
                "kept_sha256": [hashlib.sha256(text).hexdigest() for text in kept],
            }
        )

    return scan


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS, short: int = SHORT_WORDS
) -> DataFrame:
    """Drop each word inside a run of ``window`` words that also starts in a document with a
    smaller ``doc_id``.

    Words are separated by ASCII white space and compared as they are. Returns one row for
    each document: doc_id, n_words, n_removed, kept_text (the other words, one space
    between) and its kept_sha256. Null and empty texts have no words; a null doc_id counts
    as the largest; rows with equal ids don't repeat each other; other columns are ignored.
    """
    schema = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
    return ask_everywhere(
        documents.select("doc_id", "text"),
        _scan(window, short),
        [in_other_chunks, lower_elsewhere],
        schema,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal leaves of each stored document, as counts and a digest."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept_text")
