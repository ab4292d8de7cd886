"""Removal of every long byte string that occurs more than once in a corpus.

Sampled positions are compared by the bytes that follow, at growing lengths: 32 bytes, then
strings of 188 and 212, then 200. Only equality counts here, so a string's 64-bit hash stands
for it and no suffix array is sorted; a position whose string is unique leaves at once. Two things keep the ranked positions few: winnowing samples the
same anchors from each copy of a string, and where a longer string repeats as a whole, the
windows inside need no ranks of their own.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratingcast.llm import textarrays as ta
from ratingcast.llm.exchange import ask_everywhere, groups_of, in_other_chunks
from ratingcast.sources.tables import read_table

REPEAT_BYTES = 200
ANCHOR_BYTES = 32
#: So many neighbouring windows are judged together before any is judged alone.
BLOCK = 13

REPEATED, WHOLE, DIVIDED = 1, 2, 4


def judge_blocks(cores: np.ndarray, wholes: np.ndarray) -> np.ndarray:
    """An answer about blocks of neighbouring windows.

    The key is the string that all windows of the block share (its core), the note is the
    string that they cover together, its lowest bit set if the asking chunk has it twice.
    Flags: REPEATED if the core occurs again, WHOLE if the covered string does, DIVIDED if
    the core repeats but some block with this core doesn't repeat as a whole.
    """
    _, core, times = groups_of(cores)
    _, whole, count = groups_of(ta.mix(cores) + (wholes | np.uint64(1)))
    twice = np.zeros(len(count), bool)
    twice[whole[(wholes & np.uint64(1)) > 0]] = True
    same = ((count > 1) | twice)[whole]
    alone = np.zeros(len(times), bool)
    alone[core[~same]] = True
    repeated = (times[core] > 1) | same
    return repeated * REPEATED + same * WHOLE + (repeated & alone[core]) * DIVIDED


def _scan(length: int, gram: int, block: int):
    width = length - gram + 1

    def scan(documents: pa.Table):
        data, bounds = ta.text_bytes(documents["text"])
        spans, size = ta.Spans(ta.BYTE_VALUES[data]), len(data)

        rank = spans.grams(gram)
        value = ta.order_values(rank)
        lowest = ta.window_minima(value, bounds, length, gram)
        anchors = ta.sampled(value, lowest, width)
        keys, group, count = groups_of(rank[anchors])
        elsewhere = yield keys, None
        anchors = anchors[((elsewhere > 0) | (count > 1))[group]]

        first, last = (np.repeat(x, np.diff(bounds)) for x in (bounds[:-1], bounds[1:]))
        # Blocks of windows around the anchors; a block is known by its last window's start.
        highest = ta.range_highest(np.concatenate([np.zeros(width + block, np.uint32), lowest]), block)
        chosen = np.zeros(size, bool)
        for near in range(0, width, block):
            far = min(near + block, width) - 1
            fits = (anchors - near >= first[anchors]) & (anchors - near - block + 1 + length <= last[anchors])
            has_window = highest[anchors - far + width + block] == value[anchors]
            chosen[anchors[fits & has_window] - near] = True
        core = np.flatnonzero(chosen)
        inside = (core - block + 1 >= first[core]) & (core + length <= last[core])
        whole = np.where(inside, core, block - 1)
        wholes = spans(whole - block + 1, np.minimum(whole + length, size)) if size >= block else core.view(np.uint64)
        # A block that the text's edge cuts repeats as a whole nowhere: its note is its own.
        own = ta.mix((core + (documents["chunk"][0].as_py() << 32)).view(np.uint64))
        wholes = np.where(inside, wholes, own) & ~np.uint64(1)
        cores = spans(core, core - block + 1 + length)
        _, one, group, count = np.unique(ta.mix(cores) + wholes, True, True, True)
        flags = (yield cores[one], wholes[one] | (count > 1).astype(np.uint64))[group]
        removed = ta.covered(core[(flags & WHOLE) > 0] - block + 1, length + block - 1, size)

        begin = np.zeros(size, bool)
        for back in range(block):
            begin[core[((flags & DIVIDED) > 0) & (core - back >= first[core])] - back] = True
        begin = np.flatnonzero(begin & (lowest > 0))
        keys, group, count = groups_of(spans(begin, begin + length))
        elsewhere = yield keys, None
        removed |= ta.covered(begin[((elsewhere > 0) | (count > 1))[group]], length, size)

        run_starts = removed & ~np.concatenate([[False], removed[:-1]])[:size]
        edges = bounds[:-1][np.diff(bounds) > 0]
        run_starts[edges] = removed[edges]
        count_to = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])
        rows = zip(bounds[:-1], bounds[1:])
        kept = [data[a:b][~removed[a:b]].tobytes() for a, b in rows]
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "n_bytes": np.diff(bounds),
                "n_removed": count_to(removed),
                "n_spans": count_to(run_starts),
                "kept": pa.array(kept, pa.binary()),
                "kept_sha256": [hashlib.sha256(text).hexdigest() for text in kept],
            }
        )

    return scan


def remove_repeated_strings(documents: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Drop each byte of a text that lies in a ``length``-byte string found twice or more.

    Overlaps and a second occurrence in the same document count; strings never cross
    documents and are judged on the input. Returns one row for each document: doc_id,
    n_bytes, n_removed, n_spans (longest removed runs), kept (the other bytes, perhaps cut
    inside a character) and its kept_sha256. Null texts count as empty; repeated rows repeat
    each other's text; other columns are ignored.
    """
    schema = (
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
    scan = _scan(length, min(ANCHOR_BYTES, length // 2), BLOCK)
    answers = [in_other_chunks, judge_blocks, in_other_chunks]
    return ask_everywhere(documents.select("doc_id", "text"), scan, answers, schema)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal leaves of each stored document, as counts and a digest."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).drop("kept")
