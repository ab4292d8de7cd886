"""Questions that every part of a corpus asks about all other parts.

Finding text that repeats anywhere in a corpus needs each document's fingerprints to meet
those of all others, and the answer to come back to the document. Here documents are dealt
into chunks of about a megabyte. A chunk asks about a set of distinct 64-bit keys; the keys
are dealt into buckets by value, a bucket answers each key with a small flag, and the flags
return to the chunk, which may then ask again. A key that a third of all documents hold
reaches its bucket once from each chunk, however often it occurs there, so no bucket grows
with one hot key. Shuffled are packed arrays, not rows for every key.

The part of a chunk is written as a generator: it yields ``(keys, notes)``, receives the
flags and in the end returns the chunk's result. Each step replays it with the answers so
far, so that nothing but the shuffles has to be kept and a lost task can simply run again.
"""

from __future__ import annotations

from collections.abc import Callable, Generator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Question = tuple[np.ndarray, np.ndarray | None]
Scan = Callable[[pa.Table], Generator[Question, np.ndarray, pa.Table]]
#: Gets keys and notes of one bucket from all chunks, returns a flag (uint8) for each.
Answer = Callable[[np.ndarray, np.ndarray], np.ndarray]

CHUNK_BYTES = 1 << 20
_ASKED = "bucket int, chunk int, step int, keys binary, notes binary"
_ANSWERED = "chunk int, step int, bucket int, flags binary"


def _by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of keys by bucket, and where each bucket begins in it."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _replay(scan: Scan, documents: pa.Table, answers: pa.Table | None, steps: int, buckets: int):
    """Run ``scan`` up to its question number ``steps``, or to its result after the last."""
    flags = {}
    if answers is not None:
        for step, bucket, found in zip(*(answers[c].to_pylist() for c in ("step", "bucket", "flags"))):
            flags[step, bucket] = np.frombuffer(found, np.uint8)
    # A shuffle delivers the rows of a chunk in any order, but each replay must ask alike.
    part = scan(documents.sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    try:
        question = next(part)
        for step in range(steps):
            order, _ = _by_bucket(question[0], buckets)
            found = [flags[step, b] for b in range(buckets) if (step, b) in flags]
            answer = np.zeros(len(order), np.uint8)
            answer[order] = np.concatenate(found) if found else np.zeros(0, np.uint8)
            question = part.send(answer)
    except StopIteration as end:
        return end.value
    return question


def ask_everywhere(documents: DataFrame, scan: Scan, answers: list[Answer], schema: str) -> DataFrame:
    """Run ``scan`` over all documents in chunks, with one of ``answers`` for each question.

    ``documents`` has a ``doc_id`` and a ``text``; null ids and texts, repeated rows and an
    empty table are fine. ``schema`` describes the tables that ``scan`` returns.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = int(size // CHUNK_BYTES) + 1
    buckets = chunks // 8 + 8
    spread = F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")))
    dealt = documents.withColumn("chunk", F.pmod(spread, F.lit(chunks)).cast("int")).groupBy("chunk")

    def questions(step: int):
        def ask(part: pa.Table, replies: pa.Table | None = None) -> pa.Table:
            rows = {name: [] for name in ("bucket", "chunk", "step", "keys", "notes")}
            if part.num_rows:
                keys, notes = _replay(scan, part, replies, step, buckets)
                order, begins = _by_bucket(keys, buckets)
                keys, notes = keys[order], None if notes is None else notes[order]
                for b in np.flatnonzero(np.diff(begins)):
                    inside = slice(begins[b], begins[b + 1])
                    rows["bucket"].append(b)
                    rows["chunk"].append(part["chunk"][0].as_py())
                    rows["step"].append(step)
                    rows["keys"].append(keys[inside].tobytes())
                    rows["notes"].append(None if notes is None else notes[inside].tobytes())
            kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
            return pa.table({c: pa.array(v, kind) for (c, v), kind in zip(rows.items(), kinds)})

        return ask if step else lambda part: ask(part)

    def bucket_flags(answer: Answer):
        def reply(asked: pa.Table) -> pa.Table:
            packed = asked["keys"].to_pylist()
            keys = np.frombuffer(b"".join(packed), np.uint64)
            notes = np.frombuffer(b"".join(x or b"" for x in asked["notes"].to_pylist()), np.uint64)
            flags = answer(keys, notes).astype(np.uint8)
            ends = np.cumsum([len(x) // 8 for x in packed])
            parts = [x.tobytes() for x in np.split(flags, ends[:-1])]
            return pa.table([asked["chunk"], asked["step"], asked["bucket"], pa.array(parts, pa.binary())],
                            names=["chunk", "step", "bucket", "flags"])

        return reply

    def results(part: pa.Table, replies: pa.Table) -> pa.Table:
        if not part.num_rows:
            return empty
        return _replay(scan, part, replies, len(answers), buckets)

    replies = None
    for step, answer in enumerate(answers):
        asking = dealt if replies is None else dealt.cogroup(replies.groupBy("chunk"))
        asked = asking.applyInArrow(questions(step), _ASKED)
        reply = asked.groupBy("bucket").applyInArrow(bucket_flags(answer), _ANSWERED)
        replies = reply if replies is None else replies.unionByName(reply)
    empty = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    return dealt.cogroup(replies.groupBy("chunk")).applyInArrow(results, schema)


def groups_of(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, for each row the index of its key, and the rows of each key."""
    return np.unique(keys, return_inverse=True, return_counts=True)


def in_other_chunks(keys: np.ndarray, notes: np.ndarray) -> np.ndarray:
    """An answer: whether another chunk asks about the same key."""
    _, group, count = groups_of(keys)
    return count[group] > 1


def lower_elsewhere(keys: np.ndarray, notes: np.ndarray) -> np.ndarray:
    """An answer: whether another chunk notes a lower value for the same key."""
    distinct, group, _ = groups_of(keys)
    lowest = np.full(len(distinct), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(lowest, group, notes)
    return lowest[group] < notes
