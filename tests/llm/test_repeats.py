"""Repeated passages and strings against direct searches over small made-up texts."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from ratingcast.llm import byte_repeats, word_repeats
from ratingcast.llm.byte_repeats import remove_repeated_strings
from ratingcast.llm.exchange import _replay
from ratingcast.llm.word_repeats import remove_repeated_passages

SCHEMA = "doc_id long, text string, chunk string"


def made_up_texts(seed: int, copies: int = 12) -> list[tuple]:
    """Random words with shared passages, copies, changed copies and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = [text(n) for n in (12, 13, 14, 45, 60, 150)]
    texts = [text(rng.randint(0, 120)) for _ in range(40)]
    for _ in range(copies):
        texts.append(f"{text(rng.randint(0, 30))}\n{rng.choice(shared)}\t{text(rng.randint(0, 30))}")
        changed = rng.choice(texts).split()
        if changed:
            changed[rng.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed))
    texts += [texts[0], shared[4] + " " + shared[4], None, "", "  ", "ab " * 150, "x" * 500, text(4000)]
    return [(i, t, "other column") for i, t in enumerate(texts)]


def expected_passages(rows, window=13):
    words = {i: (t or "").encode().split() for i, t, _ in rows}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][s : s + window]), i)
    for i, w in words.items():
        gone = set()
        for s in range(len(w) - window + 1):
            if first[tuple(w[s : s + window])] < i:
                gone.update(range(s, s + window))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        yield i, len(w), len(gone), hashlib.sha256(kept).hexdigest()


def expected_strings(rows, length=200):
    data = {i: (t or "").encode() for i, t, _ in rows}
    seen = {}
    for i, b in data.items():
        for s in range(len(b) - length + 1):
            seen[b[s : s + length]] = seen.get(b[s : s + length], 0) + 1
    for i, b in data.items():
        gone = [False] * len(b)
        for s in range(len(b) - length + 1):
            if seen[b[s : s + length]] > 1:
                gone[s : s + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(x for x, g in zip(b, gone) if not g)
        yield i, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_repeats_match_direct_search(spark, seed, monkeypatch):
    monkeypatch.setattr("ratingcast.llm.exchange.CHUNK_BYTES", 5000)
    rows = made_up_texts(seed)
    documents = spark.createDataFrame(rows, SCHEMA)
    got = remove_repeated_passages(documents).drop("kept_text").collect()
    assert sorted(map(tuple, got)) == sorted(expected_passages(rows))
    got = remove_repeated_strings(documents).drop("kept").collect()
    assert sorted(map(tuple, got)) == sorted(expected_strings(rows))


def test_questions_do_not_depend_on_row_order():
    rows = made_up_texts(4)
    for scan in (byte_repeats._scan(200, 32, 13), word_repeats._scan(13, 6)):
        asked = []
        for order in (rows, rows[::-1]):
            chunk = pa.table({"doc_id": [r[0] for r in order], "text": [r[1] for r in order], "chunk": [1] * len(order)})
            keys, _ = _replay(scan, chunk, None, 0, 8)
            flags = [np.full((keys % np.uint64(8) == b).sum(), 1, np.uint8).tobytes() for b in range(8)]
            answers = pa.table({"step": [0] * 8, "bucket": range(8), "flags": flags})
            asked.append([keys.tolist(), *(x.tolist() for x in _replay(scan, chunk, answers, 1, 8))])
        assert asked[0] == asked[1]


def test_repeats_without_rows_or_ids(spark):
    for remove in (remove_repeated_passages, remove_repeated_strings):
        assert remove(spark.createDataFrame([], SCHEMA)).count() == 0
        text = " ".join(f"word{i}" for i in range(60))
        rows = [(None, text, ""), (None, text, ""), (-5, text, "")]
        found = {(r.doc_id, r.n_removed > 0) for r in remove(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert (None, True) in found and (-5, remove is remove_repeated_strings) in found
