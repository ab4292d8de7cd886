"""Importance resampling against a plain calculation; the texts are made up for the test."""

import hashlib
import math
import re
import zlib
from collections import Counter

from ratingcast.llm.resampling import drawn_documents, rank_by_target

SCHEMA = "doc_id long, text string, weight string, rank int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def plain(documents, target):
    of = {i: features(t) for i, t in documents}
    s, t = (Counter(b for bs in found for b in bs) for found in ([f for _, f in of.values()], [features(x)[1] for x in target]))
    big_s, big_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (big_s + 10000) / ((s[b] + 1) * (big_t + 10000))))
    rows = {}
    for i, (n, found) in of.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    eligible = sorted((-rows[i][2], i) for i, (n, _) in of.items() if n >= 20)
    for rank, (_, i) in enumerate(eligible[: 5 * len(eligible) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


def test_equals_plain_calculation(spark):
    words = "The cat SAT on Ünder_mat 42 x-ray straße 日本語 " + "w" * 300
    texts = [" ".join(words.split()[(i * j) % 9] for j in range(i % 50)) + "!" * (i % 3) for i in range(300)]
    texts += [None, "", " \n", "..", "one", "\u0000a\u0000b", "É é", "é long " * 200_000, "after É", "the end"]
    documents = list(enumerate(texts))
    target = ["the cat sat on the mat 42", None, "straße x ray", ""]
    rows = spark.createDataFrame([(i, t, "own", 7) for i, t in documents], SCHEMA).repartition(5)
    ranked = rank_by_target(rows, spark.createDataFrame([(t,) for t in target], "text string"))
    got = {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in ranked.collect()}
    assert got == plain(documents, target)
    drawn = drawn_documents(rows, ranked)
    assert drawn.columns == rows.columns
    assert {r.doc_id for r in drawn.collect()} == {i for i, r in got.items() if r[3]}


def test_odd_rows(spark):
    text = "a b c d e f g h i j k l m n o p q r s t"
    rows = spark.createDataFrame([(1, text, "", 0)] * 30 + [(None, text, "", 0)] * 30, SCHEMA)
    nothing = rows.limit(0)
    ranks = [r["rank"] for r in rank_by_target(rows, nothing).collect()]
    assert len(ranks) == 60 and sorted(r for r in ranks if r) == [1, 2, 3]
    assert rank_by_target(nothing, rows).count() == 0
