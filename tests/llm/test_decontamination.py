"""Benchmark passages against a direct search; texts are made up for the test."""

import hashlib
import random
import re

import pytest

from ratingcast.llm.decontamination import WORD, find_benchmark_passages


def words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(WORD, text)


def expected(documents, benchmark):
    for doc_id, text, *_ in documents:
        w, hit, names = words(text), set(), set()
        for item_id, item in benchmark:
            i = words(item)
            n = min(13, len(i))
            wanted = {tuple(i[s : s + n]) for s in range(len(i) - n + 1)} if n else set()
            for s in range(len(w) - n + 1):
                if tuple(w[s : s + n]) in wanted:
                    hit.update(range(s, s + n))
                    names.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        yield doc_id, len(w), len(hit), len(names), digest, len(hit) > 0 and 20 * len(hit) >= len(w)


@pytest.mark.parametrize("short_items", [False, True])
def test_hits_match_direct_search(spark, short_items):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcÉ9", k=rng.randint(1, 5))) for _ in range(200)]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=n))
    benchmark = [(i, text(rng.randint(13, 40))) for i in range(30)] + [(31, None), (32, ""), (33, " .")]
    if short_items:
        benchmark += [(40 + n, text(n)) for n in (1, 2, 7, 12)]
    documents = [(100, None), (101, ""), (102, benchmark[0][1].upper())]
    for i in range(80):
        part = words(rng.choice(benchmark[:30])[1])
        cut = part[rng.randint(0, 5) : rng.randint(10, 40)]
        documents.append((i, f"{text(rng.randint(0, 300))} {' '.join(cut)} {text(rng.randint(0, 9))}"))
    documents = [(*d, "x") for d in documents]
    got = find_benchmark_passages(
        spark.createDataFrame(documents, "doc_id long, text string, items string"),
        spark.createDataFrame(benchmark, "item_id long, text string"),
    ).drop("items", "row").collect()
    assert sorted(map(tuple, got)) == sorted(expected(documents, benchmark))


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_benchmark_passages(documents, nothing).collect()] == [0]
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert find_benchmark_passages(documents.limit(0), items).count() == 0


def test_common_short_items(spark):
    documents = [(i, "the cat saw the dog " * (i + 1)) for i in range(5)] + [(9, "nothing here")]
    items = [("a", "The"), ("b", "cat saw"), ("c", "saw cat"), ("d", "the")]
    got = find_benchmark_passages(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")
    )
    found = {r.doc_id: (r.n_hit, r["items"]) for r in got.collect()}
    assert found == {i: (4 * (i + 1), ["a", "b", "d"]) for i in range(5)} | {9: (0, [])}
