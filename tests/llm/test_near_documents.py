"""Near-duplicate documents against all-pairs comparison; texts are made up for the test."""

import random

import numpy as np

from ratingcast.llm.components import component_ids
from ratingcast.llm.near_documents import matching_words, near_duplicates


def shingles(text):
    w = text.lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}


def test_classes_match_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefg", k=rng.randint(2, 7))) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 8, 60, 150, 400]))) for _ in range(60)]
    for base in range(25):
        for _ in range(rng.choice([1, 2, 40 if base == 5 else 3])):
            w = texts[base].split()
            for _ in range(rng.randint(0, max(1, len(w) // 60))):
                at = rng.randrange(len(w))
                w[at : at + rng.randint(0, 1)] = [rng.choice(words)]
            texts.append(" ".join(w))
    rows = [(i, t, None) for i, t in enumerate(texts)]
    rows += [(900, None, 1), (901, "", 1), (902, "", 1), (None, texts[0], 1), (903, texts[0].upper(), 1)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, kept int")).collect()
    assert len(got) == len(rows)
    known = {i: shingles(t) for i, t, _ in rows if t and i is not None}
    parent = {i: i for i, _, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in known:
        for b in known:
            if a < b and len(known[a] & known[b]) >= 0.8 * len(known[a] | known[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    expected = {i: root(i) for i, _, _ in rows}
    assert {r.doc_id: r.component_id for r in got} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_versions_that_drift_apart_stay_one_class(spark):
    rng = random.Random(4)
    versions = [[f"w{rng.randrange(9000)}" for _ in range(150)]]
    while len(versions) < 80:
        edited = list(versions[-1])
        for _ in range(2):
            edited[rng.randrange(150)] = f"e{rng.randrange(10**6)}"
        versions.append(edited)
    rows = [(i, " ".join(words)) for i, words in enumerate(versions)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_alike_texts_in_a_large_family_with_a_template(spark):
    rng = random.Random(5)
    own = lambda n: [f"o{rng.randrange(10**9)}" for _ in range(n)]
    template = own(404)
    texts = [template + own(80) for _ in range(500)]
    # Texts of the family are 71 % alike; these pairs a little over 80 %.
    texts += [text[:444] + own(40) for text in texts[:100]]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), sketches=8).collect()
    expected = {i: i if i < 500 else i - 500 for i in range(600)}
    wrong = [r.doc_id for r in got if r.component_id != expected[r.doc_id]]
    assert not wrong, len(wrong)


def test_alignment_finds_kept_words():
    a = np.arange(50, dtype=np.uint64)
    b = np.concatenate([a[:10], [99], a[11:20], a[22:40], [98, 97], a[40:]]).astype(np.uint64)
    matched = matching_words(a, b, 10)
    assert np.flatnonzero(~matched).tolist() == [10, 20, 21]
    assert matching_words(a, b, 4) is None


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200)]
    got = {r.id: r.component_id for r in component_ids(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 300: 200}
    assert got == expected


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
