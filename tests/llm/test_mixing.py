"""Source mixing: targets against repeated sharing, balance, bounds and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingcast.llm.mixing import fly, land, mix_sources

SCHEMA = "doc_id long, text string, source string, size string"


def expected_targets(sizes, weights=(3, 1, 2)):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] >= 2 * sizes[s]}
        if not over:
            return target | {s: share * weight[s] for s in free}
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2.0 * sizes[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("group_rows", [300, 20_000])
def test_targets_and_balance(spark, group_rows):
    rng = random.Random(4)
    sources = ["a"] * 9 + ["b", "B", "é", None, "tiny"]
    rows = [(i, "w " * int(rng.paretovariate(1.2) * 5), rng.choice(sources), "x") for i in range(1500)]
    rows += [(9000, None, "a", "x"), (9001, "", "no words", "x"), (9002, "w", "tiny", "x"), (9002, "w", "tiny", "x")]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA), group_rows=group_rows).collect()
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.taken <= 2 * r.size
    targets = expected_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(5, 0.02 * target), source
    again = spark.createDataFrame(rows, SCHEMA).repartition(7, F.rand())
    again = mix_sources(again, group_rows=group_rows).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in got)


def test_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("sizes", [{"a": 300, "b": 100}, {"a": 300, "b": 100, "c": 50, "d": 300}, {"a": 9, "b": 3, "c": 6}])
def test_targets_of_sources_that_tie(spark, sizes):
    rows = [(i, "w " * n, s, "x") for i, (s, n) in enumerate(sizes.items())]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.source: r.target for r in got} == pytest.approx(expected_targets(sizes))


def test_documents_keep_their_chance():
    for words in (np.full(60, 10.0), np.sort(np.random.default_rng(1).integers(5, 50, 60))[::-1].astype(float)):
        chance = np.random.default_rng(2).uniform(0.1, 0.9, 60)
        taken = np.zeros(60)
        for seed in range(600):
            draw = np.random.default_rng(seed)
            one = land(fly(chance, words, 12, draw), words, 10, draw)
            assert set(one) <= {0.0, 1.0} and abs(one @ words - chance @ words) <= 10
            taken += one
        off = np.abs(taken / 600 - chance)
        assert off.mean() < 0.04 and off.max() < 0.2
