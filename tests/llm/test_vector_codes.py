"""Vector codes against plain clustering over made-up vectors."""

import numpy as np
import pytest

from ratingcast.llm.vector_codes import build_tree, codebook_digest, compress_vectors, owned_balls

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def plain(rows, parts=8, entries=16, rounds=6):
    rows = sorted(rows)
    vectors = np.floor(4096 * np.array([np.float32(v) for _, v in rows], np.float64)).astype(np.int64)
    books, codes, errors = [], [], 0
    for part in np.split(vectors, parts, axis=1):
        book = part[:entries].copy()
        for _ in range(rounds):
            near = ((part[:, None] - book) ** 2).sum(2).argmin(1)
            for e in range(len(book)):
                if (near == e).any():
                    book[e] = part[near == e].sum(0) // (near == e).sum()
        away = ((part[:, None] - book) ** 2).sum(2)
        books.append(book)
        codes.append(away.argmin(1))
        errors = errors + away.min(1)
    return {i: (list(c), e) for (i, _), c, e in zip(rows, np.array(codes).T.tolist(), errors.tolist())}, books


@pytest.mark.parametrize("block_rows", [7, 150, 4096])
def test_equals_plain_clustering(spark, block_rows):
    rng = np.random.default_rng(5)
    spread = rng.normal(size=(500, 16)) * 0.2
    groups = rng.normal(size=(5, 16))[rng.integers(0, 5, 400)] * 0.3 + rng.normal(size=(400, 16)) * 0.01
    grid = rng.integers(-1, 2, (200, 16)) / 4  # many ties
    vectors = np.concatenate([grid, spread, groups, np.repeat(spread[:1], 300, 0)]).astype(np.float32)
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(5000), vectors)]
    odd = [None, [], [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0, 2.0]]
    table = [(i, v, i % 3 or None, "own") for i, v in rows] + [(9000 + i, v, 1, "") for i, v in enumerate(odd)]
    table = spark.createDataFrame(table, SCHEMA).repartition(3)
    coded, books = compress_vectors(table, keep=("label",), block_rows=block_rows)
    expected, expected_books = plain(rows)
    got = coded.collect()
    assert {r.vec_id: (r.codes, r.error) for r in got} == expected and len(got) == len(rows)
    assert all(r.label == (r.vec_id % 3 or None) for r in got)
    assert codebook_digest(books) == codebook_digest(expected_books)


def test_every_ball_covers_its_points():
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.integers(-4000, 4000, (900, 3)), np.zeros((200, 3), int), rng.integers(0, 9, (300, 3))])
    order, balls = build_tree(points, leaf_points=20)
    assert sorted(order) == list(range(len(points)))
    for begin, end, left, right, radius, *values in balls.tolist():
        inside = points[order[begin:end]]
        assert inside.sum(0).tolist() == values[3:]
        assert ((inside - values[:3]) ** 2).sum(1).max() == radius
        assert not left or {balls[left][0], balls[right][0]} | {balls[left][1], balls[right][1]} >= {begin, end}
    book = rng.integers(-4000, 4000, (16, 3))
    whole = sum(ball is not None for ball, *_ in owned_balls(points[order], balls, book))
    assert whole > 5


def test_few_and_odd_vectors(spark):
    frame = lambda rows: spark.createDataFrame([(*r, None, "") for r in rows], SCHEMA)
    assert compress_vectors(frame([]))[0].count() == 0
    assert compress_vectors(frame([(1, None)]))[0].count() == 0
    coded, books = compress_vectors(frame([(None, [1.0, 2.0, 3.0]), (2, [1e30, -1e30, 0.0]), (2, [0.0, 0.0, 0.0])]), parts=2)
    assert [b.shape for b in books] == [(3, 1), (3, 2)]
    assert sorted(r.error for r in coded.collect()) == [0, 0, 0]
