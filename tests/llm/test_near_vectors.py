"""Vector links against brute force over made-up vectors."""

import numpy as np

from ratingcast.llm.near_vectors import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(400, 32))
    near = base[rng.integers(0, 60, 500)] + rng.normal(size=(500, 32)) * 0.12
    crowd = base[0] + rng.normal(size=(200, 32)) * 0.03
    vectors = np.concatenate([base, near, crowd, base[:40], base[:3] * 2]).astype(np.float32)
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [1.0, None], [float("inf")] * 32, [1.0, 2.0], [2.0, 4.0]]
    rows += [(5000 + i, v, None) for i, v in enumerate(odd)] + [(None, vectors[0].tolist(), 1)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), block_rows=50).collect()
    assert len(got) == len(rows)
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(1) - 1
    found = {r.vec_id: r for r in got}
    links = np.array([found[i].n_links for i in range(len(vectors))])
    assert (links <= expected).all() and links.sum() >= 0.9 * expected.sum()
    assert [found[5000 + i].n_links for i in range(8)] == [0] * 6 + [1, 1]
    assert found[5007].component_id == 5006 and found[None].kept and found[5000].component_id == 5000
    assert all(r.kept == (r.component_id == r.vec_id) for r in got if r.vec_id is not None)
    assert found[1].component_id == min(1, found[1].component_id)


def test_links_in_a_crowded_region(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=64)
    # A third of the vectors lie in two groups, one tight and one that links only in part.
    tight = centre + rng.normal(size=(800, 64)) * 0.1
    loose = -centre + rng.normal(size=(800, 64)) * 0.25
    vectors = np.concatenate([tight, loose, rng.normal(size=(3200, 64))]).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), sample_rows=2048).select("vec_id", "n_links").collect()
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(1) - 1
    links = np.array([r.n_links for r in sorted(got, key=lambda r: r.vec_id)])
    assert expected[:800].sum() > 600_000 and expected[800:1600].sum() > 1000
    assert (links <= expected).all()
    for group in (slice(0, 800), slice(800, 1600)):
        assert links[group].sum() >= 0.99 * expected[group].sum(), (links[group].sum(), expected[group].sum())


def test_chains_are_one_class(spark):
    ids = np.random.default_rng(1).permutation(24)
    turn = np.arange(24) * np.pi / 12.5  # 14.4 degrees: only neighbours link
    rows = [(int(i), [float(np.cos(t)), float(np.sin(t)), 0.0], 0) for i, t in zip(ids, turn)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), block_rows=8).collect()
    assert {r.component_id for r in got} == {0}
    assert sorted(r.n_links for r in got) == [1, 1] + [2] * 22


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
