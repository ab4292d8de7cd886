import os

from ratingcast.operators import fallback
from ratingcast.operators.holdout import training_ratings
from ratingcast.sources.textfiles import read_ratings, read_requests
from tests.helpers import ratings


def test_override_by_key(spark):
    base = ratings(spark, [(1, 1, 1.0), (2, 2, 2.0)])
    patch = ratings(spark, [(1, 1, 5.0), (3, 3, 3.0)])
    got = sorted(map(tuple, fallback.override_by_key(base, patch, ["user_id", "movie_id"]).collect()))
    assert got == [(1, 1, 5.0), (2, 2, 2.0), (3, 3, 3.0)]


def test_text_readers(spark, scratch):
    for name, text in {"r.csv": "First\n1,1,4,99\nFirst\n2,2,3.75\n", "q.csv": "uid,mid\n01,2\n"}.items():
        folder = os.path.join(scratch, name.split(".")[0])
        os.makedirs(folder)
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    assert sorted(map(tuple, read_ratings(spark, os.path.join(scratch, "r")).collect())) == [
        (1, 1, 4.0), (2, 2, 3.75)
    ]
    assert [tuple(r) for r in read_requests(spark, os.path.join(scratch, "q")).collect()] == [(1, 2)]
