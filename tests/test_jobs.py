import os

from ratingcast.plans.file_jobs import run_file_job
from tests.helpers import MATRIX_A


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write("\n".join(lines) + "\n")


def _text(folder):
    parts = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    return "".join(open(os.path.join(folder, n)).read() for n in parts).splitlines()


def test_file_job_end_to_end_and_rerun(spark, scratch):
    # Made-up uploads: Matrix A with a header copy and a bad line; requests with a repeat.
    ratings = os.path.join(scratch, "ratings")
    requests = os.path.join(scratch, "requests")
    _write(ratings, "a.csv", ["userId,movieId,rating"] + [f"{u},{m},{r}" for u, m, r in MATRIX_A]
           + ["userId,movieId,rating", "oops"])
    _write(requests, "q.csv", ["uid,mid", "1,2", "01,2", "9,9"])
    out = os.path.join(scratch, "out")
    for _ in range(2):
        predictions = run_file_job(spark, ratings, requests, out, model="user_cf")
        rows = {(r.user_id, r.movie_id): (r.prediction, r.source) for r in predictions.collect()}
        assert set(rows) == {(1, 2), (9, 9)}
        assert round(rows[(1, 2)][0], 6) == 3.946914
        assert rows[(9, 9)] == (None, "none")
        lines = _text(os.path.join(out, "predictions"))
        assert lines[0] == "UserId,MovieId,Pred_rating "
        assert [tuple(line.split(",")[:2]) for line in lines[1:]] == [("1", "2")]
        report = spark.read.parquet(os.path.join(out, "report")).collect()
        assert sorted(r.bucket for r in report) == [1, 2, 3, 4, 5]
        # neither request has a true rating, so nothing is scored
        assert sum(r.n for r in report) == 0 and all(r.rmse is None for r in report)
        rejected = spark.read.parquet(os.path.join(out, "quarantine_ratings")).collect()
        assert [r.line for r in rejected] == ["oops"]
