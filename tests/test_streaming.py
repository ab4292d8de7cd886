import os
from ratingcast.streaming import jobs

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def _write_files(spark, folder, groups, start=0):
    for i, files in enumerate(groups, start):
        rows = [(n, j + 1, t) for n, content in files.items() for j, t in enumerate(content)]
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(
            os.path.join(folder, f"upload-{i}")
        )


FEED_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, rated_at timestamp, received_at timestamp"
)


def test_stream_user_stats_equal_batch_stats(spark, scratch):
    import datetime as dt

    from ratingcast.operators.cleaning import current_ratings
    from ratingcast.operators.stats import user_rating_stats

    def t(day):
        return dt.datetime(2024, 1, day)

    # Made-up feed drops: a re-rating, a late older row, an invalid newer row, a repeat.
    drops = [
        [(1, 1, 3.0, t(1), t(1)), (1, 2, 4.0, t(1), t(1)), (2, 1, 5.0, t(1), t(1))],
        [(1, 1, 1.0, t(5), t(5)), (2, 1, 2.0, t(1), t(20)), (2, 2, None, t(9), t(9))],
        [(2, 1, 9.0, t(30), t(30)), (3, 3, 2.5, t(2), t(2)), (3, 3, 2.5, t(2), t(2))],
    ]
    source = os.path.join(scratch, "feed")
    root = os.path.join(scratch, "state")
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    for i, rows in enumerate(drops):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(
            os.path.join(source, f"drop-{i}")
        )
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source)
        jobs.run_user_stats_stream(spark, stream, root)
    jobs.run_user_stats_stream(
        spark,
        spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source),
        root,
    )
    everything = spark.createDataFrame([r for d in drops for r in d], FEED_SCHEMA)
    expected = sorted(
        (r.user_id, r.rating_count, r.rating_sum)
        for r in user_rating_stats(current_ratings(everything).select("user_id", "movie_id", "rating")).collect()
    )
    got = sorted(
        (r.user_id, r.rating_count, r.rating_sum) for r in jobs.user_stats_table(spark, root).collect()
    )
    assert got == expected


def test_stream_report_equals_batch_report(spark, scratch):
    from ratingcast.operators.submissions import run_report

    truth = spark.createDataFrame(
        [(1, 1, 4.0), (1, 2, 2.0), (2, 1, 5.0)], "user_id bigint, movie_id bigint, rating double"
    )
    sub_schema = "run_id string, user_id bigint, movie_id bigint, prediction double"
    drops = [
        [("r1", 1, 1, 3.5), ("r1", 1, 2, None), ("r2", 2, 1, 0.0)],
        [("r1", 1, 1, 3.5), ("r2", 1, 1, float("nan")), ("r2", 1, 2, 6.0)],
    ]
    source = os.path.join(scratch, "subs")
    root = os.path.join(scratch, "state")
    schema = spark.createDataFrame([], sub_schema).schema
    for i, rows in enumerate(drops):
        spark.createDataFrame(rows, sub_schema).coalesce(1).write.parquet(
            os.path.join(source, f"drop-{i}")
        )
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source)
        jobs.run_report_stream(spark, stream, truth, root)
    everything = spark.createDataFrame([r for d in drops for r in d], sub_schema)

    def rows(df):
        return sorted((r.run_id, r.bucket, r.n, None if r.rmse is None else round(r.rmse, 9)) for r in df.collect())

    assert rows(jobs.run_report_table(spark, root)) == rows(run_report(everything, truth))


def test_request_files_are_scored_once_over_stops_and_repeated_batches(spark, scratch):
    from ratingcast.operators.factors import FactorModel

    vectors = lambda rows, name: spark.createDataFrame(rows, f"{name} long, features array<float>")
    model = FactorModel(1, vectors([(1, [1.0]), (2, [2.0])], "user_id"), vectors([(1, [2.0]), (2, [9.0])], "movie_id"))
    # Made-up arrivals: requests return within a file, in the next one and after the stop.
    files = [[(1, 1), (1, 1)], [(1, 1), (2, 1)], [(2, 1), (2, 2), (3, 1)], [(1, 1), (3, 1)]]
    expected = {(1, 1): (2.0, "model"), (2, 1): (4.0, "model"), (2, 2): (5.0, "model"), (3, 1): (None, "none")}
    for stop in (0, 2, 4):
        folder, root = (os.path.join(scratch, f"{name}-{stop}") for name in ("files", "job"))
        os.makedirs(folder)
        for part in (files[:stop], files[stop:]):
            for rows in part:
                frame = spark.createDataFrame(rows, "user_id long, movie_id long").coalesce(1)
                frame.write.mode("append").parquet(folder)
            commits = os.path.join(root, "checkpoint", "commits")
            if os.path.isdir(commits):
                # As after a failure between writing the last batch and recording it.
                for name in (max(map(int, (n for n in os.listdir(commits) if n.isdigit())), default=None),):
                    for file in () if name is None else (f"{name}", f".{name}.crc"):
                        os.remove(os.path.join(commits, file))
            got = jobs.score_new_request_files(spark, folder, model, root, files_per_batch=1).collect()
        assert len(got) == 4 and {(r.user_id, r.movie_id): (r.prediction, r.source) for r in got} == expected
        early = {pair for rows in files[:stop] for pair in rows}
        assert {(r.user_id, r.movie_id) for r in got if r.run == 1} == early
