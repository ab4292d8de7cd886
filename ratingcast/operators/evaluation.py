"""Scoring predictions against true ratings: residuals, RMSE and an error histogram.

A report is five rows, one per absolute-error bucket [0,1), [1,2), [2,3), [3,4),
[4, inf), each carrying the bucket's count and the RMSE over all scored rows. All five
counts, the squared-error sum and the row count come from a single aggregation, grouped
by run where there are several runs, and are then unpivoted into five rows; a group with
nothing scored still gets five rows of 0 and a NULL RMSE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingcast.functions import BUCKET_LABELS, error_bucket, is_undefined

KEY = ["user_id", "movie_id"]


def bucket_report_sql(scored_sql: str, group: str | None = None, groups_sql: str = "") -> str:
    """DuckDB form of the five-row report over a query with rating and prediction.

    Rows whose rating or prediction is NULL or NaN are not scored. With ``group``, the
    report has five rows for every value returned by ``groups_sql``.
    """
    labels = ", ".join(f"({i + 1}, '{lab}')" for i, lab in enumerate(BUCKET_LABELS))
    scored = f"""
  s AS (
    SELECT *, abs(rating - prediction) AS err,
           CASE WHEN round(abs(rating - prediction), 9) < 1 THEN 1
                WHEN round(abs(rating - prediction), 9) < 2 THEN 2
                WHEN round(abs(rating - prediction), 9) < 3 THEN 3
                WHEN round(abs(rating - prediction), 9) < 4 THEN 4
                ELSE 5 END AS bucket
    FROM ({scored_sql}) x
    WHERE rating IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction)),
  b AS (SELECT * FROM (VALUES {labels}) v(bucket, label))"""
    if not group:
        return f"""
WITH {scored}
SELECT b.bucket, b.label,
       (SELECT count(*) FROM s WHERE s.bucket = b.bucket) AS n,
       (SELECT sqrt(avg(err * err)) FROM s) AS rmse
FROM b
"""
    return f"""
WITH {scored},
  g AS ({groups_sql}),
  r AS (SELECT {group}, sqrt(avg(err * err)) AS rmse FROM s GROUP BY {group})
SELECT g.{group}, b.bucket, b.label, count(s.err) AS n, any_value(r.rmse) AS rmse
FROM g CROSS JOIN b
LEFT JOIN s ON s.{group} = g.{group} AND s.bucket = b.bucket
LEFT JOIN r ON r.{group} = g.{group}
GROUP BY g.{group}, b.bucket, b.label
"""


def scored_rows(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Predictions with a defined value joined to the true rating of their pair."""
    return predictions.where(~is_undefined("prediction")).join(
        truth.select(*KEY, "rating"), KEY
    )


def prediction_errors(scored: DataFrame) -> DataFrame:
    """Add the absolute and squared residuals, unrounded."""
    diff = F.col("rating") - F.col("prediction")
    return scored.withColumn("abs_error", F.abs(diff)).withColumn(
        "squared_error", diff * diff
    )


def bucket_aggregates(scored_flag: F.Column) -> list[F.Column]:
    """Aggregates of one report: a count per bucket, the squared-error sum and the
    number of scored rows, counting only rows where ``scored_flag`` holds."""
    diff = F.col("rating") - F.col("prediction")
    bucket = error_bucket(F.abs(diff))
    aggs = [
        F.count_if(scored_flag & (bucket == F.lit(b))).alias(f"_n{b}")
        for b in range(1, 6)
    ]
    aggs.append(F.sum(F.when(scored_flag, diff * diff)).alias("_sse"))
    aggs.append(F.count_if(scored_flag).alias("_n"))
    return aggs


def unpivot_report(agg: DataFrame, group: list[str]) -> DataFrame:
    """Turn one row of ``bucket_aggregates`` per group into five report rows."""
    rows = F.array(
        *[
            F.struct(
                F.lit(b + 1).cast("int").alias("bucket"),
                F.lit(label).alias("label"),
                F.col(f"_n{b + 1}").cast("long").alias("n"),
            )
            for b, label in enumerate(BUCKET_LABELS)
        ]
    )
    rmse = F.when(F.col("_n") > 0, F.sqrt(F.col("_sse") / F.col("_n")))
    return agg.select(*group, F.inline(rows), rmse.alias("rmse"))


def evaluation_report(
    predictions: DataFrame, truth: DataFrame, group: list[str] | None = None
) -> DataFrame:
    """Five-bucket histogram and RMSE of predictions against ``truth``.

    ``predictions`` needs user_id, movie_id, prediction (plus the ``group`` columns);
    ``truth`` needs user_id, movie_id, rating with unique keys. Rows with an undefined
    prediction or without a true rating are not scored, but their group still reports.
    """
    group = group or []
    frame = predictions.join(truth.select(*KEY, "rating"), KEY, "left")
    scored_flag = F.col("rating").isNotNull() & ~is_undefined("prediction")
    if group:
        agg = frame.groupBy(*group).agg(*bucket_aggregates(scored_flag))
    else:
        agg = frame.agg(*bucket_aggregates(scored_flag))
    return unpivot_report(agg, group)


def error_histogram(
    predictions: DataFrame, truth: DataFrame, group: list[str] | None = None
) -> DataFrame:
    """The report without the RMSE column."""
    return evaluation_report(predictions, truth, group).drop("rmse")


def prediction_rmse(
    predictions: DataFrame, truth: DataFrame, group: list[str] | None = None
) -> DataFrame:
    """Scored row count and RMSE per group (one row when ``group`` is empty)."""
    group = group or []
    frame = predictions.join(truth.select(*KEY, "rating"), KEY, "left")
    scored_flag = F.col("rating").isNotNull() & ~is_undefined("prediction")
    diff = F.col("rating") - F.col("prediction")
    aggs = [
        F.count_if(scored_flag).alias("n_scored"),
        F.sum(F.when(scored_flag, diff * diff)).alias("_sse"),
    ]
    agg = frame.groupBy(*group).agg(*aggs) if group else frame.agg(*aggs)
    rmse = F.when(F.col("n_scored") > 0, F.sqrt(F.col("_sse") / F.col("n_scored")))
    return agg.select(*group, "n_scored", rmse.alias("rmse"))
