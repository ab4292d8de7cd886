from pyspark.sql import DataFrame, SparkSession

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double"
REQUEST_SCHEMA = "user_id bigint, movie_id bigint"

# Matrix A: 5 users x 4 movies, 15 ratings.
MATRIX_A = [
    (1, 1, 4.0), (1, 3, 5.0), (1, 4, 5.0),
    (2, 1, 4.0), (2, 2, 2.0), (2, 3, 1.0),
    (3, 1, 3.0), (3, 3, 2.0), (3, 4, 4.0),
    (4, 1, 4.0), (4, 2, 4.0),
    (5, 1, 2.0), (5, 2, 1.0), (5, 3, 3.0), (5, 4, 5.0),
]

# Matrix B: 4 users x 7 movies, 13 ratings.
MATRIX_B = [
    (1, 1, 4.0), (1, 4, 5.0), (1, 5, 1.0),
    (2, 1, 5.0), (2, 2, 5.0), (2, 3, 4.0),
    (3, 1, 1.0), (3, 4, 2.0), (3, 5, 4.0), (3, 6, 5.0),
    (4, 1, 3.0), (4, 2, 3.0), (4, 7, 3.0),
]


def ratings(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, RATING_SCHEMA)


def requests(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def by_key(df: DataFrame, column: str = "prediction") -> dict:
    return {(r.user_id, r.movie_id): r[column] for r in df.collect()}
