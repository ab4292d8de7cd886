import pytest
from pyspark.sql import functions as F

from ratingcast.operators.skew import hot_keys, salted_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    # Key 0 holds a third of the big side; small has one row per key, plus extras for 0.
    big = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 50).alias("k"),
        F.col("id").alias("v"),
    )
    small = spark.createDataFrame(
        [(k, f"s{k}") for k in range(0, 40)] + [(0, "extra")], "k bigint, s string"
    )
    hot = hot_keys(big, "k", 100)
    assert hot is not None and {r.k for r in hot.collect()} == {0}
    salted = salted_join(big, small, "k", F.col("v"), hot, how)
    plain = big.join(small, "k", how)
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(
        map(tuple, plain.select(*salted.columns).collect()), key=repr
    )


def test_no_hot_keys_gives_plain_join(spark):
    big = spark.range(0, 100).select((F.col("id") % 50).alias("k"))
    assert hot_keys(big, "k", 1000) is None
