"""The model join gives the rows of a plain join, and spreads equal rows of a hot key."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablescope.operators.joins import join_model


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_equals_plain_join(spark, how):
    # Made-up document terms with one hot term, and a model with two rows per term.
    docs = [(d, "hot") for d in range(300)] + [(d, f"t{d % 7}") for d in range(50)] + [(1, "unknown")]
    model = [(t, c, float(c + 1)) for t in ["hot"] + [f"t{i}" for i in range(7)] for c in (0, 1)]
    big = spark.createDataFrame(docs, "doc long, term string")
    small = spark.createDataFrame(model, "term string, cls int, w double")
    plain = Counter(tuple(r) for r in big.join(small, "term", how).collect())
    for partitions in (1, 7):
        salted = join_model(big.repartition(partitions), small, "term", how, salts=5)
        assert Counter(tuple(r) for r in salted.collect()) == plain


def test_equal_rows_of_one_key_are_spread(spark):
    big = spark.range(0, 8000, 1, 8).select(F.lit("hot").alias("term"))
    small = spark.createDataFrame([("hot", 1.0)], "term string, w double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = join_model(big, small, "term").groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(r["count"] for r in sizes) == 8000 and max(r["count"] for r in sizes) <= 4000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_only_hot_keys_of_the_small_side_are_copied(spark, how):
    big = spark.createDataFrame([(d, "hot") for d in range(300)] + [(d, f"t{d}") for d in range(50)], "doc long, term string")
    # The hot term is heavy in one of its two rows only.
    small = spark.createDataFrame([("hot", 0, 9.0), ("hot", 1, 0.0)] + [(f"t{i}", c, 0.0) for i in range(40) for c in (0, 1)],
                                  "term string, cls int, w double")
    plain = Counter(tuple(r) for r in big.join(small, "term", how).collect())
    joined = join_model(big.repartition(7), small, "term", how, salts=5, hot=F.col("w") > 1)
    assert Counter(tuple(r) for r in joined.collect()) == plain
