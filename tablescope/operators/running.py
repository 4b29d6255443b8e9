"""Column profiles that grow period by period from saved sketches, without reading earlier rows again.

The state is one row per period and column. It holds exact counts and limits, and two sketches of all rows up to that
period that can be merged: one of the distinct values, one of the quantiles. Taking up new periods reads only
their rows and the last saved period, and writes a new part of the state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators.columns import present_double
from tablescope.streaming.sinks import has_batches, write_batch
from tablescope.workspace import stored

# Size of a quantile sketch, for a rank error of about 0.4% with 99% confidence, and log2 of a distinct-count sketch's buckets (0.8%).
QUANTILE_SIZE, DISTINCT_BITS = 800, 14


def _merged(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("n_missing").alias("n_missing"), F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"), F.hll_union_agg("distinct_sketch").alias("distinct_sketch"),
        F.kll_merge_agg_double("quantile_sketch").alias("quantile_sketch"))


def take_up(rows: DataFrame, period: str, columns: Sequence[str], state_dir: str) -> None:
    """Add the periods of ``rows``, which must all come after those in the state."""
    spark = rows.sparkSession
    measures = []
    for c in columns:
        value = present_double(rows, c)
        value = F.when(value == 0, F.lit(0.0)).otherwise(value)  # -0.0 is no other value than 0.0
        measures.append(F.struct(
            F.lit(c).alias("col_name"), F.count(value).alias("n"), (F.count(F.lit(1)) - F.count(value)).alias("n_missing"),
            F.min(value).alias("min_value"), F.max(value).alias("max_value"),
            F.hll_sketch_agg(value.cast("string"), F.lit(DISTINCT_BITS)).alias("distinct_sketch"),
            F.kll_sketch_agg_double(value, F.lit(QUANTILE_SIZE)).alias("quantile_sketch")))
    new = rows.groupBy(F.col(period).alias("period")).agg(F.array(*measures).alias("of")).select("period", F.inline("of"))
    part = 0
    if has_batches(spark, state_dir):
        saved = spark.read.parquet(state_dir)
        part, last = saved.agg(F.max("batch_id"), F.max("period")).first()
        part += 1
        if (first := rows.agg(F.min(period)).first()[0]) is not None and first <= last:
            raise ValueError(f"period {first} is not after the last one taken up, {last}")
        new = new.unionByName(saved.filter(F.col("period") == last).drop("batch_id").withColumn("old", F.lit(True)), allowMissingColumns=True)
    else:
        new = new.withColumn("old", F.lit(None).cast("boolean"))
    new = stored(new)  # one row per period and column
    until = new.filter("old is null").select(F.col("period").alias("until")).distinct()
    grown = _merged(until.join(new, F.col("period") <= F.col("until")), "until", "col_name").withColumnRenamed("until", "period")
    write_batch(grown, state_dir, part)


def profiles(spark: SparkSession, state_dir: str) -> DataFrame:
    """The profile of every column after every period, read from the state alone."""
    quartiles = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("quantile_sketch", F.lit(p))).alias(name)
                 for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    return spark.read.parquet(state_dir).select(
        "period", "col_name", "n", "n_missing", F.coalesce(F.hll_sketch_estimate("distinct_sketch"), F.lit(0).cast("long")).alias("n_distinct"),
        "min_value", *quartiles, "max_value")
