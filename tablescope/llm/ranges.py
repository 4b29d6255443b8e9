"""Positions and running totals in a global order, without one task that sees every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.workspace import stored


def numbered(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 0-based position in the order given by ``order``; rows that tie are numbered in any order.

    Rows are cut into ranges of the order and stored, so that every later step sees the
    same cut. Each range is numbered on its own; a table of one row per range says how many
    rows come before it.
    """
    ranged = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = (ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
              .select("_range", F.coalesce(F.sum("_rows").over(
                  Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    # One row per range, so its size is bounded by the number of shuffle partitions.
    return (ranged.withColumn("_within", within).join(F.broadcast(before), "_range")
            .withColumn(name, F.col("_before") + F.col("_within") - 1)
            .drop("_range", "_before", "_within"))
