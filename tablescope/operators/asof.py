"""As-of join: each row meets the latest earlier row of its group in another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.operators.columns import col
from tablescope.workspace import stored


def latest_before(left: DataFrame, right: DataFrame, by: Sequence[str], on: str, values: Sequence[str],
                  prefix: str = "last_") -> DataFrame:
    """``left`` with the ``on`` and ``values`` of the latest row of ``right`` that has the same ``by`` and a smaller ``on``.

    The added columns start with ``prefix`` and are null where there is no such row, or where ``on`` is null. ``right`` has one
    row per ``by`` and ``on``; nulls in ``by`` are equal.

    Only the distinct keys of ``left`` are looked up. Both tables' keys are cut into ranges of their joint order, so a
    group with very many of them is spread over tasks. In each range the latest value is carried along; a table with one row per
    range and group hands on the value with which the group leaves earlier ranges.
    """
    group = F.struct(*map(col, by)).alias("_group")
    held = F.struct(col(on).alias("_on"), *map(col, values))
    keys = left.filter(col(on).isNotNull()).select(group, col(on).alias("_at"), F.lit(0).alias("_side")).distinct()
    found = right.filter(col(on).isNotNull()).select(group, col(on).alias("_at"), F.lit(1).alias("_side"), held.alias("_held"))
    # At equal places, keys stand before values, so that a value never meets its own place.
    both = stored(keys.unionByName(found, allowMissingColumns=True).repartitionByRange("_group", "_at", "_side")
                  .withColumn("_range", F.spark_partition_id()))
    along = Window.partitionBy("_range", "_group").orderBy("_at", "_side")
    leaving = both.groupBy("_group", "_range").agg(F.max_by("_held", F.when(F.col("_held").isNotNull(), F.col("_at"))).alias("_leaving"))
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    entering = leaving.select("_group", "_range", F.last("_leaving", ignorenulls=True).over(earlier).alias("_entering"))
    latest = (both.withColumn("_latest", F.last("_held", ignorenulls=True).over(along)).filter("_side = 0")
              .join(entering, ["_group", "_range"]).select("_group", "_at", F.coalesce("_latest", "_entering").alias("_latest")))
    # There can be nearly as many keys as rows, too many to copy for hot keys; adaptive execution splits those.
    joined = left.withColumns({"_group": group, "_at": col(on)}).join(stored(latest), ["_group", "_at"], "left")
    return joined.select(*[joined[c] if "." not in c else col(c) for c in left.columns], F.col("_latest._on").alias(f"{prefix}{on}"),
                         *[F.col("_latest").getField(v).alias(f"{prefix}{v}") for v in values])
