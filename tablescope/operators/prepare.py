"""Feature preparation: reproducible splits, positions, scaling, class filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.operators.columns import col


def filter_by_label(df: DataFrame, label: str, value, cols: Sequence[str]) -> DataFrame:
    """The ``cols`` of the rows whose ``label`` equals ``value`` (null labels never match)."""
    return df.where(col(label) == F.lit(value)).select(*[col(c) for c in cols])


def hash_bucket(key: Column, seed: int = 42, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 from the first 8 hex digits of md5("<seed>:<key>").

    Depends only on the key, never on partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def split_random(df: DataFrame, key: str, test: float = 0.3, seed: int = 42, name: str = "split") -> DataFrame:
    """Add ``split`` = ``test`` for about ``test`` of the keys, else ``train``, reproducibly."""
    return df.withColumn(name, F.when(hash_bucket(col(key), seed) < int(round(test * 100)), "test")
                         .otherwise("train"))


def split_ordered(df: DataFrame, order_by: str, n_train: int = 100, name: str = "split") -> DataFrame:
    """Add ``split``: the first ``n_train`` rows by a unique key are ``train``, the rest ``test``.

    The n-th key comes from a top-n (a per-partition top-n and one small merge)
    and is used as a scalar, so the split itself is a narrow projection.
    """
    nth = df.select(col(order_by)).orderBy(col(order_by)).limit(n_train).agg(F.max(col(order_by))).scalar()
    return df.withColumn(name, F.when(col(order_by) <= nth, "train").otherwise("test"))


def _scaled(x: Column, mean: Column, sd: Column) -> Column:
    return F.when(sd == 0, F.lit(0.0)).otherwise((x - mean) / sd)


def standard_scale(df: DataFrame, cols: Sequence[str], by: str | None = None,
                   fit_on: DataFrame | None = None) -> DataFrame:
    """Replace each of ``cols`` by (x - mean) / population sd; constant columns become 0.

    ``by`` fits separately within each value of that column (e.g. per split);
    ``fit_on`` takes the statistics from another table (e.g. the training rows)
    and applies them to every row of ``df``.
    """
    cols = list(cols)
    src = df if fit_on is None else fit_on
    aggs = [f(col(c)).alias(f"_{n}{i}") for i, c in enumerate(cols)
            for f, n in ((F.avg, "m"), (F.stddev_pop, "s"))]
    other = [col(c) for c in df.columns if c not in cols]
    if by is not None and fit_on is None:
        stats = src.groupBy(col(by)).agg(*aggs)
        # One row per value of ``by``: a split or class column, so small.
        joined = df.join(F.broadcast(stats), by)
        return joined.select(*[col(c) if c not in cols else
                               _scaled(col(c), F.col(f"_m{cols.index(c)}"), F.col(f"_s{cols.index(c)}")).alias(c)
                               for c in df.columns])
    # 2 numbers per column: fetched once and inlined as literals.
    stats = src.agg(*aggs).first()
    return df.select(*[col(c) if c not in cols else
                       _scaled(col(c), F.lit(stats[f"_m{cols.index(c)}"]).cast("double"),
                               F.lit(stats[f"_s{cols.index(c)}"]).cast("double")).alias(c)
                       for c in df.columns])


def dense_index(df: DataFrame, order_by: str, name: str = "position", buckets: int | None = None) -> DataFrame:
    """Add a 1-based dense position in ascending order of a unique sortable key.

    Keys are cut into ``buckets`` ranges at approximate quantiles (computed once,
    as a scalar). Each range is numbered by a window of its own, and the counts of
    earlier ranges are added, so no step puts the whole table in one task.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    key = col(order_by)
    probs = [i / buckets for i in range(1, buckets)]
    # Range bounds: buckets - 1 values, computed once so every branch sees the same cut.
    cuts = []
    if probs:
        cuts = df.select(F.percentile_approx(key, probs, 10000).alias("c")).first()["c"] or []
    lits = F.array(*[F.lit(c) for c in sorted(set(cuts))]) if cuts else None
    bucket = (F.size(F.filter(lits, lambda c: c < key)) if lits is not None else F.lit(0)).alias("_b")
    tagged = df.select("*", bucket)
    counts = tagged.groupBy("_b").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_b", (F.sum("_cnt").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    w = Window.partitionBy("_b").orderBy(key)
    numbered = tagged.withColumn("_rn", F.row_number().over(w))
    # One row per bucket: bounded by the bucket count.
    return numbered.join(F.broadcast(offsets), "_b").select(
        *[col(c) for c in df.columns],
        (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rn")).cast("long").alias(name))


def zip_by_position(left: DataFrame, right: DataFrame, left_order: str, right_order: str,
                    name: str = "position") -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th of ``right``, each in its own key order.

    The shorter side sets the length; extra rows of the longer side are dropped.
    """
    li = dense_index(left, left_order, name)
    ri = dense_index(right, right_order, name)
    return li.join(ri, name, "inner")
