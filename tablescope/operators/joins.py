"""Joining a large table to a model-sized table that has few rows per key.

Document terms meet per-term model rows (likelihoods, IDF weights, centroid weights), and
rows meet the figures of their group. A common term or a large shop can hold a large share of
all rows, so a plain shuffle join would send that share to one task. Here each task's rows of
the large side go to one of ``salts`` copies of the small side, so a hot key is spread over as
many tasks, also if all its rows are equal. If it is known which keys can be hot, only those are copied, as
a large vocabulary consists mostly of rare terms. Where the small side turns out to be tiny, adaptive execution
broadcasts it instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16


def join_model(big: DataFrame, small: DataFrame, keys: Sequence[str] | str, how: str = "inner",
               salts: int = DEFAULT_SALTS, hot: Column | None = None) -> DataFrame:
    """``big.join(small, keys, how)`` that stays balanced when a key is hot.

    ``how`` is ``inner``, ``left`` or ``left_semi``. The salt is the number of the row's
    partition, which stays the same if a lost task runs again. ``hot`` holds on rows of ``small`` whose keys may have
    a large share of ``big``; these keys must be few enough to travel to every task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    salt, last = F.spark_partition_id() % salts, F.lit(salts - 1)
    if hot is not None:
        marked = F.broadcast(small.filter(hot).select(*keys).distinct().withColumn("_hot", F.lit(True)))
        big, small = big.join(marked, keys, "left"), small.join(marked, keys, "left")
        salt, last = F.when(F.col("_hot"), salt).otherwise(0), F.when(F.col("_hot"), last).otherwise(0)
    salted = big.withColumn("_salt", salt).drop("_hot")
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), last))).drop("_hot")
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")
