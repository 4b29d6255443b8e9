"""Mix the sources of a corpus to target weights by repeating or thinning out their documents.

A source's documents are taken ``rate`` = target / size times: each document ``floor(rate)``
times, and once more if a draw made from its id and text falls below the fraction. The
same documents therefore give the same mix again, in any order and on any cluster.

Sizes are words: runs of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Null texts have size 0. Null is a source like any other. A
document without words is taken at its source's rate too. Rows that repeat are drawn alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.llm.ranges import numbered
from tablescope.operators.columns import col
from tablescope.workspace import stored

# Up to so many sources are sent to every executor (about 10 MB); beyond it they are shuffled.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]++")).cast("long")


def source_sizes(docs: DataFrame) -> DataFrame:
    """Words per source: ``source``, ``source_size``."""
    return docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))


def cycled_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Give the sources, by code point and null last, the weights of ``cycle`` in turn."""
    placed = numbered(sources, [F.col("source").asc_nulls_last()], "_place")
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return placed.withColumn("weight", F.get(weights, (F.col("_place") % len(cycle)).cast("int"))).drop("_place")


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: ``share`` of all words dealt out by ``weight``, no source above ``most`` times its size.

    What a full source can't take goes to the others by weight. A source's target is
    therefore min(most * size, level * weight) for one common level. The level is raised
    until no further source is full; each step is one aggregate that returns four numbers.
    """
    full_at = F.col("source_size") * F.lit(float(most))
    level, full = 0.0, -1
    while True:
        over = F.col("weight") * F.lit(level) > full_at
        row = sources.agg(F.sum("source_size").alias("size"), F.sum(F.when(over, full_at)).alias("kept"),
                          F.sum(F.when(~over, F.col("weight"))).alias("weight"),
                          F.count(F.when(over, 1)).alias("full")).first()
        if row["full"] == full or not row["weight"]:
            break
        full = row["full"]
        level = (row["size"] * share - (row["kept"] or 0.0)) / row["weight"]
    if not row["weight"]:
        return sources.withColumn("target", full_at)
    return sources.withColumn("target", F.least(full_at, F.col("weight") * F.lit(level)))


def mix_plan(docs: DataFrame, cycle: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
             seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``, ``row``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``row`` holds the whole document row,
    so columns of any name can come along; it costs nothing where it isn't used.
    """
    targets = source_targets(stored(cycled_weights(stored(source_sizes(docs)), cycle)), share, most)
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    drawn = docs.select(
        "doc_id", F.col("source").alias("from"), word_count(F.col("text")).alias("size"),
        (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 11)
         / F.lit(float(1 << 53))).alias("draw"),
        F.struct(*map(col, docs.columns)).alias("row"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("int")
    return (drawn.join(targets, F.col("from").eqNullSafe(F.col("source")))
            .select("doc_id", "size", "source_size", "target", copies.cast("int").alias("copies"), "row"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document row as often as ``mix_plan`` takes it, with the columns of ``docs``."""
    plan = mix_plan(docs, **options).filter("copies > 0")
    return plan.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).select("row.*")
