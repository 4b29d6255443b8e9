"""Names that differ by one letter, found by what is left when a letter is deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.workspace import stored


def likely_names(names: DataFrame) -> DataFrame:
    """``names`` (distinct ``name``, ``n``) with ``likely``: the most frequent name one letter away, if more frequent than the name.

    One letter away means to insert, delete or replace exactly one code point. Of equally frequent
    names, the first in code point order counts.

    Names that differ by a replaced letter have the same rest after deleting that place; a longer name
    has the shorter one as such a rest. As only the most frequent name of each rest matters, no pairs are made.
    """
    place = F.explode(F.sequence(F.lit(1), F.char_length("name"))).alias("place")
    rests = stored(names.filter("name <> ''").select("name", "n", place).select(
        "name", "n", "place", F.concat(F.expr("left(name, place - 1)"), F.expr("substring(name, place + 1)")).alias("rest")))
    rank = F.struct((-F.col("n")).alias("less"), F.col("name").alias("likely"))
    replaced = rests.groupBy("place", "rest").agg(F.min(rank).alias("best"))
    longer = rests.groupBy(F.col("rest").alias("name")).agg(F.min(rank).alias("best"))
    shorter = names.select(F.col("name").alias("rest"), rank.alias("best"))
    close = (rests.join(replaced, ["place", "rest"]).select("name", "best")
             .union(rests.join(shorter, "rest").select("name", "best"))
             .union(longer.select("name", "best")))
    likely = names.join(close, "name").filter("-best.less > n").groupBy("name").agg(F.min("best").alias("best"))
    return names.join(likely, "name", "left").select("name", "n", F.col("best.likely").alias("likely"))
