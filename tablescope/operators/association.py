"""Association between categorical columns: chi-squared and Cramér's V of every pair."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.operators.columns import col


def association(df: DataFrame, cols: Sequence[str], missing: Sequence[str] = ()) -> DataFrame:
    """``(question_a, question_b, n, chi2, dof, cramers_v)`` for every pair of text columns.

    Only rows with both answers count; null and the texts in ``missing`` are no answers. One scan
    and one grouped count give the cross tables of all pairs; what follows works on their cells.
    The last three columns are null where a question has fewer than two different answers.
    """
    answers = [F.when(~col(c).isin(*missing), col(c)) if missing else col(c) for c in cols]
    cells = [F.struct(F.lit(i).alias("pair"), answers[a].alias("a"), answers[b].alias("b"))
             for i, (a, b) in enumerate(combinations(range(len(cols)), 2))]
    counts = (df.select(F.explode(F.array(*cells)).alias("c")).select("c.*").filter("a is not null and b is not null")
              .groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("seen")))
    totals = {name: F.sum("seen").over(Window.partitionBy("pair", *by)) for name, by in
              (("n", []), ("of_a", ["a"]), ("of_b", ["b"]))}
    expected = F.col("of_a") * F.col("of_b") / F.col("n")
    # Empty cells add what is expected of them: all of n but the expectations of the cells seen.
    chi2 = F.sum((F.col("seen") - expected) * (F.col("seen") - expected) / expected) + F.first("n") - F.sum(expected)
    tables = counts.withColumns(totals).groupBy("pair").agg(
        F.first("n").alias("n"), F.greatest(chi2, F.lit(0.0)).alias("chi2"),
        (F.count_distinct("a") - 1).alias("r"), (F.count_distinct("b") - 1).alias("c"))
    names = df.sparkSession.createDataFrame([(i, a, b) for i, (a, b) in enumerate(combinations(cols, 2))],
                                            "pair int, question_a string, question_b string")
    enough = F.least("r", "c") >= 1
    return names.join(tables, "pair", "left").select(
        "question_a", "question_b", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.when(enough, F.col("chi2")).alias("chi2"),
        F.when(enough, F.col("r") * F.col("c")).cast("int").alias("dof"),
        F.when(enough, F.sqrt(F.col("chi2") / (F.col("n") * F.least("r", "c")))).alias("cramers_v"))
