"""Boosted regression trees, grown from histograms that tasks build and Spark merges.

Features are cut into bins once. Rows with the same bins can't be told apart by any tree, so
they become one row with their number and the sum of their targets; all later passes read
only these. A level of a tree takes one pass: every task adds up its rows per node, feature
and bin, and the merged sums, whose number depends on the settings alone, decide the splits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.operators.columns import col
from tablescope.workspace import stored


@dataclass
class Tree:
    """Nodes in heap order: node n leads to 2n, or to 2n + 1 if bin ``feature[n]`` lies above ``cut[n]``."""

    depth: int
    feature: list[int]
    cut: list[int]
    value: list[float] = field(default_factory=list)

    def node(self, bins: Column, depth: int) -> Column:
        """The node that a row reaches after ``depth`` levels."""
        if not depth:
            return F.lit(1)
        feature, cut = F.lit(self.feature), F.lit(self.cut)
        return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(1), lambda n, _: (
            2 * n + (F.get(bins, F.get(feature, n)) > F.get(cut, n)).cast("int")))


@dataclass
class BoostedTrees:
    """``base`` plus the values of the leaves that a row reaches in every tree."""

    features: list[str]
    edges: list[list[float]]
    base: float = 0.0
    trees: list[Tree] = field(default_factory=list)

    def bins(self) -> Column:
        """The bin of every feature: how many edges lie below it. Nulls go to the first bin."""
        def below(edges: list[float], value: Column) -> Column:
            return F.size(F.filter(F.lit(edges), lambda e: e < value)) if edges else F.lit(0)

        return F.array(*[below(edges, col(name)) for name, edges in zip(self.features, self.edges)])

    def of_bins(self, bins: Column) -> Column:
        total = F.lit(self.base)
        for tree in self.trees:
            total = total + F.get(F.lit(tree.value), tree.node(bins, tree.depth) - (1 << tree.depth))
        return total

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        return df.withColumn("_bins", self.bins()).withColumn(name, self.of_bins(F.col("_bins"))).drop("_bins")


def bin_edges(df: DataFrame, features: Sequence[str], bins: int) -> list[list[float]]:
    """Edges between bins: half by rank and half evenly spaced, as most rows may share one value."""
    ranks = [i / (bins // 2) for i in range(1, bins // 2)]
    found = df.agg(*[F.struct(F.percentile_approx(col(c).cast("double"), ranks, 1000).alias("ranked"),
                              F.min(col(c)).cast("double").alias("low"), F.max(col(c)).cast("double").alias("high"))
                     for c in features]).first()
    return [sorted({*f.ranked, *np.linspace(f.low, f.high, bins // 2 + 1)[:-1].tolist()} - {f.high}) if f.ranked else []
            for f in found]


def _best_split(sums: np.ndarray, counts: np.ndarray, least: int) -> tuple[int, int] | None:
    """Feature and last bin on the left of the split that lowers the squared error most, or null.

    Both arrays hold one row per feature and one column per bin; each side needs ``least`` rows.
    """
    left, n_left = sums.cumsum(1), counts.cumsum(1)
    right, n_right = left[:, -1:] - left, n_left[:, -1:] - n_left
    allowed = (n_left >= least) & (n_right >= least)
    if not allowed.any():
        return None
    gain = np.where(allowed, left**2 / np.maximum(n_left, 1) + right**2 / np.maximum(n_right, 1), -np.inf)
    feature, cut = np.unravel_index(gain.argmax(), gain.shape)
    return int(feature), int(cut)


def fit(df: DataFrame, features: Sequence[str], target: str, trees: int = 3, depth: int = 4, bins: int = 16,
        rate: float = 0.7, least: int = 20) -> BoostedTrees:
    """Learn to predict ``target``, a finite number, with the least squared error.

    Each tree corrects those before it by ``rate`` of what remains. Leaves hold ``least`` rows or more.
    Without rows, the model predicts 0.
    """
    model = BoostedTrees(list(features), bin_edges(df, features, bins))
    cells = stored(df.groupBy(model.bins().alias("bins")).agg(F.count(F.lit(1)).alias("n"), F.sum(col(target)).alias("total")))
    model.base = cells.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    width = max(map(len, model.edges), default=0) + 1
    for _ in range(trees):
        rest = stored(cells.withColumn("rest", F.col("total") - F.col("n") * model.of_bins(F.col("bins"))).drop("total"))
        tree = Tree(depth, [0] * (1 << depth), [width] * (1 << depth))  # no bin lies above this cut
        for level in range(depth):
            sums, counts = np.zeros((2, 1 << level, len(features), width))
            # The node comes first, or it would be worked out again for every feature.
            merged = (rest.select(tree.node(F.col("bins"), level).alias("node"), "rest", "n", "bins")
                      .select("node", "rest", "n", F.posexplode("bins").alias("feature", "bin"))
                      .groupBy("node", "feature", "bin").agg(F.sum("rest").alias("rest"), F.sum("n").alias("n")))
            for r in merged.collect():
                at = r.node - (1 << level), r.feature, r.bin
                sums[at], counts[at] = r.rest, r.n
            for node in range(1 << level):
                if split := _best_split(sums[node], counts[node], least):
                    tree.feature[node + (1 << level)], tree.cut[node + (1 << level)] = split
        tree.value = [0.0] * (1 << depth)
        leaves = rest.groupBy(tree.node(F.col("bins"), depth).alias("node")).agg((F.sum("rest") / F.sum("n")).alias("mean"))
        for r in leaves.collect():
            tree.value[r.node - (1 << depth)] = rate * r.mean
        model.trees.append(tree)
    return model
