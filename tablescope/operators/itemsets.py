"""Combinations of answers that many rows share, by frequent-pattern trees grown per answer.

Equal rows are counted first. The answers of a row are put in order of their frequency, and each answer gets the
more frequent ones before it as a branch. All branches of one answer form a group of their own, which
holds every combination that ends with it, so groups are mined apart. A group's size is bounded by the number of
different branches, not of rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.operators.columns import col
from tablescope.workspace import stored


class Tree:
    """Branches that share their beginnings; each node has a count, and each item the list of its nodes."""

    def __init__(self, branches: Iterator[tuple[Sequence[int], int]], least: int):
        branches = list(branches)
        totals: Counter[int] = Counter()
        for items, n in branches:
            for item in items:
                totals[item] += n
        self.totals = {item: n for item, n in totals.items() if n >= least}
        self.parents, self.items, self.counts, self.nodes = [0], [-1], [0], {}
        children: dict[tuple[int, int], int] = {}
        for items, n in branches:
            at = 0
            for item in items:
                if item in self.totals:
                    node = children.setdefault((at, item), len(self.items))
                    if node == len(self.items):
                        self.parents.append(at)
                        self.items.append(item)
                        self.counts.append(0)
                        self.nodes.setdefault(item, []).append(node)
                    self.counts[node] += n
                    at = node

    def branches(self, item: int) -> Iterator[tuple[list[int], int]]:
        """What stands above each node of an item."""
        for node in self.nodes[item]:
            path, at = [], self.parents[node]
            while at:
                path.append(self.items[at])
                at = self.parents[at]
            yield path[::-1], self.counts[node]


def grow(branches: Iterator[tuple[Sequence[int], int]], ending: tuple[int, ...], least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """All combinations that end with ``ending`` and stand in at least ``least`` rows, with their number of rows."""
    tree = Tree(branches, least)
    for item, n in tree.totals.items():
        yield (item, *ending), n
        yield from grow(tree.branches(item), (item, *ending), least)


def frequent_answers(df: DataFrame, columns: Sequence[str], missing: Sequence[str] = (), share: float = 0.02) -> DataFrame:
    """Combinations of answers to two or more of ``columns`` that at least ``share`` of all rows give.

    Each column holds its answer or null, ``n`` counts the rows, and ``lift`` compares it with chance among the rows that answer all
    of the combination's columns: ``n`` by the product of the answers' shares there. Null and ``missing`` texts are no answers.
    """
    given = [F.when(~col(c).isin(*missing), col(c)) if missing else col(c) for c in columns]
    rows = stored(df.select(*[g.cast("string").alias(f"a{i}") for i, g in enumerate(given)]).groupBy(
        *[f"a{i}" for i in range(len(columns))]).agg(F.count(F.lit(1)).alias("n")))
    least = rows.agg((F.sum("n") * share).alias("least")).first()["least"] or 0.0
    answers = F.array(*[F.struct(F.lit(i).alias("question"), F.col(f"a{i}").alias("answer")) for i in range(len(columns))])
    told = rows.select("n", F.filter(answers, lambda x: x["answer"].isNotNull()).alias("answers"))
    frequent = (told.select("n", F.explode("answers").alias("it")).groupBy("it").agg(F.sum("n").alias("total"))
                .filter(F.col("total") >= F.greatest(F.lit(least), F.lit(1))).orderBy(F.desc("total"), "it").collect())
    # At most 1/share answers a column are frequent; they are numbered from the most frequent one.
    known = [(r["it"]["question"], r["it"]["answer"], number) for number, r in enumerate(frequent)]
    if not known:
        known = [(-1, "", 0)]
    numbers = F.create_map(*[x for q, a, number in known for x in (F.concat(F.lit(f"{q} "), F.lit(a)), F.lit(number))])
    ranked = F.array_sort(F.array_compact(F.transform("answers", lambda x: F.try_element_at(
        numbers, F.concat(x["question"].cast("string"), F.lit(" "), x["answer"])))))
    items = told.select("n", ranked.alias("items"))
    branches = (items.select("n", "items", F.posexplode("items").alias("at", "item")).filter("at > 0")
                .groupBy("item", F.slice("items", F.lit(1), F.col("at")).alias("branch")).agg(F.sum("n").alias("n")))

    def mine(group: pd.DataFrame) -> pd.DataFrame:
        found = grow(zip(map(tuple, group["branch"]), group["n"].tolist()), (int(group["item"].iloc[0]),), max(least, 1))
        return pd.DataFrame([(list(combination), n) for combination, n in found], columns=["items", "n"])

    sets = stored(branches.groupBy("item").applyInPandas(mine, "items array<int>, n bigint"))
    return _with_lift(sets, told, known, columns)


def _with_lift(sets: DataFrame, told: DataFrame, known: list[tuple[int, str, int]], columns: Sequence[str]) -> DataFrame:
    """Turn numbers back into answers, and compare each combination with chance."""
    def bits(questions):
        return F.aggregate(questions, F.lit(0), lambda s, q: s.bitwiseOR(F.call_function("shiftleft", F.lit(1), q)))

    question = F.array(*[F.lit(q) for q, _, _ in known])
    answer = F.array(*[F.lit(a) for _, a, _ in known])
    it = F.transform("items", lambda i: F.struct(F.get(question, i).alias("question"), F.get(answer, i).alias("answer")))
    sets = sets.select(it.alias("them"), "n").withColumn("asked", bits(F.transform("them", lambda x: x["question"])))
    # How many rows answer a set of questions, and how many of those give each answer, by which questions rows answer.
    masks = told.withColumn("answered", bits(F.transform("answers", lambda x: x["question"])))
    per_mask = stored(masks.select("answered", "n", F.explode(F.array_append("answers", F.struct(
        F.lit(-1).alias("question"), F.lit("").alias("answer")))).alias("it")).groupBy("answered", "it").agg(F.sum("n").alias("n")))
    asked = sets.select("asked").distinct()
    # At most 2^columns sets of questions on both sides.
    pairs = per_mask.select("answered").distinct().withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit((1 << len(columns)) - 1)))).filter(
        F.col("answered").bitwiseAND(F.col("asked")) == F.col("asked")).join(asked, "asked")
    among = stored(per_mask.join(pairs, "answered").groupBy("asked", "it").agg(F.sum("n").alias("among")))
    whole = among.filter("it.question = -1").select("asked", F.col("among").alias("m"))
    each = (sets.withColumn("it", F.explode("them")).join(among, ["asked", "it"]).join(whole, "asked")
            .groupBy("them", "n", "m").agg(F.product(F.col("among") / F.col("m")).alias("chance")))

    def answer_to(i: int):
        return F.get(F.filter("them", lambda x: x["question"] == i), F.lit(0))["answer"]

    return each.select(*[answer_to(i).alias(c) for i, c in enumerate(columns)], "n", (F.col("n") / (F.col("m") * F.col("chance"))).alias("lift"))
