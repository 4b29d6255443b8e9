"""K-means over TF-IDF vectors, centroid summaries and nearest-centroid assignment.

Documents and centroids are tables in long form, ``(id, term, weight)`` and ``(cluster, term,
weight)``. While k-means runs, documents stay where they are, each with all its terms in one row, and only centroids and
the sums of each task's documents move. If centroids are too large for that, terms of single documents, which are most of a
large vocabulary, are left to their documents. If that isn't enough, centroids are compared by a join on term.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.operators.columns import col
from tablescope.operators.joins import join_model
from tablescope.workspace import stored

# Scores of unit vectors that differ by less count as equal.
SAME_DISTANCE = 1e-9
# Centroids with up to so many weights together (32 MB) travel to the tasks.
CARRIED_WEIGHTS = 1 << 22
# So many terms travel to documents; beyond that, documents' weights are sent to the terms.
CARRIED_TERMS = 1 << 17
# A term that weighs less in all centroids is rare. In a mean of unit vectors, few terms weigh more.
RARE_WEIGHT = 1e-4


def _nearest(weights: DataFrame, members: DataFrame, centroids: DataFrame, id_col: str, k: int) -> DataFrame:
    """``members`` with the ``cluster`` of the nearest centroid; near-equal distances go to the smaller one.

    |x - c|^2 falls with x.c - |c|^2 / 2, so a document needs only its terms' products.
    """
    by_term = centroids.groupBy("term").agg(*[
        F.sum(F.when(F.col("cluster") == i, F.col("weight")).otherwise(0.0)).alias(f"_c{i}") for i in range(k)])
    norms = centroids.agg(*[F.coalesce(F.sum(F.when(F.col("cluster") == i, F.col("weight") * F.col("weight"))), F.lit(0.0))
                            .alias(f"_n{i}") for i in range(k)]).first()
    products = join_model(weights, by_term, "term").groupBy(col(id_col)).agg(*[
        F.sum(F.col("weight") * F.col(f"_c{i}")).alias(f"_d{i}") for i in range(k)])
    scores = F.array(*[F.coalesce(F.col(f"_d{i}"), F.lit(0.0)) - norms[i] / 2 for i in range(k)])
    best = F.array_position(F.transform(scores, lambda s: s >= F.array_max(scores) - SAME_DISTANCE), F.lit(True))
    return members.join(products, id_col, "left").select(*map(col, members.columns), (best - 1).cast("int").alias("cluster"))


def kmeans_fit(weights: DataFrame, members: DataFrame, id_col: str, k: int = 2, max_iter: int = 100, seed: int = 42,
               tries: int = 10) -> tuple[DataFrame, DataFrame]:
    """Euclidean k-means on TF-IDF weights: converged centroids and the cluster of every member.

    ``weights`` is ``(id, term, weight)`` and ``members`` has every document's id, those
    without terms included. A run starts from ``k`` documents picked by
    hash of ``seed`` and id, and ends when no document changes its cluster. If a cluster runs empty or
    ``max_iter`` rounds aren't enough, another start is tried. Clusters are numbered by their
    smallest id. Returns ``(cluster, term, weight)`` and ``(id, cluster)``.
    """
    return KMeans(weights, members, id_col, k).fit(max_iter, seed, tries)


class KMeans:
    """Documents made ready once for any number of runs, each as in :func:`kmeans_fit`."""

    def __init__(self, weights: DataFrame, members: DataFrame, id_col: str, k: int = 2):
        self.weights, self.members, self.id_col, self.k = stored(weights), stored(members.select(col(id_col))), id_col, k
        terms = stored(self.weights.groupBy("term").agg(F.count(F.lit(1)).alias("n")))
        shared, everything = terms.filter("n > 1"), terms.count() <= min(CARRIED_TERMS, CARRIED_WEIGHTS // k)
        packs = everything or shared.count() * k <= CARRIED_WEIGHTS
        self.packed = PackedDocuments(self.weights, self.members, terms if everything else shared, id_col, k) if packs else None

    def fit(self, max_iter: int = 100, seed: int = 42, tries: int = 10) -> tuple[DataFrame, DataFrame]:
        weights, members, id_col, k, packed = self.weights, self.members, self.id_col, self.k, self.packed
        ids = packed.rows.select(F.col("id").alias(id_col)) if packed else weights.select(col(id_col)).distinct()
        for start in range(tries):
            drawn = ids.orderBy(F.xxhash64(F.lit(seed), F.lit(start), col(id_col)), col(id_col)).limit(k)
            if packed:
                if (found := packed.converged(drawn, max_iter)) is not None:
                    assigned = packed.assigned(found)
                    return _by_first_member(packed.as_table(found, assigned), assigned, id_col)
                if not packed.has_own:
                    continue
            first = stored(drawn.select(col(id_col), (F.row_number().over(Window.orderBy(col(id_col))) - 1).alias("cluster")))
            centroids = weights.join(first, id_col).select("cluster", "term", "weight")
            before = members.withColumn("cluster", F.lit(-1))
            for _ in range(max_iter):
                now = _nearest(weights, before.withColumnRenamed("cluster", "_was"), centroids, id_col, k)
                now = stored(now.withColumn("_moved", F.col("cluster") != F.col("_was")).drop("_was"))
                moved, found = now.agg(F.count_if("_moved"), F.count_distinct("cluster")).first()
                now = now.drop("_moved")
                if found < k:
                    break
                if not moved:
                    return _by_first_member(centroids, now, id_col)
                centroids, before = stored(mean_centroids(weights, now, id_col, "cluster")), now
        raise ValueError(f"no start of {tries} led to {k} clusters that hold still")


@dataclass
class Round:
    """Centroids over numbered terms, and what the terms of single documents add: the size and ``own`` sum of each cluster."""

    centroids: np.ndarray
    sizes: np.ndarray
    own: np.ndarray

    def norms(self) -> np.ndarray:
        return (self.centroids ** 2).sum(axis=1) + self.own / self.sizes ** 2


class PackedDocuments:
    """One row per document with terms, whose terms are numbers into dense centroids.

    ``terms`` may leave out those of a single document. Such a term weighs w / size in the centroid of its document's cluster and
    nothing elsewhere, so a document's sum of w * w, ``own``, says all about them. Their effect depends on where the document was
    before. So the clusters settle without these terms first. Then they take part, and the few rounds that follow are gone through anew
    in each pass.
    """

    def __init__(self, weights: DataFrame, members: DataFrame, terms: DataFrame, id_col: str, k: int):
        self.id_col, self.k, self.members, self.weights = id_col, k, members, weights
        self.terms = stored(terms.select("term", (F.row_number().over(Window.orderBy("term")) - 1).alias("number")))
        self.size = self.terms.count()
        self.sent = F.broadcast(self.terms) if self.size <= CARRIED_TERMS else self.terms
        numbered, weight = F.col("number").isNotNull(), F.col("weight")
        self.rows = stored(weights.join(self.sent, "term", "left").groupBy(col(id_col).alias("id")).agg(
            F.collect_list("number").alias("numbers"), F.collect_list(F.when(numbered, weight)).alias("weights"),
            F.sum(F.when(numbered, 0.0).otherwise(weight * weight)).alias("own")))
        n_rows, own = self.rows.agg(F.count(F.lit(1)), F.sum("own")).first()
        self.without_terms, self.has_own = members.count() - n_rows, bool(own)

    def converged(self, drawn: DataFrame, max_iter: int) -> list[Round] | None:
        """Rounds from the ``drawn`` documents on to centroids at the means of their documents; None if one runs empty or they don't settle."""
        first = self.rows.join(drawn.select(col(self.id_col).alias("id")), "id").orderBy("id").collect()
        if len(first) < self.k:
            return None
        start = np.zeros((self.k, self.size))
        for i, row in enumerate(first):
            start[i, row["numbers"]] = row["weights"]
        now, before, settled = [Round(start, np.ones(self.k), np.zeros(self.k))], None, False
        for _ in range(max_iter):
            sums, sizes, own, moved = self.sums(now, before)
            if not sizes.all():
                return None
            if before is not None and not moved:
                if settled or not self.has_own:
                    return now
                settled = True
            following = Round(sums / sizes[:, None], sizes, own if settled else np.zeros(self.k))
            now, before = [*now, following] if settled else [following], now
        return None

    def sums(self, rounds: list[Round], before: list[Round] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """The sum, number and ``own`` of each cluster's documents, and how many were in another cluster ``before``."""
        k, size = self.k, self.size

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(k * size + 2 * k + 1)
            for batch in batches:
                if batch.num_rows:
                    cluster = nearest(batch, rounds)
                    lengths, numbers, weights = _entries(batch)
                    total[:k * size] += np.bincount(np.repeat(cluster, lengths) * size + numbers, weights, k * size)
                    total[k * size:-k - 1] += np.bincount(cluster, minlength=k)
                    total[-k - 1:-1] += np.bincount(cluster, batch.column("own").to_numpy(), k)
                    total[-1] += 0 if before is None else (cluster != nearest(batch, before)).sum()
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "total"])

        found = self.rows.mapInArrow(add, "at bigint, total double").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros(k * size + 2 * k + 1)
        total[found.column("at").to_numpy()] = found.column("total").to_numpy()
        sizes = total[k * size:-k - 1]
        sizes[self.of_zero(rounds)] += self.without_terms
        return total[:k * size].reshape(k, size), sizes, total[-k - 1:-1], int(total[-1])

    @staticmethod
    def of_zero(rounds: list[Round]) -> int:
        """The cluster of documents without terms."""
        return int(_first_best(-rounds[-1].norms()[None] / 2)[0])

    def assigned(self, rounds: list[Round]) -> DataFrame:
        """Every member's cluster."""
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(nearest(batch, rounds), pa.int32())], ["id", "cluster"])

        found = self.rows.mapInArrow(assign, f"id {self.rows.schema['id'].dataType.simpleString()}, cluster int")
        return stored(self.members.join(found.withColumnRenamed("id", self.id_col), self.id_col, "left").select(
            col(self.id_col), F.coalesce("cluster", F.lit(self.of_zero(rounds))).alias("cluster")))

    def as_table(self, rounds: list[Round], assigned: DataFrame) -> DataFrame:
        """``(cluster, term, weight)`` of the weights that aren't zero."""
        centroids, sizes = rounds[-1].centroids, rounds[-1].sizes
        cluster, number = np.nonzero(centroids)
        table = pa.table({"cluster": pa.array(cluster, pa.int32()), "number": pa.array(number, pa.int32()), "weight": centroids[cluster, number]})
        shared = self.terms.sparkSession.createDataFrame(table).join(self.terms, "number").select("cluster", "term", "weight")
        if not self.has_own:
            return shared
        size = F.element_at(F.array(*map(F.lit, sizes.tolist())), F.col("cluster") + 1)
        single = self.weights.join(self.sent, "term", "left_anti").join(assigned, self.id_col)
        return shared.union(single.select("cluster", "term", F.col("weight") / size))


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    numbers = batch.column("numbers")
    return numbers.value_lengths().to_numpy(), numbers.flatten().to_numpy(), batch.column("weights").flatten().to_numpy()


def _first_best(scores: np.ndarray) -> np.ndarray:
    return (scores >= scores.max(axis=1, keepdims=True) - SAME_DISTANCE).argmax(axis=1)


def nearest(batch: pa.RecordBatch, rounds: list[Round]) -> np.ndarray:
    """The nearest centroid of packed documents after all ``rounds``; near-equal distances go to the smaller one."""
    lengths, numbers, weights = _entries(batch)
    row, own, cluster = np.arange(len(lengths)), batch.column("own").to_numpy(), None
    entry = np.repeat(row, lengths)
    for step in rounds:
        scores = np.stack([np.bincount(entry, c[numbers] * weights, len(row)) for c in step.centroids], axis=1) - step.norms() / 2
        if cluster is not None:
            scores[row, cluster] += own / step.sizes[cluster]
        cluster = _first_best(scores)
    return cluster


def _by_first_member(centroids: DataFrame, assigned: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Number clusters by their smallest id."""
    first = assigned.groupBy("cluster").agg(F.min(col(id_col)).alias("_first"))
    number = stored(first.select("cluster", (F.row_number().over(Window.orderBy("_first")) - 1).cast("int").alias("_number")))
    return tuple(df.join(number, "cluster").withColumn("cluster", F.col("_number")).select(*df.columns)
                 for df in (centroids.where("weight <> 0"), assigned))


def mean_centroids(weights: DataFrame, members: DataFrame, id_col: str, group: str) -> DataFrame:
    """Mean TF-IDF vector of each group ``(cluster, term, weight)``, zero vectors included.

    ``weights`` is ``(id, term, weight)``; ``members`` maps every document id to its
    group, including documents without any weight row.
    """
    sizes = members.groupBy(col(group).alias("cluster")).agg(F.count(F.lit(1)).alias("_size"))
    sums = weights.join(members.select(col(id_col), col(group).alias("cluster")), id_col) \
        .groupBy("cluster", "term").agg(F.sum("weight").alias("_sum"))
    return sums.join(F.broadcast(sizes), "cluster").select(
        F.col("cluster").cast("int").alias("cluster"), "term", (F.col("_sum") / F.col("_size")).alias("weight"))


def cluster_top_terms(centroids: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` heaviest non-zero terms per cluster ``(cluster, rank, term, weight)``, ties by term."""
    w = Window.partitionBy("cluster").orderBy(F.col("weight").desc(), F.col("term").asc())
    return centroids.where(F.col("weight") != 0).withColumn("rank", F.row_number().over(w).cast("int")) \
        .where(F.col("rank") <= n).select("cluster", "rank", "term", "weight")


def assign_cluster(centroids: DataFrame, weights: DataFrame, docs: DataFrame, id_col: str,
                   rel_tol: float = 1e-9) -> DataFrame:
    """Nearest centroid ``(id, cluster, distance)`` for every document of ``docs``.

    distance^2 = |x|^2 - 2 x.c + |c|^2, with x.c from a join on term. Documents
    with no weight rows are the zero vector. Distances within ``rel_tol``
    relative are tied and go to the smaller cluster.
    """
    norms = centroids.groupBy("cluster").agg(F.sum(F.col("weight") * F.col("weight")).alias("_cc"))
    clusters = norms.select(F.collect_list("cluster")).scalar()
    dots = join_model(weights, centroids.select("cluster", "term", F.col("weight").alias("_cw")), "term",
                      hot=F.col("_cw") > RARE_WEIGHT) \
        .groupBy(col(id_col), "cluster").agg(F.sum(F.col("weight") * F.col("_cw")).alias("_dot"))
    xx = weights.groupBy(col(id_col)).agg(F.sum(F.col("weight") * F.col("weight")).alias("_xx"))
    pairs = docs.select(col(id_col)).join(xx, id_col, "left") \
        .select(col(id_col), F.coalesce("_xx", F.lit(0.0)).alias("_xx"), F.explode(clusters).alias("cluster"))
    # One row per cluster: tiny, so broadcast.
    dist = pairs.join(F.broadcast(norms), "cluster").join(dots, [id_col, "cluster"], "left").select(
        col(id_col), "cluster",
        F.sqrt(F.greatest(F.lit(0.0), F.col("_xx") - 2 * F.coalesce("_dot", F.lit(0.0)) + F.col("_cc")))
        .alias("distance"))
    best = dist.groupBy(col(id_col)).agg(F.min("distance").alias("_best"),
                                         F.collect_list(F.struct("distance", "cluster")).alias("_all"))
    tol = F.lit(rel_tol) * F.abs(F.col("_best"))
    winners = F.filter("_all", lambda s: s["distance"] <= F.col("_best") + tol)
    return best.select(col(id_col), F.array_min(F.transform(winners, lambda s: s["cluster"])).alias("cluster"),
                       F.col("_best").alias("distance"))
