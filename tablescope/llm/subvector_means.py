"""Exact k-means over integer vectors, with distances shared between vectors by dictionaries of subvectors.

Vectors are cut into blocks of ``BLOCK`` components, and each part of the table keeps a dictionary of
the distinct subvectors of every block and, per vector, one code a block. Nothing is lost by it, as long
as components repeat. In each round a part works out the distance of every distinct subvector
to every centroid's block once; a vector's distance is the sum of those that its codes name. In the same
way a cluster's sum is its codes' counts times their subvectors. Only one row per cluster, component and
part leaves the tasks, and only the ``k`` centroids reach the driver.

Components count as ``floor(scale * x)``. All sums are exact at any size: where 64-bit integers could
overflow, a part goes on with unbounded ones, and sums travel in limbs of 40 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.workspace import stored

BLOCK = 2
# Vectors that share a dictionary; a part takes about 100 bytes a vector at 64 components.
PART_VECTORS = 1 << 16
# Sizes up to this keep every squared distance of up to 2^11 components within 64 bits.
SAFE = 1 << 25
LIMB_BITS = 40
LONGEST = 2**63 - 1


def usable(vectors: DataFrame, size: int) -> DataFrame:
    """Rows whose ``embedding`` has exactly ``size`` components, none of them null or non-finite."""
    return vectors.filter(F.coalesce(F.size("embedding") == size, F.lit(False)) & F.forall("embedding", lambda x: (
        x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))))


def whole_numbers(values: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of doubles, as 64-bit integers or, if some are too large, as Python's."""
    if not len(values) or np.abs(values).max() * scale < SAFE:
        return np.floor(values * scale).astype("i8")
    return np.array([int(x) * scale if abs(x) >= 2.0**52 else floor(x * scale) for x in values.ravel().tolist()],
                    object).reshape(values.shape)


def encode(vectors: np.ndarray, scale: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each block of components, its distinct subvectors and every vector's code."""
    small = np.abs(vectors) * scale < SAFE
    # Doubles that give the same whole numbers become equal; adding zero turns -0.0 into 0.0.
    vectors = np.where(small, np.floor(np.where(small, vectors, 0) * scale) / scale + 0.0, vectors)
    entries, codes = [], []
    for first in range(0, vectors.shape[1], BLOCK):
        part = np.ascontiguousarray(vectors[:, first:first + BLOCK])
        _, places, code = np.unique(part.view(f"V{part.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)
        entries.append(part[places])
        codes.append(code.ravel().astype("u4" if len(places) > 1 << 16 else "u2"))
    return entries, codes


class Part:
    """Some vectors as stored: ``entries`` and ``codes`` are joined bytes, ``sizes`` the dictionaries' lengths."""

    def __init__(self, row: dict, size: int, scale: int):
        self.ids, n = row["ids"], len(row["ids"])
        entries, codes, self.entries, self.codes = row["entries"], row["codes"], [], []
        at_entry = at_code = 0
        for first, count in zip(range(0, size, BLOCK), row["sizes"]):
            width, kind = min(BLOCK, size - first), np.dtype("u4" if count > 1 << 16 else "u2")
            values = np.frombuffer(entries, "f8", count * width, at_entry).reshape(count, width)
            self.entries.append(whole_numbers(values, scale))
            self.codes.append(np.frombuffer(codes, kind, n, at_code))
            at_entry, at_code = at_entry + count * width * 8, at_code + n * kind.itemsize

    def nearest(self, centroids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Every vector's nearest centroid, the first among equals, and its squared distance."""
        largest = max((abs(x) for c in centroids for x in c), default=0)
        exact = largest >= SAFE or any(e.dtype == object for e in self.entries)
        kind = object if exact else "i8"
        means = np.array(centroids, kind)
        total = np.zeros((len(self.ids), len(centroids)), kind)
        for b, (entries, codes) in enumerate(zip(self.entries, self.codes)):
            apart = entries.astype(kind)[:, None, :] - means[None, :, b * BLOCK:b * BLOCK + entries.shape[1]]
            total += (apart * apart).sum(axis=2)[codes]
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """Cluster, component and sum of its vectors; component -1 has their number."""
        for c, n in enumerate(np.bincount(cluster, minlength=k).tolist()):
            if n:
                yield c, -1, n
        for b, (entries, codes) in enumerate(zip(self.entries, self.codes)):
            counts = np.bincount(cluster * len(entries) + codes, minlength=k * len(entries)).reshape(k, -1)
            for c, row in enumerate((counts.astype(entries.dtype) @ entries).tolist()):
                yield from ((c, b * BLOCK + d, total) for d, total in enumerate(row) if total)


def limbs(value: int) -> Iterator[tuple[int, int]]:
    """Parts of an integer with their places; all but the last are from 0 to 2^40 - 1."""
    place = 0
    while not -1 << LIMB_BITS <= value < 1 << LIMB_BITS:
        yield place, value & (1 << LIMB_BITS) - 1
        value, place = value >> LIMB_BITS, place + 1
    yield place, value


class Clusters:
    """Vectors in parts, and centroids that move."""

    def __init__(self, vectors: DataFrame, id_column: str, size: int, scale: int):
        self.size, self.scale = size, scale
        self.id_type = vectors.schema[id_column].dataType.simpleString()

        def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            small = (b.slice(i, PART_VECTORS) for b in batches for i in range(0, b.num_rows, PART_VECTORS))
            while some := list(islice(small, max(PART_VECTORS // 10_000, 1))):
                table = pa.Table.from_batches(some)
                if not table.num_rows:
                    continue
                values = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table.column(1).chunks])
                entries, codes = encode(values.astype("f8").reshape(-1, size), scale)
                ids = table.column(0).combine_chunks()
                yield pa.record_batch([
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([[len(e) for e in entries]]),
                    pa.array([b"".join(e.tobytes() for e in entries)]), pa.array([b"".join(c.tobytes() for c in codes)])],
                    names=["ids", "sizes", "entries", "codes"])

        self.parts = stored(vectors.select(F.col(id_column), F.col("embedding").cast("array<double>")).mapInArrow(
            parts, f"ids array<{self.id_type}>, sizes array<bigint>, entries binary, codes binary"))

    def sums(self, centroids: list[list[int]]) -> dict[int, dict[int, int]]:
        """Per non-empty cluster, its vectors' sum by component, and their number as component -1."""
        size, scale = self.size, self.scale

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    part = Part(row, size, scale)
                    rows = [(c, d, place, limb) for c, d, total in part.sums(part.nearest(centroids)[0], len(centroids))
                            for place, limb in limbs(int(total))]
                    yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*rows)],
                                          names=["cluster", "component", "place", "limb"])

        found: dict[int, dict[int, int]] = {}
        added = self.parts.mapInArrow(add, "cluster bigint, component bigint, place bigint, limb bigint")
        for c, d, place, total in (added.groupBy("cluster", "component", "place")
                                   .agg(F.sum(F.col("limb").cast("decimal(28,0)"))).collect()):
            of_cluster = found.setdefault(c, {})
            of_cluster[d] = of_cluster.get(d, 0) + (int(total) << LIMB_BITS * place)
        return found

    def moved(self, centroids: list[list[int]]) -> list[list[int]]:
        """Centroids at the floor of their vectors' mean; those without vectors stay."""
        found = self.sums(centroids)
        return [[found[c].get(d, 0) // found[c][-1] for d in range(self.size)] if c in found else centroid
                for c, centroid in enumerate(centroids)]

    def assigned(self, centroids: list[list[int]]) -> DataFrame:
        """``id``, ``cluster`` and squared ``distance`` of every vector; a distance beyond 64 bits is null."""
        size, scale = self.size, self.scale

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    one = batch.slice(i, 1)
                    cluster, distance = Part(one.to_pylist()[0], size, scale).nearest(centroids)
                    if distance.dtype == object:
                        distance = [x if x <= LONGEST else None for x in distance]
                    yield pa.record_batch([one.column(0).flatten(), pa.array(cluster, pa.int32()),
                                           pa.array(distance, pa.int64())], names=["id", "cluster", "distance"])

        return self.parts.mapInArrow(assign, f"id {self.id_type}, cluster int, distance bigint")


def cluster_embeddings(vectors: DataFrame, k: int = 16, size: int = 64, scale: int = 64, rounds: int = 3,
                       seed: int = 1) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` of every usable vector, with figures of its cluster.

    The ``k`` vectors whose seeded id hashes lowest are the first centroids (all vectors, if fewer). Each of the ``rounds``
    assigns all vectors and moves the centroids. ``cluster_inertia`` and ``inertia`` sum the distances of the cluster
    and of all vectors (null beyond 64 bits); ``centroid_sha256`` digests the centroid's components joined by commas.
    Vectors that are null, of another size or hold null or non-finite components are left out, as are other columns.
    Repeated rows count as often as they stand there; a null ``vec_id`` is hashed as an empty text.
    """
    kept = usable(vectors.select("vec_id", "embedding"), size)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(key, F.col("embedding")).limit(k).select(F.col("embedding").cast("array<double>")).collect()
    centroids = [[int(x) for x in whole_numbers(np.array(row[0]), scale)] for row in first]
    clusters = Clusters(kept, "vec_id", size, scale)
    for _ in range(rounds):
        centroids = clusters.moved(centroids)
    assigned = stored(clusters.assigned(centroids))
    wide = F.sum(F.col("distance").cast("decimal(28,0)"))
    # One row per cluster.
    inertia = {c: None if missing else int(total) for c, total, missing in assigned.groupBy("cluster").agg(
        wide, F.max(F.isnull("distance"))).collect()}
    whole = None if None in inertia.values() else sum(inertia.values())

    def long(value: int | None) -> int | None:
        return value if value is not None and value <= LONGEST else None

    rows = [(c, long(inertia.get(c)), long(whole), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
            for c, centroid in enumerate(centroids)]
    figures = vectors.sparkSession.createDataFrame(
        rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.withColumnRenamed("id", "vec_id").join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
