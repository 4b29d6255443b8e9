"""Groups of near-equal documents, linked by SimHash fingerprints a few bits apart.

A bit of a fingerprint is 1 if it is set in over half of the hashes of a text's word
shingles. Links are found in three steps:

1. The 64 bits are cut into blocks. Two fingerprints that differ in ``distance`` bits agree
   on all but at most ``distance`` blocks, so they meet in a table keyed by the others.
2. Every fingerprint's distances to many reference fingerprints are worked out once and go
   with it. By the triangle inequality, two fingerprints can't be closer than the largest
   difference of their distances to a reference; most pairs of a bucket go here.
3. What is left is compared bit by bit.

Equal fingerprints are one node. A bucket gives a spanning forest of its links, not all its
pairs, so a large group of near copies stays linear in output. Buckets beyond ``BUCKET``
fingerprints are cut into parts, and every two parts meet in a task of their own.

Null and blank texts have fingerprint 0, which links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.llm.components import components
from tablescope.llm.tokens import leaving_no_memory, pieces, slices
from tablescope.workspace import stored

SEED = 42
# The distances to so many reference fingerprints are compared.
REFERENCES = np.array([xxhash.xxh64_intdigest(bytes([i]), SEED) for i in range(16)], "u8")
BUCKET = 4096


def simhash(text: bytes, size: int) -> int:
    """Fingerprint of a text's shingles of ``size`` words; a text with fewer words is one shingle."""
    words: list[bytes] = []
    votes, n = np.zeros(64, "i8"), 0
    for piece in pieces(text):
        words = words[max(len(words) - size + 1, 0):] + piece.lower().split()
        if len(words) >= size:
            added, more = shingle_votes(words, size)
            votes, n = votes + added, n + more
    if not n:
        if not words:
            return 0
        votes, n = shingle_votes(words, len(words))
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def shingle_votes(words: list[bytes], size: int) -> tuple[np.ndarray, int]:
    """How many of the words' shingles have each bit set in their hash, and how many shingles there are."""
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - size + 1]
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in
                       zip(starts.tolist(), ends[size - 1:].tolist())], "<u8")
    bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype="i8"), len(starts)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fingerprint`` (its 64 bits as a long) of every row of ``docs``."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, len(texts)) for c in batch.columns[:2]),
                     pa.array([simhash(t, shingle_words) for t in texts], pa.int64())], ["doc_id", "text_key", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        leaving_no_memory(compute), "doc_id long, text_key long, fingerprint long")


def block_keys(print_: Column, distance: int, blocks: int) -> Column:
    """The fingerprint's bits in each choice of ``blocks - distance`` blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    keys = [sum(chosen) for chosen in combinations(masks, blocks - distance)]
    return F.array(*[print_.bitwiseAND(F.lit(int(np.uint64(k).astype("i8")))) for k in keys])


def reference_distances(print_: Column) -> list[Column]:
    """The bits in which a fingerprint differs from each reference, eight distances packed in a long."""
    def packed(references: np.ndarray) -> Column:
        return sum((F.shiftleft(F.bit_count(print_.bitwiseXOR(F.lit(r))).cast("long"), 8 * i)
                    for i, r in enumerate(references.view("i8").tolist())), F.lit(0).cast("long"))

    return [packed(REFERENCES[i:i + 8]).alias(f"distances{i // 8}") for i in range(0, len(REFERENCES), 8)]


def are_close(distances: np.ndarray, others: np.ndarray, prints: np.ndarray, other_prints: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs differ in at most ``distance`` bits: first by their reference distances, and what is left bit by bit."""
    close = np.abs(distances - others).max(axis=1, initial=0) <= distance
    close[close] = np.bitwise_count(prints[close] ^ np.broadcast_to(other_prints, prints.shape)[close]) <= distance
    return close


def spanning_links(prints: np.ndarray, distances: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links between fingerprints at most ``distance`` bits apart, enough to connect all that such links connect."""
    waiting, reached, links = np.arange(len(prints)), [], []
    while len(waiting):
        if not reached:
            reached, waiting = [waiting[0]], waiting[1:]
        at = reached.pop()
        close = are_close(distances[waiting], distances[at], prints[waiting], prints[at], distance)
        found, waiting = waiting[close], waiting[~close]
        links += [(at, i) for i in found]
        reached += list(found)
    return links


def near_links(prints: DataFrame, distance: int, blocks: int, bucket: int = BUCKET) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values at most ``distance`` bits apart."""
    carried = ["fingerprint", *(f"distances{i}" for i in range(len(REFERENCES) // 8))]
    keyed = stored(prints.select("fingerprint", *reference_distances(F.col("fingerprint")), F.posexplode(block_keys(F.col("fingerprint"), distance, blocks))
                                 .alias("table", "key")))
    shared = (keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
              .withColumn("parts", F.ceil(F.col("rows") / bucket).cast("int")).drop("rows"))
    met = (keyed.join(stored(shared), ["table", "key"])
           .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select("table", "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                   *carried))
    group = ["table", "key", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None  # the rows of the last group so far, which may go on in the next batch
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype("i8") for c in batch.columns], axis=1)
            rows = rows if left is None else np.concatenate([left, rows])
            cuts = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(axis=1)) + 1
            last = cuts[-1] if len(cuts) else 0
            left = rows[last:]
            if last:
                yield linked(rows[:last, 4:], np.concatenate(([0], cuts)))
        if left is not None and len(left):
            yield linked(left[:, 4:], np.array([0, len(left)]))

    def linked(rows: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
        values, far = rows[:, 0].copy().view("u8"), rows[:, 1:].copy().view("i1")
        sizes = np.diff(cuts)
        two = cuts[:-1][sizes == 2]
        two = two[are_close(far[two], far[two + 1], values[two], values[two + 1], distance)]
        pairs = [np.stack([two, two + 1], axis=1)]
        for k in np.flatnonzero(sizes > 2):
            found = spanning_links(values[cuts[k]:cuts[k + 1]], far[cuts[k]:cuts[k + 1]], distance)
            pairs.append(np.array(found, "i8").reshape(-1, 2) + cuts[k])
        ends = values.view("i8")[np.concatenate(pairs)]
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return met.repartition(*group).sortWithinPartitions(*group).mapInArrow(leaving_no_memory(link), "a long, b long")


def _groups(prints: DataFrame, distance: int, blocks: int) -> DataFrame:
    """Every distinct ``fingerprint`` with the ``first`` document of its group: smallest ``doc_id``, null last, then text key."""
    at = F.struct(F.isnull("doc_id").alias("last"), "doc_id", "text_key")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(at).alias("least")))
    found = stored(components(near_links(nodes, distance, blocks)).withColumnRenamed("node", "fingerprint"))
    linked = nodes.join(found, "fingerprint", "left")
    own = F.coalesce("component", "fingerprint")
    first = linked.groupBy(own.alias("component")).agg(F.min("least").alias("first"))
    return stored(linked.select("fingerprint", own.alias("component")).join(first, "component").drop("component"))


def near_groups(docs: DataFrame, shingle_words: int = 4, distance: int = 4, blocks: int = 7) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own included; it
    is null only if all of them are null. More ``blocks`` make smaller buckets and more tables.
    """
    prints = stored(fingerprints(docs, shingle_words))
    return (prints.join(_groups(prints, distance, blocks), "fingerprint")
            .select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")))


def without_near_copies(docs: DataFrame, shingle_words: int = 4, distance: int = 4, blocks: int = 7) -> DataFrame:
    """``docs`` with one row of each group, that with the smallest ``doc_id``, null last.

    Of rows with the same ``doc_id``, or none, and different texts, the text with the smallest hash stays; of rows
    equal in both, any.
    """
    prints = stored(fingerprints(docs, shingle_words))
    stays = (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))) & (F.col("text_key") == F.col("first.text_key"))
    texts = stored(prints.join(_groups(prints, distance, blocks), "fingerprint").groupBy("doc_id", "text_key")
                   .agg(F.every(stays).alias("stays"), F.count(F.lit(1)).alias("rows")).filter("not stays or rows > 1"))

    def among(some: DataFrame, how: str) -> DataFrame:
        return docs.join(some, docs["doc_id"].cast("long").eqNullSafe(some["doc_id"])
                         & (F.xxhash64(docs["text"]) == some["text_key"]), how)

    once, repeated = among(texts, "left_anti"), texts.filter("stays")
    if repeated.isEmpty():
        return once
    return once.union(among(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
