"""Exact nearest vectors by inner product, from a bit-sliced index.

Vector components are quantised to floor(scale * x). The index holds blocks of rows. In a
block, one bitmap per component and binary digit says which rows have that digit set, so one
machine word adds up 64 rows. A query multiplies by shifting: a component weighing 5 enters
the sum once as it is and once moved up by two digits. All bitmaps of equal weight are added
three at a time, which leaves one bitmap of that weight and carries for the next. The result
is the score of every row, again in slices.

The best rows are then picked from the most significant slice downward: as long as more rows
have the digit set than are wanted, only those stay in question; otherwise they are in, and
the rest stays in question. Rows that tie at the border are settled by their ids. Scores are
exact integers, so nothing is left to check.

Queries meet the index block by block, and a block sends on at most k rows per query.

Components may have any finite size: vectors with large ones get blocks of their own, with as many
digits as it takes, and their sums are exact too. Vectors that are null or empty, or hold null, NaN
or infinite components, take no part; neither do rows without a ``vec_id``. Vectors of different lengths don't meet. Rows that repeat a ``vec_id`` are answered and found each on their own,
but never find each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.llm.subvector_means import SAFE, whole_numbers
from tablescope.workspace import stored

BLOCK_ROWS = 8192
BLOCK_QUERIES = 256
LONGEST = 2**63 - 1


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``components`` (doubles) of the rows of ``vectors`` (``vec_id``, ``embedding``) that take part."""
    fit = F.forall("components", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("components"))
            .filter(F.col("vec_id").isNotNull() & (F.size("components") > 0) & fit))


def slice_rows(values: np.ndarray) -> np.ndarray:
    """Bitmaps of a table of non-negative integers: component x digit x words of 64 rows."""
    digits = max(1, int(values.max(initial=0)).bit_length())
    padded = np.zeros((values.shape[1], -(-len(values) // 64) * 64), values.dtype)
    padded[:, :len(values)] = values.T
    return np.stack([np.packbits(((padded >> j) & 1).astype("u1"), axis=1, bitorder="little").view("<u8")
                     for j in range(digits)], axis=1)


def index_blocks(rows: DataFrame, scale: int) -> DataFrame:
    """The index: one row per block of up to ``BLOCK_ROWS`` vectors of equal length."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("components")
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            large = np.maximum.reduceat(np.abs(vectors.flatten().to_numpy()), np.cumsum(lengths) - lengths) * scale >= SAFE
            for size, wide in sorted(set(zip(lengths.tolist(), large.tolist()))):
                at = np.flatnonzero((lengths == size) & (large == wide))
                ids = batch.column("vec_id").take(pa.array(at)).to_numpy()
                table = vectors.take(pa.array(at)).flatten().to_numpy().reshape(-1, size)
                for i in range(0, len(ids), BLOCK_ROWS):
                    part = whole_numbers(table[i:i + BLOCK_ROWS], scale)
                    low = part.min(axis=0)
                    slices = slice_rows(part - low)
                    yield pa.RecordBatch.from_pydict({
                        "size": pa.array([size], pa.int32()), "digits": pa.array([slices.shape[1]], pa.int32()),
                        "ids": [ids[i:i + BLOCK_ROWS].astype("<i8").tobytes()], "low": [",".join(map(str, low.tolist()))],
                        "slices": [slices.tobytes()]})

    return rows.mapInArrow(build, "size int, digits int, ids binary, low string, slices binary")


def integers(values: list) -> np.ndarray:
    """Integers as 64-bit ones if products and sums of them can't overflow, or else as Python's."""
    whole = [int(v) for v in values]
    return np.array(whole, "i8" if max(map(abs, whole)) < SAFE else object)


def add_slices(columns: list[np.ndarray]) -> np.ndarray:
    """Sum of bitmaps; ``columns[w]`` holds those that weigh 2^w. Returns one bitmap per weight."""
    out, carries, weight = [], [], 0
    while weight < len(columns) or carries:
        rows = np.concatenate([*columns[weight:weight + 1], *carries])
        carries = []
        while len(rows) > 1:
            third = max(1, len(rows) // 3)
            a, b, c = rows[:third], rows[third:2 * third], rows[2 * third:3 * third]
            either = a ^ b
            if len(c):
                carries.append((a & b) | (either & c))
                rows = np.concatenate([either ^ c, rows[3 * third:]])
            else:
                carries.append(a & b)
                rows = either
        out.append(rows[0] if len(rows) else np.zeros(columns[0].shape[1], "u8"))
        weight += 1
    return np.stack(out)


def score_slices(slices: np.ndarray, low: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, int]:
    """Slices of each row's inner product with ``query``, and the constant to add to it.

    A negative component counts the unset digits instead, which makes every term positive.
    """
    digits = slices.shape[1]
    size = np.abs(query)
    flip = np.where(query < 0, ~np.uint64(0), np.uint64(0))
    base = int((query * low).sum()) - int(size[query < 0].sum()) * ((1 << digits) - 1)
    columns: list[list[np.ndarray]] = [[] for _ in range(digits + max(1, int(size.max()).bit_length()) - 1)]
    for i in range(int(size.max()).bit_length()):
        chosen = np.flatnonzero((size >> i) & 1)
        part = slices[chosen] ^ flip[chosen, None, None]
        for j in range(digits):
            columns[i + j].append(part[:, j])
    none = np.zeros((0, slices.shape[2]), "u8")
    return add_slices([np.concatenate(c) if c else none for c in columns]), base


def best_rows(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows with the highest scores among those allowed, ties to smaller ids."""
    chosen, open_, wanted = np.zeros_like(allowed), allowed, k
    for digit in scores[::-1]:
        with_digit = open_ & digit
        count = int(np.bitwise_count(with_digit).sum())
        if count > wanted:
            open_ = with_digit
        else:
            chosen, open_, wanted = chosen | with_digit, open_ & ~digit, wanted - count
            if not wanted:
                break
    rows, tied = positions(chosen), positions(open_) if wanted else np.zeros(0, "i8")
    return np.concatenate([rows, tied[np.argsort(ids[tied], kind="stable")[:wanted]]]).astype("i8")


def positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view("u1"), bitorder="little"))


def row_scores(scores: np.ndarray, rows: np.ndarray) -> np.ndarray:
    digits, kind = (scores[:, rows // 64] >> (rows % 64).astype("u8")) & np.uint64(1), "i8" if len(scores) < 63 else object
    return (digits.astype(kind) << np.arange(len(scores)).astype(kind)[:, None]).sum(axis=0)


def sort_key(score: int) -> bytes:
    """Bytes that sort as the integers do, whatever their size: first their length, then their digits."""
    size = score.bit_length() // 8 + 1
    return ((1 << 15) + (size if score >= 0 else -size)).to_bytes(2) + (score + (score < 0) * (1 << 8 * size)).to_bytes(size)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For each row of ``vectors`` that ``is_query`` picks, the ``k`` others with the largest inner products.

    Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``. A score that no long holds is null, but ranks as it should.
    """
    queries = stored(usable(vectors.filter(is_query)).withColumn("query", F.monotonically_increasing_id()))
    blocks = -(-queries.count() // BLOCK_QUERIES)
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(max(1, blocks))).cast("int"))
             .groupBy("block", F.size("components").alias("size"))
             .agg(F.collect_list(F.struct("query", "vec_id", "components")).alias("asked")))
    index = stored(index_blocks(usable(vectors), scale))
    met = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(1, blocks) - 1)))).join(asked, ["block", "size"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, low = np.frombuffer(row["ids"], "<i8"), integers(row["low"].split(","))
                slices = np.frombuffer(row["slices"], "<u8").reshape(row["size"], row["digits"], -1)
                found = []
                for query in row["asked"]:
                    scores, base = score_slices(slices, low, integers(whole_numbers(np.array(query["components"]), scale).tolist()))
                    others = np.zeros(slices.shape[2] * 64, "u1")
                    others[:len(ids)] = ids != query["vec_id"]
                    rows = best_rows(scores, np.packbits(others, bitorder="little").view("<u8"), ids, k)
                    found += [(query["query"], query["vec_id"], i, s + base)
                              for i, s in zip(ids[rows].tolist(), row_scores(scores, rows).tolist())]
                longs = [[*ids_, s if abs(s) <= LONGEST else None] for *ids_, s in found]
                yield pa.RecordBatch.from_arrays([*(pa.array([f[i] for f in longs], pa.int64()) for i in range(4)),
                                                  pa.array([sort_key(f[3]) for f in found], pa.binary())],
                                                 ["query", "query_id", "vec_id", "score", "key"])

    found = met.repartition(max(1, index.count() * blocks)).mapInArrow(
        search, "query long, query_id long, vec_id long, score long, key binary")
    best = Window.partitionBy("query").orderBy(F.col("key").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
