"""Predicted ratings and items to recommend, from deviations and alternating least squares.

A rating is taken as the mean, plus how the user and the item deviate from it, plus the product of
a few factors of both, which is what makes users see items in different orders. The factors are fitted
by alternating least squares on blocks: ratings are packed by the block of one side's ids, and meet that side's
factors a block at a time. Each pack gives its share of the other side's normal equations, Spark adds
them up per id (so a hot id is spread over all tasks that hold its ratings), and each id's few equations are solved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.operators.joins import join_model
from tablescope.workspace import stored

# A deviation counts as if so many more ratings had been exactly average.
ITEM_DAMPING, USER_DAMPING, DEVIATION_ROUNDS = 5.0, 7.0, 2
# Factors are held near zero by a fixed weight and one per rating.
FACTORS, FIXED_WEIGHT, RATING_WEIGHT, FACTOR_ROUNDS = 4, 2.0, 0.2, 3
# Ids whose factors travel together, ratings in a pack, ratings that a task packs at once, users that are scored at once, and those of a task.
BLOCK_IDS, PACK_RATINGS, HELD_RATINGS, USERS_AT_ONCE, USERS_PER_TASK = 1 << 14, 1 << 16, 1 << 21, 512, 2048
# Up to so many blocks of items (50 MB) are sent to every executor.
SENT_BLOCKS = 64


@dataclass
class Model:
    """``users`` and ``items`` hold an id, its ``bias`` and ``factors``; ids without ratings are left out."""

    mean: float
    users: DataFrame
    items: DataFrame


def fit(ratings: DataFrame) -> Model:
    """Learn from ``ratings`` (``user``, ``item``, ``rating``)."""
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    users = None
    for _ in range(DEVIATION_ROUNDS):
        left = ratings.withColumn("left", F.col("rating") - mean)
        items = _biases(left if users is None else _less(left, users, "user"), "item", ITEM_DAMPING)
        users = _biases(_less(left, items, "item"), "user", USER_DAMPING)
    rest = stored(_less(_less(left, items, "item"), users, "user").select("user", "item", "left"))
    by_item, by_user = packed(rest, "item", "user"), packed(rest, "user", "item")
    item_factors = items.select(F.col("item").alias("id"), _start(F.col("item")).alias("factors"))
    for _ in range(FACTOR_ROUNDS):
        user_factors = least_squares(by_item, item_factors)
        item_factors = least_squares(by_user, user_factors)
    return Model(mean, stored(users.join(user_factors.withColumnRenamed("id", "user"), "user")),
                 stored(items.join(item_factors.withColumnRenamed("id", "item"), "item")))


def _biases(ratings: DataFrame, side: str, damping: float) -> DataFrame:
    return stored(ratings.groupBy(side).agg((F.sum("left") / (F.count(F.lit(1)) + damping)).alias("bias")))


def _less(ratings: DataFrame, biases: DataFrame, side: str) -> DataFrame:
    return join_model(ratings, biases, side).withColumn("left", F.col("left") - F.col("bias")).drop("bias")


def _start(id_: Column) -> Column:
    """Factors to begin with, between -0.1 and 0.1, that follow from the id."""
    return F.array(*[(F.pmod(F.xxhash64(id_, F.lit(k)), F.lit(2001)) - 1000) / 10_000.0 for k in range(FACTORS)])


def _blocks(ids: DataFrame) -> int:
    return ids.count() // BLOCK_IDS + 1


def _block(id_: Column, blocks: int) -> Column:
    # Integers of other widths have other hashes.
    return F.pmod(F.xxhash64(id_.cast("long")), F.lit(blocks)).cast("int")


def _one_row(values: pa.Array) -> pa.ListArray:
    """A column of one row that holds all the values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def packed(ratings: DataFrame, known: str, wanted: str) -> tuple[DataFrame, int]:
    """Ratings in packs of one block of ``known`` ids each, made where the rows are; and the number of blocks.

    Each pack meets all factors of its block, so a task fills its packs from many batches.
    """
    blocks = _blocks(ratings.select(known).distinct())

    def packs(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).sort_by([("block", "ascending"), ("wanted", "ascending")]).combine_chunks()
        block, *values = (c.combine_chunks() for c in rows.columns)
        found, starts = np.unique(block.to_numpy(), return_index=True)
        for b, start, end in zip(found, starts, [*starts[1:], len(block)]):
            for i in range(start, end, PACK_RATINGS):
                part = [v.slice(i, min(PACK_RATINGS, end - i)) for v in values]
                yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), *map(_one_row, part)], ["block", "known", "wanted", "left"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.num_rows
            if size >= HELD_RATINGS:
                yield from packs(held)
                held, size = [], 0
        if held:
            yield from packs(held)

    rows = ratings.select(_block(F.col(known), blocks).alias("block"), F.col(known).cast("long").alias("known"),
                          F.col(wanted).cast("long").alias("wanted"), F.col("left").cast("double"))
    return stored(rows.mapInArrow(pack, "block int, known array<bigint>, wanted array<bigint>, left array<double>")), blocks


def least_squares(packs: tuple[DataFrame, int], factors: DataFrame) -> DataFrame:
    """``id`` and ``factors`` of the other side, given those of the known side."""
    rows, blocks = packs
    pairs = [(p, q) for p in range(FACTORS) for q in range(p + 1)]
    sums = [f"s{i}" for i in range(1 + FACTORS + len(pairs))]
    known = factors.groupBy(_block(F.col("id"), blocks).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("id").cast("long").alias("id"), "factors"))).alias("held"))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
            ids, held = (row.column("held").flatten().field(i) for i in range(2))
            table = held.flatten().to_numpy().reshape(-1, FACTORS)
            at = np.searchsorted(ids.to_numpy(), row.column("known").flatten().to_numpy())
            wanted, left = row.column("wanted").flatten().to_numpy(), row.column("left").flatten().to_numpy()
            starts = np.flatnonzero(np.diff(wanted, prepend=wanted[0] - 1))
            v = table[at]
            terms = np.stack([np.ones(len(v)), *(v.T * left), *(v[:, p] * v[:, q] for p, q in pairs)])
            yield pa.RecordBatch.from_arrays([pa.array(wanted[starts]), *map(pa.array, np.add.reduceat(terms, starts, axis=1))],
                                             ["id", *sums])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n, *rest = (c.to_numpy() for c in batch.columns[1:])
            matrix = np.zeros((len(n), FACTORS, FACTORS))
            for (p, q), total in zip(pairs, rest[FACTORS:]):
                matrix[:, p, q] = matrix[:, q, p] = total
            matrix += (FIXED_WEIGHT + RATING_WEIGHT * n)[:, None, None] * np.eye(FACTORS)
            found = np.linalg.solve(matrix, np.stack(rest[:FACTORS], axis=1)[..., None])[..., 0]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(found), pa.list_(pa.float64()))], ["id", "factors"])

    shares = join_model(rows, stored(known), "block").mapInArrow(equations, ", ".join(["id bigint", *(f"{s} double" for s in sums)]))
    return stored(shares.groupBy("id").agg(*[F.sum(s).alias(s) for s in sums]).mapInArrow(solve, "id bigint, factors array<double>"))


def predict(model: Model, pairs: DataFrame) -> DataFrame:
    """``pairs`` with a ``prediction``; unknown users and items count as average."""
    users = model.users.withColumnsRenamed({"bias": "_user_bias", "factors": "_user_factors"})
    items = model.items.withColumnsRenamed({"bias": "_item_bias", "factors": "_item_factors"})
    known = join_model(join_model(pairs, items, "item", "left"), users, "user", "left")
    fit_ = F.aggregate(F.zip_with("_user_factors", "_item_factors", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    zero = F.lit(0.0)
    return known.withColumn("prediction", F.coalesce("_item_bias", zero) + F.coalesce("_user_bias", zero) + F.coalesce(fit_, zero)
                            + model.mean).drop("_item_bias", "_user_bias", "_item_factors", "_user_factors")


def recommend(model: Model, rated: DataFrame, n: int = 10) -> DataFrame:
    """``(user, rank, item, prediction)``: for every user of ``rated``, the ``n`` best of its items that the user has not rated.

    Blocks of users meet blocks of items, and each such pair sends on at most ``n`` items a user. Items of
    ``rated`` that the model doesn't know count as average. Equal predictions go by item.
    """
    none = F.array(*[F.lit(0.0)] * FACTORS)
    all_items = rated.select("item").distinct()
    blocks = _blocks(all_items)
    items = stored(all_items.join(model.items, "item", "left").groupBy(_block(F.col("item"), blocks).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("item").cast("long").alias("item"), F.concat(
            F.array(F.coalesce("bias", F.lit(0.0))), F.coalesce("factors", none)).alias("vector")))).alias("items")))
    # A user's items are at most the whole catalogue.
    users = rated.groupBy("user").agg(F.collect_set(F.col("item").cast("long")).alias("taken")).join(model.users, "user", "left").select(
        F.col("user").cast("long"), "taken", F.coalesce("bias", F.lit(0.0)).alias("bias"), F.coalesce("factors", none).alias("factors"))
    row = "struct<user: bigint, taken: array<bigint>, bias: double, factors: array<double>>"

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, USERS_AT_ONCE):
                yield pa.RecordBatch.from_arrays([_one_row(batch.slice(i, USERS_AT_ONCE).to_struct_array())], ["users"])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                user, taken, bias, factors = batch.column("users").slice(i, 1).flatten().flatten()
                item, vector = batch.column("items").slice(i, 1).flatten().flatten()
                item, vector = item.to_numpy(), vector.flatten().to_numpy().reshape(len(item), -1)
                scores = (factors.flatten().to_numpy().reshape(len(user), -1) @ vector[:, 1:].T + vector[:, 0]
                          + bias.to_numpy()[:, None] + mean)
                owner, gone = np.repeat(np.arange(len(user)), taken.value_lengths().to_numpy()), taken.flatten().to_numpy()
                at = np.minimum(np.searchsorted(item, gone), len(item) - 1)
                here = item[at] == gone
                scores[owner[here], at[here]] = -np.inf
                order = np.argsort(-scores, axis=1, kind="stable")[:, :n]
                found = np.take_along_axis(scores, order, axis=1)
                free = np.isfinite(found)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(user.to_numpy(), free.sum(axis=1))), pa.array(item[order][free]),
                                                  pa.array(found[free])], ["user", "item", "prediction"])

    mean = model.mean
    # Users are few bytes but much work, so their number decides how many tasks there are.
    tasks = rated.select("user").distinct().count() // USERS_PER_TASK + 1
    packs = (users.repartition(tasks, "user").mapInArrow(together, f"users array<{row}>")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    met = packs.join(F.broadcast(items), "block") if blocks <= SENT_BLOCKS else join_model(packs, items, "block")
    found = met.select("users", "items").mapInArrow(best, "user bigint, item bigint, prediction double")
    order = Window.partitionBy("user").orderBy(F.col("prediction").desc(), "item")
    types = {c: rated.schema[c].dataType for c in ("user", "item")}
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
            .select(F.col("user").cast(types["user"]), "rank", F.col("item").cast(types["item"]), "prediction"))
