"""Exact and approximate quantiles that stay distributed.

Exact percentiles in one aggregate (``percentile_disc``, ``percentile``) keep every
distinct value of a group in one task's memory. Here an exact order statistic is
found with one cheap sampling pass and one counting pass over the data:

1. A seeded sample of the values is sketched per group (``percentile_approx``).
   For each wanted probability p it gives a bracket of values around p, a few
   sampling standard errors wide, so it holds the target rank with near certainty.
2. One aggregation over all values counts, per group, every row, the rows below
   each bracket, and each distinct value inside a bracket. Rows outside every
   bracket collapse into one counter per group on the map side.
3. The exact count n gives each target rank. A bracket that misses it sends its
   group down an exact fallback that counts all the group's distinct values;
   the fallback only runs when some bracket missed.
4. A running sum over the few bracket values of a group finds the value whose
   cumulative count first reaches the target rank.

Groups too small to sample well get no bracket: all their values are candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.operators.columns import col, long_values, numeric_columns
from tablescope.operators.joins import join_model
from tablescope.workspace import stored

DEFAULT_SAMPLE_FRACTION = 0.01
# Bracket half-widths to choose from, in quantile units; the least is wider than the sketch's error of 1e-4.
_OFFSETS = (3e-4, 1e-3, 3e-3, 1e-2, 3e-2, 0.1, 0.3)
_MIN_SAMPLE = 200


@dataclass(frozen=True)
class RankTarget:
    """An order statistic to find: ``rank(n)`` gives its 1-based rank near ``p * n``."""

    tag: str
    p: float
    rank: Callable[[Column], Column]


def discrete_rank(p: float) -> Callable[[Column], Column]:
    """1-based rank ceil(p*n): the discrete (nearest-rank) quantile."""
    return lambda n: F.greatest(F.lit(1).cast("long"), F.ceil(F.lit(p) * n).cast("long"))


def _bracket_bound(p: float, m: Column, sketch: Column, grid: list[float], side: int, sigmas: float) -> Column:
    """Value at p -/+ the smallest grid offset covering ``sigmas`` sampling errors; null = unbounded."""
    need = F.lit(sigmas) * F.sqrt(F.lit(p * (1 - p)) / m) + F.lit(3.0) / m
    choices = []
    for o in _OFFSETS:
        q = round(p + side * o, 12)
        if 0 < q < 1:
            choices.append(F.when(F.lit(o) >= need, sketch[grid.index(q)]))
    if not choices:
        return F.lit(None).cast("double")
    return F.when(m >= _MIN_SAMPLE, F.coalesce(*choices)).cast("double")


def order_statistics(
    values: DataFrame,
    keys: Sequence[str],
    targets: Sequence[RankTarget],
    sample_fraction: float = DEFAULT_SAMPLE_FRACTION,
    small_groups: bool = False,
    seed: int = 42,
    sigmas: float = 5.0,
    max_window_rows: int = 1_000_000,
) -> DataFrame:
    """Exact order statistics per group.

    ``values`` has the ``keys`` columns and a non-null double ``value``. Returns
    ``(*keys, n, <tag>...)`` with one row per group, where each tag column holds
    the value at that target's rank in ascending order. ``small_groups`` says the
    number of groups is bounded (e.g. one per column), so per-group tables are
    broadcast; otherwise adaptive execution picks the join. Small per-group tables
    are checkpointed to the cluster's checkpoint folder, so this call runs jobs.
    The distinct values still in question for a target, from its bracket or from the
    fallback, are counted; while they are more than ``max_window_rows``, they are cut into
    buckets and only the one that holds the target stays.
    """
    keys = list(keys)
    kcols = [col(k) for k in keys]
    idx = range(len(targets))
    grid = sorted({round(t.p + side * o, 12) for t in targets for o in _OFFSETS for side in (-1, 1)
                   if 0 < t.p + side * o < 1})
    sketch = values.sample(fraction=min(sample_fraction, 1.0), seed=seed).groupBy(*kcols).agg(
        F.count(F.lit(1)).alias("_m"), F.percentile_approx("value", grid, 10000).alias("_sk"))
    m, sk = F.col("_m").cast("double"), F.col("_sk")
    bound_cols = []
    for i, t in enumerate(targets):
        bound_cols += [_bracket_bound(t.p, m, sk, grid, -1, sigmas).alias(f"_lo{i}"),
                       _bracket_bound(t.p, m, sk, grid, 1, sigmas).alias(f"_hi{i}")]
    bounds = sketch.select(*kcols, *bound_cols)
    if small_groups:
        # A few rows (one per column): held on the driver and inlined as a local table.
        bounds = values.sparkSession.createDataFrame(bounds.collect(), bounds.schema)
    else:
        # One row per sampled group: materialised once.
        bounds = stored(bounds)

    v = F.col("value")

    def inside(i: int) -> Column:
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        return (lo.isNull() | (v >= lo)) & (hi.isNull() | (v <= hi))

    def below(i: int) -> Column:
        return F.col(f"_lo{i}").isNotNull() & (v < F.col(f"_lo{i}"))

    in_any = F.lit(False)
    for i in idx:
        in_any = in_any | inside(i)
    # The one pass over all values: rows outside every bracket fall into one null
    # group per key, where they are only counted; each distinct value inside a
    # bracket is kept with its count. Groups missing from the sample are unbounded.
    joined = values.join(F.broadcast(bounds), keys, "left") if small_groups else \
        join_model(values, bounds, keys, "left")
    summary = stored(joined.groupBy(*kcols, F.when(in_any, v).alias("value")).agg(
        F.count(F.lit(1)).alias("cnt"),
        *[F.count_if(below(i)).alias(f"_b{i}") for i in idx],
    ))

    with_bounds = summary.join(F.broadcast(bounds) if small_groups else bounds, keys, "left")
    checks = with_bounds.groupBy(*kcols).agg(
        F.sum("cnt").alias("n"),
        *[F.sum(f"_b{i}").alias(f"_base{i}") for i in idx],
        *[F.sum(F.when(F.col("value").isNotNull() & inside(i), F.col("cnt")).otherwise(0)).alias(f"_in{i}")
          for i in idx],
    )
    checks = checks.select("*", *[F.least(t.rank(F.col("n")), F.col("n")).alias(f"_r{i}")
                                  for i, t in enumerate(targets)])
    ok = F.lit(True)
    for i in idx:
        ok = ok & (F.col(f"_base{i}") < F.col(f"_r{i}")) & (F.col(f"_base{i}") + F.col(f"_in{i}") >= F.col(f"_r{i}"))
    checks = stored(checks.withColumn("_ok", ok))

    tags = F.array(*[F.lit(i) for i in idx])
    pick = lambda prefix: F.element_at(F.array(*[F.col(f"{prefix}{i}") for i in idx]), F.col("_t") + 1)
    passed = checks.where("_ok").select(*kcols, *[f"_base{i}" for i in idx], *[f"_r{i}" for i in idx])
    cand = (
        with_bounds.where(F.col("value").isNotNull())
        .join(F.broadcast(passed) if small_groups else passed, keys)
        .select(*kcols, "value", "cnt", F.explode(tags).alias("_t"),
                *[inside(i).alias(f"_inside{i}") for i in idx],
                *[F.col(f"_base{i}") for i in idx], *[F.col(f"_r{i}") for i in idx])
    )
    cand = cand.where(pick("_inside")).select(
        *kcols, "_t", "value", "cnt", pick("_base").alias("_base"), pick("_r").alias("_r"))
    failed = checks.where(~F.col("_ok")).select(*kcols, *[f"_r{i}" for i in idx])
    if not failed.isEmpty():
        # Exact fallback for groups whose bracket missed: every distinct value.
        failed = stored(failed)
        fallback = (
            join_model(values, failed.select(*kcols), keys, "left_semi")
            .groupBy(*kcols, "value").agg(F.count(F.lit(1)).alias("cnt"))
            .join(failed, keys)
            .select(*kcols, F.explode(tags).alias("_t"), "value", "cnt",
                    F.lit(0).cast("long").alias("_base"), pick("_r").alias("_r"))
        )
        cand = cand.unionByName(fallback)
    while True:
        cand = stored(cand)
        largest = cand.groupBy(*kcols, "_t").count().agg(F.max("count")).first()[0] or 0
        if largest <= max_window_rows:
            break
        cand = _narrow_to_bucket(cand, kcols, keys, buckets=min(10_000, 4 * int(largest // max_window_rows)))
    w = Window.partitionBy(*kcols, "_t").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    hits = (
        cand.withColumn("_cum", F.col("_base") + F.sum("cnt").over(w))
        .where(F.col("_cum") >= F.col("_r"))
        .groupBy(*kcols, "_t").agg(F.min("value").alias("value"))
    )
    wide = hits.groupBy(*kcols).agg(
        *[F.max(F.when(F.col("_t") == i, F.col("value"))).alias(t.tag) for i, t in enumerate(targets)]
    )
    return checks.select(*kcols, "n").join(wide, keys, "left")


def _narrow_to_bucket(cand: DataFrame, kcols: list, keys: list, buckets: int) -> DataFrame:
    """Keep, per group and target, only the value bucket that holds the target rank.

    ``cand`` rows are ``(*keys, _t, value, cnt, _base, _r)``. Buckets are cut at
    approximate quantiles of the candidate values; their counts are summed and a
    running sum over the (few) buckets finds the one where the rank falls. Rows of
    earlier buckets move into ``_base``, so the final window sees one bucket only.
    """
    by = [*keys, "_t"]
    probs = [i / buckets for i in range(1, buckets)]
    cuts = cand.groupBy(*kcols, "_t").agg(F.percentile_approx("value", probs, 10000).alias("_cuts"))
    tagged = cand.join(cuts, by).withColumn(
        "_bk", F.size(F.filter(F.col("_cuts"), lambda c: c < F.col("value")))).drop("_cuts")
    per_bucket = tagged.groupBy(*kcols, "_t", "_bk").agg(
        F.sum("cnt").alias("_bc"), F.first("_base").alias("_base"), F.first("_r").alias("_r"))
    wb = Window.partitionBy(*kcols, "_t").orderBy("_bk")
    running = per_bucket.select(
        *kcols, "_t", "_bk", "_r",
        (F.col("_base") + F.coalesce(F.sum("_bc").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .alias("_before"),
        (F.col("_base") + F.sum("_bc").over(wb.rowsBetween(Window.unboundedPreceding, 0))).alias("_through"))
    chosen = running.where((F.col("_before") < F.col("_r")) & (F.col("_through") >= F.col("_r"))) \
        .select(*kcols, "_t", "_bk", "_before")
    return tagged.join(chosen, [*by, "_bk"]).select(
        *kcols, "_t", "value", "cnt", F.col("_before").alias("_base"), "_r")


def discrete_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    names: Sequence[str] = ("q1", "median", "q3"),
    sample_fraction: float = DEFAULT_SAMPLE_FRACTION,
    small_groups: bool = False,
) -> DataFrame:
    """Exact discrete quantiles per group: the value at 1-based rank ceil(p*n)."""
    targets = [RankTarget(name, p, discrete_rank(p)) for p, name in zip(probs, names)]
    return order_statistics(values, keys, targets, sample_fraction, small_groups)


def interpolated_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    names: Sequence[str] = ("q1", "median", "q3"),
    sample_fraction: float = DEFAULT_SAMPLE_FRACTION,
) -> DataFrame:
    """Exact linearly interpolated quantiles per group (position p*(n-1) in the sorted values)."""
    targets = []
    for p, name in zip(probs, names):
        pos = lambda n, p=p: F.floor(F.lit(p) * (n - 1)).cast("long")
        targets.append(RankTarget(f"{name}_lo", p, lambda n, pos=pos: pos(n) + 1))
        targets.append(RankTarget(f"{name}_hi", p, lambda n, pos=pos: pos(n) + 2))
    stats = order_statistics(values, keys, targets, sample_fraction)
    out = [col(k) for k in keys] + [F.col("n")]
    for p, name in zip(probs, names):
        frac = F.lit(p) * (F.col("n") - 1) - F.floor(F.lit(p) * (F.col("n") - 1))
        lo, hi = F.col(f"{name}_lo"), F.col(f"{name}_hi")
        out.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(name))
    return stats.select(*out)


def column_values(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Long form ``(col_name, value)`` of the present values of numeric columns."""
    cols = numeric_columns(df) if cols is None else list(cols)
    return long_values(df, cols)


def quartiles(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    accuracy: int | None = None,
) -> DataFrame:
    """Quartiles ``(col_name, q1, median, q3)`` of numeric columns, in column order.

    Exact discrete quartiles by default (actual data values, nulls and NaN ignored).
    With ``accuracy`` set, ``percentile_approx`` answers with rank error at most
    n/accuracy in one aggregate, for inputs where even the exact bracket pass is
    too costly. A column with no present value gets null quartiles.
    """
    cols = numeric_columns(df) if cols is None else list(cols)
    spark = df.sparkSession
    order = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "col_name string, _pos int")
    values = long_values(df, cols)
    if accuracy is None:
        stats = discrete_quantiles(values, ["col_name"], small_groups=True).select("col_name", "q1", "median", "q3")
    else:
        stats = values.groupBy("col_name").agg(
            F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q")
        ).select("col_name", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    return (
        F.broadcast(order).join(stats, "col_name", "left")
        .orderBy("_pos").drop("_pos")
    )


def integer_values(c: Column, is_text: bool) -> Column:
    """32-bit integer of a value: reals truncate toward zero (NaN and out-of-range
    values become null); text must spell an integer, surrounding white space allowed.

    Text is checked against the integer pattern first, so non-numeric text never
    takes the cast's error path.
    """
    if is_text:
        return F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.regexp_replace(c, r"^\s+|\s+$", "").try_cast("int"))
    return c.try_cast("int")


def quartiles_as_int(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Quartiles ``(col_name, q1, median, q3)`` of every column converted to int.

    Columns with no value left after conversion are omitted; the others keep
    table order. Exact discrete quartiles of the converted values.
    """
    cols = list(df.columns) if cols is None else list(cols)
    types = dict(df.dtypes)
    as_int = df.select(*[integer_values(col(c), types[c] == "string").alias(c) for c in cols])
    q = discrete_quantiles(long_values(as_int, cols), ["col_name"], small_groups=True)
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "col_name string, _pos int")
    return F.broadcast(order).join(q, "col_name").orderBy("_pos").select(
        "col_name", *[F.col(c).cast("int").alias(c) for c in ("q1", "median", "q3")])
