"""The tables behind common charts: grouped totals, frequency tables, top-k, box plots.

Grouped aggregates use Spark's partial (map-side) aggregation, so a hot key costs
one partial row per input partition, not a hot reducer. Top-k is a sort plus
limit, which Spark runs as a per-partition top-k followed by one small merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.operators.columns import col, present_double
from tablescope.operators.joins import join_model
from tablescope.operators.quantiles import DEFAULT_SAMPLE_FRACTION, interpolated_quantiles
from tablescope.workspace import stored


def category_label(c: Column, missing: str = "None") -> Column:
    """A key as printable category text; null becomes ``missing``."""
    return F.coalesce(c.cast("string"), F.lit(missing))


def group_sum(df: DataFrame, x: str, y: str, name: str = "total") -> DataFrame:
    """Sum of ``y`` per ``x``; a null ``x`` is its own group, NaN propagates."""
    return df.groupBy(col(x)).agg(F.sum(col(y)).alias(name))


def group_count(df: DataFrame, x: str, name: str = "n") -> DataFrame:
    """Rows per ``x``, compared exactly; a null ``x`` is its own group."""
    return df.groupBy(col(x)).agg(F.count(F.lit(1)).alias(name))


def group_min(df: DataFrame, x: str, y: str, name: str = "min_value") -> DataFrame:
    """Least present (not null, not NaN) ``y`` per ``x``; null when none is present."""
    return df.groupBy(col(x)).agg(F.min(present_double(df, y)).alias(name))


def group_max(df: DataFrame, x: str, y: str, name: str = "max_value") -> DataFrame:
    """Greatest present (not null, not NaN) ``y`` per ``x``; null when none is present."""
    return df.groupBy(col(x)).agg(F.max(present_double(df, y)).alias(name))


def value_counts(df: DataFrame, cols: Sequence[str], missing_values: Sequence[str] = ()) -> DataFrame:
    """Full frequency tables ``(col_name, value, n)`` of several columns at once.

    Values compare exactly (case, padding, Unicode). Nulls, and any text listed in
    ``missing_values``, are dropped. One scan and one shuffle for all columns.
    """
    pairs = [F.struct(F.lit(c).alias("col_name"), col(c).cast("string").alias("value")) for c in cols]
    cells = df.select(F.explode(F.array(*pairs)).alias("_c")).select("_c.col_name", "_c.value")
    cells = cells.where(F.col("value").isNotNull())
    if missing_values:
        cells = cells.where(~F.col("value").isin(*missing_values))
    return cells.groupBy("col_name", "value").agg(F.count(F.lit(1)).alias("n"))


def pair_counts(df: DataFrame, x: str, hue: str, missing_values: Sequence[str] = ()) -> DataFrame:
    """Cross-count ``(x, hue, n)`` of the rows where both are present; only n > 0 appears."""
    kept = df.where(col(x).isNotNull() & col(hue).isNotNull())
    if missing_values:
        kept = kept.where(~col(x).isin(*missing_values) & ~col(hue).isin(*missing_values))
    return kept.groupBy(col(x), col(hue)).agg(F.count(F.lit(1)).alias("n"))


def pair_table(df: DataFrame, x: str, hue: str, hue_values: Sequence | None = None,
               missing_values: Sequence[str] = ()) -> DataFrame:
    """Wide cross table: one row per ``x``, one count column per ``hue`` value (0 when absent).

    Listing ``hue_values`` saves the extra pass that finds them; it also fixes the
    column order. Rows with either value missing are dropped, as in :func:`pair_counts`.
    """
    kept = df.where(col(x).isNotNull() & col(hue).isNotNull())
    if missing_values:
        kept = kept.where(~col(x).isin(*missing_values) & ~col(hue).isin(*missing_values))
    grouped = kept.groupBy(col(x))
    pivoted = grouped.pivot(hue, list(hue_values)) if hue_values is not None else grouped.pivot(hue)
    wide = pivoted.agg(F.count(F.lit(1)))
    return wide.fillna(0, subset=[c for c in wide.columns if c != x])


def _ranked_top(totals: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based ``rank``; the window sees only k rows."""
    top = totals.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_by_sum(df: DataFrame, x: str, y: str, k: int = 10, label: str = "label") -> DataFrame:
    """The ``k`` groups of ``x`` with the largest sum of ``y``: ``(rank, x, label, total)``.

    Ties go to the smaller key, the null key last among equals; a null total sorts last.
    """
    totals = group_sum(df, x, y)
    ranked = _ranked_top(totals, [F.col("total").desc_nulls_last(), col(x).asc_nulls_last()], k)
    return ranked.select("rank", col(x), category_label(col(x)).alias(label), "total")


def top_by_count(df: DataFrame, x: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of ``x``: ``(rank, x, n)``, ties to the smaller value."""
    counts = group_count(df, x)
    return _ranked_top(counts, [F.col("n").desc(), col(x).asc_nulls_last()], k).select("rank", col(x), "n")


def latest_periods(df: DataFrame, x: str, y: str, n: int = 12) -> DataFrame:
    """Sums of ``y`` for the ``n`` greatest keys ``x``, newest first: ``(rank, x, total)``.

    Keys sort by their own type; parse date text first to get calendar order.
    """
    totals = group_sum(df, x, y)
    return _ranked_top(totals, [col(x).desc_nulls_last()], n).select("rank", col(x), "total")


def top_n_per_group(df: DataFrame, group: str, item: str, y: str, n: int = 2) -> DataFrame:
    """Per ``group``, the items with the ``n`` largest sums of ``y``, ties kept.

    rank = 1 + number of the group's items with a strictly greater total, so equal
    totals share a rank. The window runs over per-item totals, not input rows,
    and Spark limits each group before the window's shuffle.
    """
    totals = df.groupBy(col(group), col(item)).agg(F.sum(col(y)).alias("total"))
    w = Window.partitionBy(col(group)).orderBy(F.col("total").desc_nulls_last())
    return totals.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= n) \
        .select(col(group), col(item), "total", "rank")


def head(df: DataFrame, n: int = 10, order_by: Sequence[str | Column] = ()) -> DataFrame:
    """The first ``n`` rows in the given order (a row order must be named to be defined)."""
    order = [col(c) if isinstance(c, str) else c for c in order_by]
    return (df.orderBy(*order) if order else df).limit(n)


def _box_rows(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.select(col(x).alias("_x"), present_double(df, y).alias("value")) \
        .where(F.col("_x").isNotNull() & F.col("value").isNotNull())


def _box_fences(rows: DataFrame, k: float, sample_fraction: float) -> DataFrame:
    """Per-group quartiles and fences, stored once (one row per group)."""
    q = interpolated_quantiles(rows, ["_x"], sample_fraction=sample_fraction)
    iqr = F.col("q3") - F.col("q1")
    return stored(q.select("_x", "n", "q1", "median", "q3",
                           (F.col("q1") - F.lit(k) * iqr).alias("_lo"),
                           (F.col("q3") + F.lit(k) * iqr).alias("_hi")))


def box_stats(df: DataFrame, x: str, y: str, k: float = 1.5,
              sample_fraction: float = DEFAULT_SAMPLE_FRACTION) -> DataFrame:
    """Box-plot statistics of ``y`` per ``x`` over all rows.

    ``(x, n, q1, median, q3, whisker_lo, whisker_hi)`` with linearly interpolated
    quartiles; whiskers are the most extreme values within ``k`` IQR of the box,
    never inside it. Rows with a null key or a missing value are dropped.
    """
    rows = _box_rows(df, x, y)
    fences = _box_fences(rows, k, sample_fraction)
    whiskers = join_model(rows, fences.select("_x", "_lo", "_hi"), "_x").groupBy("_x").agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("_wlo"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("_whi"),
    )
    return fences.join(whiskers, "_x").select(
        F.col("_x").alias(x), "n", "q1", "median", "q3",
        F.least("_wlo", "q1").alias("whisker_lo"), F.greatest("_whi", "q3").alias("whisker_hi"))


def box_outliers(df: DataFrame, x: str, y: str, k: float = 1.5,
                 sample_fraction: float = DEFAULT_SAMPLE_FRACTION) -> DataFrame:
    """Per ``x`` and side (``low``/``high``): count and range of values beyond the box fences."""
    rows = _box_rows(df, x, y)
    fences = _box_fences(rows, k, sample_fraction)
    side = F.when(F.col("value") < F.col("_lo"), "low").when(F.col("value") > F.col("_hi"), "high")
    return join_model(rows, fences.select("_x", "_lo", "_hi"), "_x").select("_x", "value", side.alias("side")) \
        .where(F.col("side").isNotNull()).groupBy("_x", "side").agg(
            F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"), F.max("value").alias("max_value")) \
        .select(F.col("_x").alias(x), "side", "n", "min_value", "max_value")


def approx_box_stats(df: DataFrame, x: str, y: str, accuracy: int = 1000) -> DataFrame:
    """Per ``x``: exact count and quartiles with rank error at most n/accuracy, in one aggregate."""
    rows = _box_rows(df, x, y)
    return rows.groupBy("_x").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select(F.col("_x").alias(x), "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"))
