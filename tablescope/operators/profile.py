"""Table profiles: summaries, shape, repeats, missing values, moments.

Every profile is one aggregate over one scan, unpivoted into one row per column
afterwards, so the cost does not grow with the number of jobs per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.operators.columns import (
    col, is_missing, long_values, numeric_columns, present_double, simple_type,
)
from tablescope.operators.quantiles import discrete_quantiles


def _rows_to_long(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into one row per struct, keeping field names."""
    return one_row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: type, non-missing count, mean, sample stddev, extremes.

    Numeric columns fill ``mean, stddev, min_value, max_value`` (over values that
    are neither null nor NaN); string columns fill ``min_text, max_text`` by code
    point order. ``stddev`` is null with fewer than two values.
    """
    cols = list(df.columns) if cols is None else list(cols)
    numeric = set(numeric_columns(df))
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count_if(~is_missing(df, c)).alias(f"n{i}"))
        if c in numeric:
            v = present_double(df, c)
            aggs += [F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"sd{i}"),
                     F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
        elif isinstance(df.schema[c].dataType, T.StringType):
            aggs += [F.min(col(c)).alias(f"mint{i}"), F.max(col(c)).alias(f"maxt{i}")]
    one = df.agg(*aggs)
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    structs = []
    for i, c in enumerate(cols):
        num = c in numeric
        txt = isinstance(df.schema[c].dataType, T.StringType)
        structs.append(F.struct(
            F.lit(c).alias("col_name"),
            F.lit(simple_type(df.schema[c].dataType)).alias("dtype"),
            F.col(f"n{i}").cast("long").alias("n_non_null"),
            (F.col(f"mean{i}") if num else null_d).alias("mean"),
            (F.col(f"sd{i}") if num else null_d).alias("stddev"),
            (F.col(f"min{i}") if num else null_d).alias("min_value"),
            (F.col(f"max{i}") if num else null_d).alias("max_value"),
            (F.col(f"mint{i}") if txt else null_s).alias("min_text"),
            (F.col(f"maxt{i}") if txt else null_s).alias("max_text"),
        ))
    return _rows_to_long(one, structs)


def deduplicate(df: DataFrame) -> DataFrame:
    """Each distinct row once; rows are equal when every column is, null equal to null.

    A hash aggregate with map-side combine, so a row repeated in many copies
    crosses the shuffle at most once per input partition.
    """
    return df.dropDuplicates()


def shape_report(df: DataFrame) -> DataFrame:
    """One row: ``n_rows``, exact ``n_distinct_rows`` and ``n_cols``."""
    n_distinct = deduplicate(df).select(F.count(F.lit(1))).scalar()
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        n_distinct.alias("n_distinct_rows"),
        F.lit(len(df.columns)).alias("n_cols"),
    )


def approx_shape_report(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: exact ``n_rows``, ``n_cols`` and a HyperLogLog estimate of distinct rows.

    One pass with no shuffle of rows: only fixed-size sketches are merged. A
    struct of all columns keeps null-equals-null row identity.
    """
    row = F.struct(*[col(c) for c in df.columns])
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).alias("n_cols"),
        F.approx_count_distinct(row, rsd).cast("long").alias("n_distinct_rows"),
    )


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(col_name, n_rows, n_missing)``: nulls, and NaN in real columns, per column."""
    cols = list(df.columns) if cols is None else list(cols)
    one = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 *[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    return _rows_to_long(one, [
        F.struct(F.lit(c).alias("col_name"), F.col("n_rows").alias("n_rows"),
                 F.col(f"m{i}").cast("long").alias("n_missing"))
        for i, c in enumerate(cols)
    ])


def missing_by_bin(df: DataFrame, bin_col: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Where missing values sit: ``(bin_col, col_name, n_rows, n_missing)`` per bin value.

    Bins are the values of ``bin_col`` (use a derived column for ranges). Every
    (bin, column) pair appears, with zero when nothing is missing there.
    """
    cols = list(df.columns) if cols is None else list(cols)
    per_bin = df.groupBy(col(bin_col)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)],
    )
    return per_bin.select(col(bin_col), "n_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("col_name"), F.col(f"m{i}").cast("long").alias("n_missing"))
        for i, c in enumerate(cols)
    ])).alias("_m")).select(col(bin_col), "_m.col_name", "n_rows", "_m.n_missing")


def null_density(df: DataFrame, key: str, bins: int = 50, cols: Sequence[str] | None = None) -> DataFrame:
    """Where missing values sit along a numeric key: ``(bin, col_name, n_rows, n_missing)``.

    The key's range is cut into ``bins`` equal-width bins (its extremes come from
    one small aggregate); each (bin, column) pair with rows appears. Rows whose
    key is null or NaN fall in bin 0. Integer keys are binned without rounding.
    """
    cols = [c for c in df.columns if c != key] if cols is None else list(cols)
    whole = isinstance(df.schema[key].dataType, T.IntegralType)
    present = F.when(~is_missing(df, key), col(key).cast("decimal(20,0)" if whole else "double"))
    ends = df.agg(F.min(present).alias("lo"), F.max(present).alias("hi")).first()
    keyed = df.withColumn("_key", present)
    if ends["lo"] is None:
        place = F.lit(0)
    elif ends["lo"] == ends["hi"]:
        place = F.lit(1)
    else:
        span = ends["hi"] - ends["lo"]
        place = F.least(F.lit(bins), 1 + (F.floor((F.col("_key") - F.lit(ends["lo"])) * bins / F.lit(span)) if not whole else
                                          F.expr(f"(_key - {ends['lo']}) * {bins} div {span}")))
    binned = keyed.withColumn("bin", F.when(F.col("_key").isNull(), 0).otherwise(place).cast("int")).drop("_key")
    return missing_by_bin(binned, "bin", cols)


def missing_totals(by_bin: DataFrame) -> DataFrame:
    """Column totals ``(col_name, n_missing)`` of a :func:`missing_by_bin` table."""
    return by_bin.groupBy("col_name").agg(F.sum("n_missing").cast("long").alias("n_missing"))


def _sample_skewness(n: Column, m2: Column, m3: Column) -> Column:
    """Adjusted Fisher-Pearson skewness from population central moments; null when undefined."""
    ok = (n >= 3) & (m2 > 0)
    g = F.when(ok, m3 / F.pow(m2, 1.5))
    return F.when(ok, g * F.sqrt(n * (n - 1)) / (n - 2))


def _central_moments(cells: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per ``col_name``: n, mean, m2 and m3 (population central moments) of present values.

    Values are shifted by their column's mean (one small aggregate, one number per
    column) before the sums, so a constant column gives exactly zero spread.
    """
    means = {r["col_name"]: r["m"] for r in cells.groupBy("col_name").agg(F.avg("value").alias("m")).collect()}
    shift = None
    for c in cols:
        m = means.get(c)
        if m is None:
            continue
        shift = F.when(F.col("col_name") == c, F.lit(float(m))) if shift is None else \
            shift.when(F.col("col_name") == c, F.lit(float(m)))
    d = F.col("value") - (shift.otherwise(F.lit(0.0)) if shift is not None else F.lit(0.0))
    sums = cells.select("col_name", "value", d.alias("_d")).groupBy("col_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.sum("_d").alias("_s1"), F.sum(F.col("_d") * F.col("_d")).alias("_s2"),
        F.sum(F.col("_d") * F.col("_d") * F.col("_d")).alias("_s3"))
    n = F.col("n").cast("double")
    d1, d2, d3 = F.col("_s1") / n, F.col("_s2") / n, F.col("_s3") / n
    has = F.col("n") > 0
    return sums.select("col_name", "n", "mean",
                       F.when(has, F.greatest(F.lit(0.0), d2 - d1 * d1)).alias("m2"),
                       F.when(has, d3 - 3 * d1 * d2 + 2 * d1 * d1 * d1).alias("m3"))


def skewness(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(col_name, n, skewness)``: sample skewness of each numeric column's present values.

    skewness = g * sqrt(n(n-1)) / (n-2) with g = m3 / m2^1.5 from population central
    moments; null when n < 3 or the column is constant.
    """
    cols = numeric_columns(df) if cols is None else list(cols)
    values = long_values(df, cols)
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "col_name string, _pos int")
    stats = _central_moments(values, cols)
    out = stats.select("col_name", "n", _sample_skewness(F.col("n"), F.col("m2"), F.col("m3")).alias("skewness"))
    return (F.broadcast(order).join(out, "col_name", "left")
            .select("col_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "skewness", "_pos")
            .orderBy("_pos").drop("_pos"))


def column_profile(df: DataFrame, cols: Sequence[str] | None = None, k: float = 1.5) -> DataFrame:
    """One profile row per numeric column: counts, moments, quartiles, fences, outliers, skew.

    Moments and counts come from one aggregate over the long form; exact quartiles
    from the distributed order-statistic pass; the outlier count from one more
    pass against the broadcast fences (one row per column).
    """
    cols = numeric_columns(df) if cols is None else list(cols)
    spark = df.sparkSession
    order = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "col_name string, _pos int")
    cells = long_values(df, cols, drop_missing=False)
    moments = cells.groupBy("col_name").agg(
        F.count("value").alias("n"),
        (F.count(F.lit(1)) - F.count("value")).alias("n_missing"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    ).join(_central_moments(cells.where(F.col("value").isNotNull()), cols).select("col_name", "m2", "m3"),
           "col_name", "left")
    present = cells.where(F.col("value").isNotNull())
    q = discrete_quantiles(present, ["col_name"], small_groups=True).select("col_name", "q1", "median", "q3")
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("col_name", "q1", "median", "q3", iqr.alias("iqr"),
                      (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
                      (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"))
    outliers = present.join(F.broadcast(fences.select("col_name", "lower_fence", "upper_fence")), "col_name") \
        .groupBy("col_name").agg(F.count_if(
            (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))).alias("n_outliers"))
    prof = (F.broadcast(order).join(moments, "col_name", "left")
            .join(fences, "col_name", "left").join(outliers, "col_name", "left"))
    return prof.select(
        "col_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("n_missing", F.lit(0)).cast("long").alias("n_missing"),
        "mean", "stddev", "min_value", "q1", "median", "q3", "max_value", "iqr",
        "lower_fence", "upper_fence",
        F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers"),
        _sample_skewness(F.col("n"), F.col("m2"), F.col("m3")).alias("skewness"),
        "_pos",
    ).orderBy("_pos").drop("_pos")
