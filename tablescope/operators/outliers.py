"""Interquartile-range fences and the outliers they flag.

The fences table has one row per column, so it is bounded by the schema's width:
it is inlined as literals (flags, rows) or broadcast (the long-form report) onto
the scan that applies it. Fences come from one exact-quantile computation for all
columns; applying them is one narrow pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.operators.columns import col, long_values, numeric_columns, present_double
from tablescope.operators.quantiles import quartiles


def iqr_fences(df: DataFrame, cols: Sequence[str] | None = None, k: float = 1.5,
               accuracy: int | None = None) -> DataFrame:
    """``(col_name, q1, median, q3, iqr, lower_fence, upper_fence)`` per numeric column.

    Quartiles are exact discrete quartiles of the present values; the fences sit
    ``k`` interquartile ranges outside q1 and q3. A column with no present value
    gets nulls throughout, and so flags nothing.
    """
    q = quartiles(df, cols, accuracy)
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "col_name", "q1", "median", "q3", iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"),
    )


def flag_outliers(df: DataFrame, cols: Sequence[str] | None = None, k: float = 1.5,
                  fences: DataFrame | None = None) -> DataFrame:
    """Every row, unchanged, plus ``<column>_outlier`` = ``yes``/``no`` per numeric column.

    ``yes`` when the value is present and strictly outside the column's fences;
    ``no`` for null, NaN, a value on a fence, or a column with no fences.
    """
    cols = numeric_columns(df) if cols is None else list(cols)
    fences = iqr_fences(df, cols, k) if fences is None else fences
    # One row per column: fetched once and inlined as literals in the flagging pass.
    bounds = {r["col_name"]: (r["lower_fence"], r["upper_fence"])
              for r in fences.select("col_name", "lower_fence", "upper_fence").collect()}
    flags = []
    for c in cols:
        v = present_double(df, c)
        lo, hi = bounds.get(c, (None, None))
        out = F.lit(False) if lo is None or hi is None else v.isNotNull() & ((v < F.lit(lo)) | (v > F.lit(hi)))
        flags.append(F.when(out, "yes").otherwise("no").alias(f"{c}_outlier"))
    return df.select(*[col(c) for c in df.columns], *flags)


def outlier_rows(df: DataFrame, column: str, k: float = 1.5, fences: DataFrame | None = None) -> DataFrame:
    """The rows whose ``column`` value is present and strictly outside its fences, unchanged."""
    fences = iqr_fences(df, [column], k) if fences is None else fences
    row = fences.where(F.col("col_name") == column).select("lower_fence", "upper_fence").first()
    if row is None or row["lower_fence"] is None:
        return df.where(F.lit(False))
    v = present_double(df, column)
    return df.where(v.isNotNull() & ((v < F.lit(row["lower_fence"])) | (v > F.lit(row["upper_fence"]))))


def outlier_report(df: DataFrame, id_cols: Sequence[str], cols: Sequence[str] | None = None,
                   k: float = 1.5, fences: DataFrame | None = None) -> DataFrame:
    """One row per outlying cell: ``(*id_cols, col_name, value, lower_fence, upper_fence)``.

    Each outlier keeps the id columns of its own row. A row outlying in two
    columns gives two rows; repeated input rows give repeated output rows.
    """
    cols = numeric_columns(df) if cols is None else list(cols)
    fences = iqr_fences(df, cols, k) if fences is None else fences
    cells = long_values(df, cols, keep=id_cols)
    f = F.broadcast(fences.select("col_name", "lower_fence", "upper_fence"))
    return cells.join(f, "col_name").where(
        (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))
    ).select(*[col(c) for c in id_cols], "col_name", "value", "lower_fence", "upper_fence")
