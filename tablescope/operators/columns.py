"""Column listing, numeric selection and the long (column, value) form.

Per-column results are returned in long form, one row per column, so their
schema does not depend on the input's width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Quote a column name so dots, spaces and backticks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column reference that is safe for any stored name."""
    return F.col(quote(name))


def simple_type(dtype: T.DataType) -> str:
    """Short type name as users see it: string, int, bigint, double, decimal(10,2)..."""
    return dtype.simpleString()


def list_columns(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, stored name and simple type name."""
    rows = [(i + 1, f.name, simple_type(f.dataType)) for i, f in enumerate(df.schema.fields)]
    schema = "position int, col_name string, dtype string"
    return _session(df).createDataFrame(rows, schema)


def numeric_columns(df: DataFrame, types: Sequence[str] | None = None) -> list[str]:
    """Names of numeric columns in table order.

    ``types`` restricts the choice to simple type names, e.g. ``("int",)`` or
    ``("int", "double")``; by default every integer, real and decimal column counts.
    """
    names = []
    for f in df.schema.fields:
        if not isinstance(f.dataType, T.NumericType):
            continue
        if types is not None and simple_type(f.dataType) not in types:
            continue
        names.append(f.name)
    return names


def select_numeric(df: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Keep only the numeric columns, in table order; rows and values are unchanged."""
    return df.select(*[col(c) for c in numeric_columns(df, types)])


def is_real(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for a real-number column."""
    c = col(name)
    if is_real(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present_double(df: DataFrame, name: str) -> Column:
    """The value as a double, or null when it is null or NaN."""
    c = col(name).cast("double")
    if is_real(df, name):
        return F.when(~F.isnan(col(name)), c)
    return c


def long_values(
    df: DataFrame,
    cols: Sequence[str],
    keep: Sequence[str] = (),
    drop_missing: bool = True,
) -> DataFrame:
    """Unpivot ``cols`` into ``(*keep, col_name, value double)`` rows.

    NaN becomes null first, so a NaN never lands outside every fence. With
    ``drop_missing`` the rows with no present value are removed. This is a narrow
    projection: no shuffle, one scan for all columns.
    """
    pairs = [F.struct(F.lit(c).alias("col_name"), present_double(df, c).alias("value")) for c in cols]
    out = df.select(*[col(k) for k in keep], F.explode(F.array(*pairs)).alias("_cv")).select(
        *[col(k) for k in keep], "_cv.col_name", "_cv.value"
    )
    if drop_missing:
        out = out.where(F.col("value").isNotNull())
    return out


def null_mask(df: DataFrame, keep: Sequence[str] = (), cols: Sequence[str] | None = None) -> DataFrame:
    """Keep columns plus ``<column>_missing`` booleans, true exactly when the value is null."""
    cols = [c for c in df.columns if c not in keep] if cols is None else list(cols)
    return df.select(*[col(k) for k in keep], *[col(c).isNull().alias(f"{c}_missing") for c in cols])


def _session(df: DataFrame) -> SparkSession:
    return df.sparkSession
