"""CSV readers and the table sink."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.operators.columns import col
from tablescope.sources.upload import CSV_OR_TXT

# Keep text exactly as written: no trimming on either side.
_EXACT_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Field content never seen in real data.
_NEVER_TEXT = "\u0000\u0001"


# What every value of a column must look like, from the narrowest type on. Numbers beyond 64 bits are doubles.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?(NaN|Infinity|[Ii]nf)",
    "boolean": "(?i:true|false)",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)?)?",
}

# Each type also holds the values of those before it in its family.
_FAMILIES = (("int", "bigint", "double"), ("boolean",), ("date", "timestamp"))
_TYPES = (*(kind for family in _FAMILIES for kind in family), "string")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """One headed comma-separated file (or folder of them), types inferred from the values.

    A column is int, bigint, double, boolean, date, timestamp or string: the first that all its non-empty values are
    written as. Times without a date and months without a day stay text. Empty fields are null. Inference is an extra pass
    over the data; prefer :func:`read_csv_typed` with a declared schema for large inputs.
    """
    text = spark.read.options(header="true", escape='"', **_EXACT_TEXT).csv(path)
    if not text.columns:
        return text

    kinds = text.select(*[_narrowest_type(col(c)).alias(f"_{i}") for i, c in enumerate(text.columns)])
    spans = kinds.agg(*[F.array(F.min(c), F.max(c)) for c in kinds.columns]).first()
    chosen = {c: _common_type(*span) for c, span in zip(text.columns, spans)}
    return text.select(*[_typed(col(c), chosen[c]).alias(c) for c in text.columns])


def _narrowest_type(value: Column) -> Column:
    """Place in ``_TYPES`` of the first type that a value is written as and has a place in; null for null.

    Types written alike share one match, and those after the first that fits aren't tried.
    """
    def written(kind: str) -> Column:
        return value.rlike(f"^({_TYPE_PATTERNS[kind]})$")

    def fits(kind: str) -> Column:
        return value.try_cast(kind).isNotNull()

    at = {kind: F.lit(i) for i, kind in enumerate(_TYPES)}
    return (F.when(value.isNull(), None)
            .when(written("bigint"), F.when(fits("int"), at["int"]).when(fits("bigint"), at["bigint"]).otherwise(at["double"]))
            .when(written("double"), at["double"])
            .when(written("boolean") & fits("boolean"), at["boolean"])
            .when(written("timestamp") & fits("timestamp"), F.when(written("date") & fits("date"), at["date"]).otherwise(at["timestamp"]))
            .otherwise(at["string"]))


def _common_type(first: int | None, last: int | None) -> str:
    """The type that holds all values of a column, given the first and last place in ``_TYPES`` of their own types."""
    alike = first is not None and any({_TYPES[first], _TYPES[last]} <= set(family) for family in _FAMILIES)
    return _TYPES[last] if alike else "string"


def _typed(value: Column, kind: str) -> Column:
    if kind != "double":
        return value.cast(kind)
    return F.regexp_replace(value, "(?i)inf$", "Infinity").cast("double")


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``.csv`` and ``.txt`` file of a folder, in any letter case, as one headed table."""
    return spark.read.options(header="true", inferSchema="true", pathGlobFilter=CSV_OR_TXT,
                              **_EXACT_TEXT).csv(folder)


def read_csv_quoted(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Headed CSV whose quoted fields may hold commas, doubled quotes and line breaks.

    ``NA`` and empty fields are null. Records may span lines, so each file is read
    by one task; split large inputs into many files.
    """
    reader = spark.read.options(header="true", multiLine="true", escape='"', quote='"', nullValue="NA",
                                **_EXACT_TEXT)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Headed CSV read with a declared schema and no inference pass.

    Fields that do not parse as their type become null (the row is kept).
    """
    return spark.read.schema(schema).options(header="true", mode="PERMISSIVE", **_EXACT_TEXT).csv(path)


def write_result(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a table to a new folder as ``parquet`` or headed ``csv``; fails if it exists.

    In CSV, null is an empty field, an empty string is ``""``, and text holding a
    comma, quote or line break is quoted, so :func:`read_result` gives the rows back.
    """
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.options(header="true", escape='"', quote='"', **_EXACT_TEXT).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def read_result(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read back a folder written by :func:`write_result` with the original schema."""
    if fmt == "csv":
        # Unquoted empty fields are null; a quoted "" is an empty string. The reader's
        # null marker is set to text that never occurs so the two stay apart.
        return spark.read.schema(schema).options(header="true", escape='"', quote='"', multiLine="true",
                                                 nullValue=_NEVER_TEXT, emptyValue="",
                                                 **_EXACT_TEXT).csv(path)
    return spark.read.schema(schema).parquet(path)
