"""Idempotent per-batch table sink and readers of its current state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

# File streams take files with modification times this far behind the newest one, which is all of them.
ANY_AGE = "36500d"
# New files that one batch takes together. Every batch has a fixed cost, so their number must not follow that of small files.
BATCH_BYTES = 1 << 28


def batch_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt of it."""
    df.write.mode("overwrite").parquet(batch_path(out_dir, batch_id))


def batch_writer(out_dir: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing (optionally transformed) batches idempotently."""
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch if transform is None else transform(batch, batch_id), out_dir, batch_id)
    return run


def has_batches(spark: SparkSession, out_dir: str) -> bool:
    """Whether any batch has been written under ``out_dir`` yet."""
    try:
        spark.read.parquet(out_dir).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def all_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Every row appended so far (without the batch id), or an empty table."""
    if not has_batches(spark, out_dir):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(out_dir).drop("batch_id")
