"""Curve points: positional split, per-split and train-fitted standard scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import prepare
from tablescope.sources.curve import curve_points_for
from tablescope.sources.tables import read_table

AXES = ["x", "y", "z"]
N_TRAIN = 100


def curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "curve_points")


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.split_ordered(curve(spark, tables_dir), "point_id", N_TRAIN) \
        .select("point_id", "split", *AXES)


def curve_scaling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 100 points by id train, rest test; x, y, z standard-scaled within each split."""
    return prepare.standard_scale(_split(spark, tables_dir), AXES, by="split")


def curve_train_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All points scaled with the mean and population sd of the training points."""
    df = _split(spark, tables_dir)
    return prepare.standard_scale(df, AXES, fit_on=df.where(F.col("split") == "train"))


def regenerated_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh noisy arc point for every id of the curve table, generated on the executors."""
    return curve_points_for(curve(spark, tables_dir).select("point_id"), "point_id")
