"""Ingest jobs over upload folders and CSV files.

These take folder paths: the folder users drop files into, and where to save.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablescope import workspace
from tablescope.sources import csv, upload
from tablescope.sources.csv import write_result

# Declared schema of rating files: no inference pass.
RATINGS_SCHEMA = "user_id int, movie_id int, rating double"


def ingest_sales_folder(spark: SparkSession, folder: str, out_dir: str | None = None,
                        relative_to: str | None = None) -> DataFrame:
    """Typed sales rows of every sales file in ``folder``; invalid lines are quarantined.

    Saves ``<out>/rows`` and ``<out>/quarantine`` (file_name, line_no, line, reason)
    and returns the saved rows.
    """
    out = out_dir or workspace.fresh_dir(spark, "sales-ingest")
    rows, quarantine = upload.parse_sales(upload.sales_lines(spark, folder, relative_to))
    write_result(rows, f"{out}/rows")
    write_result(quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/rows")


def ingest_posts_folder(spark: SparkSession, folder: str, out_dir: str | None = None,
                        relative_to: str | None = None) -> DataFrame:
    """Typed labelled messages of every ``labelled_posts_*.csv`` file; bad records quarantined."""
    out = out_dir or workspace.fresh_dir(spark, "posts-ingest")
    rows, quarantine = upload.parse_posts(upload.posts_lines(spark, folder, relative_to))
    write_result(rows, f"{out}/rows")
    write_result(quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/rows")


def raw_csv_folder(spark: SparkSession, folder: str, columns: Sequence[str] | None = None,
                   relative_to: str | None = None) -> DataFrame:
    """Raw text fields of every .csv/.txt file of a folder, one row per data line.

    ``columns`` defaults to the sales header's names.
    """
    columns = upload.SALES_HEADER.split(",") if columns is None else list(columns)
    return upload.read_raw_csv_folder(spark, folder, columns, relative_to)


def typed_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Headed rating files read with the declared int, int, double schema."""
    return csv.read_csv_typed(spark, path, RATINGS_SCHEMA)


def inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """One headed CSV file with column types inferred from the values."""
    return csv.read_csv(spark, path)
