"""Reports on the daily sales table: profile, outliers, charts, correlation, dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope import workspace
from tablescope.operators import columns, correlation, dates, distributions, outliers, profile, quantiles
from tablescope.sources.csv import read_result, write_result
from tablescope.sources.tables import read_table

# Measures of the sales table, in table order.
SALES_NUMERIC = ["date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day"]


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_sales")


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir or workspace.fresh_dir(spark, purpose)


# Profile -------------------------------------------------------------------------

def sales_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name and type of each sales column."""
    return columns.list_columns(sales(spark, tables_dir))


def sales_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table with only its numeric columns."""
    return columns.select_numeric(sales(spark, tables_dir))


def sales_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct sales row once."""
    return profile.deduplicate(sales(spark, tables_dir))


def basic_stats_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Column summary with row counts before and after removing repeats; saves the de-duplicated table.

    The summary describes the table as read (repeats counted). The de-duplicated
    table is written to ``<out>/deduplicated``.
    """
    df = sales(spark, tables_dir)
    out = _out(spark, out_dir, "basic-stats")
    write_result(profile.deduplicate(df), f"{out}/deduplicated")
    stored = spark.read.parquet(f"{out}/deduplicated")
    n_distinct = stored.select(F.count(F.lit(1))).scalar()
    n_rows = df.select(F.count(F.lit(1))).scalar()
    summary = profile.describe(df)
    return summary.select("col_name", "dtype", n_rows.alias("n_rows"), n_distinct.alias("n_distinct_rows"),
                          "n_non_null", "mean", "stddev", "min_value", "max_value", "min_text", "max_text")


def sales_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, moments, exact quartiles, fences, outlier count and skewness per measure."""
    return profile.column_profile(sales(spark, tables_dir), SALES_NUMERIC)


def missing_values_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Missing values per month block and column; saves the per-column totals to ``<out>/totals``."""
    by_bin = profile.missing_by_bin(sales(spark, tables_dir), "date_block_num")
    out = _out(spark, out_dir, "missing-values")
    write_result(by_bin, f"{out}/by_block")
    stored = spark.read.parquet(f"{out}/by_block")
    write_result(profile.missing_totals(stored), f"{out}/totals")
    return stored


def sales_approx_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row count, column count and estimated distinct rows, in one pass."""
    return profile.approx_shape_report(sales(spark, tables_dir))


# Quartiles and outliers ----------------------------------------------------------

def sales_iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles, IQR and 1.5-IQR fences of each measure."""
    return outliers.iqr_fences(sales(spark, tables_dir), SALES_NUMERIC)


def sales_approx_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of each measure with rank error at most 0.1% of n, in one aggregate."""
    return quantiles.quartiles(sales(spark, tables_dir), SALES_NUMERIC, accuracy=1000)


def sales_quartiles_as_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of every column after conversion to int; columns that convert to nothing are left out.

    Reals truncate toward zero (NaN and out-of-range values become null); text
    becomes the integer it spells, surrounding white space allowed.
    """
    return quantiles.quartiles_as_int(sales(spark, tables_dir))


def outlier_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fences of every measure (saved to ``<out>/fences``) and each outlying cell beside its row's keys."""
    df = sales(spark, tables_dir)
    out = _out(spark, out_dir, "outliers")
    write_result(outliers.iqr_fences(df, SALES_NUMERIC), f"{out}/fences")
    fences = spark.read.parquet(f"{out}/fences")
    report = outliers.outlier_report(df, ["date", "shop_id", "item_id"], SALES_NUMERIC, fences=fences)
    write_result(report, f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def sales_outlier_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales row with a yes/no outlier flag per measure."""
    return outliers.flag_outliers(sales(spark, tables_dir), SALES_NUMERIC)


def price_outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows whose price lies outside the whole-table price fences."""
    return outliers.outlier_rows(sales(spark, tables_dir), "item_price")


def shop_price_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of item price per shop over all rows."""
    return distributions.box_stats(sales(spark, tables_dir), "shop_id", "item_price")


def shop_price_box_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop and side, count and range of prices beyond the box fences."""
    return distributions.box_outliers(sales(spark, tables_dir), "shop_id", "item_price")


def shop_price_approx_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-shop price quartiles with rank error at most 0.1% of the shop's rows."""
    return distributions.approx_box_stats(sales(spark, tables_dir), "shop_id", "item_price")


# Grouped charts -------------------------------------------------------------------

def shop_unit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per shop, missing shop as its own group."""
    return distributions.group_sum(sales(spark, tables_dir), "shop_id", "item_cnt_day")


def item_min_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest recorded price of each item."""
    return distributions.group_min(sales(spark, tables_dir), "item_id", "item_price", "min_price")


def item_max_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest recorded price of each item."""
    return distributions.group_max(sales(spark, tables_dir), "item_id", "item_price", "max_price")


def top_shops_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten shops with the most units sold, with printable labels."""
    return distributions.top_by_sum(sales(spark, tables_dir), "shop_id", "item_cnt_day", 10, label="shop_label")


def top_items_by_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten items with the most sales rows."""
    return distributions.top_by_count(sales(spark, tables_dir), "item_id", 10)


def latest_month_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of the twelve latest month blocks, newest first."""
    return distributions.latest_periods(sales(spark, tables_dir), "date_block_num", "item_cnt_day", 12)


def top_items_per_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop, the two items with the most units, ties kept."""
    return distributions.top_n_per_group(sales(spark, tables_dir), "shop_id", "item_id", "item_cnt_day", 2)


def shop_item_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales table: units and rows per month block, shop and item."""
    return sales(spark, tables_dir).groupBy("date_block_num", "shop_id", "item_id").agg(
        F.sum("item_cnt_day").alias("item_cnt_month"), F.count(F.lit(1)).alias("n_rows"))


# Dates ---------------------------------------------------------------------------

def date_features_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales rows with the parsed sale date and its year, month and day; saved and read back."""
    out = _out(spark, out_dir, "date-features")
    expanded = dates.add_date_parts(sales(spark, tables_dir), "date")
    write_result(expanded, f"{out}/sales")
    return spark.read.parquet(f"{out}/sales")


def monthly_sales_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, units and revenue per calendar month of the parsed sale dates."""
    return dates.monthly_series(sales(spark, tables_dir), "date", "item_cnt_day", "item_price")


# Correlation ---------------------------------------------------------------------

def sales_corr_pairwise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of measures over the rows where both are present."""
    return correlation.corr_pairwise(sales(spark, tables_dir), SALES_NUMERIC)


def sales_corr_complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson matrix of the measures over the rows where all are present."""
    return correlation.corr_matrix(sales(spark, tables_dir), SALES_NUMERIC)


def sales_vif_uncentered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VIF of every int and double measure but the last, with no intercept."""
    return correlation.vif(sales(spark, tables_dir))


def sales_vif_centered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Textbook VIF (with intercept) of the same measures."""
    df = sales(spark, tables_dir)
    return correlation.vif(df, columns.numeric_columns(df, ("int", "double"))[:-1], center=True)


# Sink ----------------------------------------------------------------------------

def write_sales_result(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       fmt: str = "csv") -> DataFrame:
    """Write the sales table as CSV (or Parquet) to a new folder and read it back."""
    df = sales(spark, tables_dir)
    out = _out(spark, out_dir, f"sales-{fmt}")
    write_result(df, out, fmt)
    return read_result(spark, out, df.schema, fmt)
