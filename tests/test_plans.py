"""Plan shape: built-in expressions only, one scan per pass whatever the column count."""

import pytest
from pyspark.sql import functions as F

from tablescope.operators import correlation, outliers, profile
from tablescope.plans import posts, sales, survey
from tablescope.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    sales.shop_unit_totals, sales.top_items_per_shop, sales.sales_outlier_flags, sales.shop_price_box_stats,
    sales.sales_corr_pairwise, sales.monthly_sales_series, sales.sales_column_profile,
    posts.held_out_predictions, posts.unlabelled_tfidf, posts.nearest_label_centroid, posts.word_lists,
    survey.survey_report_job,
])
def test_no_python_in_query_plans(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def _scans(df):
    return _plan(df).count("FileScan parquet")


def test_scans_do_not_grow_with_columns(spark, data_dir):
    df = read_table(spark, f"{data_dir}/sf0.001", "daily_sales")
    two, five = ["item_price", "item_cnt_day"], sales.SALES_NUMERIC
    assert _scans(correlation.corr_pairwise(df, two)) == _scans(correlation.corr_pairwise(df, five))
    assert _scans(profile.describe(df, two)) == _scans(profile.describe(df, five)) == 1
    assert _scans(profile.null_counts(df, two)) == _scans(profile.null_counts(df, five)) == 1
    assert _scans(outliers.iqr_fences(df, two)) == _scans(outliers.iqr_fences(df, five))


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(sales.shop_unit_totals(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<shop_id:int,item_cnt_day:double>" in plan
    plan = _plan(posts.dangerous_post_texts(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(target,1)" in plan


def test_tfidf_rows_have_unit_norm(spark, data_dir):
    w = posts.unlabelled_tfidf(spark, f"{data_dir}/sf0.01")
    norms = w.groupBy("post_id").agg(F.sum(F.col("weight") * F.col("weight")).alias("s"))
    assert norms.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    assert norms.count() > 0
