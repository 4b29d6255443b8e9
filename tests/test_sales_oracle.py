"""Sales reports against their reference SQL, at sf0.01 and on the odd tables."""

import pytest

from tablescope.plans import sales, sales_sql
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    (sales.sales_corr_pairwise, sales_sql.CORR_PAIRWISE_SQL),
    (sales.sales_corr_complete_rows, sales_sql.CORR_COMPLETE_ROWS_SQL),
    (sales.date_features_job, sales_sql.SALES_WITH_DATE_PARTS_SQL),
    (sales.monthly_sales_series, sales_sql.MONTHLY_SALES_SERIES_SQL),
    (sales.shop_item_month_counts, sales_sql.SHOP_ITEM_MONTH_COUNTS_SQL),
    (sales.shop_unit_totals, sales_sql.SHOP_UNIT_TOTALS_SQL),
    (sales.item_min_price, sales_sql.ITEM_MIN_PRICE_SQL),
    (sales.item_max_price, sales_sql.ITEM_MAX_PRICE_SQL),
    (sales.top_shops_by_units, sales_sql.TOP_SHOPS_BY_UNITS_SQL),
    (sales.top_items_by_rows, sales_sql.TOP_ITEMS_BY_ROWS_SQL),
    (sales.latest_month_blocks, sales_sql.LATEST_MONTH_BLOCKS_SQL),
    (sales.top_items_per_shop, sales_sql.TOP_ITEMS_PER_SHOP_SQL),
    (sales.sales_iqr_fences, sales_sql.SALES_IQR_FENCES_SQL),
    (sales.outlier_job, sales_sql.SALES_OUTLIER_REPORT_SQL),
    (sales.sales_outlier_flags, sales_sql.SALES_OUTLIER_FLAGS_SQL),
    (sales.price_outlier_rows, sales_sql.PRICE_OUTLIER_ROWS_SQL),
    (sales.sales_quartiles_as_int, sales_sql.SALES_QUARTILES_AS_INT_SQL),
    (sales.shop_price_box_stats, sales_sql.SHOP_PRICE_BOX_STATS_SQL),
    (sales.shop_price_box_outliers, sales_sql.SHOP_PRICE_BOX_OUTLIERS_SQL),
    (sales.basic_stats_job, sales_sql.SALES_BASIC_STATS_SQL),
    (sales.sales_column_profile, sales_sql.SALES_COLUMN_PROFILE_SQL),
    (sales.sales_columns, sales_sql.SALES_COLUMNS_SQL),
    (sales.sales_numeric_columns, sales_sql.SALES_NUMERIC_COLUMNS_SQL),
    (sales.sales_distinct_rows, sales_sql.SALES_DISTINCT_ROWS_SQL),
    (sales.missing_values_job, sales_sql.SALES_MISSING_BY_BLOCK_SQL),
    (sales.write_sales_result, sales_sql.SALES_ROWS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sales_job_matches_sql(spark, data_dir, sf, job, sql):
    tables = f"{data_dir}/{sf}"
    assert_same_rows(job(spark, tables), duckdb_over(tables), sql)
