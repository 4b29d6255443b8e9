"""Survey, curve, ratings and streaming jobs against their reference SQL."""

import pytest

from tablescope.plans import curve, curve_sql, ratings, ratings_sql, sales_sql, streams, survey, survey_sql
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    (survey.survey_null_counts, survey_sql.SURVEY_NULL_COUNTS_SQL),
    (survey.survey_null_mask, survey_sql.SURVEY_NULL_MASK_SQL),
    (survey.survey_report_job, survey_sql.SURVEY_REPORT_SQL),
    (curve.curve_scaling_job, curve_sql.CURVE_SCALED_PER_SPLIT_SQL),
    (curve.curve_train_scaled, curve_sql.CURVE_SCALED_BY_TRAIN_SQL),
    (ratings.ratings_exact_quartiles, ratings_sql.RATINGS_QUARTILES_SQL),
    (ratings.ratings_skewness, ratings_sql.RATINGS_SKEWNESS_SQL),
    (streams.streaming_shop_month_totals, sales_sql.SHOP_MONTH_TOTALS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, sf, job, sql):
    tables = f"{data_dir}/{sf}"
    assert_same_rows(job(spark, tables), duckdb_over(tables), sql)
