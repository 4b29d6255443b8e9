"""Randomised checks on small columns with nulls, NaN and repeats."""

import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablescope.operators import correlation, profile, quantiles

values = st.one_of(st.none(), st.just(float("nan")), st.integers(-5, 5).map(float),
                   st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False))
tables = st.lists(st.tuples(values, values), min_size=0, max_size=40)


def _nearest_rank(vals, p):
    s = np.sort(vals)
    return float(s[max(math.ceil(p * len(s)), 1) - 1])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables)
def test_quartiles_skewness_and_correlation_match_pandas(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double")
    pdf = pd.DataFrame(rows, columns=["a", "b"], dtype=float)
    q = {r.col_name: r for r in quantiles.quartiles(df).collect()}
    sk = {r.col_name: r for r in profile.skewness(df).collect()}
    for c in ("a", "b"):
        vals = pdf[c].dropna().to_numpy()
        if len(vals) == 0:
            assert q[c].q1 is None and sk[c].n == 0
            continue
        assert (q[c].q1, q[c].median, q[c].q3) == tuple(_nearest_rank(vals, p) for p in (0.25, 0.5, 0.75))
        want = pd.Series(vals).skew() if len(vals) >= 3 and np.var(vals) > 0 else None
        if want is None or not math.isfinite(want):
            assert sk[c].skewness is None or want is None
        else:
            assert math.isclose(sk[c].skewness, want, rel_tol=1e-6, abs_tol=1e-9)
    both = pdf.dropna()
    corr = {(r.col_a, r.col_b): r for r in correlation.corr_pairwise(df).collect()}
    assert corr[("a", "b")].n == len(both)
    if len(both) >= 2 and both.a.var() > 0 and both.b.var() > 0:
        assert math.isclose(corr[("a", "b")].corr, both.a.corr(both.b), rel_tol=1e-6, abs_tol=1e-9)
    else:
        assert corr[("a", "b")].corr is None
