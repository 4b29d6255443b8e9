"""Reference SQL (DuckDB dialect) for the ratings reports."""

from __future__ import annotations

_COLUMNS = ["user_id", "movie_id", "rating"]


def _present(c: str) -> str:
    return f"(case when isnan({c}::double) then null else {c}::double end)"


# Exact discrete quartiles of each numeric column.
RATINGS_QUARTILES_SQL = " union all ".join(
    f"select '{c}' as col_name, quantile_disc({_present(c)}, 0.25)::double as q1, "
    f"quantile_disc({_present(c)}, 0.5)::double as median, quantile_disc({_present(c)}, 0.75)::double as q3 "
    f"from ratings" for c in _COLUMNS)

# Sample skewness of each numeric column.
RATINGS_SKEWNESS_SQL = " union all ".join(
    f"select '{c}' as col_name, count({_present(c)})::bigint as n, "
    f"case when count({_present(c)}) >= 3 and var_pop({_present(c)}) > 0 then skewness({_present(c)}) end "
    f"as skewness from ratings" for c in _COLUMNS)
