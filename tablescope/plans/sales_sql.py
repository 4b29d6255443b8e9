"""Reference SQL (DuckDB dialect) stating what the sales reports return.

Each constant runs over views named after the tables and is compared with the
Spark job in the tests. Measures are read as doubles with NaN as null.
"""

from __future__ import annotations

MEASURES = ["date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day"]


def _present(c: str) -> str:
    return f"(case when isnan({c}::double) then null else {c}::double end)"


def _pair_select(a: str, b: str, source: str, with_n: bool) -> str:
    pa, pb = _present(a), _present(b)
    both = f"{pa} is not null and {pb} is not null"
    n = f"count(*) filter (where {both})"
    va, vb = f"var_pop({pa}) filter (where {both})", f"var_pop({pb}) filter (where {both})"
    value = "1.0" if a == b else f"greatest(-1.0, least(1.0, corr({pb}, {pa}) filter (where {both})))"
    corr = f"case when {n} >= 2 and {va} > 0 and {vb} > 0 then {value} end"
    n_col = f"{n}::bigint as n, " if with_n else ""
    return f"select '{a}' as col_a, '{b}' as col_b, {n_col}{corr} as corr from {source}"


def _pairs_sql(source: str, with_n: bool) -> str:
    parts = []
    for i, a in enumerate(MEASURES):
        for b in MEASURES[i:]:
            parts.append(_pair_select(a, b, source, with_n))
    cols = "col_a, col_b, n, corr" if with_n else "col_a, col_b, corr"
    swapped = "col_b, col_a, n, corr" if with_n else "col_b, col_a, corr"
    body = " union all ".join(parts)
    return (f"with p as ({body}) select {cols} from p union all "
            f"select {swapped} from p where col_a <> col_b")


# Pairwise-complete Pearson matrix of the measures.
CORR_PAIRWISE_SQL = _pairs_sql("daily_sales", with_n=True)

_COMPLETE = "(select * from daily_sales where " + " and ".join(f"{_present(c)} is not null" for c in MEASURES) + ")"
# Pearson matrix over the rows where every measure is present.
CORR_COMPLETE_ROWS_SQL = _pairs_sql(_COMPLETE, with_n=False)

_PARSED_DATE = ("(case when regexp_full_match(date, '[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4}') "
                "then try_strptime(date, '%d.%m.%Y')::date end)")

# Sales rows with the parsed date and its parts.
SALES_WITH_DATE_PARTS_SQL = f"""
select *, year(sale_date)::int as year, month(sale_date)::int as month, day(sale_date)::int as day
from (select *, {_PARSED_DATE} as sale_date from daily_sales)
"""

# Rows, units and revenue per calendar month of the parsed date.
MONTHLY_SALES_SERIES_SQL = f"""
select date_trunc('month', {_PARSED_DATE})::date as month, count(*)::bigint as n_rows,
       sum(item_cnt_day)::double as units,
       sum(case when not isnan(item_price) then item_price * item_cnt_day end)::double as revenue
from daily_sales group by 1
"""

# Units and rows per month block, shop and item.
SHOP_ITEM_MONTH_COUNTS_SQL = """
select date_block_num, shop_id, item_id, sum(item_cnt_day)::double as item_cnt_month, count(*)::bigint as n_rows
from daily_sales group by 1, 2, 3
"""

# Units per shop, null shop its own group.
SHOP_UNIT_TOTALS_SQL = "select shop_id, sum(item_cnt_day)::double as total from daily_sales group by shop_id"

# Lowest and highest present price per item.
ITEM_MIN_PRICE_SQL = ("select item_id, min(case when not isnan(item_price) then item_price end) as min_price "
                      "from daily_sales group by item_id")
ITEM_MAX_PRICE_SQL = ("select item_id, max(case when not isnan(item_price) then item_price end) as max_price "
                      "from daily_sales group by item_id")

# Ten shops with the most units, ties to the smaller shop, null shop last among equals.
TOP_SHOPS_BY_UNITS_SQL = """
select row_number() over (order by total desc nulls last, shop_id asc nulls last)::int as rank,
       shop_id, coalesce(shop_id::varchar, 'None') as shop_label, total
from (select shop_id, sum(item_cnt_day)::double as total from daily_sales group by shop_id)
order by rank limit 10
"""

# Ten items with the most sales rows.
TOP_ITEMS_BY_ROWS_SQL = """
select row_number() over (order by n desc, item_id asc)::int as rank, item_id, n
from (select item_id, count(*)::bigint as n from daily_sales group by item_id)
order by rank limit 10
"""

# Units of the twelve latest month blocks.
LATEST_MONTH_BLOCKS_SQL = """
select row_number() over (order by date_block_num desc)::int as rank, date_block_num, total
from (select date_block_num, sum(item_cnt_day)::double as total from daily_sales group by 1)
order by rank limit 12
"""

# Per shop, items whose units rank 1 or 2 (ties share a rank).
TOP_ITEMS_PER_SHOP_SQL = """
select shop_id, item_id, total, rank from (
  select shop_id, item_id, total, (rank() over (partition by shop_id order by total desc nulls last))::int as rank
  from (select shop_id, item_id, sum(item_cnt_day)::double as total from daily_sales group by 1, 2))
where rank <= 2
"""


def _quartile_select(c: str) -> str:
    p = _present(c)
    return (f"select '{c}' as col_name, quantile_disc({p}, 0.25)::double as q1, "
            f"quantile_disc({p}, 0.5)::double as median, quantile_disc({p}, 0.75)::double as q3 "
            f"from daily_sales")


_QUARTILES = " union all ".join(_quartile_select(c) for c in MEASURES)

# Exact discrete quartiles, IQR and 1.5-IQR fences of each measure.
SALES_IQR_FENCES_SQL = f"""
select col_name, q1, median, q3, q3 - q1 as iqr, q1 - 1.5 * (q3 - q1) as lower_fence,
       q3 + 1.5 * (q3 - q1) as upper_fence
from ({_QUARTILES})
"""

_FENCES = f"(select col_name, q1 - 1.5 * (q3 - q1) as lo, q3 + 1.5 * (q3 - q1) as hi from ({_QUARTILES}))"

# Each outlying cell beside its row's date, shop and item.
SALES_OUTLIER_REPORT_SQL = " union all ".join(
    f"select s.date, s.shop_id, s.item_id, '{c}' as col_name, {_present('s.' + c)} as value, "
    f"f.lo as lower_fence, f.hi as upper_fence from daily_sales s, {_FENCES} f "
    f"where f.col_name = '{c}' and ({_present('s.' + c)} < f.lo or {_present('s.' + c)} > f.hi)"
    for c in MEASURES
)

# Every sales row with a yes/no outlier flag per measure.
SALES_OUTLIER_FLAGS_SQL = "select s.*, " + ", ".join(
    f"case when {_present('s.' + c)} < (select lo from {_FENCES} where col_name = '{c}') "
    f"or {_present('s.' + c)} > (select hi from {_FENCES} where col_name = '{c}') "
    f"then 'yes' else 'no' end as {c}_outlier"
    for c in MEASURES
) + " from daily_sales s"

# Sales rows with a price outside the price fences.
PRICE_OUTLIER_ROWS_SQL = (
    f"select s.* from daily_sales s, {_FENCES} f where f.col_name = 'item_price' "
    f"and ({_present('s.item_price')} < f.lo or {_present('s.item_price')} > f.hi)"
)

# Quartiles of every column converted to int (reals truncated, text parsed).
SALES_QUARTILES_AS_INT_SQL = """
with v as (
  select try_cast(trim(date) as integer) as date, date_block_num, shop_id, item_id,
         case when isnan(item_price) or abs(trunc(item_price)) > 2147483647 then null
              else trunc(item_price)::integer end as item_price,
         case when isnan(item_cnt_day) or abs(trunc(item_cnt_day)) > 2147483647 then null
              else trunc(item_cnt_day)::integer end as item_cnt_day
  from daily_sales)
select col_name, q1, median, q3 from (
""" + " union all ".join(
    f"select '{c}' as col_name, quantile_disc({c}, 0.25)::int as q1, quantile_disc({c}, 0.5)::int as median, "
    f"quantile_disc({c}, 0.75)::int as q3, count({c}) as n from v"
    for c in ["date", *MEASURES]
) + ") where n > 0"

_BOX_ROWS = "(select shop_id, item_price as v from daily_sales where shop_id is not null and item_price is not null " \
            "and not isnan(item_price))"
_BOX = f"""(select shop_id, count(*)::bigint as n, quantile_cont(v, 0.25) as q1, quantile_cont(v, 0.5) as median,
       quantile_cont(v, 0.75) as q3 from {_BOX_ROWS} group by shop_id)"""

# Box-plot statistics of price per shop over all rows.
SHOP_PRICE_BOX_STATS_SQL = f"""
select b.shop_id, b.n, b.q1, b.median, b.q3,
       least(min(r.v) filter (where r.v >= b.q1 - 1.5 * (b.q3 - b.q1)), b.q1) as whisker_lo,
       greatest(max(r.v) filter (where r.v <= b.q3 + 1.5 * (b.q3 - b.q1)), b.q3) as whisker_hi
from {_BOX} b join {_BOX_ROWS} r using (shop_id)
group by b.shop_id, b.n, b.q1, b.median, b.q3
"""

# Per shop and side, count and range of prices beyond the box fences.
SHOP_PRICE_BOX_OUTLIERS_SQL = f"""
select shop_id, side, count(*)::bigint as n, min(v) as min_value, max(v) as max_value from (
  select r.shop_id, r.v, case when r.v < b.q1 - 1.5 * (b.q3 - b.q1) then 'low'
                             when r.v > b.q3 + 1.5 * (b.q3 - b.q1) then 'high' end as side
  from {_BOX_ROWS} r join {_BOX} b using (shop_id))
where side is not null group by shop_id, side
"""


def _describe_select(c: str, numeric: bool, dtype: str) -> str:
    if numeric:
        p = _present(c)
        return (f"select '{c}' as col_name, '{dtype}' as dtype, count({p})::bigint as n_non_null, avg({p}) as mean, "
                f"stddev_samp({p}) as stddev, min({p}) as min_value, max({p}) as max_value, "
                f"null::varchar as min_text, null::varchar as max_text from daily_sales")
    return (f"select '{c}' as col_name, '{dtype}' as dtype, count({c})::bigint as n_non_null, "
            f"null::double as mean, null::double as stddev, null::double as min_value, null::double as max_value, "
            f"min({c}) as min_text, max({c}) as max_text from daily_sales")


_DTYPES = {"date": "string", "date_block_num": "int", "shop_id": "int", "item_id": "int",
           "item_price": "double", "item_cnt_day": "double"}

# Column summary with row counts before and after removing exact repeats.
SALES_BASIC_STATS_SQL = f"""
select col_name, dtype, (select count(*) from daily_sales)::bigint as n_rows,
       (select count(*) from (select distinct * from daily_sales))::bigint as n_distinct_rows,
       n_non_null, mean, stddev, min_value, max_value, min_text, max_text
from ({" union all ".join(_describe_select(c, c != "date", t) for c, t in _DTYPES.items())})
"""


def _profile_select(c: str) -> str:
    p = _present(c)
    return f"""
select '{c}' as col_name, count({p})::bigint as n, (count(*) - count({p}))::bigint as n_missing,
       avg({p}) as mean, stddev_samp({p}) as stddev, min({p}) as min_value,
       quantile_disc({p}, 0.25)::double as q1, quantile_disc({p}, 0.5)::double as median,
       quantile_disc({p}, 0.75)::double as q3, max({p}) as max_value,
       case when count({p}) >= 3 and var_pop({p}) > 0 then skewness({p}) end as skewness
from daily_sales"""


# One profile row per measure: counts, moments, quartiles, fences, outliers, skewness.
SALES_COLUMN_PROFILE_SQL = f"""
with p as ({" union all ".join(_profile_select(c) for c in MEASURES)}),
f as (select *, q3 - q1 as iqr, q1 - 1.5 * (q3 - q1) as lower_fence, q3 + 1.5 * (q3 - q1) as upper_fence from p)
select col_name, n, n_missing, mean, stddev, min_value, q1, median, q3, max_value, iqr, lower_fence, upper_fence,
       ({" + ".join(
           f"(select count(*) from daily_sales where '{c}' = f.col_name and "
           f"({_present(c)} < f.lower_fence or {_present(c)} > f.upper_fence))" for c in MEASURES)})::bigint
           as n_outliers,
       skewness
from f
"""

# Position, name and type of each column.
SALES_COLUMNS_SQL = "select * from (values " + ", ".join(
    f"({i + 1}, '{c}', '{t}')" for i, (c, t) in enumerate(_DTYPES.items())) + ") t(position, col_name, dtype)"

# The numeric columns only.
SALES_NUMERIC_COLUMNS_SQL = "select date_block_num, shop_id, item_id, item_price, item_cnt_day from daily_sales"

# Each distinct row once.
SALES_DISTINCT_ROWS_SQL = "select distinct * from daily_sales"

# Missing values per month block and column.
SALES_MISSING_BY_BLOCK_SQL = "select * from (" + " union all ".join(
    f"select date_block_num, '{c}' as col_name, count(*)::bigint as n_rows, "
    f"count(*) filter (where {c} is null{' or isnan(' + c + ')' if t == 'double' else ''})::bigint as n_missing "
    f"from daily_sales group by date_block_num"
    for c, t in _DTYPES.items()) + ")"

# The sales table as stored, for round trips through files.
SALES_ROWS_SQL = "select * from daily_sales"

# Running totals per shop and month block after the whole table has streamed.
SHOP_MONTH_TOTALS_SQL = """
select shop_id, date_block_num, sum(item_cnt_day)::double as units, count(*)::bigint as n_rows
from daily_sales group by 1, 2
"""
