"""Reference SQL for sales over time."""

PRICE_HISTORY_SQL = """
with p as (
  select item_id, date_block_num, item_price,
         row_number() over (partition by item_id, date_block_num order by item_price) as i,
         count(*) over (partition by item_id, date_block_num) as n
  from daily_sales where item_price is not null and not isnan(item_price))
select item_id, date_block_num, n as n_prices, item_price as price,
       lag(item_price) over w as previous_price, item_price - lag(item_price) over w as price_change
from p where i = (n + 1) // 2
window w as (partition by item_id order by date_block_num)
"""

CLEANED_SALES_SQL = r"""
with d as (
  select distinct * from daily_sales),
t as (
  select *, case when regexp_full_match(date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                 then try_strptime(date, '%d.%m.%Y')::date end as sale_date,
         coalesce(not isnan(item_price) and item_price >= 0, false) as usable
  from d),
m as (
  select item_id, item_price as median from (
    select item_id, item_price, row_number() over (partition by item_id order by item_price) as i,
           count(*) over (partition by item_id) as n
    from t where usable and sale_date is not null) where i = (n + 1) // 2)
select sale_date, ((year(sale_date) - 2013) * 12 + month(sale_date) - 1)::int as date_block_num, shop_id, t.item_id,
       case when usable then item_price else median end as item_price, item_cnt_day,
       not usable and median is not null as price_filled
from t left join m using (item_id) where sale_date is not null
"""

DEMAND_HISTORY_SQL = """
with s as (
  select shop_id, item_id, min(date_block_num) as first from daily_sales group by all),
g as (
  select shop_id, item_id, unnest(generate_series(first, (select max(date_block_num) from daily_sales)))::int as date_block_num
  from s),
u as (
  select shop_id, item_id, date_block_num, sum(item_cnt_day) as units from daily_sales group by all)
select g.shop_id, g.item_id, g.date_block_num, coalesce(u.units, 0) as units,
       lag(coalesce(u.units, 0), 1) over w as units_prev_month, lag(coalesce(u.units, 0), 12) over w as units_year_ago,
       (coalesce(u.units, 0) + lag(coalesce(u.units, 0), 1) over w + lag(coalesce(u.units, 0), 2) over w) / 3 as units_mean_3
from g left join u on g.shop_id is not distinct from u.shop_id and g.item_id = u.item_id and g.date_block_num = u.date_block_num
window w as (partition by g.shop_id, g.item_id order by g.date_block_num)
"""

LAST_KNOWN_PRICE_SQL = r"""
with d as (
  select *, case when regexp_full_match(date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                 then try_strptime(date, '%d.%m.%Y')::date end as sale_date from daily_sales),
p as (
  select item_id, sale_date, item_price,
         row_number() over (partition by item_id, sale_date order by item_price) as i,
         count(*) over (partition by item_id, sale_date) as n
  from d where sale_date is not null and not isnan(item_price) and item_price >= 0),
m as (select item_id, sale_date, item_price from p where i = (n + 1) // 2)
select d.* exclude (sale_date), m.sale_date as last_date, m.item_price as last_price
from d asof left join m on d.item_id = m.item_id and d.sale_date > m.sale_date
"""

PRICE_ANOMALIES_SQL = """
with p as (
  select item_id, date_block_num, item_price,
         row_number() over (partition by item_id, date_block_num order by item_price) as i,
         count(*) over (partition by item_id, date_block_num) as n
  from daily_sales where item_price > 0 and isfinite(item_price)),
m as (select item_id, date_block_num, item_price as median_price from p where i = (n + 1) // 2)
select s.*, median_price, item_price / median_price as ratio
from daily_sales s left join m using (item_id, date_block_num)
where not isnan(item_price) and (item_price < 0 or isinf(item_price) or item_price / median_price >= 10
                                 or item_price / median_price <= 0.1)
"""
