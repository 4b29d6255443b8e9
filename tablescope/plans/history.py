"""Sales over time: a cleaned sales table, price history and gap-free monthly demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope import workspace
from tablescope.functions.dates import parse_date
from tablescope.operators import asof, dependencies, levels, profile, running
from tablescope.operators.joins import join_model
from tablescope.operators.quantiles import discrete_quantiles
from tablescope.plans.sales import sales
from tablescope.sources.csv import write_result

# Month block 0 is January of this year.
FIRST_YEAR = 2013

# Up to so many different dates (under 100 MB) are sent to every executor.
SENT_DATES = 1_000_000


def sales_cleaning_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales without repeats, with typed dates, month blocks that agree with them, and missing prices filled.

    A missing or negative price becomes the median of the item's usable prices. Saves
    ``<out>/cleaned`` and, for rows whose date can't be read, ``<out>/quarantine``.
    """
    out = out_dir or workspace.fresh_dir(spark, "sales-cleaning")
    dated = workspace.stored(profile.deduplicate(sales(spark, tables_dir)).withColumn("sale_date", parse_date(F.col("date"))))
    write_result(dated.filter("sale_date is null").drop("sale_date"), f"{out}/quarantine")
    rows = dated.filter("sale_date is not null")
    usable = F.coalesce(~F.isnan("item_price") & (F.col("item_price") >= 0), F.lit(False))
    medians = discrete_quantiles(rows.filter(usable).select("item_id", F.col("item_price").alias("value")),
                                 ["item_id"], [0.5], ["median"]).select("item_id", "median")
    block = (F.year("sale_date") - FIRST_YEAR) * 12 + F.month("sale_date") - 1
    cleaned = join_model(rows, workspace.stored(medians), "item_id", "left").select(
        "sale_date", block.cast("int").alias("date_block_num"), "shop_id", "item_id",
        F.when(usable, F.col("item_price")).otherwise(F.col("median")).alias("item_price"), "item_cnt_day",
        (~usable & F.col("median").isNotNull()).alias("price_filled"))
    write_result(cleaned, f"{out}/cleaned")
    return spark.read.parquet(f"{out}/cleaned")


def item_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median price of each item per month with a price, and its change since the item's last such month."""
    keys = ["item_id", "date_block_num"]
    prices = (sales(spark, tables_dir).filter(F.col("item_price").isNotNull() & ~F.isnan("item_price"))
              .select(*keys, F.col("item_price").alias("value")))
    medians = discrete_quantiles(prices, keys, [0.5], ["price"])
    before = F.lag("price").over(Window.partitionBy("item_id").orderBy("date_block_num"))
    return medians.select(*keys, F.col("n").alias("n_prices"), "price", before.alias("previous_price"),
                          (F.col("price") - before).alias("price_change"))


def demand_history_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Units per shop, item and month without gaps, beside last month, last year and a three-month mean.

    A series runs from its own first month to the table's last; months without sales have 0 units.
    Saves ``<out>/demand``.
    """
    out = out_dir or workspace.fresh_dir(spark, "demand-history")
    rows = sales(spark, tables_dir)
    sold = rows.groupBy("shop_id", "item_id", "date_block_num").agg(F.sum("item_cnt_day").alias("units"))
    last = rows.select(F.max("date_block_num")).scalar()
    series = sold.groupBy("shop_id", "item_id").agg(
        F.min("date_block_num").alias("first"), F.map_from_entries(F.collect_list(F.struct("date_block_num", "units"))).alias("sold"))
    # A series has at most one entry per month, so its map stays small.
    months = series.select("shop_id", "item_id", "first", "sold", F.explode(F.sequence("first", last)).alias("date_block_num"))

    def units(months_ago: int):
        month = F.col("date_block_num") - months_ago
        return F.when(month >= F.col("first"), F.coalesce(F.try_element_at("sold", month), F.lit(0.0)))

    demand = months.select("shop_id", "item_id", "date_block_num", units(0).alias("units"), units(1).alias("units_prev_month"),
                           units(12).alias("units_year_ago"), ((units(0) + units(1) + units(2)) / 3).alias("units_mean_3"))
    write_result(demand, f"{out}/demand")
    return spark.read.parquet(f"{out}/demand")


def last_known_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with its item's median price on the latest earlier day that has one, and that day."""
    rows = sales(spark, tables_dir)
    # Reading a date takes long, and the same ones come again and again.
    dates = workspace.stored(rows.select("date").distinct().withColumn("sale_date", parse_date(F.col("date"))))
    dated = rows.join(F.broadcast(dates) if dates.count() <= SENT_DATES else dates, "date", "left")
    usable = F.coalesce(~F.isnan("item_price") & (F.col("item_price") >= 0), F.lit(False))
    # A day has few different prices of an item, so they are counted first and only the counts are ranked.
    day = ["item_id", "sale_date"]
    counted = dated.filter(usable & F.col("sale_date").isNotNull()).groupBy(*day, F.col("item_price").alias("price")).agg(F.count(F.lit(1)).alias("n"))
    ranked = counted.select(*day, "price", F.sum("n").over(Window.partitionBy(*day).orderBy("price")).alias("up_to"),
                            F.sum("n").over(Window.partitionBy(*day)).alias("total"))
    daily = ranked.filter(F.col("up_to") * 2 >= F.col("total")).groupBy(*day).agg(F.min("price").alias("price"))
    found = asof.latest_before(dated, daily, ["item_id"], "sale_date", ["price"])
    return found.select(*rows.columns, F.col("last_sale_date").alias("last_date"), "last_price")


def price_anomaly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales with a negative or infinite price, or one ten times the item's median that month or a tenth of it.

    Such prices are mostly typing errors and would spoil a chart.
    """
    rows, keys = sales(spark, tables_dir), ["item_id", "date_block_num"]
    price = F.col("item_price")
    positive = price.isNotNull() & ~F.isnan(price) & (price > 0) & (price < float("inf"))
    medians = discrete_quantiles(rows.filter(positive).select(*keys, price.alias("value")), keys, [0.5], ["median_price"])
    priced = join_model(rows, workspace.stored(medians.select(*keys, "median_price")), keys, "left")
    ratio = F.col("ratio")
    odd = (price < 0) | (price == float("inf")) | (ratio >= 10) | (ratio <= 0.1)
    return (priced.withColumn("ratio", price / F.col("median_price")).filter(~F.isnan(price) & F.coalesce(odd, F.lit(False)))
            .select(*rows.columns, "median_price", "ratio"))


def price_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which an item's monthly median price moved to a new lasting level, with the levels."""
    prices = item_price_history(spark, tables_dir).filter((F.col("price") > 0) & (F.col("price") < float("inf")))
    found = levels.level_changes(prices, "item_id", "date_block_num", "price")
    return found.withColumnsRenamed({"n_entries": "n_months", "changes": "change_months"})


def column_dependencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of sales columns that identify a row or determine another column, but for 1% of the distinct rows."""
    return dependencies.column_dependencies(sales(spark, tables_dir))


def running_profile_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile of the sales columns after each month, from summaries saved in ``<out>/state``.

    The last month is taken up on its own, as a monthly run would do it.
    """
    out = out_dir or workspace.fresh_dir(spark, "running-profile")
    rows, columns, month = sales(spark, tables_dir), ["shop_id", "item_id", "item_price", "item_cnt_day"], F.col("date_block_num")
    last = rows.agg(F.max(month)).first()[0]
    for part in ((month < last, month == last) if last is not None else (F.lit(False),)):
        running.take_up(rows.filter(part), "date_block_num", columns, f"{out}/state")
    return running.profiles(spark, f"{out}/state").withColumnRenamed("period", "date_block_num")
