"""Forecast of monthly units per shop and item, learned from their history.

A forecast made at the end of one month, its origin, covers the next three. Training repeats
that over the past: months are cut into blocks of three, and the months of a block are
predicted from what was known before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope import workspace
from tablescope.operators import trees
from tablescope.operators.joins import join_model
from tablescope.plans.sales import sales
from tablescope.sources.csv import write_result

AHEAD = 3
FEATURES = ["last_1", "last_3", "last_12", "year_ago", "age", "idle", "months_ahead", "season", "item_level", "shop_level"]


def _size(units: Column) -> Column:
    """Units on the scale on which errors count: logarithmic, returns as zero."""
    return F.log1p(F.greatest(F.nanvl(units, F.lit(0.0)), F.lit(0.0)))


def _cases(sold: DataFrame, last: int) -> DataFrame:
    """Every month up to the one after ``last`` of every series known at its block's origin, with features.

    Origins lie whole blocks before ``last``. All features come from the months up to the origin.
    """
    # A series has at most one entry per month, so its list stays small.
    series = sold.groupBy("shop_id", "item_id").agg(
        F.min("date_block_num").alias("first"),
        F.collect_list(F.struct(F.col("date_block_num").alias("month"), "units", _size(F.col("units")).alias("size"))).alias("sold"))
    blocks = F.sequence(F.lit(0), F.floor((last - F.col("first")) / AHEAD).cast("int"))
    known = series.select("*", F.explode(F.transform(blocks, lambda n: last - AHEAD * n)).alias("origin"))

    def total(first: Column, until: Column, what: str = "size") -> Column:
        return F.aggregate("sold", F.lit(0.0), lambda t, s: t + F.when(s["month"].between(first, until), s[what]).otherwise(0.0))

    origin, month = F.col("origin"), F.col("date_block_num")
    idle = F.aggregate("sold", F.lit(last), lambda t, s: F.when(s["month"] <= origin, F.least(t, origin - s["month"])).otherwise(t))
    known = workspace.stored(known.select(
        "shop_id", "item_id", "sold", "origin", *[total(origin - n + 1, origin).alias(f"last_{n}") for n in (1, 3, 12)],
        (origin - F.col("first")).alias("age"), idle.alias("idle"),
        F.coalesce(F.col("shop_id").cast("long"), F.lit(-1 << 40)).alias("shop_key")))  # no shop has this number
    for key, name in (("item_id", "item_level"), ("shop_key", "shop_level")):
        known = join_model(known, known.groupBy(key, "origin").agg(F.avg("last_12").alias(name)), [key, "origin"])
    months = known.select("*", F.explode(F.sequence(origin + 1, F.least(origin + AHEAD, F.lit(last + 1)))).alias("date_block_num"))
    return months.select("*", total(month, month, "units").alias("units"), total(month, month).alias("size"),
                         total(month - 12, month - 12).alias("year_ago"), (month - origin).alias("months_ahead"),
                         (month % 12).alias("season")).drop("sold")


def _forecast(cases: DataFrame, end: int, until: int) -> DataFrame:
    """Predicted units of the months after ``end``, up to ``until``, learned from those before."""
    month = F.col("date_block_num")
    model = trees.fit(cases.filter(month <= end), FEATURES, "size")
    return (model.predict(cases.filter((month > end) & (month <= until)))
            .withColumn("prediction", F.greatest(F.expm1("prediction"), F.lit(0.0))))


def sales_forecast_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Units of the three latest months beside a forecast made before them, for every shop and item sold by then.

    Saves ``<out>/next_month``: the forecast of the month after the last, learned from all months.
    """
    out = out_dir or workspace.fresh_dir(spark, "sales-forecast")
    sold = (sales(spark, tables_dir).groupBy("shop_id", "item_id", "date_block_num")
            .agg(F.sum("item_cnt_day").alias("units")))
    last = sales(spark, tables_dir).agg(F.max("date_block_num")).first()[0] or 0
    cases, columns = workspace.stored(_cases(sold, last)), ["shop_id", "item_id", "date_block_num"]
    write_result(_forecast(cases, last, last + 1).select(*columns, "prediction"), f"{out}/next_month")
    return _forecast(cases, last - AHEAD, last).select(*columns, "units", "prediction")
