"""Ratings: quartiles and skewness of each numeric column, predicted ratings and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope import workspace
from tablescope.operators import profile, quantiles, recommend
from tablescope.sources.csv import write_result
from tablescope.sources.tables import read_table


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def ratings_exact_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact discrete quartiles of user_id, movie_id and rating."""
    return quantiles.quartiles(ratings(spark, tables_dir))


def ratings_skewness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample skewness of user_id, movie_id and rating."""
    return profile.skewness(ratings(spark, tables_dir))


def movie_recommendation_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted beside actual rating of about 30% held-out user-movie pairs.

    Whether a pair is held out follows from a hash of it. Saves ``<out>/recommendations``: for every
    user, the ten unrated movies with the highest prediction.
    """
    out = out_dir or workspace.fresh_dir(spark, "recommendations")
    digest = F.md5(F.format_string("42:%d:%d", "user_id", "movie_id"))
    pairs = ratings(spark, tables_dir).groupBy("user_id", "movie_id").agg(F.min("rating").alias("rating")).select(
        F.col("user_id").alias("user"), F.col("movie_id").alias("item"), "rating",
        (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100 < 30).alias("held_out"))
    pairs = workspace.stored(pairs)
    model = recommend.fit(pairs.filter("not held_out"))
    write_result(recommend.recommend(model, pairs).withColumnsRenamed({"user": "user_id", "item": "movie_id"}),
                 f"{out}/recommendations")
    return recommend.predict(model, pairs.filter("held_out")).select(
        F.col("user").alias("user_id"), F.col("item").alias("movie_id"), "rating", "prediction")
