"""Streaming jobs over the tables folder, run until the available input is consumed.

Each job reads a table file as a stream (any batching gives the same result),
keeps its progress in a checkpoint folder, and returns its output table once
the stream has caught up. Calling ``start_*`` again with the same folders resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope import workspace
from tablescope.plans.posts import fit_danger_model
from tablescope.sources.csv import write_result
from tablescope.streaming import scoring, sessions, totals
from tablescope.streaming.sinks import ANY_AGE, BATCH_BYTES


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet file of table ``name`` in ``tables_dir``, or all files if the table is a folder.

    A batch takes files of about ``max_bytes_per_trigger`` together, one at least.
    """
    table = f"{tables_dir.rstrip('/')}/{name}.parquet"
    return (spark.readStream.schema(spark.read.parquet(table).schema).option("maxFileAge", ANY_AGE)
            .option("recursiveFileLookup", "true").option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(table))


def streaming_shop_month_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running units and rows per shop and month block, after the sales stream has caught up."""
    out = out_dir or workspace.fresh_dir(spark, "shop-month-totals")
    q = totals.start_shop_month_totals(spark, table_stream(spark, tables_dir, "daily_sales"),
                                       f"{out}/totals", f"{out}/checkpoint")
    q.awaitTermination()
    return totals.current_shop_month_totals(spark, f"{out}/totals")


def streaming_posts_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores of the unlabelled messages streamed through the classifier fitted once on posts."""
    out = out_dir or workspace.fresh_dir(spark, "stream-scoring")
    write_result(fit_danger_model(spark, tables_dir), f"{out}/model")
    model = spark.read.parquet(f"{out}/model")
    source = table_stream(spark, tables_dir, "unlabelled_posts").select("post_id", "text")
    q = scoring.start_scoring(spark, source, model, f"{out}/scored", f"{out}/checkpoint")
    q.awaitTermination()
    return scoring.scored_so_far(spark, f"{out}/scored")


def streaming_user_sessions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sessions of all users, events less than 30 minutes apart, after the event stream has caught up."""
    out = out_dir or workspace.fresh_dir(spark, "user-sessions")
    q = sessions.start_user_sessions(spark, table_stream(spark, tables_dir, "events"), f"{out}/sessions", f"{out}/checkpoint")
    q.awaitTermination()
    return sessions.current_user_sessions(spark, f"{out}/sessions")
