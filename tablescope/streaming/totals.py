"""Running units and row counts per shop and month block while sales rows stream in.

No watermark: a row counts toward its group however late it arrives. The
state holds one row per (shop, month block), which stays small; it lives in the
checkpoint folder and survives restarts. Each batch's changed groups go to
``updates/batch_id=N``; every ``snapshot_every`` batches the full current table
is also written to ``snapshots/batch_id=N``. The current table is the latest
snapshot overlaid with the updates written after it, so reads stay bounded.
A replayed batch rewrites both of its folders with the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablescope.streaming.sinks import has_batches, write_batch

KEYS = ["shop_id", "date_block_num"]
VALUES = ["units", "n_rows"]
OUTPUT_SCHEMA = "shop_id int, date_block_num int, units double, n_rows bigint"


def shop_month_totals(rows: DataFrame) -> DataFrame:
    """Streaming (or batch) aggregate: units and row count per shop and month block."""
    return rows.groupBy(*KEYS).agg(F.sum("item_cnt_day").alias("units"), F.count(F.lit(1)).alias("n_rows"))


def _latest(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy(*KEYS).agg(F.max_by(F.struct(*VALUES), "batch_id").alias("_v"))
    return latest.select(*KEYS, *[F.col(f"_v.{v}").alias(v) for v in VALUES])


def totals_as_of(spark: SparkSession, out_dir: str, batch_id: int | None = None) -> DataFrame:
    """The totals table after batch ``batch_id`` (default: the last written one)."""
    snaps, updates = f"{out_dir}/snapshots", f"{out_dir}/updates"
    if not has_batches(spark, updates):
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    upto = F.lit(True) if batch_id is None else F.col("batch_id") <= batch_id
    parts = []
    start = -1
    if has_batches(spark, snaps):
        snap = spark.read.parquet(snaps).where(upto)
        last = snap.agg(F.max("batch_id")).first()[0]
        if last is not None:
            start = last
            parts.append(snap.where(F.col("batch_id") == last))
    parts.append(spark.read.parquet(updates).where(upto & (F.col("batch_id") > start)))
    rows = parts[0].select(*KEYS, *VALUES, "batch_id")
    for p in parts[1:]:
        rows = rows.unionByName(p.select(*KEYS, *VALUES, "batch_id"))
    return _latest(rows)


def _sink(spark: SparkSession, out_dir: str, snapshot_every: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/updates", batch_id)
        if snapshot_every and batch_id % snapshot_every == snapshot_every - 1:
            write_batch(totals_as_of(spark, out_dir, batch_id), f"{out_dir}/snapshots", batch_id)
    return run


def start_shop_month_totals(spark: SparkSession, source: DataFrame, out_dir: str, checkpoint_dir: str,
                            available_now: bool = True, snapshot_every: int = 20) -> StreamingQuery:
    """Start the running-totals stream over a streaming sales DataFrame."""
    writer = (shop_month_totals(source).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_sink(spark, out_dir, snapshot_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_shop_month_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals table as of the last committed batch."""
    return totals_as_of(spark, out_dir)
