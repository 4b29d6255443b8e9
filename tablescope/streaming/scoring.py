"""Score messages as they arrive with a classifier fitted once before the stream starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablescope.streaming.sinks import all_batches, batch_writer

OUTPUT_SCHEMA = "post_id bigint, prediction int, label_name string"


def start_scoring(spark: SparkSession, source: DataFrame, model: DataFrame, out_dir: str, checkpoint_dir: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append ``(post_id, prediction, label_name)`` for each arriving ``(post_id, text)`` row.

    ``model`` should be a stored table, so every batch scores with the same one.
    """
    from tablescope.plans.posts import score_unlabelled

    writer = (source.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(batch_writer(out_dir, lambda batch, _: score_unlabelled(model, batch))))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def scored_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    return all_batches(spark, out_dir, OUTPUT_SCHEMA)
