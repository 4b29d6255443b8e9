"""Keep the sales table current as files arrive in an upload folder.

The file stream source records which files each batch took in its checkpoint.
On top of that, a ledger of taken file names (written with each batch) makes
a name count once for good: a file rewritten under a taken name is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablescope.sources.upload import CSV_OR_TXT, lines_of_headed_files, number_lines, parse_sales
from tablescope.sources.upload import SALES_HEADER
from tablescope.streaming.sinks import ANY_AGE, BATCH_BYTES, all_batches, has_batches, write_batch

ROWS_SCHEMA = ("file_name string, line_no int, date string, date_block_num int, shop_id int, item_id int, "
               "item_price double, item_cnt_day double")
QUARANTINE_SCHEMA = "file_name string, line_no int, line string, reason string"


def watch_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Line stream of the .csv/.txt files arriving at any depth of ``folder``, however old, with each line's split offset.

    A batch takes up to ``max_files_per_trigger`` files, or about ``BATCH_BYTES`` of them if that is not given.
    """
    reader = (spark.readStream.format("text").option("lineSep", "\n").option("pathGlobFilter", CSV_OR_TXT)
              .option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.load(folder).select("value", F.col("_metadata.file_path").alias("file_path"),
                                      F.col("_metadata.file_block_start").alias("_blk"))


def _ingest_batch(spark: SparkSession, out_dir: str, relative_to: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch, relative_to)
        ledger_dir = f"{out_dir}/ledger"
        if has_batches(spark, ledger_dir):
            taken = spark.read.parquet(ledger_dir).where(F.col("batch_id") < batch_id).select("file_name")
            lines = lines.join(taken, "file_name", "left_anti")
        lines = lines.persist()
        try:
            rows, quarantine = parse_sales(lines_of_headed_files(lines, SALES_HEADER))
            write_batch(rows, f"{out_dir}/rows", batch_id)
            write_batch(quarantine, f"{out_dir}/quarantine", batch_id)
            write_batch(lines.select("file_name").distinct(), ledger_dir, batch_id)
        finally:
            lines.unpersist()
    return run


def start_upload_ingest(spark: SparkSession, folder: str, out_dir: str, checkpoint_dir: str,
                        relative_to: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Append the valid sales rows of each new file to ``<out>/rows``; invalid lines to ``<out>/quarantine``."""
    source = watch_folder(spark, folder, max_files_per_trigger)
    writer = (source.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_ingest_batch(spark, out_dir, relative_to or folder)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The target table: every valid row appended so far."""
    return all_batches(spark, f"{out_dir}/rows", ROWS_SCHEMA)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return all_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)

