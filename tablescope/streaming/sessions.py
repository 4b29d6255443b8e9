"""Sessions of users' events, kept while the events stream in, however late they come.

The state of a user is the list of their sessions. New events extend them, join two, or start new ones;
the sessions that changed go to the output, and so do those that are no more. State lives in
the checkpoint folder, and each batch has its own output folder, which a replay writes again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tablescope.streaming.sinks import batch_writer, has_batches

GAP_MINUTES = 30
COLUMNS = ["user_id", "session_start", "session_end", "n_events"]
STATE = "starts array<bigint>, ends array<bigint>, counts array<bigint>"
CHANGES = "user_id bigint, starts bigint, ends bigint, n_events bigint"


def merged(starts: np.ndarray, ends: np.ndarray, counts: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join stretches of time that follow each other by less than ``gap``."""
    order = np.argsort(starts, kind="stable")
    starts, ends, counts = starts[order], np.maximum.accumulate(ends[order]), counts[order]
    first = np.flatnonzero(np.append(True, starts[1:] - ends[:-1] >= gap))
    return starts[first], ends[np.append(first[1:], len(ends)) - 1], np.add.reduceat(counts, first)


def session_changes(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions of a stream of ``user_id``, ``ts`` as they change; ``n_events`` is 0 for one that is no more. Times in microseconds."""
    gap = gap_minutes * 60_000_000

    def update(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        old = tuple(np.array(x, "i8") for x in state.get) if state.exists else (np.zeros(0, "i8"),) * 3
        now = old
        for part in parts:  # a user's events come in parts, of which only sessions are kept
            at = part["at"].to_numpy("i8")
            now = merged(*(np.concatenate(x) for x in zip(now, (at, at, np.ones_like(at)))), gap)
        state.update(tuple(x.tolist() for x in now))
        before = dict(zip(old[0].tolist(), zip(*(x.tolist() for x in old[1:]))))
        after = dict(zip(now[0].tolist(), zip(*(x.tolist() for x in now[1:]))))
        rows = [(key[0], start, *held) for start, held in after.items() if before.get(start) != held]
        rows += [(key[0], start, start, 0) for start in before if start not in after]
        yield pd.DataFrame(rows, columns=["user_id", "starts", "ends", "n_events"])

    at = F.unix_micros(F.col("ts").cast("timestamp"))
    known = events.filter("user_id is not null and ts is not null").select(F.col("user_id").cast("bigint"), at.alias("at"))
    return known.groupBy("user_id").applyInPandasWithState(update, CHANGES, STATE, "update", GroupStateTimeout.NoTimeout)


def start_user_sessions(spark: SparkSession, source: DataFrame, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start or resume the session stream over a streaming DataFrame of events."""
    writer = (session_changes(source).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(batch_writer(out_dir)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def current_user_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All sessions as of the last written batch."""
    if not has_batches(spark, out_dir):
        return spark.createDataFrame([], "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, n_events bigint")
    latest = spark.read.parquet(out_dir).groupBy("user_id", "starts").agg(
        F.max_by(F.struct("ends", "n_events"), "batch_id").alias("held")).filter("held.n_events > 0")

    def time(micros: str):
        return F.timestamp_micros(micros).cast("timestamp_ntz")

    return latest.select("user_id", time("starts").alias("session_start"), time("held.ends").alias("session_end"), "held.n_events")
