"""Walking many sequences of different lengths side by side, and drawing texts to learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How to lay out sequences step by step, from the longest to the shortest.

    Returns where each step starts, how many sequences still run at it (always the first ones),
    and for the elements of one sequence after another, their places in the new layout.
    """
    order = np.argsort(-lengths, kind="stable")
    running = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
    offsets = np.concatenate([[0], np.cumsum(running)])
    rank = np.empty(len(lengths), "i8")
    rank[order] = np.arange(len(lengths))
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return offsets, running, offsets[step] + np.repeat(rank, lengths)


def windows(docs: DataFrame, share, letters: int) -> DataFrame:
    """A window of up to ``letters`` letters from a ``share`` of the distinct texts, both picked by hash.

    Returns ``lang``, ``text`` and ``ends``, whether the window reaches the end of its text.
    """
    place = F.pmod(F.xxhash64(F.lit(1), "text"), F.greatest(F.length("text") - letters, F.lit(0)) + 1)
    return (docs.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20) < share)
            .select("lang", F.substring("text", (place + 1).cast("int"), F.lit(letters)).alias("text"),
                    (place + letters >= F.length("text")).alias("ends"))
            .distinct())
