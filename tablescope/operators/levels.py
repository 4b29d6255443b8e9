"""Lasting changes of level in short series, by the cheapest cutting into runs."""

from __future__ import annotations

import math
from bisect import insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cheapest_cuts(values: list[float], least: int, penalty: float) -> tuple[float, list[int]]:
    """The lowest cost of cutting ``values`` into runs of ``least`` or more, and where each run but the first starts.

    A run costs the sum of distances to its median, and each cut costs ``penalty``. A shorter series is one run.
    """
    n = len(values)
    least = min(least, n)
    best, cut = [0.0] + [math.inf] * n, [0] * (n + 1)
    best[0] = -penalty  # the first run needs no cut
    for start in range(n - least + 1):
        if best[start] == math.inf:
            continue
        run: list[float] = []
        for end in range(start + 1, n + 1):
            insort(run, values[end - 1])
            half = len(run) // 2
            if end - start >= least:
                low, high = math.fsum(run[:half]), math.fsum(run[len(run) - half:])
                if (cost := best[start] + penalty + high - low) < best[end]:
                    best[end], cut[end] = cost, start
    starts, at = [], n
    while at:
        at = cut[at]
        if at:
            starts.append(at)
    return max(best[n], 0.0), starts[::-1]


def level_changes(series: DataFrame, key: str, order: str, value: str, least: int = 3, penalty: float = 0.5) -> DataFrame:
    """Per ``key`` of ``series``: ``n_entries``, ``changes`` (``order`` of each new level's first entry), ``levels`` and ``cost``.

    ``value`` must be above zero; its logarithm is compared. A level is the lower median of its run. A key's entries, one per
    ``order``, are worked on together.
    """
    kinds = {c: series.schema[c].dataType.simpleString() for c in (key, order)}
    held = series.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("at"), F.col(value).alias("value")))).alias("held"))

    def cut(parts):
        for part in parts:
            rows = []
            for name, held_ in zip(part[key], part["held"]):
                at, values = [x["at"] for x in held_], [x["value"] for x in held_]
                cost, starts = cheapest_cuts([math.log(v) for v in values], least, penalty)
                runs = [sorted(values[a:b]) for a, b in zip([0, *starts], [*starts, len(values)])]
                rows.append((name, len(values), [at[s] for s in starts], [r[(len(r) - 1) // 2] for r in runs], 0.0 if cost < 1e-9 else cost))
            yield pd.DataFrame(rows, columns=[key, "n_entries", "changes", "levels", "cost"])

    return held.mapInPandas(cut, f"{key} {kinds[key]}, n_entries int, changes array<{kinds[order]}>, levels array<double>, cost double")
