"""Stretches of text that repeat with a fixed period, such as a model's loops or a table's filler rows.

A run is a stretch of consecutive words whose smallest period is ``q`` (words ``q`` apart are equal),
at least four periods and six words long, which no neighbouring word extends. Runs are found in two ways:

* Periods up to ``SHORTEST_SCALE`` words: each word is compared with the one ``q`` before it, for every ``q``.
* Longer periods, by scales: at scale ``k``, for periods over ``k/2`` and up to ``k``, every window of
  ``k/2 + 1`` consecutive ``k``-word grams elects its least gram. Windows one period apart hold the same
  grams, so inside a run the elected places repeat at the period's distance. Two neighbouring elected
  places with the same gram at a fitting distance seed a run, which is then extended word by word.

Grams are named exactly: those of ``2k`` words by the names of their two halves. Only grams that
occur again in their text are carried to the next scale, and so most texts end after a scale or two.

Texts are worked on in batches, and one text is the largest thing that a task holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.tokens import slices

LEAST_WORDS, LEAST_PERIODS = 6, 4
# Periods up to this are searched directly.
SHORTEST_SCALE = 8
SLICE_BYTES = 4_000_000
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def stretches(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all stretches of the period that are long enough."""
    least = max(LEAST_WORDS, LEAST_PERIODS * period) - period
    breaks = np.flatnonzero(words[period:] != words[:-period])
    starts = np.concatenate([[0], breaks + 1])
    ends = np.concatenate([breaks, [max(len(words) - period, 0)]])
    long = ends - starts >= least
    return starts[long], ends[long] + period


def is_smallest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether a stretch of the period, of four periods or more, has no smaller one: that would divide it."""
    piece, rest, factor = words[start:start + 2 * period], period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor:
            factor += 1
            continue
        shorter = period // factor
        if np.array_equal(piece[shorter:], piece[:-shorter]):
            return False
        while rest % factor == 0:
            rest //= factor
    return True


def equal_for(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements of two arrays are equal in turn."""
    done, size, most = 0, 64, min(len(a), len(b))
    while done < most:
        end = min(done + size, most)
        different = a[done:end] != b[done:end]
        if different.any():
            return done + int(different.argmax())
        done, size = end, size * 2
    return most


def window_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least value of each window of ``size`` consecutive ones."""
    held, span = values, 1
    while span * 2 <= size:
        held, span = np.minimum(held[:-span], held[span:]), span * 2
    more = size - span
    return np.minimum(held[:len(held) - more], held[more:]) if more else held


def seeds(names: np.ndarray, scale: int) -> Iterator[tuple[int, int]]:
    """Places and distances of neighbouring elected grams that are equal and fit the scale.

    ``names`` has the name of the gram at each place, or -1 where it occurs only once.
    """
    # Multiplying by an odd number gives each name another, seemingly random rank.
    ranks = np.where(names < 0, np.uint64(2**64 - 1), (names.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    size = scale // 2 + 1
    if len(ranks) < size:
        return
    least = window_least(ranks, size)
    # A place is elected if its rank is the least of some window that covers it.
    padded = np.concatenate([np.zeros(size - 1, np.uint64), least, np.zeros(size - 1, np.uint64)])
    highest = ~window_least(~padded, size)
    elected = np.flatnonzero((ranks == highest[:len(ranks)]) & (names >= 0))
    order = elected[np.argsort(names[elected], kind="stable")]
    distance = np.diff(order)
    fits = (names[order[1:]] == names[order[:-1]]) & (distance > scale // 2) & (distance <= scale)
    yield from sorted(zip(distance[fits].tolist(), order[:-1][fits].tolist()))


def longer_names(names: np.ndarray, half: int) -> np.ndarray:
    """Names of the grams twice as long, or -1 where one occurs only once."""
    out = np.full(max(len(names) - half, 0), -1)
    first, second = names[:len(out)], names[half:]
    places = np.flatnonzero((first >= 0) & (second >= 0))
    if len(places):
        pairs = first[places] * (names.max() + 1) + second[places]
        _, name, count = np.unique(pairs, return_inverse=True, return_counts=True)
        out[places] = np.where(count[name] > 1, name, -1)
    return out


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs in a sequence of word numbers."""
    found = []
    for period in range(1, min(SHORTEST_SCALE, len(words) - 1) + 1):
        starts, ends = stretches(words, period)
        found += [(a, b - a, period) for a, b in zip(starts.tolist(), ends.tolist()) if is_smallest(words, a, period)]
    _, names, count = np.unique(words, return_inverse=True, return_counts=True)
    names, size = np.where(count[names] > 1, names, -1), 1
    while (names >= 0).any():
        if size > SHORTEST_SCALE:
            period, end = 0, 0
            for distance, place in seeds(names, size):
                if distance == period and place < end:
                    continue  # within the stretch that was extended last
                start = place - equal_for(words[:place][::-1], words[:place + distance][::-1])
                period, end = distance, place + distance + equal_for(words[place:], words[place + distance:])
                if end - start >= LEAST_PERIODS * period and is_smallest(words, start, period):
                    found.append((start, end - start, period))
        names, size = longer_names(names, size), size * 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def text_runs(texts: list[bytes]) -> tuple[list[list[tuple[int, int, int]]], list[str]]:
    """All runs of each text, and the texts with only the first period of each run."""
    cut = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
    chunks = cut.flatten().dictionary_encode()
    filled = pc.not_equal(chunks.dictionary, "").to_numpy(zero_copy_only=False)
    word, owner = chunks.indices.to_numpy(), np.repeat(np.arange(len(texts)), np.diff(cut.offsets.to_numpy()))
    kept = filled[word]
    word, owner = word[kept].astype("i8"), owner[kept]
    # Equal words of different texts get different numbers, so no run crosses from one to the next.
    numbers = owner * max(len(filled), 1) + word
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    firsts = np.searchsorted(owner, np.arange(len(texts) + 1))
    dropped = np.zeros(len(word) + 1, "i8")
    for start, length, period in find_runs(numbers):
        text = owner[start]
        runs[text].append((int(start - firsts[text]), length, period))
        dropped[start + period] += 1
        dropped[start + length] -= 1
    stays = np.cumsum(dropped[:-1]) == 0
    kept_words = chunks.dictionary.take(pa.array(word[stays]))
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[stays], minlength=len(texts)))])
    lists = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), kept_words)
    return runs, pc.binary_join(lists, pa.scalar(" ", pa.large_string()))


def with_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, its ``runs`` (``start``, ``length``, ``period``; by start, then period) and ``collapsed`` text.

    Words are what ASCII white space separates; the first has number 0. The collapsed text leaves out the words of
    each run after its first period and has single spaces. A null text counts as empty; other columns are left out.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1), SLICE_BYTES):
                runs, collapsed = text_runs(texts)
                rows = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
                yield pa.record_batch([batch.column(0).slice(first, len(texts)), pa.array(rows, RUNS),
                                       collapsed.cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        find, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
