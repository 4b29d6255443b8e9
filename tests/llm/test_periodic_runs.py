"""Periodic runs against a search over all periods and places."""

import random

import numpy as np

from tablescope.llm.periodic_runs import find_runs, with_runs


def all_runs(words):
    """Every maximal stretch with its smallest period, by trying all periods from each place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start:start + length]
            if length >= max(6, 4 * period) and not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_of_a_full_search():
    source, n = random.Random(5), 0
    for _ in range(600):
        letters, words = source.choice([1, 2, 3, 50]), []
        while len(words) < source.choice([0, 40, 300]):
            piece = [source.randrange(letters) for _ in range(source.choice([1, 2, 3, 8, 9, 16, 17, 33, 60]))]
            words += (piece * 7)[:source.randrange(1, 7 * len(piece))]
        want = all_runs(words)
        assert find_runs(np.array(words, "i8")) == want
        n += len(want)
    assert n > 400


def test_odd_documents(spark):
    loop = "a b " * 5
    docs = spark.createDataFrame(
        [(1, f" x\t{loop}\ny ", 0), (1, f" x\t{loop}\ny ", 0), (2, None, 0), (3, "", 0), (None, "one  two", 0), (4, "z " * 100_000, 0)],
        "doc_id long, text string, runs int")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in with_runs(docs).collect()), key=str)
    assert got == [(1, [(1, 10, 2)], "x a b y"), (1, [(1, 10, 2)], "x a b y"), (2, [], ""), (3, [], ""),
                   (4, [(0, 100_000, 1)], "z"), (None, [], "one two")]
    assert with_runs(docs.limit(0)).count() == 0


def test_no_run_crosses_documents(spark):
    docs = spark.createDataFrame([(i, "same same") for i in range(20)], "doc_id long, text string").coalesce(1)
    assert all(not r.runs for r in with_runs(docs).collect())
