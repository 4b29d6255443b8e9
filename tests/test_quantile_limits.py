"""Exact quantiles when brackets miss, windows are small or one quantile is wanted."""

import random

import pytest
from pyspark.sql import functions as F

from tablescope.operators import quantiles


@pytest.fixture(scope="module")
def groups():
    source = random.Random(7)
    return {"a": [source.gauss(0, 1) for _ in range(6000)], "b": [1.0] * 500 + [2.0] * 3, "c": [5.0]}


@pytest.mark.parametrize("sigmas", [5.0, -50.0])  # negative: every bracket is turned around and misses
def test_windows_stay_under_the_limit(spark, groups, monkeypatch, sigmas):
    narrowed = []
    narrow = quantiles._narrow_to_bucket
    monkeypatch.setattr(quantiles, "_narrow_to_bucket", lambda *a, **k: narrowed.append(1) or narrow(*a, **k))
    values = spark.createDataFrame([(g, v) for g, held in groups.items() for v in held], "g string, value double")
    targets = [quantiles.RankTarget(f"q{i}", p, quantiles.discrete_rank(p)) for i, p in enumerate((0.25, 0.5, 0.75))]
    got = quantiles.order_statistics(values, ["g"], targets, sample_fraction=0.5, sigmas=sigmas, max_window_rows=100)
    for row in got.collect():
        held = sorted(groups[row.g])
        assert [row.q0, row.q1, row.q2] == [held[-(-len(held) * i // 4) - 1] for i in (1, 2, 3)]
    assert narrowed


def test_one_quantile(spark, groups):
    values = spark.createDataFrame([(g, v) for g, held in groups.items() for v in held], "g string, value double")
    got = {r.g: r.median for r in quantiles.discrete_quantiles(values, ["g"], [0.5], ["median"]).collect()}
    assert got == {g: sorted(held)[-(-len(held) // 2) - 1] for g, held in groups.items()}


def test_fences_set_up_their_own_folder(spark):
    assert quantiles.quartiles(spark.range(10).select(F.col("id").alias("x"))).first()["median"] == 4
