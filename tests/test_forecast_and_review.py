"""Trees against a search over all splits, forecasts against a constant, label reviews against a plain reading of the rules."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tablescope.operators import classify, trees
from tablescope.plans import forecast


def test_first_split_is_the_best_of_all(spark):
    source = random.Random(4)
    rows = [(source.randrange(8), source.randrange(8)) for _ in range(300)]
    rows = [(a, b, 3.0 * (b > 4) + 0.1 * a) for a, b in rows]
    df = spark.createDataFrame(rows, "a int, b int, y double")

    def error(feature, cut):
        sides = [[r[2] for r in rows if (r[feature] > cut) == side] for side in (False, True)]
        if min(map(len, sides)) < 20:
            return math.inf
        return sum((y - sum(side) / len(side)) ** 2 for side in sides for y in side)

    best = min((error(f, c), f, c) for f in (0, 1) for c in range(8))
    model = trees.fit(df, ["a", "b"], "y", trees=1, depth=1, bins=32, rate=1.0)
    got = model.predict(df, "p").collect()
    assert sum((r.y - r.p) ** 2 for r in got) == pytest.approx(best[0])
    assert len({r.p for r in got}) == 2


def test_trees_without_rows_or_values(spark):
    df = spark.createDataFrame([(None, 2.0), (None, 4.0)], "a int, y double")
    assert [r.prediction for r in trees.fit(df, ["a"], "y").predict(df).collect()] == [3.0, 3.0]
    assert trees.fit(df.limit(0), ["a"], "y").predict(df).first().prediction == 0


def test_forecast_uses_nothing_of_the_held_out_months(spark, tmp_path):
    source = random.Random(1)
    rows = [(m, s or None, i, float(i % 4) + source.random()) for m in range(16) for s in range(4) for i in range(12) if i < 10 or m > 13]
    schema = "date_block_num int, shop_id int, item_id int, item_cnt_day double"

    def run(name, data):
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}/daily_sales.parquet")
        got = forecast.sales_forecast_job(spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}/out").collect()
        return {(r.shop_id, r.item_id, r.date_block_num): r for r in got}

    plain = run("plain", rows)
    # Units of held-out months change, and predictions must not.
    other = run("other", [(m, s, i, n if m < 13 else 50.0) for m, s, i, n in rows])
    assert set(plain) == {(s or None, i, m) for s in range(4) for i in range(10) for m in (13, 14, 15)}
    assert {k: r.prediction for k, r in other.items()} == pytest.approx({k: r.prediction for k, r in plain.items()})
    assert {r.units for r in other.values()} == {50.0}
    log = {k: math.log1p(r.units) for k, r in plain.items()}
    mean = sum(math.log1p(n) for m, _, i, n in rows if m < 13) / sum(m < 13 for m, *_ in rows)
    error = sum((log[k] - math.log1p(r.prediction)) ** 2 for k, r in plain.items())
    assert error < 0.5 * sum((v - mean) ** 2 for v in log.values())
    ahead = spark.read.parquet(f"{tmp_path}/plain/out/next_month").collect()
    assert len(ahead) == 48 and {r.date_block_num for r in ahead} == {16} and min(r.prediction for r in ahead) >= 0


def test_labels_are_reviewed_by_models_of_other_parts(spark):
    source = random.Random(3)
    docs = [(i, i % 3, [source.choice("abcdef") for _ in range(source.randrange(5))], source.randrange(2)) for i in range(30)]
    docs.append((30, 0, ["a"], 7))  # a label that no other part knows
    df = spark.createDataFrame(docs, "id int, part int, tokens array<string>, label int")
    got = {r.id: r for r in classify.nb_cross_predict(df, "id", F.col("part"), 3, min_df=2).collect()}
    assert len(got) == len(docs)
    for i, part, tokens, label in docs:
        others = [(set(t), c) for _, p, t, c in docs if p != part]
        classes = {c for _, c in others}
        known = [w for w in "abcdef" if sum(w in t for t, _ in others) >= 2]
        scores = {}
        for c in classes:
            mine = [t for t, k in others if k == c]
            scores[c] = math.log((len(mine) + 0.5) / (len(others) + 0.5 * len(classes)))
            for w in known:
                p = (sum(w in t for t in mine) + 0.5) / (len(mine) + 1)
                scores[c] += math.log(p if w in tokens else 1 - p)
        want = math.exp(scores[label]) / sum(map(math.exp, scores.values())) if label in scores else 0
        assert got[i].label_prob == pytest.approx(want) and scores[got[i].prediction] == pytest.approx(max(scores.values()))
    alone = classify.nb_cross_predict(df.filter("part = 1"), "id", F.col("part"), 3).collect()
    assert {(r.prediction, r.label_prob) for r in alone} == {(None, 0.0)}
