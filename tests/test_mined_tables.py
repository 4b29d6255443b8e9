"""Answer sets, dependencies, price levels and running profiles against full searches."""

import math
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.operators import cluster, dependencies, itemsets, levels, running
from tablescope.plans import history, sales, survey
from tablescope.sources.tables import read_table


def answer_sets(rows, missing, share):
    """Every combination with its count and lift, from each row's subsets."""
    given = [[(i, v) for i, v in enumerate(r) if v is not None and v not in missing] for r in rows]
    found = Counter(s for g in given for size in range(2, len(g) + 1) for s in combinations(g, size))
    out = {}
    for s, n in found.items():
        if n >= share * len(rows):
            asked = [dict(g) for g in given if {q for q, _ in s} <= {q for q, _ in g}]
            chance = math.prod(sum(g[q] == a for g in asked) / len(asked) for q, a in s)
            out[tuple(dict(s).get(i) for i in range(len(rows[0])))] = (n, pytest.approx(n / (len(asked) * chance)))
    return out


def test_answer_sets_equal_a_full_count(spark, data_dir):
    answers = read_table(spark, f"{data_dir}/sf0.001", "survey_answers").drop("respondent_id")
    got = survey.frequent_answer_sets(spark, f"{data_dir}/sf0.001").collect()
    want = answer_sets([tuple(r) for r in answers.collect()], ["NA"], 0.02)
    assert {tuple(r)[:-2]: (r.n, r.lift) for r in got} == want and len(got) == len(want) > 50


def test_answer_sets_of_small_tables(spark):
    same = spark.createDataFrame([("x", "x", "y")] * 3 + [(None, "x", "NA")], "a string, b string, c string")
    got = {tuple(r)[:-1] for r in itemsets.frequent_answers(same, ["a", "b", "c"], ["NA"], 0.5).collect()}
    assert got == {("x", "x", None, 3), ("x", None, "y", 3), (None, "x", "y", 3), ("x", "x", "y", 3)}
    assert itemsets.frequent_answers(same.limit(0), ["a", "b", "c"]).count() == 0
    assert itemsets.frequent_answers(same.select(F.lit(None).cast("string").alias("a"), "b"), ["a", "b"]).count() == 0


def all_dependencies(rows, names, tolerance):
    rows, sizes = list(set(rows)), range(len(names))
    out, subsets = set(), [s for size in range(len(names) + 1) for s in combinations(sizes, size)]
    for dependent in (None, *sizes):
        minimal = []
        for s in subsets:
            if dependent in s or any(set(m) <= set(s) for m in minimal):
                continue
            groups = {}
            for r in rows:
                groups.setdefault(tuple(r[c] for c in s), Counter())[None if dependent is None else r[dependent]] += 1
            off = len(rows) - sum(1 if dependent is None else max(g.values()) for g in groups.values())
            if off <= tolerance * len(rows):
                minimal.append(s)
                out.add((",".join(names[c] for c in s), None if dependent is None else names[dependent], off))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_dependencies_equal_a_search_of_all_sets(spark, seed):
    source, names = random.Random(seed), ["a", "b.c", "d", "e"]
    rows = [(x := source.randrange(12), x % 3 if source.random() < 0.97 else 7, source.choice([None, "u", "v"]), x // 2) for _ in range(60)]
    df = spark.createDataFrame(rows, "a int, `b.c` int, d string, e int")
    got = dependencies.column_dependencies(df, 0.1).collect()
    want = all_dependencies(rows, names, 0.1)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 2
    assert dependencies.column_dependencies(df.limit(0)).count() >= 0


def test_parts_of_column_sets_that_fail_are_not_counted(spark, monkeypatch):
    counted, count = [], dependencies._exceptions
    monkeypatch.setattr(dependencies, "_exceptions", lambda rows, wanted, *share: counted.extend(wanted) or count(rows, wanted, *share))
    df = spark.range(3 ** 4).selectExpr(*[f"id div {3 ** i} % 3 as c{i}" for i in range(4)])  # all combinations: only whole rows differ
    assert [tuple(r) for r in dependencies.column_dependencies(df).collect()] == [("c0,c1,c2,c3", None, 0)]
    assert {len(s) for s, _ in counted} == {3}


def test_combinations_are_counted_in_small_shares_until_a_set_fails(spark, monkeypatch):
    counted, count = [], dependencies._exceptions
    monkeypatch.setattr(dependencies, "_exceptions", lambda rows, wanted, *share: counted.append((wanted, share)) or count(rows, wanted, *share))
    monkeypatch.setattr(dependencies, "FEW_ROWS", 1000)
    # a alone has 200 exceptions among 4,000 rows, five times as many as allowed.
    df = spark.range(4000).selectExpr("if(id < 400, id div 2, id) as a", "id % 2 as b")
    assert {tuple(r) for r in dependencies.column_dependencies(df).collect()} == all_dependencies([tuple(r) for r in df.collect()], df.columns, 0.01)
    parts = dependencies.SHARES[-1][1]
    assert max(end for wanted, (_, end) in counted if (frozenset({0}), None) in wanted) <= parts / 2
    assert all((end - first) * 4 <= parts for _, (first, end) in counted)


def test_sales_dependencies(spark, data_dir):
    rows = [tuple(r) for r in sales.sales(spark, f"{data_dir}/sf0.001").collect()]
    got = history.column_dependencies_job(spark, f"{data_dir}/sf0.001")
    assert {tuple(r) for r in got.collect()} == all_dependencies(rows, sales.sales(spark, f"{data_dir}/sf0.001").columns, 0.01)


def test_cuts_cost_as_little_as_any():
    source = random.Random(3)
    for _ in range(150):
        values = [source.choice([0.0, 1.0]) + source.random() * source.choice([0, 0.3]) for _ in range(source.randrange(1, 12))]

        def cost(starts):
            total = 0.5 * len(starts)
            for a, b in zip([0, *starts], [*starts, len(values)]):
                run = sorted(values[a:b])
                total += sum(abs(v - run[len(run) // 2]) for v in run)
            return total

        ways = [[i for i, cut in enumerate(cuts, 1) if cut] for cuts in product([0, 1], repeat=len(values) - 1)]
        fit = [w for w in ways if not w or min(b - a for a, b in zip([0, *w], [*w, len(values)])) >= 3]
        best, starts = levels.cheapest_cuts(values, 3, 0.5)
        assert best == pytest.approx(min(map(cost, fit))) == pytest.approx(cost(starts)) and starts in fit


def test_levels_of_items(spark):
    rows = [(1, m, 10.0 if m < 5 else 20.0 if m != 8 else 900.0) for m in range(12)] + [(2, 3, 5.0), (2, 4, 50.0)]
    got = {r.k: r for r in levels.level_changes(spark.createDataFrame(rows, "k int, m int, p double"), "k", "m", "p").collect()}
    assert (got[1].n_entries, got[1].changes, got[1].levels) == (12, [5], [10.0, 20.0])
    assert (got[2].n_entries, got[2].changes, got[2].levels) == (2, [], [5.0])


def test_running_profiles(spark, data_dir):
    rows = sales.sales(spark, f"{data_dir}/sf0.01").select("date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day").collect()
    got = history.running_profile_job(spark, f"{data_dir}/sf0.01").collect()
    assert len(got) == 4 * len({r.date_block_num for r in rows})
    for p in got:
        held = [r[p.col_name] for r in rows if r.date_block_num <= p.date_block_num]
        values = sorted(v for v in held if v is not None and not math.isnan(v))
        n = len(values)
        assert (p.n, p.n_missing, p.min_value, p.max_value) == (n, len(held) - n, values[0], values[-1])
        assert abs(p.n_distinct - len(set(values))) <= 0.05 * len(set(values))
        for share, v in ((0.25, p.q1), (0.5, p.median), (0.75, p.q3)):
            r = math.ceil(share * n)
            assert v in values and sum(x < v for x in values) <= r - 1 + 0.01 * n and sum(x <= v for x in values) >= r - 0.01 * n


def test_short_running_profiles_are_exact(spark, tmp_path):
    rows = spark.createDataFrame([(1, None)] + [(2, float(x)) for x in range(7)], "m int, v double")
    running.take_up(rows.filter("m = 1"), "m", ["v"], f"{tmp_path}/s")
    running.take_up(rows.filter("m = 2"), "m", ["v"], f"{tmp_path}/s")
    got = {r.period: tuple(r)[2:] for r in running.profiles(spark, f"{tmp_path}/s").collect()}
    assert got == {1: (0, 1, 0, None, None, None, None, None), 2: (7, 1, 7, 0.0, 1.0, 3.0, 5.0, 6.0)}
    with pytest.raises(ValueError):
        running.take_up(rows.filter("m = 2"), "m", ["v"], f"{tmp_path}/s")


def test_clusters_are_the_same_with_joined_centroids(spark, monkeypatch):
    source = random.Random(1)
    weights = spark.createDataFrame([(d, f"t{t}", source.random() + 2 * (d % 2 == t % 2)) for d in range(40) for t in source.sample(range(12), 4)],
                                    "id long, term string, weight double")
    members = spark.range(43)  # three without terms
    found = []
    for carried in (cluster.CARRIED_WEIGHTS, 0):
        monkeypatch.setattr(cluster, "CARRIED_WEIGHTS", carried)
        centroids, assigned = cluster.kmeans_fit(weights, members, "id", k=2)
        found.append(({(r.cluster, r.term): pytest.approx(r.weight) for r in centroids.collect()}, {r.id: r.cluster for r in assigned.collect()}))
    assert found[0] == found[1] and len(found[0][1]) == 43


def test_terms_of_single_documents_stay_out_of_travelling_centroids(spark, monkeypatch):
    source = random.Random(3)
    rows = [(d, f"t{t}", source.random() + 2 * (d % 2 == t % 2)) for d in range(40) for t in source.sample(range(12), 4)]
    rows += [(d, f"only{d}-{i}", source.random()) for d in range(41) for i in range(3)]  # the last document has no other terms
    monkeypatch.setattr(cluster, "CARRIED_WEIGHTS", 24)
    ready = cluster.KMeans(spark.createDataFrame(rows, "id long, term string, weight double"), spark.range(43), "id")
    assert ready.packed and ready.packed.has_own
    centroids, assigned = ready.fit()
    place = {t: i for i, t in enumerate(sorted({t for _, t, _ in rows}))}
    vectors, means, of = np.zeros((43, len(place))), np.zeros((2, len(place))), {r.id: r.cluster for r in assigned.collect()}
    for d, t, w in rows:
        vectors[d, place[t]] = w
    for r in centroids.collect():
        means[r.cluster, place[r.term]] = r.weight
    of = np.array([of[d] for d in range(43)])
    assert all(np.allclose(means[c], vectors[of == c].mean(axis=0)) for c in (0, 1))
    far = np.linalg.norm(vectors[:, None] - means, axis=2)
    assert (far[np.arange(43), of] <= far.min(axis=1) + 1e-6).all()
