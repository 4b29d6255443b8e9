"""Checks for results that have no SQL statement: brute force, bounds and invariants."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablescope import workspace
from tablescope.operators import correlation, prepare, profile, quantiles
from tablescope.operators.columns import long_values
from tablescope.operators import cluster, text
from tablescope.plans import curve, posts, sales, streams
from tablescope.sources.tables import read_table
from tablescope.streaming import totals


def _rank_ok(values, v, p, slack):
    n = len(values)
    r = math.ceil(p * n)
    below = int(np.sum(values < v))
    at_most = int(np.sum(values <= v))
    return v in set(values) and below <= r - 1 + slack and at_most >= r - slack


def test_exact_order_statistics_match_sorting_with_forced_brackets(spark):
    rng = np.random.default_rng(7)
    # Made-up groups: one hot group with many repeats, one spread out, one tiny.
    hot = np.concatenate([np.full(3000, 5.0), rng.integers(0, 50, 2000).astype(float)])
    spread = rng.normal(0, 1, 4000)
    tiny = np.array([3.0])
    pdf = pd.DataFrame({"g": ["hot"] * len(hot) + ["spread"] * len(spread) + ["tiny"],
                        "value": np.concatenate([hot, spread, tiny])})
    df = spark.createDataFrame(pdf).repartition(5)
    targets = [quantiles.RankTarget(n, p, quantiles.discrete_rank(p))
               for n, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))]
    # Tight brackets (sigmas=0) miss often and exercise the exact fallback.
    for fraction, sigmas in ((1.0, 5.0), (0.2, 5.0), (0.2, 0.0), (0.01, 5.0)):
        stats = quantiles.order_statistics(df, ["g"], targets, fraction, sigmas=sigmas)
        got = {r.g: (r.n, r.q1, r.median, r.q3) for r in stats.collect()}
        for g, vals in (("hot", hot), ("spread", spread), ("tiny", tiny)):
            s = np.sort(vals)
            want = tuple(float(s[max(math.ceil(p * len(s)), 1) - 1]) for p in (0.25, 0.5, 0.75))
            assert got[g] == (len(s), *want), (fraction, sigmas, g)


def test_interpolated_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.exponential(10, 2001), 2)
    df = spark.createDataFrame(pd.DataFrame({"g": 1, "value": vals}))
    r = quantiles.interpolated_quantiles(df, ["g"], sample_fraction=0.5).first()
    for name, p in (("q1", 25), ("median", 50), ("q3", 75)):
        assert getattr(r, name) == pytest.approx(float(np.percentile(vals, p)), rel=1e-12)


def test_approximate_quartiles_are_within_rank_bounds(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    df = read_table(spark, tables, "daily_sales").toPandas()
    for r in sales.sales_approx_quartiles(spark, tables).collect():
        vals = df[r.col_name].dropna().to_numpy(dtype=float)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(vals, getattr(r, name), p, 0.01 * len(vals)), (r.col_name, name)
        assert r.q1 <= r.median <= r.q3


def test_approximate_box_quartiles_are_within_rank_bounds(spark, data_dir):
    tables = f"{data_dir}/odd"
    df = read_table(spark, tables, "daily_sales").toPandas()
    df = df[df.shop_id.notna() & df.item_price.notna()]
    for r in sales.shop_price_approx_box(spark, tables).collect():
        vals = df[df.shop_id == r.shop_id].item_price.to_numpy()
        assert r.n == len(vals)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(vals, getattr(r, name), p, 0.01 * len(vals)), (r.shop_id, name)


def test_approximate_distinct_rows_within_five_percent(spark, data_dir):
    tables = f"{data_dir}/odd"
    got = sales.sales_approx_shape(spark, tables).first()
    exact = read_table(spark, tables, "daily_sales").distinct().count()
    assert got.n_rows == read_table(spark, tables, "daily_sales").count()
    assert got.n_cols == 6
    assert abs(got.n_distinct_rows - exact) <= 0.05 * exact


def _vif_by_regression(x, center):
    out = []
    for i in range(x.shape[1]):
        y, others = x[:, i], np.delete(x, i, axis=1)
        if center:
            others = np.column_stack([others, np.ones(len(y))])
        beta, *_ = np.linalg.lstsq(others, y, rcond=None)
        resid = y - others @ beta
        tss = np.sum((y - y.mean()) ** 2) if center else np.sum(y ** 2)
        out.append(1.0 / (np.sum(resid ** 2) / tss))
    return out


@pytest.mark.parametrize("center", [False, True])
def test_vif_matches_least_squares(spark, data_dir, center):
    tables = f"{data_dir}/sf0.01"
    cols = ["date_block_num", "shop_id", "item_id", "item_price"]
    pdf = read_table(spark, tables, "daily_sales").toPandas()[cols].dropna()
    want = _vif_by_regression(pdf.to_numpy(dtype=float), center)
    job = sales.sales_vif_centered if center else sales.sales_vif_uncentered
    got = {r.col_name: r.vif for r in job(spark, tables).collect()}
    assert [got[c] for c in cols] == pytest.approx(want, rel=1e-6)


def test_vif_of_exactly_dependent_columns_is_infinite(spark):
    # Made-up columns: c = a + b exactly, d independent.
    rows = [(float(a), float(b), float(a + b), float((a * 7 + b * 3) % 5)) for a in range(6) for b in range(5)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {r.col_name: r.vif for r in correlation.vif(df, ["a", "b", "c", "d"], center=True).collect()}
    assert math.isinf(got["a"]) and math.isinf(got["b"]) and math.isinf(got["c"])
    assert math.isfinite(got["d"])


def test_kmeans_centroids_are_converged_means(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    cents = posts.fit_post_clusters(spark, tables).toPandas()
    assert set(cents.cluster) == {0, 1}
    p = read_table(spark, tables, "posts")
    model = text.tfidf_fit(text.document_terms(p, "post_id", "text"), "post_id")
    weights = text.tfidf_transform(model, text.document_terms(p, "post_id", "text"), "post_id")
    nearest = cluster.assign_cluster(spark.createDataFrame(cents), weights, p, "post_id", rel_tol=0.0)
    members = nearest.select("post_id", F.col("cluster").alias("c"))
    means = cluster.mean_centroids(weights, members, "post_id", "c").toPandas()
    merged = cents.merge(means, on=["cluster", "term"], how="outer", suffixes=("", "_mean")).fillna(0.0)
    assert np.max(np.abs(merged.weight - merged.weight_mean)) < 1e-6
    first = members.orderBy("post_id").first()
    assert first.c == 0
    assert members.select("c").distinct().count() == 2


def test_split_is_stable_disjoint_and_about_thirty_percent(spark, data_dir):
    df = read_table(spark, f"{data_dir}/sf0.01", "posts").select("post_id")
    a = prepare.split_random(df, "post_id")
    b = prepare.split_random(df.repartition(7), "post_id")
    assert a.exceptAll(b).count() == 0
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert sum(counts.values()) == df.count()
    assert 0.25 < counts["test"] / df.count() < 0.35


def test_dense_index_numbers_rows_one_to_n(spark):
    df = spark.range(0, 5000, 3).withColumnRenamed("id", "k").repartition(9)
    out = prepare.dense_index(df, "k", buckets=13).toPandas().sort_values("k")
    assert list(out.position) == list(range(1, len(out) + 1))


def test_curve_scaling_per_split_has_zero_mean_unit_sd(spark, data_dir):
    pdf = curve.curve_scaling_job(spark, f"{data_dir}/sf0.01").toPandas()
    assert (pdf.split == "train").sum() == 100
    for _, g in pdf.groupby("split"):
        for c in ("x", "y", "z"):
            assert abs(g[c].mean()) < 1e-9 and abs(g[c].std(ddof=0) - 1) < 1e-9


def test_generated_curve_follows_its_plane(spark, data_dir):
    pdf = curve.regenerated_curve(spark, f"{data_dir}/sf0.01").toPandas()
    resid = pdf.z - (0.1 * pdf.x + 0.3 * pdf.y)
    assert abs(resid.mean()) < 0.01 and 0.09 < resid.std() < 0.11
    again = curve.regenerated_curve(spark, f"{data_dir}/sf0.01").toPandas()
    assert pdf.sort_values("point_id").reset_index(drop=True).equals(again.sort_values("point_id")
                                                                   .reset_index(drop=True))


def test_streaming_totals_survive_restarts(spark, data_dir):
    sales_df = read_table(spark, f"{data_dir}/odd", "daily_sales")
    src = workspace.fresh_dir(spark, "sales-stream-src")
    out = workspace.fresh_dir(spark, "sales-stream-out")
    schema = sales_df.schema
    parts = sales_df.randomSplit([1.0, 1.0, 1.0], seed=5)
    for i, part in enumerate(parts):
        part.repartition(2).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        q = totals.start_shop_month_totals(spark, stream, f"{out}/totals", f"{out}/checkpoint", snapshot_every=2)
        q.awaitTermination()
    got = {(r.shop_id, r.date_block_num): (r.units, r.n_rows)
           for r in totals.current_shop_month_totals(spark, f"{out}/totals").collect()}
    want = {(r.shop_id, r.date_block_num): (r.units, r.n_rows)
            for r in totals.shop_month_totals(sales_df).collect()}
    assert got.keys() == want.keys()
    for k, (u, n) in want.items():
        assert got[k][1] == n and got[k][0] == pytest.approx(u)


def test_streaming_scoring_equals_batch_scoring(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    streamed = streams.streaming_posts_scoring(spark, tables)
    batch = posts.posts_scoring_job(spark, tables)
    assert streamed.count() == batch.count() == read_table(spark, tables, "unlabelled_posts").count()
    assert streamed.exceptAll(batch).count() == 0


def test_profile_long_form_does_not_depend_on_partitioning(spark, data_dir):
    df = read_table(spark, f"{data_dir}/odd", "daily_sales")
    a = profile.column_profile(df).collect()
    b = profile.column_profile(df.repartition(11)).collect()
    exact = ["col_name", "n", "n_missing", "min_value", "q1", "median", "q3", "max_value", "lower_fence",
             "upper_fence", "n_outliers"]
    assert [[r[c] for c in exact] for r in a] == [[r[c] for c in exact] for r in b]
    for x, y in zip(a, b):
        assert x.mean == pytest.approx(y.mean) and x.skewness == pytest.approx(y.skewness)
    assert long_values(df, ["item_price"]).where(F.isnan("value")).count() == 0


def test_large_brackets_are_narrowed_to_one_bucket(spark):
    rng = np.random.default_rng(11)
    # Made-up values with repeats; a tiny window limit forces the bucketed final step.
    vals = np.round(rng.normal(100, 20, 6000), 1)
    df = spark.createDataFrame(pd.DataFrame({"g": np.where(np.arange(6000) % 3 == 0, "a", "b"), "value": vals}))
    targets = [quantiles.RankTarget(n, p, quantiles.discrete_rank(p))
               for n, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))]
    got = {r.g: (r.q1, r.median, r.q3)
           for r in quantiles.order_statistics(df, ["g"], targets, 1.0, max_window_rows=20).collect()}
    for g, mask in (("a", np.arange(6000) % 3 == 0), ("b", np.arange(6000) % 3 != 0)):
        s = np.sort(vals[mask])
        assert got[g] == tuple(float(s[math.ceil(p * len(s)) - 1]) for p in (0.25, 0.5, 0.75))


@pytest.mark.parametrize("batch_bytes, batches", [(None, 1), (1, 4)])
def test_stream_batches_follow_bytes_not_files(spark, tmp_path, batch_bytes, batches):
    rows = spark.range(40).selectExpr("cast(id % 3 as int) shop_id", "0 date_block_num", "cast(id as double) item_cnt_day")
    rows.repartition(4).write.parquet(f"{tmp_path}/daily_sales.parquet")
    stream = streams.table_stream(spark, str(tmp_path), "daily_sales", *([batch_bytes] if batch_bytes else []))
    totals.start_shop_month_totals(spark, stream, f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
    got = {(r.shop_id, r.units, r.n_rows) for r in totals.current_shop_month_totals(spark, f"{tmp_path}/out").collect()}
    assert got == {(s, float(sum(range(s, 40, 3))), len(range(s, 40, 3))) for s in range(3)}
    assert spark.read.parquet(f"{tmp_path}/out/updates").select("batch_id").distinct().count() == batches
