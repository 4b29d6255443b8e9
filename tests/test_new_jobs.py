"""Jobs over time, places, surveys and ratings: reference SQL, worked examples and side outputs."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from tablescope.operators import association, classify, distributions, profile, recommend
from tablescope.plans import history, history_sql, posts, ratings, sales, survey, survey_sql
from tablescope.sources import csv
from tablescope.sources.csv import read_csv
from tablescope.sources.tables import read_table
from tests.oracle import assert_same_rows, duckdb_over

CASES = [(history.item_price_history, history_sql.PRICE_HISTORY_SQL),
         (history.sales_cleaning_job, history_sql.CLEANED_SALES_SQL),
         (history.demand_history_job, history_sql.DEMAND_HISTORY_SQL),
         (history.last_known_price_job, history_sql.LAST_KNOWN_PRICE_SQL),
         (history.price_anomaly_job, history_sql.PRICE_ANOMALIES_SQL),
         (survey.survey_null_density, survey_sql.NULL_DENSITY_SQL)]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, sf, job, sql):
    assert_same_rows(job(spark, f"{data_dir}/{sf}"), duckdb_over(f"{data_dir}/{sf}"), sql)


def test_cleaning_sets_unreadable_dates_aside(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.01"
    history.sales_cleaning_job(spark, tables, f"{tmp_path}/out")
    rest, cleaned = (spark.read.parquet(f"{tmp_path}/out/{part}") for part in ("quarantine", "cleaned"))
    assert rest.count() > 0 and cleaned.count() + rest.count() == sales.sales_distinct_rows(spark, tables).count()
    assert rest.columns == ["date", *cleaned.columns[1:6]]


def test_basic_stats_saves_distinct_rows(spark, data_dir, tmp_path):
    sales.basic_stats_job(spark, f"{data_dir}/sf0.001", f"{tmp_path}/out")
    saved = spark.read.parquet(f"{tmp_path}/out/deduplicated")
    assert saved.count() == saved.distinct().count() == sales.sales_distinct_rows(spark, f"{data_dir}/sf0.001").count()


def test_association_of_a_worked_table(spark):
    # Yes/no against left/right: 30, 10, 20, 40, so chi2 = 100 * (30*40 - 10*20)^2 / (40 * 60 * 50 * 50).
    cells = [("yes", "left", 30), ("yes", "right", 10), ("no", "left", 20), ("no", "right", 40), ("yes", None, 5), ("NA", "left", 5)]
    df = spark.createDataFrame([(a, b, "same") for a, b, n in cells for _ in range(n)], "a string, b string, c string")
    got = {(r.question_a, r.question_b): r for r in association.association(df, ["a", "b", "c"], ["NA"]).collect()}
    chi2 = 100 * 1000**2 / (40 * 60 * 50 * 50)
    assert got["a", "b"].chi2 == pytest.approx(chi2) and got["a", "b"].cramers_v == pytest.approx(math.sqrt(chi2 / 100))
    assert (got["a", "b"].n, got["a", "b"].dof, got["b", "c"].n) == (100, 1, 105)
    assert got["a", "c"].chi2 is None and got["a", "c"].dof is None


def test_places(spark, data_dir):
    df = spark.createDataFrame([(" LINDMOOR, NX",), ("São  Paulo!",), ("\U0001f600",), (None,), ("Café-7",)], "l string")
    assert [r[0] for r in df.select(posts.place_name(F.col("l"))).collect()] == ["lindmoor", "são paulo", None, None, "café 7"]
    job = posts.emergency_places_job(spark, f"{data_dir}/sf0.001")
    total = job.agg(F.sum("n_posts"), F.count("*"), F.count_distinct("place")).first()
    assert total[0] == read_table(spark, f"{data_dir}/sf0.001", "unlabelled_posts").count() and total[1] == total[2] + 1


def test_predicted_ratings_beat_the_mean(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.01"
    rows = ratings.movie_recommendation_job(spark, tables, f"{tmp_path}/out").collect()
    pairs = {(r.user_id, r.movie_id): r.rating for r in read_table(spark, tables, "ratings").collect()}
    held_out = {p for p in pairs if int(hashlib.md5(f"42:{p[0]}:{p[1]}".encode()).hexdigest()[:8], 16) % 100 < 30}
    assert {(r.user_id, r.movie_id) for r in rows} == held_out and len(rows) == len(held_out)
    mean = sum(v for p, v in pairs.items() if p not in held_out) / (len(pairs) - len(held_out))
    error = math.sqrt(sum((r.rating - r.prediction) ** 2 for r in rows) / len(rows))
    assert error <= 0.98 * math.sqrt(sum((r.rating - mean) ** 2 for r in rows) / len(rows))
    saved = spark.read.parquet(f"{tmp_path}/out/recommendations").collect()
    assert not {(r.user_id, r.movie_id) for r in saved} & set(pairs)
    assert len(saved) == 10 * len({u for u, _ in pairs})


def test_recommended_items_are_the_best_unrated(spark):
    rated = spark.createDataFrame([(u, i, float(i)) for u in (1, 2) for i in range(5)] + [(3, 4, 4.0)], "user int, item int, rating double")
    got = {(r.user, r["rank"]): r.item for r in recommend.recommend(recommend.fit(rated), rated, 2).collect()}
    assert got == {(3, 1): 3, (3, 2): 2}


def test_missing_values_along_an_odd_key(spark):
    nan = float("nan")
    df = spark.createDataFrame([(0.0, "a"), (10.0, None), (4.9, "b"), (nan, "c"), (None, None)], "k double, v string")
    got = {(r["bin"], r.col_name): (r.n_rows, r.n_missing) for r in profile.null_density(df, "k", 2, df.columns).collect()}
    assert got == {(0, "k"): (2, 2), (0, "v"): (2, 1), (1, "k"): (2, 0), (1, "v"): (2, 0), (2, "k"): (1, 0), (2, "v"): (1, 1)}


def test_inferred_types(spark, tmp_path):
    (tmp_path / "x.csv").write_text("i,l,d,b,day,s\n1,3000000000,1.5,true,2020-01-02,1\n-2,4,NaN,FALSE,2021-12-31,x\n,,,,,\n")
    assert [t for _, t in read_csv(spark, str(tmp_path / "x.csv")).dtypes] == ["int", "bigint", "double", "boolean", "date", "string"]


def test_types_of_mixed_columns(spark, tmp_path):
    columns = {"int": ["7", "+07", ""], "bigint": ["7", "-3000000000", ""], "double": ["7", "3000000000", "-Inf"], "boolean": ["true", "FALSE", ""],
               "date": ["2020-02-29", "0001-01-01", ""], "timestamp": ["2020-02-29", "2020-02-29 10:00", ""]}
    mixed = {"number_truth": ["1", "true", ""], "number_date": ["1.5", "2020-02-29", ""], "truth_date": ["true", "2020-02-29", ""],
             "bad_date": ["2020-02-29", "2021-02-29", ""], "padded": ["1", " 1", ""], "text": ["1", "x", "2020-02-29"], "empty": ["", '""', ""]}
    lines = [",".join([*columns, *mixed]), *map(",".join, zip(*columns.values(), *mixed.values()))]
    (tmp_path / "x.csv").write_text("\n".join(lines) + "\n")
    assert [t for _, t in read_csv(spark, str(tmp_path / "x.csv")).dtypes] == [*columns, *["string"] * len(mixed)]


def test_a_value_is_matched_once_for_types_written_alike(spark):
    values = {"7": "int", "3000000000": "bigint", "99999999999999999999": "double", "1e3": "double", "True": "boolean", "2020-02-29": "date",
              "2020-02-29T10:00:00Z": "timestamp", "2021-02-29": "string", "10:00": "string", "": "string"}
    narrowest = csv._narrowest_type(F.col("v"))
    got = spark.createDataFrame([*zip(values), (None,)], "v string").select("v", narrowest.alias("at")).collect()
    assert {r.v: None if r["at"] is None else csv._TYPES[r["at"]] for r in got} == values | {None: None}
    assert str(narrowest).count("rlike(") == len(csv._TYPE_PATTERNS)


def test_clusters_hold_still(spark, data_dir):
    rows = posts.cluster_assignment_stability(spark, f"{data_dir}/sf0.001").collect()
    same = sum(r.cluster_a == r.cluster_b for r in rows) / len(rows)
    assert {r.share for r in rows} == {same} and same >= 0.5 and {r.cluster_a for r in rows} == {r.cluster_b for r in rows} == {0, 1}
    assert min(rows, key=lambda r: r.post_id).cluster_a == 0


def test_naive_bayes_by_hand(spark):
    # Two of three documents are in class 1; "fire" is in both of those, "sun" in the other and in one of them.
    docs = spark.createDataFrame([(1, ["fire", "sun"], 1), (2, ["fire"], 1), (3, ["sun"], 0)], "id int, tokens array<string>, label int")
    model = {(r.label, r.term): r.prob for r in classify.nb_fit(docs, "id", smoothing=0.5).collect()}
    assert model == pytest.approx({(1, None): 2.5 / 4, (0, None): 1.5 / 4, (1, "fire"): 2.5 / 3, (1, "sun"): 1.5 / 3,
                                   (0, "fire"): 0.5 / 2, (0, "sun"): 1.5 / 2})


def test_whiskers_and_tied_tops_by_hand(spark):
    box = spark.createDataFrame([("s", float(v)) for v in (1, 2, 3, 4, 5, 100)], "shop string, price double")
    row = distributions.box_stats(box, "shop", "price").first()
    assert (row.q1, row.median, row.q3, row.whisker_lo, row.whisker_hi) == (2.25, 3.5, 4.75, 1.0, 5.0)
    sold = spark.createDataFrame([("s", "a", 5.0), ("s", "b", 2.0), ("s", "b", 3.0), ("s", "c", 4.0)], "shop string, item string, n double")
    top = distributions.top_n_per_group(sold, "shop", "item", "n", 1).collect()
    assert sorted((r.item, r["rank"]) for r in top) == [("a", 1), ("b", 1)]


def test_inference_takes_no_time_or_month_for_a_date(spark, tmp_path):
    (tmp_path / "x.csv").write_text('time,month,at,far,quoted,after,none,bad\n09:30,2013-01,2020-01-02T03:04:05,99999999999999999999,'
                                    '"a ""b"" c, d",1,,2020-02-30\n10:00,2013-02,2020-01-02,1,x,2,,2020-01-01\n')
    df = read_csv(spark, str(tmp_path / "x.csv"))
    assert [t for _, t in df.dtypes] == ["string", "string", "timestamp", "double", "string", "int", "string", "string"]
    first = df.first()
    assert (first.time, first.month, first.quoted, first.after, first.none) == ("09:30", "2013-01", 'a "b" c, d', 1, None)
