"""As-of joins, spellings, repeated messages, sessions and personal recommendations against brute force."""

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.operators import asof, recommend, spelling
from tablescope.plans import history, posts, streams
from tablescope.streaming import sessions
from tablescope.sources.tables import read_table


def test_latest_before_carries_values_across_ranges(spark):
    source = random.Random(4)
    left = [(source.choice(["a", "a", "a", "b", None]), source.choice([None, *range(400)]), i) for i in range(900)]
    right = list({(source.choice(["a", "b", None]), source.choice([3, 50, 51, 399])): i / 2 for i in range(30)}.items())
    rows = spark.createDataFrame(left, "k string, at int, i int")
    found = asof.latest_before(rows, spark.createDataFrame([(*key, v) for key, v in right], "k string, at int, v double"), ["k"], "at", ["v"])
    got = {r.i: (r.last_at, r.last_v) for r in found.collect()}
    assert len(got) == 900
    for k, at, i in left:
        earlier = [(a, v) for (key, a), v in right if key == k and at is not None and a < at]
        assert got[i] == max(earlier, default=(None, None))


def distance_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_likely_names_equal_a_search_over_all_pairs(spark):
    source = random.Random(6)
    names = {"".join(source.choice("abé😀") for _ in range(source.randrange(1, 6))): source.randrange(1, 9) for _ in range(250)}
    got = {r.name: r.likely for r in spelling.likely_names(spark.createDataFrame(list(names.items()), "name string, n long")).collect()}
    assert got == {a: min(((-m, b) for b, m in names.items() if m > n and distance_one(a, b)), default=(0, None))[1]
                   for a, n in names.items()}
    assert any(got.values())


def test_repeated_messages_under_both_labels(spark, data_dir, tmp_path):
    rows = read_table(spark, f"{data_dir}/sf0.01", "posts").collect()
    same = {r.post_id: tuple(r.text.lower().split()) for r in rows}
    labels = Counter((same[r.post_id], r.target) for r in rows)
    want = {(r.post_id, labels[same[r.post_id], r.target], labels[same[r.post_id], 1 - r.target]) for r in rows
            if labels[same[r.post_id], 1 - r.target]}
    got = posts.duplicate_posts_job(spark, f"{data_dir}/sf0.01", f"{tmp_path}/out").collect()
    assert {(r.post_id, r.n_same, r.n_other) for r in got} == want and len(got) == len(want) > 0
    summary = spark.read.parquet(f"{tmp_path}/out/summary").first()
    assert summary.n_contradicted == len(want) and summary.share == len(want) / summary.n_repeated


def plain_sessions(events):
    out = []
    for user, at in sorted(events):
        if out and out[-1][0] == user and at - out[-1][2] < timedelta(minutes=30):
            out[-1][2:] = [at, out[-1][3] + 1]
        else:
            out.append([user, at, at, 1])
    return {tuple(x) for x in out}


def test_sessions_of_late_events_after_restarts(spark, tmp_path):
    source, start = random.Random(9), datetime(2024, 1, 1)
    events = [(source.randrange(5), start + timedelta(minutes=source.randrange(3000))) for _ in range(600)]
    events += [(1, start), (1, start + timedelta(minutes=30))]
    schema, seen = "user_id long, ts timestamp_ntz", []
    for i in range(4):  # each run is a stop and a restart from saved state
        part = events[i::4]
        seen += part
        spark.createDataFrame([*part, (None, start), (3, None)], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
        sessions.start_user_sessions(spark, stream, f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
        got = [tuple(r) for r in sessions.current_user_sessions(spark, f"{tmp_path}/out").collect()]
        assert len(got) == len(set(got)) and set(got) == plain_sessions(seen)


def test_session_job_counts_every_event(spark, data_dir):
    events = read_table(spark, f"{data_dir}/sf0.001", "events")
    got = streams.streaming_user_sessions(spark, f"{data_dir}/sf0.001")
    assert got.agg(F.sum("n_events")).first()[0] == events.filter("user_id is not null and ts is not null").count()


@pytest.fixture(scope="module")
def tastes(spark):
    """Users who like either even or odd items, which no mean can tell."""
    source = random.Random(2)
    rows = [(u, i, 5.0 if (u + i) % 2 else 1.0) for u in range(60) for i in range(40) if source.random() < 0.6]
    return spark.createDataFrame(rows, "user int, item int, rating double")


def test_factors_tell_users_apart(spark, tastes):
    held_out = (F.col("user") * 7 + F.col("item")) % 5 == 0
    model = recommend.fit(tastes.filter(~held_out))
    rows = recommend.predict(model, tastes.filter(held_out)).collect()
    assert np.mean([(r.rating - r.prediction) ** 2 for r in rows]) < 0.7 * np.mean([(r.rating - 3) ** 2 for r in rows])
    best = recommend.recommend(model, tastes.union(spark.createDataFrame([(0, 99, 5.0)], tastes.schema)), 5).collect()
    assert np.mean([(r.user + r.item) % 2 for r in best if r.item != 99]) > 0.9 and len(best) == 300


def test_items_without_training_ratings_can_be_recommended(spark, tastes):
    rated = tastes.union(spark.createDataFrame([(0, 99, 5.0)], tastes.schema))
    rows = recommend.recommend(recommend.fit(tastes), rated, 41).collect()
    assert {r.item for r in rows if r.user == 1} >= {99} and not [r for r in rows if r.user == 0 and r.item == 99]
    taken = {(r.user, r.item) for r in rated.collect()}
    assert {(r.user, r.item) for r in rows} == {(u, i) for u in range(60) for i in [*range(40), 99]} - taken


def test_predictions_do_not_depend_on_the_number_of_blocks(spark, tastes, monkeypatch):
    def predictions():
        return {(r.user, r.item): r.prediction for r in recommend.predict(recommend.fit(tastes), tastes).collect()}

    whole = predictions()
    monkeypatch.setattr(recommend, "BLOCK_IDS", 7)
    assert predictions() == pytest.approx(whole, abs=1e-9)


def test_last_price_is_the_median_of_all_rows_of_the_day(spark, tmp_path):
    day = [("01.02.2013", p) for p in (4.0, 1.0, 4.0, 3.0, 9.0, 4.0, 1.0, 1.0, None, float("nan"), -1.0)]
    rows = [(d, 1, s, 7, p, 1.0) for s, (d, p) in enumerate([*day, ("2.2.2013", 8.0), ("03.02.2013", None), ("unknown", 5.0)])]
    spark.createDataFrame(rows, "date string, date_block_num int, shop_id int, item_id int, item_price double, item_cnt_day double") \
        .write.parquet(f"{tmp_path}/daily_sales.parquet")
    got = {r.shop_id: (str(r.last_date), r.last_price) for r in history.last_known_price_job(spark, str(tmp_path)).collect()}
    none = ("None", None)
    assert got == {**dict.fromkeys(range(11), none), 11: ("2013-02-01", 3.0), 12: ("2013-02-02", 8.0), 13: none}
