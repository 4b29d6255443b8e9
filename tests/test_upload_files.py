"""Upload folders: CSV records against Python's csv module, and streams against batch reads."""

import csv
import io
import os
import random

import pytest

from tablescope.plans import streams
from tablescope.sources import upload
from tablescope.sources.tables import read_table
from tablescope.streaming import uploads

SALES = upload.SALES_HEADER + "\n01.01.2013,0,1,2,3.5,1\n"


def put(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def python_rows(text):
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


# Made-up messages with stray, doubled and missing quotes.
FIELDS = ['a 5" pipe', '"x, y"', '"two\nlines"', '"say ""hi"""', "", '""', "plain", '"a\n\n""b"",\n"', "é", '"1\r2"']


@pytest.mark.parametrize("split", ["1m", "64b"])
def test_records_equal_the_csv_module(spark, tmp_path, split):
    source = random.Random(4)
    rows = [f"{i},{source.choice(FIELDS)},{source.choice(FIELDS)},{source.choice(FIELDS)},{i % 2}" for i in range(60)]
    text = "\n".join([upload.POSTS_HEADER, *rows])
    put(f"{tmp_path}/labelled_posts_1.csv", text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        good, bad = upload.parse_posts(upload.posts_lines(spark, str(tmp_path)))
        got = sorted((r.id, r.keyword, r.location, r.text, r.target) for r in good.collect())
        assert bad.count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(int(r[0]), *[f or None for f in r[1:4]], int(r[4])) for r in python_rows(text)[1:]]


def test_long_quoted_fields_and_carriage_returns(spark, tmp_path):
    long = 'x""' * 350_000
    put(f"{tmp_path}/labelled_posts_1.csv", f'{upload.POSTS_HEADER}\r\n1,k,l,"{long}",1\r\n2,k,l,"a\r\r\nb",0\r')
    good, bad = upload.parse_posts(upload.posts_lines(spark, str(tmp_path)))
    texts = {r.id: r.text for r in good.collect()}
    assert bad.count() == 0 and texts == {1: 'x"' * 350_000, 2: "a\r\nb"}


def test_an_open_quote_is_set_aside(spark, tmp_path):
    put(f"{tmp_path}/labelled_posts_1.csv", f'{upload.POSTS_HEADER}\n1,k,l,t,1\n2,k,l,"t,1')
    good, bad = upload.parse_posts(upload.posts_lines(spark, str(tmp_path)))
    assert [r.id for r in good.collect()] == [1] and [r.reason for r in bad.collect()] == ["unterminated quote"]


def test_file_names_are_reported_as_they_are(spark, tmp_path):
    for name in ("a b.csv", "c+d%.TXT", "sub/é.csv"):
        put(f"{tmp_path}/{name}", SALES)
    assert {r.file_name for r in upload.sales_lines(spark, str(tmp_path)).collect()} == {"a b.csv", "c+d%.TXT", "sub/é.csv"}


def test_stream_takes_old_and_nested_files(spark, tmp_path):
    folder = f"{tmp_path}/in"

    def catch_up():
        uploads.start_upload_ingest(spark, folder, f"{tmp_path}/out", f"{tmp_path}/progress").awaitTermination()
        return {r.file_name for r in uploads.ingested_rows(spark, f"{tmp_path}/out").collect()}

    put(f"{folder}/new.csv", SALES)
    assert catch_up() == {"new.csv"}
    put(f"{folder}/old.csv", SALES)
    os.utime(f"{folder}/old.csv", (1e9, 1e9))
    put(f"{folder}/sub/nested.csv", SALES)
    assert catch_up() == {"new.csv", "old.csv", "sub/nested.csv"}


def test_streamed_totals_of_a_folder_equal_those_of_a_file(spark, data_dir, tmp_path):
    sales = read_table(spark, f"{data_dir}/sf0.001", "daily_sales")
    sales.repartition(4).write.parquet(f"{tmp_path}/folder/daily_sales.parquet")
    from_file = streams.streaming_shop_month_totals(spark, f"{data_dir}/sf0.001").collect()
    from_folder = streams.streaming_shop_month_totals(spark, f"{tmp_path}/folder").collect()
    assert sorted(map(str, from_file)) == sorted(map(str, from_folder)) and from_file


def test_unclosed_quote_leaves_lines_apart(spark):
    # Made up: a message file whose third record opens a quote that never closes.
    text = ["id,keyword,location,text,target", '1,,,"two', 'lines",1', '2,,,"never closed,0', "3,,,x,1", "4,,,y,0"]
    lines = spark.createDataFrame([("f", i // 3, i + 1, x) for i, x in enumerate(text)], "file_name string, _blk int, line_no int, line string")
    rows, rest = upload.parse_posts(lines)
    assert [(r.line_no, r.text) for r in rows.collect()] == [(2, "two\nlines")]
    assert sorted((r.line_no, r.record, r.reason) for r in rest.collect()) == [(i + 1, text[i], "unterminated quote") for i in (3, 4, 5)]


def test_small_files_share_batches(spark, tmp_path):
    for i in range(5):
        put(f"{tmp_path}/in/{i}.csv", f"{upload.SALES_HEADER}\n02.01.2013,0,{i},3,9.5,1\n")
    uploads.start_upload_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
    assert sorted(r.shop_id for r in uploads.ingested_rows(spark, f"{tmp_path}/out").collect()) == [*range(5)]
    assert spark.read.parquet(f"{tmp_path}/out/ledger").select("batch_id").distinct().count() == 1
