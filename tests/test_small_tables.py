"""Operators on small hand-built tables with the awkward cases: nulls, NaN, repeats, ties, bad dates."""

import math

import pytest
from pyspark.sql import functions as F

from tablescope.functions.dates import parse_date
from tablescope.functions.labels import label_name
from tablescope.functions.text import clean_text, terms, tokenize, words
from tablescope.operators import columns, correlation, distributions, outliers, profile, quantiles
from tablescope.sources.csv import read_csv, read_result, write_result
from tablescope import workspace

# A hand-sized sales file: a repeated row, a missing price, a missing shop, an impossible date.
SALES_CSV = """date,date_block_num,shop_id,item_id,item_price,item_cnt_day
02.01.2013,0,1,10,5.0,1.0
02.01.2013,0,1,10,5.0,1.0
15.01.2013,0,2,11,7.5,2.0
31.01.2013,0,2,12,,1.0
01.02.2013,1,3,13,6.0,-1.0
31.02.2013,1,3,14,8.0,3.0
05.03.2013,2,,15,900.0,1.0
01.01.2014,12,1,500,6.5,2.0
"""


@pytest.fixture(scope="module")
def small_sales(spark):
    folder = workspace.fresh_dir(spark, "small-sales")
    import os
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "sales.csv"), "w") as fh:
        fh.write(SALES_CSV)
    return read_csv(spark, folder).cache()


def test_csv_types_are_inferred(small_sales):
    assert dict(small_sales.dtypes) == {"date": "string", "date_block_num": "int", "shop_id": "int",
                                       "item_id": "int", "item_price": "double", "item_cnt_day": "double"}
    assert [r.dtype for r in columns.list_columns(small_sales).collect()] == \
        ["string", "int", "int", "int", "double", "double"]


def test_quartiles_and_fences(small_sales):
    got = {r.col_name: (r.q1, r.median, r.q3, r.lower_fence, r.upper_fence)
           for r in outliers.iqr_fences(small_sales).collect()}
    assert got == {
        "date_block_num": (0, 0, 1, -1.5, 2.5),
        "shop_id": (1, 2, 3, -2, 6),
        "item_id": (10, 12, 14, 4, 20),
        "item_price": (5, 6.5, 8, 0.5, 12.5),
        "item_cnt_day": (1, 1, 2, -0.5, 3.5),
    }


def test_outlier_report_keeps_each_rows_own_date(small_sales):
    got = sorted((r.col_name, r.date, r.value) for r in
                 outliers.outlier_report(small_sales, ["date"]).collect())
    assert got == [("date_block_num", "01.01.2014", 12.0), ("item_cnt_day", "01.02.2013", -1.0),
                   ("item_id", "01.01.2014", 500.0), ("item_price", "05.03.2013", 900.0)]


def test_shape_and_missing(small_sales):
    shape = profile.shape_report(small_sales).first()
    assert (shape.n_rows, shape.n_distinct_rows, shape.n_cols) == (8, 7, 6)
    missing = {r.col_name: r.n_missing for r in profile.null_counts(small_sales).collect()}
    assert missing == {"date": 0, "date_block_num": 0, "shop_id": 1, "item_id": 0, "item_price": 1,
                       "item_cnt_day": 0}
    once = profile.deduplicate(small_sales)
    assert once.count() == 7 and profile.deduplicate(once).count() == 7


def test_group_sum_keeps_null_shop(small_sales):
    got = {r.shop_id: r.total for r in distributions.group_sum(small_sales, "shop_id", "item_cnt_day").collect()}
    assert got == {1: 4.0, 2: 3.0, 3: 2.0, None: 1.0}
    top = distributions.top_by_sum(small_sales, "shop_id", "item_cnt_day", k=10).collect()
    assert [(r.rank, r.shop_id, r.label) for r in top] == [(1, 1, "1"), (2, 2, "2"), (3, 3, "3"), (4, None, "None")]


def test_pairwise_correlation_values(small_sales):
    got = {(r.col_a, r.col_b): r.corr for r in correlation.corr_pairwise(small_sales).collect()}
    assert got[("item_price", "item_cnt_day")] == pytest.approx(-0.098404, abs=1e-6)
    assert got[("shop_id", "item_cnt_day")] == pytest.approx(-0.105550, abs=1e-6)
    assert got[("item_price", "item_price")] == 1.0
    assert got[("item_id", "shop_id")] == got[("shop_id", "item_id")]


def test_latest_key_follows_parsed_dates(small_sales):
    raw = distributions.latest_periods(small_sales, "date", "item_cnt_day", 1).first()
    assert raw.date == "31.02.2013"
    parsed = small_sales.withColumn("d", parse_date(F.col("date")))
    assert str(distributions.latest_periods(parsed, "d", "item_cnt_day", 1).first().d) == "2014-01-01"


def test_date_parsing_edge_cases(spark):
    # Made-up date texts covering every accepted and rejected shape.
    texts = ["2.1.2013", "02.01.2013", "29.02.2016", "29.02.2015", "31.02.2013", "2013-01-02",
             " 02.01.2013", "02.01.2013 ", "05.03.2014T10:15", "15.13.2013", "unknown", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [None if r.d is None else str(r.d) for r in df.select(parse_date(F.col("t")).alias("d")).collect()]
    assert got == ["2013-01-02", "2013-01-02", "2016-02-29"] + [None] * 9


def test_text_functions_edge_cases(spark):
    # Made-up texts: tabs, vertical tab, line breaks, accents, emoji, only spaces, null.
    texts = ["Fire\tnear\x0bthe  RIVER\nbank", "café déjà 🔥 #tag http://t.co/x", "   ", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(clean_text(F.col("t")).alias("c"), tokenize(F.col("t")).alias("k"),
                     words(F.col("t")).alias("w"), terms(F.col("t")).alias("m")).collect()
    assert rows[0].c == "Firenearthe  RIVERbank"
    assert rows[0].k == ["Fire", "near", "the", "RIVER", "bank"]
    assert rows[0].w == ["fire", "near", "the", "river", "bank"]
    assert rows[0].m == ["fire", "near", "river", "bank"]
    assert rows[1].w == ["caf", "dj", "tag", "httptcox"]
    assert rows[2].k == [] and rows[2].w == []
    assert rows[3].c == "" and rows[3].k == []
    assert rows[4].c is None and rows[4].k is None


def test_label_names(spark):
    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "p int")
    assert [r.n for r in df.select(label_name(F.col("p")).alias("n")).collect()] == \
        ["Dangerous", "Don't Worry it's not Dangerous ", "Neutral", "Neutral"]


def test_empty_and_constant_columns(spark):
    df = spark.createDataFrame([(None, 1.0, float("nan")), (None, 1.0, 2.0), (None, 1.0, 3.0)],
                               "a double, b double, c double")
    q = {r.col_name: (r.q1, r.median, r.q3) for r in quantiles.quartiles(df).collect()}
    assert q["a"] == (None, None, None) and q["b"] == (1.0, 1.0, 1.0) and q["c"] == (2.0, 2.0, 3.0)
    corr = {(r.col_a, r.col_b): (r.n, r.corr) for r in correlation.corr_pairwise(df).collect()}
    assert corr[("b", "c")] == (2, None)
    assert corr[("a", "a")] == (0, None)
    flags = outliers.flag_outliers(df).collect()
    assert all(r.a_outlier == "no" and r.c_outlier == "no" for r in flags)
    skew = {r.col_name: r.skewness for r in profile.skewness(df).collect()}
    assert skew == {"a": None, "b": None, "c": None}


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up text values: separators, quotes, line breaks, padding, empty and null.
    rows = [("a,b", 1, 1.0), ('say "hi"', 2, None), ("two\nlines", None, -0.1), ("  padded  ", 4, 1e-300),
            ("", 5, float("nan")), (None, 6, 123456789.123456789), ("ünï 🔥", 7, 2.5)]
    df = spark.createDataFrame(rows, "s string, i int, d double")
    for fmt in ("csv", "parquet"):
        path = workspace.fresh_dir(spark, f"round-trip-{fmt}")
        write_result(df, path, fmt)
        back = read_result(spark, path, df.schema, fmt).collect()
        norm = lambda r: tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
        assert sorted(map(norm, back), key=repr) == sorted(map(norm, rows), key=repr)


def test_null_density_bins_cover_every_row(small_sales):
    dens = profile.null_density(small_sales, "item_id", bins=4).collect()
    per_col = {}
    for r in dens:
        per_col.setdefault(r.col_name, [0, 0])
        per_col[r.col_name][0] += r.n_rows
        per_col[r.col_name][1] += r.n_missing
    assert per_col["shop_id"] == [8, 1] and per_col["item_price"] == [8, 1] and per_col["date"] == [8, 0]
    assert {r.bin for r in dens} <= {1, 2, 3, 4}
    price = {r.bin: r.n_missing for r in dens if r.col_name == "item_price"}
    assert price[1] == 1


def test_quartiles_after_integer_conversion(spark):
    # Made-up mixed column: padded integers, a decimal text, junk, reals to truncate, NaN.
    df = spark.createDataFrame([(" 7 ", 2.9, "x"), ("-3", -2.9, None), ("12.5", float("nan"), "y"),
                                ("abc", 1e12, None), ("4", 5.5, None)], "t string, r double, j string")
    got = {r.col_name: (r.q1, r.median, r.q3) for r in quantiles.quartiles_as_int(df).collect()}
    assert got == {"t": (-3, 4, 7), "r": (-2, 2, 5)}


def test_word_lists_can_drop_stop_words(spark):
    from tablescope.operators.text import labelled_tokens
    # Made-up message.
    df = spark.createDataFrame([(1, "The fire is NEAR the river", 1)], "id long, text string, y int")
    row = labelled_tokens(df, "id", "text", "y", stop_words=["the", "is"]).first()
    assert row.tokens == ["fire", "near", "river"] and row.label == 1


def test_wide_cross_table(spark):
    from tablescope.operators.distributions import pair_table
    # Made-up survey answers with a missing value and the NA marker.
    df = spark.createDataFrame([("early", "happy"), ("early", "sad"), ("late", "happy"), ("late", None),
                                ("NA", "happy"), ("early", "happy")], "wake string, mood string")
    got = {r.wake: (r.happy, r.sad) for r in pair_table(df, "wake", "mood", ["happy", "sad"], ["NA"]).collect()}
    assert got == {"early": (2, 1), "late": (1, 0)}


def test_quoted_csv_keeps_line_breaks_and_reads_na_as_null(spark):
    import os
    from tablescope.sources.csv import read_csv_quoted
    folder = workspace.fresh_dir(spark, "quoted-csv")
    os.makedirs(folder, exist_ok=True)
    # Made-up labelled messages: a quoted comma, a doubled quote, a line break, NA.
    with open(os.path.join(folder, "msgs.csv"), "w") as fh:
        fh.write('text,target\n"fire, near the river",1\n"she said ""run""",0\n"two\nlines",1\nNA,0\n')
    rows = read_csv_quoted(spark, folder, "text string, target int").collect()
    assert [(r.text, r.target) for r in rows] == [("fire, near the river", 1), ('she said "run"', 0),
                                                 ("two\nlines", 1), (None, 0)]


def test_folder_reader_takes_csv_and_txt_in_any_case(spark):
    import os
    from tablescope.sources.csv import read_csv_folder
    folder = workspace.fresh_dir(spark, "csv-folder")
    os.makedirs(folder, exist_ok=True)
    # Made-up files: two data files with odd extension case, and files that must be skipped.
    for name, body in (("a.csv", "k,v\n1,x\n"), ("b.TXT", "k,v\n2,y\n"), ("c.json", '{"k": 3}\n'),
                       ("d.csv.bak", "k,v\n4,z\n")):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(body)
    assert sorted((r.k, r.v) for r in read_csv_folder(spark, folder).collect()) == [(1, "x"), (2, "y")]


def test_typed_csv_turns_unparseable_fields_into_null(spark):
    import os
    from tablescope.plans.ingest import typed_ratings
    folder = workspace.fresh_dir(spark, "ratings-typed")
    os.makedirs(folder, exist_ok=True)
    # Made-up rating files, one with a bad number.
    with open(os.path.join(folder, "r1.csv"), "w") as fh:
        fh.write("user_id,movie_id,rating\n1,10,4.5\n2,abc,3.0\n")
    with open(os.path.join(folder, "r2.csv"), "w") as fh:
        fh.write("user_id,movie_id,rating\n1,10,4.5\n")
    df = typed_ratings(spark, folder)
    assert dict(df.dtypes) == {"user_id": "int", "movie_id": "int", "rating": "double"}
    assert sorted(map(tuple, df.collect()), key=repr) == sorted([(1, 10, 4.5), (2, None, 3.0), (1, 10, 4.5)],
                                                                 key=repr)
