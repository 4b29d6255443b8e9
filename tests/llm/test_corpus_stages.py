"""Each stage of the corpus pipeline on a few made-up documents, with rows that repeat and odd columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `a.b` int"
ENGLISH = "the of and is in to that it was for on are with as they at be this from have"
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als"


@pytest.fixture(scope="module")
def docs(spark):
    source, rows = random.Random(8), []
    for i in range(60):
        words = (ENGLISH, GERMAN)[i % 2].split()
        text = "\n".join(" ".join(source.choice(words) for _ in range(9)) for _ in range(3))
        rows.append((i, text, ("en", "de")[i % 2], f"s{i % 3}", len(text), i))
    rows += [rows[0], rows[0], (None, rows[1][1], "de", None, 5, 1), (None, rows[1][1], "de", None, 5, 1)]
    rows += [(100, None, None, None, None, None), (101, "", "en", "s1", 0, 0), (102, "12 34", "en", "s1", 5, 0)]
    mixed = " ".join(source.choice(f"{ENGLISH} {GERMAN}".split()) for _ in range(60))
    return spark.createDataFrame([*rows, (103, mixed, None, "s1", len(mixed), 0)], SCHEMA)


def ids(df):
    return sorted((r.doc_id if r.doc_id is not None else -1) for r in df.select("doc_id").collect())


def test_language_keeps_all_texts_with_words(spark, docs):
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == [-1, -1, 0, 0, *range(60), 103]


def test_repeated_lines_go(spark, docs):
    text = docs.filter("doc_id = 3").first().text
    later = docs.filter("doc_id = 3").select(F.lit(200).cast("long").alias("doc_id"), F.concat("text", F.lit("\nand one more")).alias("text"),
                                             "lang", "source", "n_chars", "`a.b`")
    kept = corpus_pipeline.without_repeated_lines(spark, docs.union(later), "")
    assert kept.columns == docs.columns
    rows = {r.doc_id: r for r in kept.filter("doc_id is not null").collect()}
    assert rows[3].text == text and rows[200].text == "and one more" and rows[200].n_chars == 12
    assert set(range(60)) < set(rows)


def test_one_row_of_each_group_stays(spark, docs):
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept) == [*range(60), 100, 102, 103]  # 101 is as empty as 100


def test_mix_and_tokens(spark, docs):
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(ids(docs))
    tokens = corpus_pipeline.encoded(spark, docs, "")
    assert ids(tokens) == ids(docs) and tokens.filter("doc_id = 0 and length(token_ids) > 100").count() == 3


def test_empty_tables(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
