"""Turn raw documents into training tokens.

Five stages run in turn: drop documents whose language can't be told, delete repeated lines,
keep one of each group of near copies, mix the sources to target weights, and encode the texts.
Each stage's result is written to the shared folder and read back by the next, so that a run
can lose machines without starting over, and each stage can be looked at on its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm import language, line_runs, mixing, near_prints, trie_bpe
from tablescope.llm.queries import held_out, word_tokenizer
from tablescope.operators.columns import quote
from tablescope.sources.tables import read_table
from tablescope.workspace import fresh_dir

# A document stays if the languages of its words are at least so sure on average.
LEAST_SURE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose words have a clear language each; several in one text are fine."""
    labeller = language.learn_languages(docs.filter(~held_out("doc_id", 3)))
    return language.in_known_languages(docs, labeller, LEAST_SURE)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of lines that stand in an earlier one; those left without any text go."""
    cleaned = line_runs.without_repeated_lines(docs)
    kept = cleaned.filter("lines_deleted = 0 or text <> ''")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*map(quote, docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_prints.without_near_copies(docs, shingle_words=4, distance=4)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mixed(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return trie_bpe.encoded(docs.select("doc_id", "source", "text"), word_tokenizer(), with_text=False)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("line dedup", without_repeated_lines),
    ("near dedup", without_near_copies),
    ("mixing", mixed_sources),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
