"""The corpus jobs over a folder of tables, each a function of the session and that folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm import (bit_slices, fingerprints, id_planes, language, line_runs, main_text, mixing, near_prints, periodic_runs,
                            recurrent, subvector_means, trie_bpe, warc)
from tablescope.sources.tables import read_table
from tablescope.workspace import fresh_dir


def word_tokenizer() -> str:
    """The definition of the word-end BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def hex_print(fingerprint: str) -> Column:
    """A 64-bit fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, equal payloads once, read the archives back and list each page's record."""
    folder = fresh_dir(spark, "archives")
    warc.write_pages(read_table(spark, tables_dir, "pages"), folder)

    def page(record_id: str) -> Column:
        return F.expr(f"try_cast(regexp_extract({record_id}, '<urn:page:(-?[0-9]+)>', 1) as bigint)")

    return warc.read_archives(spark, folder, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"), F.col("target_uri").alias("url"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth embedding with all others."""
    return bit_slices.top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how like they are to an edited copy and to the next document."""
    prints = fingerprints.edited_fingerprints(read_table(spark, tables_dir, "documents"))
    return prints.withColumns({c: hex_print(c) for c in ("fingerprint", "edited_fingerprint")})


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with runs of lines deleted that stand in an earlier document or line."""
    return line_runs.without_repeated_lines(read_table(spark, tables_dir, "documents"))


def held_out(doc_id: str, folds: int) -> Column:
    """Whether a document is kept for testing: the CRC-32 of its id as text leaves remainder 1."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one."""
    docs = read_table(spark, tables_dir, "documents")
    labeller = language.learn_languages(docs.filter(~held_out("doc_id", 3)))
    return language.with_languages(docs, labeller).withColumn("held_out", held_out("doc_id", 3))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a language model of four fifths of them, beside word frequencies."""
    docs = read_table(spark, tables_dir, "documents")
    return recurrent.score_documents(docs, ~held_out("doc_id", 5)).withColumn("held_out", held_out("doc_id", 5))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes of each, sources weighing 5, 2 and 1 in turn."""
    plan = mixing.mix_plan(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "copies")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return trie_bpe.token_digests(read_table(spark, tables_dir, "documents"), word_tokenizer())


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to byte-plane files, read them back and give each document's place and checksum."""
    files = id_planes.write_token_files(read_table(spark, tables_dir, "documents"), word_tokenizer(),
                                        fresh_dir(spark, "token-files"), end_id=2)
    return id_planes.read_token_files(files, with_ids=False).drop("ids")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id in its group of near copies."""
    groups = near_prints.near_groups(read_table(spark, tables_dir, "documents"), shingle_words=4, distance=4)
    return groups.withColumn("fingerprint", hex_print("fingerprint"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    texts = main_text.extracted(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in 16 clusters after three rounds of exact k-means."""
    return subvector_means.cluster_embeddings(read_table(spark, tables_dir, "embeddings"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, its longest run, and digests of all runs and of the text without repeats."""
    # The longest run; of equally long ones, that which starts first, then that of the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"),
                                                                 (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return (periodic_runs.with_runs(docs)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
                    (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
