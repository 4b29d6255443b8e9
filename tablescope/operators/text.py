"""Word lists, vocabularies and TF-IDF weights in long form.

Documents are ``(id, tokens array<string>)`` rows; weights are ``(id, term, value)``
rows. Per-document work happens where the document already is; only distinct
(document, term) pairs and per-term counts cross a shuffle, after map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.text import terms, words
from tablescope.operators.columns import col
from tablescope.operators.joins import join_model

# Terms up to e^7, about 1,000 times, rarer than the most frequent one may have a large share of all words.
RARER = 7


def labelled_tokens(df: DataFrame, id_col: str, text: str, label: str,
                    stop_words: Sequence[str] | None = None) -> DataFrame:
    """``(id, tokens, label)``: each text's lower-cased ASCII word list, in order, repeats kept.

    ``stop_words``, when given, are removed from the lists.
    """
    toks = words(col(text))
    if stop_words:
        stop = F.array(*[F.lit(w) for w in stop_words])
        toks = F.filter(toks, lambda w: ~F.array_contains(stop, w))
    return df.select(col(id_col), toks.alias("tokens"), col(label).alias("label"))


def document_terms(df: DataFrame, id_col: str, text: str, stop_words: Sequence[str] | None = None) -> DataFrame:
    """``(id, tokens)`` of TF-IDF terms: words of two or more letters, stop words removed."""
    return df.select(col(id_col), terms(col(text), stop_words).alias("tokens"))


def doc_term_pairs(docs: DataFrame, id_col: str, tokens: str = "tokens") -> DataFrame:
    """Distinct ``(id, term)`` pairs; the dedup runs inside each row, so no shuffle."""
    return docs.select(col(id_col), F.explode(F.array_distinct(col(tokens))).alias("term"))


def vocabulary(docs: DataFrame, id_col: str, tokens: str = "tokens", min_df: int = 1) -> DataFrame:
    """``(term, doc_freq)``: documents containing each term, kept when doc_freq >= ``min_df``."""
    counts = doc_term_pairs(docs, id_col, tokens).groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
    return counts.where(F.col("doc_freq") >= min_df) if min_df > 1 else counts


def word_frequencies(docs: DataFrame, tokens: str = "tokens", k: int = 200) -> DataFrame:
    """``(rank, term, n)``: the ``k`` most frequent words, ties by word in code-point order."""
    counts = docs.select(F.explode(col(tokens)).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("term").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "term", "n")


def presence_features(docs: DataFrame, vocab: DataFrame, id_col: str, tokens: str = "tokens") -> DataFrame:
    """``(id, term)`` once for each vocabulary term a document contains."""
    return join_model(doc_term_pairs(docs, id_col, tokens), vocab.select("term"), "term", "left_semi") \
        .select(col(id_col), "term")


def tfidf_fit(docs: DataFrame, id_col: str, tokens: str = "tokens") -> DataFrame:
    """Smoothed IDF ``(term, doc_freq, idf)`` with idf = ln((1 + N)/(1 + doc_freq)) + 1.

    N counts every document, including those with no term; it enters the plan as
    a scalar subquery, so the fit stays one lazy plan.
    """
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    vocab = vocabulary(docs, id_col, tokens)
    return vocab.select("term", "doc_freq",
                        (F.log((F.lit(1) + n_docs) / (F.lit(1) + F.col("doc_freq"))) + 1).alias("idf"))


def tfidf_transform(model: DataFrame, docs: DataFrame, id_col: str, tokens: str = "tokens") -> DataFrame:
    """``(id, term, weight)``: count x idf, scaled to unit length per document.

    Terms missing from the model are ignored; documents with no known term give no rows.
    """
    counts = docs.select(col(id_col), F.explode(col(tokens)).alias("term")) \
        .groupBy(col(id_col), "term").agg(F.count(F.lit(1)).alias("_count"))
    least = model.select(F.min("idf")).scalar()
    raw = join_model(counts, model.select("term", "idf"), "term", hot=F.col("idf") <= least + RARER).select(
        col(id_col), "term", (F.col("_count") * F.col("idf")).alias("_raw"))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(col(id_col))))
    return raw.select(col(id_col), "term", (F.col("_raw") / norm).alias("weight"))
