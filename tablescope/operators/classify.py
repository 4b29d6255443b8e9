"""Present/absent (Bernoulli) naive Bayes over long-form term tables.

The model is a table ``(label, term, n_docs, prob)``: one prior row per class with
a null term, and one likelihood row per class and vocabulary term, zero counts
included. Scoring never builds a dense document-by-vocabulary matrix: the
absent-word part of each class score is a per-class constant, and each
document only joins the terms it contains.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.operators.columns import col
from tablescope.operators.joins import join_model
from tablescope.operators.text import doc_term_pairs
from tablescope.workspace import stored


def nb_fit(docs: DataFrame, id_col: str, tokens: str = "tokens", label: str = "label",
           smoothing: float = 0.5, min_df: int = 1) -> DataFrame:
    """Fit the model on ``(id, tokens, label)`` rows.

    N documents, N_c in class c, K classes: prior = (N_c + s)/(N + s*K); for each
    vocabulary term (in at least ``min_df`` documents) theta = (df_tc + s)/(N_c + 2s).
    """
    pairs = docs.where(col(label).isNotNull()).select(
        col(id_col), col(label).alias("_label"), F.explode(F.array_distinct(col(tokens))).alias("term"))
    per_class = stored(docs.where(col(label).isNotNull()).groupBy(col(label).alias("_label"))
                       .agg(F.count(F.lit(1)).alias("_nc")))
    df_tc = pairs.groupBy("_label", "term").agg(F.count(F.lit(1)).alias("n_docs"))
    return _model(per_class, df_tc, smoothing, min_df)


def _model(per_class: DataFrame, df_tc: DataFrame, smoothing: float, min_df: int) -> DataFrame:
    """The model from documents per class (``_label``, ``_nc``) and per class and term (``n_docs``)."""
    n_total, n_classes = per_class.agg(F.coalesce(F.sum("_nc"), F.lit(0)), F.count(F.lit(1))).first()
    vocab = df_tc.groupBy("term").agg(F.sum("n_docs").alias("_df")).where(F.col("_df") >= min_df).select("term")
    # The model has a row for every class and term, so the classes come along as one array.
    classes = per_class.select(F.collect_list("_label")).scalar()
    grid = vocab.select("term", F.explode(classes).alias("_label"))
    lik = grid.join(df_tc, ["_label", "term"], "left").join(per_class, "_label").select(
        F.col("_label").alias("label"), "term",
        F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"),
        ((F.coalesce("n_docs", F.lit(0)) + smoothing) / (F.col("_nc") + 2 * smoothing)).alias("prob"))
    prior = per_class.select(
        F.col("_label").alias("label"), F.lit(None).cast("string").alias("term"),
        F.col("_nc").cast("long").alias("n_docs"),
        ((F.col("_nc") + smoothing) / F.lit(n_total + smoothing * n_classes)).alias("prob"))
    return prior.unionByName(lik)


def nb_predict(model: DataFrame, docs: DataFrame, id_col: str, tokens: str = "tokens",
               rel_tol: float = 1e-9) -> DataFrame:
    """``(id, prediction)`` for each document: the class with the highest log score.

    score_c = ln prior_c + sum_vocab ln(1 - p_cw) + sum_present ln(p_cw / (1 - p_cw)).
    Unknown words are ignored; a document with no vocabulary word still gets a
    class. Scores within ``rel_tol`` relative are tied and go to the larger label.
    """
    best = _class_scores(model, docs, id_col, tokens)
    return best.select(col(id_col), _winner(rel_tol).alias("prediction"))


def _class_scores(model: DataFrame, docs: DataFrame, id_col: str, tokens: str) -> DataFrame:
    """Per document the highest score, ``_best``, and the score of every class, ``_all``."""
    lik = model.where(F.col("term").isNotNull())
    base = model.where(F.col("term").isNull()).select("label", F.log("prob").alias("_lp")).join(
        lik.groupBy("label").agg(F.sum(F.log(1 - F.col("prob"))).alias("_absent")), "label", "left"
    ).select("label", (F.col("_lp") + F.coalesce("_absent", F.lit(0.0))).alias("_base"))
    classes = base.select(F.collect_list("label")).scalar()
    log_ratio = lik.select("label", "term", F.log(F.col("prob") / (1 - F.col("prob"))).alias("_lr"))
    present = join_model(doc_term_pairs(docs, id_col, tokens), log_ratio, "term") \
        .groupBy(col(id_col), "label").agg(F.sum("_lr").alias("_sum"))
    every = docs.select(col(id_col), F.explode(classes).alias("label"))
    scores = every.join(base, "label").join(present, [id_col, "label"], "left").select(
        col(id_col), "label", (F.col("_base") + F.coalesce("_sum", F.lit(0.0))).alias("score"))
    return scores.groupBy(col(id_col)).agg(
        F.max("score").alias("_best"), F.collect_list(F.struct("score", "label")).alias("_all"))


def _winner(rel_tol: float) -> Column:
    tol = F.lit(rel_tol) * F.abs(F.col("_best"))
    winners = F.filter("_all", lambda s: s["score"] >= F.col("_best") - tol)
    return F.array_max(F.transform(winners, lambda s: s["label"]))


def nb_cross_predict(docs: DataFrame, id_col: str, fold: Column, folds: int, tokens: str = "tokens", label: str = "label",
                     smoothing: float = 0.5, min_df: int = 1, rel_tol: float = 1e-9) -> DataFrame:
    """Score every document by a model fitted on the other folds: ``(id, fold, label, prediction, label_prob)``.

    ``fold`` runs from 0 to ``folds`` - 1. ``label_prob`` is the probability of the document's own label, 0 if its
    model doesn't know that label. Without documents in other folds, ``prediction`` is null. Terms are counted
    once per fold, and each model adds up the counts of the others.
    """
    rows = stored(docs.select(col(id_col), fold.alias("fold"), col(label).alias("label"), col(tokens).alias("tokens")))
    known = rows.where("label is not null")
    per_class = stored(known.groupBy("fold", F.col("label").alias("_label")).agg(F.count(F.lit(1)).alias("_nc")))
    per_term = stored(known.select("fold", F.col("label").alias("_label"), F.explode(F.array_distinct("tokens")).alias("term"))
                      .groupBy("fold", "_label", "term").agg(F.count(F.lit(1)).alias("n_docs")))
    parts = []
    for k in range(folds):
        others = F.col("fold") != k
        model = stored(_model(per_class.where(others).groupBy("_label").agg(F.sum("_nc").alias("_nc")),
                              per_term.where(others).groupBy("_label", "term").agg(F.sum("n_docs").alias("n_docs")),
                              smoothing, min_df))
        parts.append(_class_scores(model, rows.where(F.col("fold") == k), id_col, "tokens"))
    own = F.filter("_all", lambda s: s["label"] == F.col("label"))
    # Scores are far below zero, so they are taken relative to the highest.
    total = F.aggregate("_all", F.lit(0.0), lambda t, s: t + F.exp(s["score"] - F.col("_best")))
    prob = F.exp(F.get(own, F.lit(0))["score"] - F.col("_best")) / total
    return rows.drop("tokens").join(reduce(DataFrame.unionByName, parts), id_col, "left").select(
        col(id_col), "fold", "label", _winner(rel_tol).alias("prediction"), F.coalesce(prob, F.lit(0.0)).alias("label_prob"))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(label, n, n_correct, accuracy)`` per class plus one overall row with a null label."""
    correct = F.count_if(col(label).eqNullSafe(col(prediction)))
    per = df.rollup(col(label).alias("label")).agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n"), correct.alias("n_correct"))
    return per.select("label", "n", "n_correct", (F.col("n_correct") / F.col("n")).alias("accuracy"))
