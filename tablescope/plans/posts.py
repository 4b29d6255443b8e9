"""Jobs on labelled and unlabelled short messages: text mining, classification, clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope import workspace
from tablescope.functions.labels import label_name
from tablescope.functions.text import clean_text, tokenize, words
from tablescope.operators import classify, cluster, distributions, prepare, spelling, text
from tablescope.operators.joins import join_model
from tablescope.sources.csv import write_result
from tablescope.sources.tables import read_table

# Classifier settings: add-half smoothing, words in at least five training messages.
SMOOTHING = 0.5
MIN_DF = 5
# Labels are reviewed by models that leave out one of so many parts.
REVIEW_FOLDS = 5


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def unlabelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "unlabelled_posts")


def first_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten labelled messages with the smallest ids."""
    return distributions.head(posts(spark, tables_dir), 10, ["post_id"])


def posts_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled and unlabelled messages paired by position in id order."""
    left = posts(spark, tables_dir).select(F.col("post_id").alias("left_post_id"))
    right = unlabelled(spark, tables_dir).select(F.col("post_id").alias("right_post_id"))
    return prepare.zip_by_position(left, right, "left_post_id", "right_post_id") \
        .select("position", "left_post_id", "right_post_id")


def posts_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test assignment of every labelled message, about 30% test, from its id."""
    return prepare.split_random(posts(spark, tables_dir).select("post_id"), "post_id")


def dangerous_post_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and text of the messages labelled 1."""
    return prepare.filter_by_label(posts(spark, tables_dir), "target", 1, ["post_id", "text"])


def keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per keyword, missing keyword as its own group."""
    return distributions.group_count(posts(spark, tables_dir), "keyword")


def keyword_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency tables of keyword and location."""
    return distributions.value_counts(posts(spark, tables_dir), ["keyword", "location"])


def keyword_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-count of keyword against label."""
    return distributions.pair_counts(posts(spark, tables_dir), "keyword", "target")


def cleaned_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message text reduced to ASCII letters and spaces."""
    return posts(spark, tables_dir).select("post_id", clean_text(F.col("text")).alias("clean"))


def raw_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """White-space-separated tokens of each raw message."""
    return posts(spark, tables_dir).select("post_id", tokenize(F.col("text")).alias("tokens"))


def word_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word list and label of each labelled message."""
    return text.labelled_tokens(posts(spark, tables_dir), "post_id", "text", "target")


def post_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word with the number of messages containing it."""
    return text.vocabulary(word_lists(spark, tables_dir), "post_id")


def post_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 200 most frequent words, the weights behind a word cloud."""
    return text.word_frequencies(word_lists(spark, tables_dir), k=200)


def post_presence_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary words (in at least five messages) present in each message."""
    docs = word_lists(spark, tables_dir)
    vocab = text.vocabulary(docs, "post_id", min_df=MIN_DF)
    return text.presence_features(docs, vocab, "post_id")


# Naive Bayes ---------------------------------------------------------------------

def _split_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = word_lists(spark, tables_dir)
    return prepare.split_random(docs, "post_id")


def fit_danger_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes priors and likelihoods fitted on the training split."""
    train = _split_docs(spark, tables_dir).where(F.col("split") == "train")
    return classify.nb_fit(train, "post_id", smoothing=SMOOTHING, min_df=MIN_DF)


def _stored_model(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Fit once and store the model, so every scoring pass reads the same small table."""
    write_result(fit_danger_model(spark, tables_dir), f"{out}/model")
    return spark.read.parquet(f"{out}/model")


def held_out_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class of each test-split message, beside its label."""
    model = workspace.stored(fit_danger_model(spark, tables_dir))
    test = _split_docs(spark, tables_dir).where(F.col("split") == "test")
    pred = classify.nb_predict(model, test, "post_id")
    return test.select("post_id", "label").join(pred, "post_id")


def posts_classifier_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on the 70% training split, score the 30% test split, report accuracy per class and overall."""
    out = out_dir or workspace.fresh_dir(spark, "classifier")
    model = _stored_model(spark, tables_dir, out)
    test = _split_docs(spark, tables_dir).where(F.col("split") == "test")
    scored = test.select("post_id", "label").join(classify.nb_predict(model, test, "post_id"), "post_id")
    return classify.classification_report(scored)


def label_review_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every labelled message scored by a classifier that learned from the other four fifths of them.

    Saves ``<out>/doubtful``: messages whose prediction contradicts their label, with text, the least likely label first.
    """
    out = out_dir or workspace.fresh_dir(spark, "label-review")
    fold = prepare.hash_bucket(F.col("post_id"), buckets=REVIEW_FOLDS)
    scored = workspace.stored(classify.nb_cross_predict(word_lists(spark, tables_dir), "post_id", fold, REVIEW_FOLDS,
                                                        smoothing=SMOOTHING, min_df=MIN_DF))
    doubtful = scored.filter("prediction <> label").join(posts(spark, tables_dir).select("post_id", "text"), "post_id")
    write_result(doubtful.orderBy("label_prob", "post_id"), f"{out}/doubtful")
    return scored


def score_unlabelled(model: DataFrame, messages: DataFrame) -> DataFrame:
    """``(post_id, prediction, label_name)`` for messages ``(post_id, text)``."""
    docs = messages.select("post_id", words(F.col("text")).alias("tokens"))
    pred = classify.nb_predict(model, docs, "post_id")
    return pred.select("post_id", F.col("prediction").cast("int").alias("prediction"),
                       label_name(F.col("prediction")).alias("label_name"))


def posts_scoring_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every unlabelled message with the model fitted once; saves ``<out>/scored``."""
    out = out_dir or workspace.fresh_dir(spark, "scoring")
    model = _stored_model(spark, tables_dir, out)
    write_result(score_unlabelled(model, unlabelled(spark, tables_dir)), f"{out}/scored")
    return spark.read.parquet(f"{out}/scored")


# TF-IDF and clustering -------------------------------------------------------------

def _terms(df: DataFrame) -> DataFrame:
    return text.document_terms(df, "post_id", "text")


def post_tfidf_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed IDF of the terms of the labelled messages, English stop words removed."""
    return text.tfidf_fit(_terms(posts(spark, tables_dir)), "post_id")


def _stored_tfidf_model(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """The IDF model computed once (one row per term) and reused by every branch of a job."""
    docs = _terms(posts(spark, tables_dir)) if docs is None else docs
    return workspace.stored(text.tfidf_fit(docs, "post_id"))


def _stored_post_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms of every labelled message, extracted once per job."""
    return workspace.stored(_terms(posts(spark, tables_dir)))


def unlabelled_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-length TF-IDF weights of the unlabelled messages' known terms."""
    model = _stored_tfidf_model(spark, tables_dir)
    return text.tfidf_transform(model, _terms(unlabelled(spark, tables_dir)), "post_id")


def _label_centroids(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Per-label mean TF-IDF centroids, and the model they were computed with."""
    p = posts(spark, tables_dir)
    docs = _stored_post_terms(spark, tables_dir)
    model = _stored_tfidf_model(spark, tables_dir, docs)
    weights = text.tfidf_transform(model, docs, "post_id")
    centroids = cluster.mean_centroids(weights, p.select("post_id", "target"), "post_id", "target")
    return workspace.stored(centroids), model


def label_centroid_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten heaviest terms of the mean TF-IDF vector of each label."""
    return cluster.cluster_top_terms(_label_centroids(spark, tables_dir)[0], 10)


def nearest_label_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest per-label mean TF-IDF centroid of each unlabelled message, with the distance."""
    centroids, model = _label_centroids(spark, tables_dir)
    u = unlabelled(spark, tables_dir)
    weights = text.tfidf_transform(model, _terms(u), "post_id")
    return cluster.assign_cluster(centroids, weights, u, "post_id")


def fit_post_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two k-means centroids of the labelled messages' TF-IDF vectors, converged."""
    return _post_clusters(spark, tables_dir)[0]


def _post_clusters(spark: SparkSession, tables_dir: str, *seeds: int) -> tuple[DataFrame, ...]:
    """Centroids of the first seed, each labelled message's cluster for every seed, and the IDF model."""
    docs = _stored_post_terms(spark, tables_dir)
    model = _stored_tfidf_model(spark, tables_dir, docs)
    ready = cluster.KMeans(text.tfidf_transform(model, docs, "post_id"), docs, "post_id", k=2)
    fits = [ready.fit(max_iter=100, seed=s) for s in seeds or (42,)]
    return fits[0][0], *[assigned for _, assigned in fits], model


def cluster_assignment_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled message's cluster in two k-means runs from different starts, and the share that agrees."""
    _, a, b, _ = _post_clusters(spark, tables_dir, 42, 43)
    both = workspace.stored(a.withColumnRenamed("cluster", "cluster_a").join(b.withColumnRenamed("cluster", "cluster_b"), "post_id"))
    same = both.agg((F.count_if(F.col("cluster_a") == F.col("cluster_b")) / F.count(F.lit(1))).alias("share")).first()["share"]
    swap = same is not None and same < 0.5  # the second run's clusters may be the same under the other numbers
    return both.select("post_id", "cluster_a", (1 - F.col("cluster_b") if swap else F.col("cluster_b")).alias("cluster_b"),
                       F.lit(1 - same if swap else same).cast("double").alias("share"))


def posts_clustering_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cluster labelled messages in two, save each cluster's ten heaviest terms, assign unseen messages.

    Saves ``<out>/centroids`` and ``<out>/top_terms``; returns the assignment of
    each unlabelled message ``(post_id, cluster, distance)``.
    """
    out = out_dir or workspace.fresh_dir(spark, "clustering")
    fitted, _, model = _post_clusters(spark, tables_dir)
    write_result(fitted, f"{out}/centroids")
    centroids = spark.read.parquet(f"{out}/centroids")
    write_result(cluster.cluster_top_terms(centroids, 10), f"{out}/top_terms")
    u = unlabelled(spark, tables_dir)
    weights = text.tfidf_transform(model, _terms(u), "post_id")
    return cluster.assign_cluster(centroids, weights, u, "post_id")


def place_name(location):
    """A free-text location's first part in lower case, letters and digits only; null if nothing remains."""
    plain = F.lower(F.regexp_replace(F.substring_index(location, ",", 1), r"[^\p{L}\p{M}\p{Nd}]+", " "))
    return F.nullif(F.trim(plain), F.lit(""))


def emergency_places_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled messages per place, and how many of them report an emergency by the trained classifier."""
    messages = unlabelled(spark, tables_dir)
    scored = score_unlabelled(workspace.stored(fit_danger_model(spark, tables_dir)), messages)
    dangerous = F.count_if(F.col("prediction") == 1)
    return (messages.select("post_id", place_name(F.col("location")).alias("place")).join(scored, "post_id")
            .groupBy("place").agg(F.count(F.lit(1)).alias("n_posts"), dangerous.alias("n_dangerous"),
                                  (dangerous / F.count(F.lit(1))).alias("share")))


def place_spelling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place of labelled and unlabelled messages with its number of messages and the place it may be a misspelling of."""
    place = place_name(F.col("location")).alias("name")
    places = posts(spark, tables_dir).select(place).union(unlabelled(spark, tables_dir).select(place))
    counted = workspace.stored(places.filter("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("n")))
    return spelling.likely_names(counted).select(F.col("name").alias("place"), F.col("n").alias("n_posts"),
                                                 F.col("likely").alias("likely_place"))


def duplicate_posts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Messages whose text, but for case and white space, also occurs under another label.

    Saves ``<out>/summary``: how many messages have a repeated text, how many of these are contradicted, and the share.
    """
    out = out_dir or workspace.fresh_dir(spark, "duplicate-posts")
    rows = posts(spark, tables_dir).select("post_id", "target", "text", F.concat_ws(" ", tokenize(F.lower("text"))).alias("same"))
    counts = rows.groupBy("same", "target").agg(F.count(F.lit(1)).alias("n"), F.min("post_id").alias("first"))
    # One entry per label.
    texts = workspace.stored(counts.groupBy("same").agg(F.collect_list(F.struct("target", "n")).alias("labels"), F.sum("n").alias("total"),
                                                        F.min("first").alias("first_post_id")).filter("total > 1"))
    contradicted = F.coalesce(F.sum(F.when(F.size("labels") > 1, F.col("total"))), F.lit(0))
    write_result(texts.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("n_repeated"), contradicted.alias("n_contradicted"))
                 .withColumn("share", F.try_divide("n_contradicted", "n_repeated")), f"{out}/summary")
    n_same = F.filter("labels", lambda x: x["target"].eqNullSafe(F.col("target")))[0]["n"]
    return (join_model(rows, texts.filter(F.size("labels") > 1), "same")
            .select("post_id", "target", "text", "first_post_id", n_same.alias("n_same"), (F.col("total") - n_same).alias("n_other")))
