"""Message jobs against their reference SQL, at sf0.01 and on the odd tables."""

import pytest

from tablescope.plans import posts, posts_sql, streams
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    (posts.first_posts, posts_sql.FIRST_POSTS_SQL),
    (posts.posts_by_position, posts_sql.POSTS_BY_POSITION_SQL),
    (posts.posts_split, posts_sql.POSTS_SPLIT_SQL),
    (posts.dangerous_post_texts, posts_sql.DANGEROUS_POST_TEXTS_SQL),
    (posts.keyword_counts, posts_sql.KEYWORD_COUNTS_SQL),
    (posts.keyword_location_counts, posts_sql.KEYWORD_LOCATION_COUNTS_SQL),
    (posts.keyword_label_counts, posts_sql.KEYWORD_LABEL_COUNTS_SQL),
    (posts.cleaned_texts, posts_sql.CLEANED_TEXTS_SQL),
    (posts.raw_tokens, posts_sql.RAW_TOKENS_SQL),
    (posts.word_lists, posts_sql.WORD_LISTS_SQL),
    (posts.post_vocabulary, posts_sql.POST_VOCABULARY_SQL),
    (posts.post_word_frequencies, posts_sql.POST_WORD_FREQUENCIES_SQL),
    (posts.post_presence_features, posts_sql.POST_PRESENCE_FEATURES_SQL),
    (posts.post_tfidf_model, posts_sql.POST_TFIDF_MODEL_SQL),
    (posts.unlabelled_tfidf, posts_sql.UNLABELLED_TFIDF_SQL),
    (posts.label_centroid_top_terms, posts_sql.LABEL_CENTROID_TOP_TERMS_SQL),
    (posts.nearest_label_centroid, posts_sql.NEAREST_LABEL_CENTROID_SQL),
    (posts.fit_danger_model, posts_sql.DANGER_MODEL_SQL),
    (posts.held_out_predictions, posts_sql.HELD_OUT_PREDICTIONS_SQL),
    (posts.posts_classifier_job, posts_sql.CLASSIFIER_REPORT_SQL),
    (posts.posts_scoring_job, posts_sql.SCORED_UNLABELLED_SQL),
    (streams.streaming_posts_scoring, posts_sql.SCORED_UNLABELLED_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_posts_job_matches_sql(spark, data_dir, sf, job, sql):
    tables = f"{data_dir}/{sf}"
    assert_same_rows(job(spark, tables), duckdb_over(tables), sql)
