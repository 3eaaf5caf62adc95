"""Each job against its reference SQL, on the smallest tables."""

import pytest

from tests.sqlcheck import compare, duck
from topicmill.plans import cluster_jobs, corpus_jobs, feature_jobs, reference_sql, serving_jobs

CASES = [
    (corpus_jobs.ingest_posts, reference_sql.INGESTED_CORPUS_SQL),
    (corpus_jobs.upsert_posts, reference_sql.INGESTED_CORPUS_SQL),
    (corpus_jobs.union_splits, reference_sql.UNION_SPLITS_SQL),
    (corpus_jobs.filter_categories, reference_sql.ALL_CATEGORIES_SQL),
    (corpus_jobs.encode_labels, reference_sql.ENCODED_LABELS_SQL),
    (corpus_jobs.hash_shuffle, reference_sql.HASH_POSITIONS_SQL),
    (corpus_jobs.corpus_profile, reference_sql.CORPUS_PROFILE_SQL),
    (corpus_jobs.duplicate_text_groups, reference_sql.DUPLICATE_TEXTS_SQL),
    (corpus_jobs.cross_posted_messages, reference_sql.CROSS_POSTS_SQL),
    (corpus_jobs.late_post_report, reference_sql.LATE_POSTS_SQL),
    (corpus_jobs.stop_list_clean, reference_sql.CLEAN_STOP_LISTS_SQL),
    (feature_jobs.tokenize_posts, reference_sql.POST_TOKENS_SQL),
    (feature_jobs.drop_stop_words, reference_sql.TOKENS_WITHOUT_STOP_WORDS_SQL),
    (feature_jobs.term_counts, reference_sql.TERM_COUNTS_SQL),
    (feature_jobs.term_statistics, reference_sql.TERM_STATISTICS_SQL),
    (feature_jobs.prune_terms, reference_sql.PRUNED_TERMS_SQL),
    (feature_jobs.build_vocabulary, reference_sql.VOCABULARY_SQL),
    (feature_jobs.idf_weights, reference_sql.IDF_WEIGHTS_SQL),
    (feature_jobs.tfidf_vectors, reference_sql.TFIDF_VECTORS_SQL),
    (feature_jobs.feature_matrix_shape, reference_sql.FEATURE_SHAPE_SQL),
    (feature_jobs.tfidf_apply_frozen, reference_sql.FROZEN_TFIDF_SQL),
    (feature_jobs.vocabulary_coverage, reference_sql.VOCABULARY_COVERAGE_SQL),
    (cluster_jobs.centroid_classifier_eval, reference_sql.CENTROID_CLASSIFIER_SQL),
    (cluster_jobs.label_centroids, reference_sql.LABEL_CENTROIDS_SQL),
    (cluster_jobs.nearest_centre, reference_sql.NEAREST_LABEL_CENTROID_SQL),
    (cluster_jobs.cluster_top_terms, reference_sql.LABEL_CENTROID_TOP_TERMS_SQL),
    (cluster_jobs.newsgroup_top_terms, reference_sql.NEWSGROUP_TOP_TERMS_SQL),
    (serving_jobs.route_requests_to_deployment, reference_sql.REQUEST_ROUTES_SQL),
    (serving_jobs.request_outcomes, reference_sql.REQUEST_OUTCOME_COUNTS_SQL),
    (serving_jobs.requests_per_model_daily, reference_sql.DAILY_REQUEST_TRAFFIC_SQL),
    (serving_jobs.deployment_traffic, reference_sql.DEPLOYMENT_TRAFFIC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, small_dir, job, sql):
    ok, msg = compare(job(spark, small_dir), duck(small_dir), sql)
    assert ok, msg


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    ok, msg = compare(job(spark, odd_dir), duck(odd_dir), sql)
    assert ok, msg
