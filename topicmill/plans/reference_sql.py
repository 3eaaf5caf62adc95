r"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes one job's result from the raw tables registered as
views under their names (posts, newsgroups, stop_terms, runs, deployments,
requests, vector_requests).  They are independent statements of what the
jobs return, used to test the Spark implementations.

Lower-casing note: DuckDB's ``lower`` uses simple case mapping.  The
tokenizer lower-cases with full Unicode case mapping, which differs in
exactly two places: capital I with dot above becomes 'i' plus a combining
dot, and a final capital sigma becomes the final small sigma.  The SQL
applies those two mappings before ``lower``.
"""

from __future__ import annotations


def _trim_lower(col: str) -> str:
    return rf"regexp_replace(lower({col}), '^\s+|\s+$', '', 'g')"


def _full_lower(col: str) -> str:
    return (rf"lower(regexp_replace(regexp_replace(coalesce({col}, ''), 'İ', 'i̇', 'g'), "
            rf"'(\p{{L}})Σ(\P{{L}}|$)', '\1ς\2', 'g'))")


TOKEN_REGEX = r"'[\p{L}\p{N}_]{2,}'"

CORPUS_CTE = rf"""
dedup AS (SELECT DISTINCT ON (doc_id) * FROM posts ORDER BY doc_id),
corpus AS (
  SELECT doc_id, message_id, split, {_trim_lower('newsgroup')} AS label,
         posted_at, ingested_at, text
  FROM dedup
  WHERE newsgroup IS NOT NULL
    AND {_trim_lower('newsgroup')} IN (SELECT newsgroup FROM newsgroups WHERE newsgroup IS NOT NULL)
    AND text IS NOT NULL AND NOT regexp_matches(text, '^\s*$')
),
stoplist AS (
  SELECT coalesce(list(DISTINCT {_trim_lower('term')}), []) AS words
  FROM stop_terms WHERE list_name = 'english'
)"""


def feature_ctes(p: str, docs: str, min_df: int = 2, max_df: float = 0.5, max_features: int = 10000) -> str:
    """CTEs {p}_tokens, {p}_tf, {p}_n, {p}_stats, {p}_pruned, {p}_vocab, {p}_tfidf over ``docs``."""
    return rf"""
{p}_tokens AS (
  SELECT d.doc_id, list_filter(regexp_extract_all({_full_lower('d.text')}, {TOKEN_REGEX}),
                               lambda t: NOT list_contains(s.words, t)) AS tokens
  FROM {docs} d, stoplist s
),
{p}_tf AS (
  SELECT doc_id, term, count(*)::BIGINT AS tf
  FROM (SELECT doc_id, unnest(tokens) AS term FROM {p}_tokens) GROUP BY doc_id, term
),
{p}_n AS (SELECT count(*)::DOUBLE AS n FROM {docs}),
{p}_stats AS (SELECT term, count(*)::BIGINT AS df, sum(tf)::BIGINT AS cf FROM {p}_tf GROUP BY term),
{p}_pruned AS (
  SELECT s.* FROM {p}_stats s, {p}_n WHERE s.df >= {min_df} AND s.df <= {max_df} * {p}_n.n
),
{p}_vocab AS (
  SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_idx, df, cf,
         ln((1 + {p}_n.n) / (1 + df)) + 1 AS idf
  FROM (SELECT * FROM {p}_pruned ORDER BY cf DESC, term LIMIT {max_features}), {p}_n
),
{p}_raw AS (
  SELECT t.doc_id, v.term_idx, v.term, t.tf * v.idf AS w FROM {p}_tf t JOIN {p}_vocab v USING (term)
),
{p}_tfidf AS (
  SELECT doc_id, term_idx, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM {p}_raw
)"""


def frozen_ctes(p: str, docs: str, vocab: str) -> str:
    """CTEs {p}_tokens, {p}_tf, {p}_tfidf: ``docs`` weighted with a frozen vocabulary."""
    return rf"""
{p}_tokens AS (
  SELECT d.doc_id, list_filter(regexp_extract_all({_full_lower('d.text')}, {TOKEN_REGEX}),
                               lambda t: NOT list_contains(s.words, t)) AS tokens
  FROM {docs} d, stoplist s
),
{p}_tf AS (
  SELECT doc_id, term, count(*)::BIGINT AS tf
  FROM (SELECT doc_id, unnest(tokens) AS term FROM {p}_tokens) GROUP BY doc_id, term
),
{p}_raw AS (
  SELECT t.doc_id, v.term_idx, v.term, t.tf * v.idf AS w FROM {p}_tf t JOIN {vocab} v USING (term)
),
{p}_tfidf AS (
  SELECT doc_id, term_idx, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM {p}_raw
)"""


def centroid_ctes(p: str, docs: str, tfidf: str) -> str:
    """CTEs {p}_labels, {p}_doc_labels, {p}_sizes, {p}_centroids (label means)."""
    return rf"""
{p}_labels AS (
  SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS label_id
  FROM (SELECT DISTINCT label FROM {docs})
),
{p}_doc_labels AS (SELECT d.doc_id, l.label, l.label_id FROM {docs} d JOIN {p}_labels l USING (label)),
{p}_sizes AS (SELECT label_id, count(*)::DOUBLE AS n FROM {p}_doc_labels GROUP BY label_id),
{p}_centroids AS (
  SELECT d.label_id AS cluster, t.term_idx, t.term, sum(t.weight) / s.n AS weight
  FROM {tfidf} t JOIN {p}_doc_labels d USING (doc_id) JOIN {p}_sizes s USING (label_id)
  GROUP BY d.label_id, t.term_idx, t.term, s.n
)"""


def nearest_ctes(p: str, docs: str, tfidf: str, centres: str, clusters: str) -> str:
    """CTE {p}_nearest (doc_id, cluster, sq_distance): nearest centre, ties low."""
    return rf"""
{p}_xx AS (
  SELECT d.doc_id, coalesce(sum(t.weight * t.weight), 0) AS xx
  FROM {docs} d LEFT JOIN {tfidf} t USING (doc_id) GROUP BY d.doc_id
),
{p}_cc AS (
  SELECT k.cluster, coalesce(sum(c.weight * c.weight), 0) AS cc
  FROM {clusters} k LEFT JOIN {centres} c USING (cluster) GROUP BY k.cluster
),
{p}_dots AS (
  SELECT t.doc_id, c.cluster, sum(t.weight * c.weight) AS dot
  FROM {tfidf} t JOIN {centres} c USING (term_idx) GROUP BY t.doc_id, c.cluster
),
{p}_nearest AS (
  SELECT x.doc_id, k.cluster, greatest(x.xx - 2 * coalesce(d.dot, 0) + k.cc, 0) AS sq_distance
  FROM {p}_xx x CROSS JOIN {p}_cc k
  LEFT JOIN {p}_dots d ON d.doc_id = x.doc_id AND d.cluster = k.cluster
  QUALIFY row_number() OVER (PARTITION BY x.doc_id ORDER BY sq_distance, k.cluster) = 1
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip().rstrip(",") for c in ctes) + "\n"


BASE = _with(CORPUS_CTE, feature_ctes("f", "corpus"), centroid_ctes("g", "corpus", "f_tfidf"))

INGESTED_CORPUS_SQL = BASE + "SELECT * FROM corpus"

UNION_SPLITS_SQL = BASE + """
SELECT doc_id, split, label FROM corpus WHERE split = 'train'
UNION ALL SELECT doc_id, split, label FROM corpus WHERE split = 'test'"""

ALL_CATEGORIES_SQL = BASE + "SELECT doc_id, label FROM corpus"

ENCODED_LABELS_SQL = BASE + "SELECT doc_id, label, label_id FROM g_doc_labels"

HASH_POSITIONS_SQL = BASE + """
SELECT doc_id, (row_number() OVER (ORDER BY md5('42:' || doc_id::VARCHAR), doc_id) - 1)::BIGINT AS position
FROM corpus"""

CORPUS_PROFILE_SQL = BASE + """
SELECT count(*)::BIGINT AS n_docs,
       count(*) FILTER (WHERE split = 'train')::BIGINT AS n_train,
       count(*) FILTER (WHERE split = 'test')::BIGINT AS n_test,
       count(DISTINCT label)::INT AS n_labels,
       list_sort(list(DISTINCT label)) AS labels,
       count(DISTINCT text)::BIGINT AS n_distinct_texts
FROM corpus"""

DUPLICATE_TEXTS_SQL = BASE + """
SELECT min(doc_id) AS first_doc_id, count(*)::BIGINT AS n_docs, list(doc_id ORDER BY doc_id) AS doc_ids,
       count(DISTINCT label)::INT AS n_labels
FROM corpus GROUP BY text HAVING count(*) >= 2"""

CROSS_POSTS_SQL = BASE + """
SELECT message_id, count(DISTINCT doc_id)::BIGINT AS n_docs, list_sort(list(DISTINCT label)) AS groups,
       min(doc_id) AS first_doc_id
FROM corpus GROUP BY message_id HAVING count(DISTINCT doc_id) >= 2"""

LATE_POSTS_SQL = """
WITH dedup AS (SELECT DISTINCT ON (doc_id) * FROM posts ORDER BY doc_id),
lags AS (
  SELECT CAST(timezone('UTC', posted_at) AS DATE) AS day,
         (epoch_us(ingested_at) - epoch_us(posted_at)) / 1e6 AS lag_s
  FROM dedup WHERE posted_at IS NOT NULL
)
SELECT day, count(*)::BIGINT AS n_posts,
       count(*) FILTER (WHERE lag_s > 3600)::BIGINT AS n_late_1h,
       count(*) FILTER (WHERE lag_s > 86400)::BIGINT AS n_late_1d,
       count(*) FILTER (WHERE lag_s > 7 * 86400)::BIGINT AS n_late_7d,
       floor(max(lag_s))::BIGINT AS max_lag_s
FROM lags GROUP BY day"""

CLEAN_STOP_LISTS_SQL = rf"""
SELECT list_name, {_trim_lower('term')} AS term, count(*)::BIGINT AS n_entries
FROM stop_terms WHERE {_trim_lower('term')} <> ''
GROUP BY list_name, {_trim_lower('term')}"""

POST_TOKENS_SQL = BASE + rf"""
SELECT doc_id, regexp_extract_all({_full_lower('text')}, {TOKEN_REGEX}) AS tokens FROM corpus"""

TOKENS_WITHOUT_STOP_WORDS_SQL = BASE + "SELECT doc_id, tokens FROM f_tokens"

TERM_COUNTS_SQL = BASE + "SELECT doc_id, term, tf FROM f_tf"

TERM_STATISTICS_SQL = BASE + "SELECT term, df, cf FROM f_stats"

PRUNED_TERMS_SQL = BASE + "SELECT term, df, cf FROM f_pruned"

VOCABULARY_SQL = BASE + "SELECT term, term_idx, df, cf FROM f_vocab"

IDF_WEIGHTS_SQL = BASE + "SELECT term_idx, term, idf FROM f_vocab"

TFIDF_VECTORS_SQL = BASE + "SELECT doc_id, term_idx, term, weight FROM f_tfidf"

FEATURE_SHAPE_SQL = BASE + """
SELECT (SELECT count(*) FROM corpus)::BIGINT AS n_samples,
       (SELECT count(*) FROM f_vocab)::INT AS n_features,
       (SELECT count(*) FROM f_tfidf)::BIGINT AS n_nonzero,
       (SELECT count(*) FROM corpus WHERE doc_id NOT IN (SELECT doc_id FROM f_tfidf))::BIGINT AS n_empty"""

_TRAIN_TEST = _with(
    CORPUS_CTE,
    "train AS (SELECT * FROM corpus WHERE split = 'train')",
    "test AS (SELECT * FROM corpus WHERE split = 'test')",
    feature_ctes("tr", "train"),
    frozen_ctes("te", "test", "tr_vocab"),
    centroid_ctes("g", "train", "tr_tfidf"),
)

FROZEN_TFIDF_SQL = _TRAIN_TEST + "SELECT doc_id, term_idx, term, weight FROM te_tfidf"

VOCABULARY_COVERAGE_SQL = _TRAIN_TEST + """
SELECT t.doc_id,
       coalesce(sum(f.tf), 0)::BIGINT AS n_tokens,
       coalesce(sum(f.tf) FILTER (WHERE v.term IS NOT NULL), 0)::BIGINT AS n_known,
       CASE WHEN coalesce(sum(f.tf), 0) > 0
            THEN coalesce(sum(f.tf) FILTER (WHERE v.term IS NOT NULL), 0) / sum(f.tf) END AS coverage
FROM test t LEFT JOIN te_tf f USING (doc_id) LEFT JOIN tr_vocab v ON v.term = f.term
GROUP BY t.doc_id"""

CENTROID_CLASSIFIER_SQL = _TRAIN_TEST.rstrip() + "," + nearest_ctes(
    "n", "test", "te_tfidf", "g_centroids", "(SELECT label_id AS cluster FROM g_labels)").strip() + """
SELECT t.label, count(*)::BIGINT AS n_test,
       count(*) FILTER (WHERE l.label = t.label)::BIGINT AS n_correct,
       count(*) FILTER (WHERE l.label = t.label) / count(*) AS recall
FROM test t JOIN n_nearest n USING (doc_id) JOIN g_labels l ON l.label_id = n.cluster
GROUP BY t.label"""

LABEL_CENTROIDS_SQL = BASE + "SELECT cluster, term_idx, term, weight FROM g_centroids WHERE weight <> 0"

_NEAREST_LABEL = BASE.rstrip() + "," + nearest_ctes(
    "n", "corpus", "f_tfidf", "g_centroids", "(SELECT label_id AS cluster FROM g_labels)").strip() + "\n"

NEAREST_LABEL_CENTROID_SQL = _NEAREST_LABEL + "SELECT doc_id, cluster, sq_distance FROM n_nearest"

_TOP_TERMS = BASE.rstrip() + """,
grid AS (
  SELECT l.label_id AS cluster, l.label, v.term, coalesce(c.weight, 0) AS weight
  FROM g_labels l CROSS JOIN f_vocab v
  LEFT JOIN g_centroids c ON c.cluster = l.label_id AND c.term_idx = v.term_idx
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY round(weight, 12) DESC, term) AS rk FROM grid
),
tops AS (
  SELECT cluster, label, string_agg(term, ' ' ORDER BY rk) AS top_terms FROM ranked WHERE rk <= 10
  GROUP BY cluster, label
)
"""

LABEL_CENTROID_TOP_TERMS_SQL = _TOP_TERMS + """
SELECT cluster, printf('Cluster %02d', cluster) AS name, top_terms FROM tops"""

NEWSGROUP_TOP_TERMS_SQL = _TOP_TERMS + """
SELECT t.label, s.n::BIGINT AS n_docs, t.top_terms FROM tops t JOIN g_sizes s ON s.label_id = t.cluster"""

CORPUS_FILES_SQL = BASE + "SELECT doc_id, split, label, text FROM corpus"

# --- requests ---------------------------------------------------------------

_OUTCOME = rf"""
CASE WHEN body IS NULL THEN 'null_body'
     WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'bad_json'
     WHEN json_type(body, '$.instances') IS NULL OR json_type(body, '$.instances') <> 'ARRAY'
       THEN 'no_instances'
     WHEN coalesce(list_bool_or(list_transform(json_extract(body, '$.instances[*]'),
            lambda x: NOT (json_type(x) = 'ARRAY' AND json_array_length(x) = 1
                      AND coalesce(json_type(x, '$[0]') = 'VARCHAR', false)))), false)
       THEN 'bad_instance'
     WHEN json_array_length(body, '$.instances') = 0 THEN 'empty'
     ELSE 'ok' END"""

REQUESTS_CTE = rf"""
WITH reqs AS (
  SELECT r.*, {_trim_lower('r.model_name')} AS model_key,
         {_OUTCOME} AS outcome
  FROM (SELECT DISTINCT ON (request_id) * FROM requests ORDER BY request_id) r
),
counted AS (
  SELECT *, CASE WHEN outcome = 'ok' THEN json_array_length(body, '$.instances') ELSE 0 END AS n_inst,
         outcome IN ('null_body', 'bad_json', 'no_instances', 'bad_instance') AS failed
  FROM reqs
),
routed AS (
  SELECT c.*, d.deployment_id, d.run_id, d.predictor_only
  FROM counted c LEFT JOIN deployments d
    ON c.model_key = {_trim_lower('d.model_name')}
   AND d.deployed_at <= c.received_at AND (d.retired_at IS NULL OR c.received_at < d.retired_at)
)
"""

REQUEST_ROUTES_SQL = REQUESTS_CTE + "SELECT request_id, deployment_id, run_id, predictor_only FROM routed"

REQUEST_OUTCOME_COUNTS_SQL = REQUESTS_CTE + """
SELECT model_key AS model_name, outcome, count(*)::BIGINT AS n_requests FROM counted GROUP BY model_key, outcome"""

DAILY_REQUEST_TRAFFIC_SQL = REQUESTS_CTE + """
SELECT model_key AS model_name, CAST(timezone('UTC', received_at) AS DATE) AS day,
       count(*)::BIGINT AS n_requests, sum(n_inst)::BIGINT AS n_instances,
       count(*) FILTER (WHERE failed)::BIGINT AS n_failed
FROM counted GROUP BY 1, 2"""

DEPLOYMENT_TRAFFIC_SQL = REQUESTS_CTE + """
SELECT d.deployment_id, d.model_name, d.run_id,
       count(r.request_id)::BIGINT AS n_requests,
       coalesce(sum(r.n_inst), 0)::BIGINT AS n_instances,
       count(r.request_id) FILTER (WHERE r.failed)::BIGINT AS n_failed
FROM deployments d LEFT JOIN routed r USING (deployment_id)
GROUP BY d.deployment_id, d.model_name, d.run_id"""
