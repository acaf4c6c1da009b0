"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names (``review_feed``, ``rec_requests``, ``product_vectors``,
``user_factors``, ``ncf_user_emb``, ``ncf_product_emb``, ``ncf_head``).  The
queries are written the direct way (global windows, all-pairs joins), which
is fine on test-sized tables and independent of the Spark plans they check.
"""

from __future__ import annotations

import re

# Shared building blocks, composed into one WITH clause per query.
_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR lower({_strip(c)}) IN ('', 'nan', 'na', 'n/a', 'null', 'none'))"


def _num(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, {_DEC}) THEN TRY_CAST({c} AS DOUBLE) END)"


def _rating_count(c: str) -> str:
    t = f"regexp_replace({c}, '[,\\s]', '', 'g')"
    body = f"regexp_replace({t}, '[Kk]$', '')"
    return (f"(CASE WHEN {_missing(c)} OR {t} = '' THEN NULL "
            f"WHEN regexp_matches({t}, '[Kk]$') THEN {_num(body)} * 1000.0 ELSE {_num(t)} END)")


def _text(c: str) -> str:
    return f"(CASE WHEN {_missing(c)} THEN '' ELSE {c} END)"


def _r6(x: str) -> str:
    return f"(floor(({x}) * 1e6 + 0.5) / 1e6)"


CTE = {
    "latest": """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC, batch_id DESC) AS _rn
  FROM review_feed) WHERE _rn = 1""",
    "clean": f"""
SELECT review_id, user_id, product_id, {_num(_strip('rating'))} AS rating,
       {_rating_count('rating_count')} AS rating_count,
       {_text('review_content')} AS review_content, {_text('product_name')} AS product_name,
       {_text('category')} AS category, review_ts, ingested_at
FROM latest
WHERE NOT {_missing('user_id')} AND NOT contains(user_id, ',')
  AND NOT {_missing('rating')} AND {_num(_strip('rating'))} IS NOT NULL AND isfinite({_num(_strip('rating'))})""",
    "hashed": "SELECT *, md5('42|' || review_id) AS h FROM clean",
    "strat": """
SELECT review_id, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY h)
         <= least(count(*) OVER (PARTITION BY user_id) - 1,
                  floor(0.2 * count(*) OVER (PARTITION BY user_id) + 0.5)) AS is_test
FROM hashed""",
    "rnd": """
SELECT review_id, user_id, row_number() OVER (ORDER BY h) <= ceil(0.2 * count(*) OVER ()) AS is_test
FROM hashed""",
    "split": """
SELECT * FROM strat WHERE (SELECT count(DISTINCT user_id) FROM clean) > 100
UNION ALL SELECT * FROM rnd WHERE (SELECT count(DISTINCT user_id) FROM clean) <= 100""",
    "train": "SELECT c.* FROM clean c JOIN split s USING (review_id) WHERE NOT s.is_test",
    "test": "SELECT c.* FROM clean c JOIN split s USING (review_id) WHERE s.is_test",
    "catalog": """
SELECT product_id, arg_min(product_name, review_id) AS product_name,
       arg_min(category, review_id) AS category, avg(rating) AS avg_rating
FROM train GROUP BY product_id""",
    "inter": "SELECT user_id, product_id, avg(rating) AS rating FROM train GROUP BY user_id, product_id",
    "pool": f"""
SELECT * FROM (SELECT row_number() OVER (ORDER BY {_r6('avg_rating')} DESC, product_id) AS rank,
                      product_id, avg_rating FROM catalog) WHERE rank <= 500""",
    "req_users": "SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL",
    "sample": """
SELECT user_id, product_id FROM (
  SELECT u.user_id, p.product_id,
         row_number() OVER (PARTITION BY u.user_id ORDER BY md5('42|' || u.user_id || '|' || p.product_id)) AS r
  FROM req_users u CROSS JOIN pool p) WHERE r <= 50""",
    "cands": """
SELECT s.user_id, s.product_id FROM sample s
WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = s.user_id AND t.product_id = s.product_id)""",
    "best_row": """
SELECT user_id, product_id FROM (
  SELECT user_id, product_id, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, product_id) AS r
  FROM train) WHERE r = 1""",
    "anchor": """
SELECT u.user_id, coalesce(b.product_id, (SELECT product_id FROM pool WHERE rank = 1)) AS anchor_id,
       CASE WHEN b.product_id IS NULL THEN 'top_rated' ELSE 'history' END AS source
FROM req_users u LEFT JOIN best_row b USING (user_id)""",
    "vstatus": """
SELECT c.product_id,
       CASE WHEN v.product_id IS NULL THEN 'missing' WHEN v.vector IS NULL THEN 'null'
            WHEN len(list_filter(v.vector, lambda x: x <> 0)) = 0 THEN 'zero'
            WHEN len(v.vector) <> 64 THEN 'bad_length' ELSE 'ok' END AS status,
       CAST(v.vector AS DOUBLE[]) AS vector
FROM catalog c LEFT JOIN product_vectors v USING (product_id)""",
    "uvec": """
SELECT product_id, status = 'ok' AS ok,
       CASE WHEN status = 'ok' THEN vector ELSE CAST(list_transform(range(64), lambda i: 0.0) AS DOUBLE[]) END AS v
FROM vstatus""",
    "psims": f"""
SELECT a.product_id AS anchor_id, b.product_id,
       CASE WHEN NOT a.ok OR NOT b.ok THEN 0.0
            ELSE list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))) END AS cos
FROM uvec a JOIN uvec b ON a.product_id <> b.product_id""",
    "pranked": f"""
SELECT anchor_id, product_id, cos,
       row_number() OVER (PARTITION BY anchor_id ORDER BY {_r6('cos')} DESC, product_id) AS rank
FROM psims""",
    "uterm": """
SELECT e.user_id, list_dot_product(CAST(e.embedding AS DOUBLE[]), CAST(h.w_user AS DOUBLE[])) AS ut
FROM ncf_user_emb e CROSS JOIN ncf_head h""",
    "pterm": """
SELECT e.product_id, list_dot_product(CAST(e.embedding AS DOUBLE[]), CAST(h.w_product AS DOUBLE[])) AS pt
FROM ncf_product_emb e CROSS JOIN ncf_head h""",
    "req": """
SELECT request_id, user_id, anchor_product_id, coalesce(top_n, 10) AS n
FROM rec_requests WHERE user_id IS NOT NULL""",
    "rc": """
SELECT r.request_id, r.user_id, r.n, coalesce(r.anchor_product_id, a.anchor_id) AS anchor_id, c.product_id,
       count(*) OVER (PARTITION BY r.request_id) AS m
FROM req r JOIN cands c USING (user_id) LEFT JOIN anchor a USING (user_id)""",
    "rc_scored": f"""
SELECT rc.*, coalesce(CASE WHEN pr.rank <= rc.m THEN pr.cos END, 0.0) AS cb_score,
       CASE WHEN u.ut IS NULL OR p.pt IS NULL THEN 0.0
            ELSE 1.0 / (1.0 + exp(-((u.ut + p.pt) + (SELECT bias FROM ncf_head)))) END AS ncf_score,
       CASE WHEN max(pl.avg_rating) OVER (PARTITION BY rc.request_id) > 0
            THEN pl.avg_rating / max(pl.avg_rating) OVER (PARTITION BY rc.request_id) ELSE pl.avg_rating END AS rating_score
FROM rc LEFT JOIN pranked pr ON pr.anchor_id = rc.anchor_id AND pr.product_id = rc.product_id
LEFT JOIN uterm u ON u.user_id = rc.user_id LEFT JOIN pterm p ON p.product_id = rc.product_id
JOIN pool pl ON pl.product_id = rc.product_id""",
}

_ORDER = list(CTE)


def _with(*names: str) -> str:
    """A WITH clause holding the named blocks and every block they use."""
    needed = set()

    def add(n):
        if n in needed:
            return
        for other in _ORDER:
            if other != n and re.search(rf"\b{other}\b", CTE[n]):
                add(other)
        needed.add(n)

    for n in names:
        add(n)
    parts = [f"{n} AS ({CTE[n]}\n)" for n in _ORDER if n in needed]
    return "WITH " + ",\n".join(parts) + "\n"


CLEAN_REVIEWS_SQL = _with("clean") + "SELECT * FROM clean"

REVIEW_REJECTS_SQL = _with("clean") + f"""
, ranked AS (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC, batch_id DESC) AS rn
             FROM review_feed)
SELECT review_id, ingested_at, batch_id,
       CASE WHEN rn > 1 THEN 'superseded' WHEN {_missing('user_id')} THEN 'missing_user'
            WHEN contains(user_id, ',') THEN 'multi_user' ELSE 'bad_rating' END AS reason
FROM ranked WHERE rn > 1 OR review_id NOT IN (SELECT review_id FROM clean)"""

PARSE_RATING_COUNT_SQL = _with("latest") + f"""
SELECT review_id, rating_count AS raw, {_rating_count('rating_count')} AS value,
       {_num(_strip("replace(replace(rating_count, ',', ''), 'K', '000')"))} AS legacy_value
FROM latest"""

SPLIT_RANDOM_SQL = _with("rnd") + "SELECT * FROM rnd"
SPLIT_STRATIFIED_SQL = _with("strat") + "SELECT * FROM strat"
SPLIT_AUTO_SQL = _with("split") + "SELECT * FROM split"

DATASET_COUNTS_SQL = _with("split") + """
SELECT count(*) AS n_rows, count(DISTINCT c.user_id) AS n_users, count(DISTINCT c.product_id) AS n_products,
       count(*) FILTER (WHERE NOT s.is_test) AS n_train, count(*) FILTER (WHERE s.is_test) AS n_test,
       count(DISTINCT c.product_id) FILTER (WHERE NOT s.is_test) AS n_train_products,
       count(DISTINCT c.user_id) > 100 AS stratified
FROM clean c JOIN split s USING (review_id)"""

PRODUCT_CATALOG_SQL = _with("catalog") + "SELECT * FROM catalog"

PRODUCT_TEXT_SQL = _with("catalog") + """
, joined AS (SELECT product_id, string_agg(review_content, ' ' ORDER BY review_id) AS review_content
             FROM train GROUP BY product_id)
SELECT j.product_id, j.review_content, j.review_content || ' ' || c.category AS text
FROM joined j JOIN catalog c USING (product_id)"""

INTERACTION_MATRIX_SQL = _with("inter") + "SELECT * FROM inter"

USER_HISTORY_SQL = _with("train") + """
SELECT user_id, list(product_id ORDER BY review_id) AS products, count(*) AS n_rows FROM train GROUP BY user_id"""

INDEX_IDS_SQL = _with("train") + """
SELECT 'user' AS kind, user_id AS id, row_number() OVER (ORDER BY user_id) - 1 AS idx
FROM (SELECT DISTINCT user_id FROM train)
UNION ALL
SELECT 'product', product_id, row_number() OVER (ORDER BY product_id) - 1 FROM (SELECT DISTINCT product_id FROM train)"""

SCALE_RATINGS_SQL = _with("train") + """
SELECT review_id, user_id, product_id,
       CASE WHEN max(rating) OVER () = min(rating) OVER () THEN 0.5
            ELSE (rating - min(rating) OVER ()) / (max(rating) OVER () - min(rating) OVER ()) END AS label
FROM train"""

TOP_RATED_PRODUCTS_SQL = _with("pool") + "SELECT * FROM pool"

VECTOR_COVERAGE_SQL = _with("vstatus") + "SELECT product_id, status FROM vstatus"

SIMILAR_PRODUCTS_SQL = _with("pranked") + """
SELECT anchor_id, rank, product_id, cos AS cb_score FROM pranked WHERE rank <= 5"""

RECOMMEND_CONTENT_SQL = _with("pranked") + """
SELECT r.request_id, p.rank, p.anchor_id, p.product_id, p.cos AS cb_score, c.product_name, c.category, c.avg_rating
FROM rec_requests r JOIN pranked p ON p.anchor_id = r.anchor_product_id
JOIN catalog c ON c.product_id = p.product_id
WHERE p.rank <= coalesce(r.top_n, 5)"""

ANCHOR_PRODUCT_SQL = _with("anchor") + "SELECT * FROM anchor"
SAMPLE_POPULAR_SQL = _with("sample") + "SELECT * FROM sample"
GENERATE_CANDIDATES_SQL = _with("cands") + "SELECT * FROM cands"

RATING_SCORE_SQL = _with("cands") + """
SELECT c.user_id, c.product_id,
       CASE WHEN max(p.avg_rating) OVER (PARTITION BY c.user_id) > 0
            THEN p.avg_rating / max(p.avg_rating) OVER (PARTITION BY c.user_id) ELSE p.avg_rating END AS rating_score
FROM cands c JOIN pool p USING (product_id)"""

CANDIDATE_CONTENT_SCORES_SQL = _with("rc_scored") + "SELECT request_id, product_id, cb_score FROM rc_scored"
CANDIDATE_NCF_SCORES_SQL = _with("rc_scored") + "SELECT request_id, product_id, ncf_score FROM rc_scored"

_RERANK = """
, blended AS (SELECT *, 0.4 * {cb} + 0.3 * {ncf} + 0.3 * rating_score AS score FROM rc_scored),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY floor(score * 1e6 + 0.5) / 1e6 DESC, product_id) AS rank
           FROM blended)
SELECT r.request_id, CAST(r.rank AS INTEGER) AS rank, r.user_id, {anchor} r.product_id, c.product_name, c.category,
       r.score, {cb} AS cb_score, r.rating_score, {ncf} AS ncf_score
FROM ranked r JOIN catalog c USING (product_id) WHERE r.rank <= r.n"""

SCORE_AND_RERANK_SQL = _with("rc_scored") + _RERANK.format(cb="cb_score", ncf="ncf_score", anchor="r.anchor_id,")
RERANK_WITHOUT_NCF_SQL = _with("rc_scored") + """
, blended AS (SELECT *, 0.4 * cb_score + 0.3 * 0.0 + 0.3 * rating_score AS score FROM rc_scored),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY floor(score * 1e6 + 0.5) / 1e6 DESC, product_id) AS rank
           FROM blended)
SELECT request_id, CAST(rank AS INTEGER) AS rank, user_id, anchor_id, product_id, score, cb_score, rating_score,
       0.0 AS ncf_score
FROM ranked WHERE rank <= n"""
RERANK_WITHOUT_CONTENT_SQL = _with("rc_scored") + """
, blended AS (SELECT *, 0.4 * 0.0 + 0.3 * ncf_score + 0.3 * rating_score AS score FROM rc_scored),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY floor(score * 1e6 + 0.5) / 1e6 DESC, product_id) AS rank
           FROM blended)
SELECT request_id, CAST(rank AS INTEGER) AS rank, user_id, product_id, score, 0.0 AS cb_score, rating_score, ncf_score
FROM ranked WHERE rank <= n"""

NCF_SCORE_SQL = _with("train", "uterm", "pterm") + """
SELECT t.user_id, t.product_id, 1.0 / (1.0 + exp(-((u.ut + p.pt) + (SELECT bias FROM ncf_head)))) AS ncf_score
FROM (SELECT DISTINCT user_id, product_id FROM train) t
JOIN uterm u USING (user_id) JOIN pterm p USING (product_id)"""

NCF_PRODUCT_ORDER_SQL = _with("pterm") + """
SELECT product_id, pt AS product_term,
       CAST(row_number() OVER (ORDER BY floor(pt * 1e6 + 0.5) / 1e6 DESC, product_id) AS INTEGER) AS rank
FROM pterm"""

RECOMMEND_NCF_SQL = _with("uterm", "pterm") + """
, s AS (SELECT r.request_id, r.user_id, p.product_id,
               1.0 / (1.0 + exp(-((u.ut + p.pt) + (SELECT bias FROM ncf_head)))) AS ncf_score
        FROM rec_requests r JOIN uterm u USING (user_id) CROSS JOIN pterm p)
SELECT request_id, user_id, product_id, ncf_score,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY floor(ncf_score * 1e6 + 0.5) / 1e6 DESC, product_id) AS INTEGER) AS rank
FROM s"""

VALID_REQUESTS_SQL = _with("cands") + """
SELECT r.request_id,
       coalesce(r.user_id IN (SELECT user_id FROM train), false) AS user_known,
       coalesce(r.user_id IN (SELECT t.user_id FROM train t JOIN user_factors f USING (user_id)), false) AS cf_known,
       coalesce(r.user_id IN (SELECT user_id FROM ncf_user_emb), false) AS ncf_known,
       CASE WHEN r.anchor_product_id IS NULL THEN NULL
            ELSE r.anchor_product_id IN (SELECT product_id FROM catalog) END AS anchor_known,
       CASE WHEN r.user_id IS NULL THEN 0
            ELSE (SELECT count(*) FROM cands c WHERE c.user_id = r.user_id) END AS n_candidates
FROM rec_requests r"""

SAMPLE_USERS_SQL = _with("train", "test") + """
, known AS (SELECT DISTINCT user_id FROM train WHERE user_id IN (SELECT user_id FROM ncf_user_emb)),
pool_u AS (SELECT * FROM known UNION ALL
           SELECT DISTINCT user_id FROM test WHERE (SELECT count(*) FROM known) = 0)
SELECT CAST(row_number() OVER (ORDER BY md5('42|' || user_id)) AS INTEGER) AS rank, user_id
FROM pool_u QUALIFY rank <= 5"""

_CF = """
, cf_users AS (SELECT DISTINCT t.user_id, CAST(f.factors AS DOUBLE[]) AS v FROM train t JOIN user_factors f USING (user_id)),
usims AS (SELECT a.user_id, b.user_id AS neighbour_id,
                 CASE WHEN list_dot_product(a.v, a.v) = 0 OR list_dot_product(b.v, b.v) = 0 THEN 0.0
                      ELSE list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))) END AS similarity
          FROM cf_users a JOIN cf_users b ON a.user_id <> b.user_id),
nbrs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY floor(similarity * 1e6 + 0.5) / 1e6 DESC, neighbour_id) AS rank
                        FROM usims) WHERE rank <= 10),
nscore AS (SELECT n.user_id, i.product_id, sum(i.rating) / (SELECT count(*) FROM nbrs x WHERE x.user_id = n.user_id) AS cf_score
           FROM nbrs n JOIN inter i ON i.user_id = n.neighbour_id GROUP BY n.user_id, i.product_id)"""

SIMILAR_USERS_SQL = _with("inter") + _CF + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, neighbour_id, similarity FROM nbrs"""

NEIGHBOUR_SCORES_SQL = _with("inter") + _CF + " SELECT * FROM nscore"

RECOMMEND_COLLABORATIVE_SQL = _with("inter", "catalog") + _CF + """
, creq AS (SELECT request_id, user_id, coalesce(top_n, 5) AS n FROM rec_requests WHERE user_id IN (SELECT user_id FROM cf_users)),
cand AS (SELECT r.request_id, r.user_id, r.n, c.product_id, c.product_name, c.category, coalesce(s.cf_score, 0.0) AS cf_score
         FROM creq r CROSS JOIN catalog c
         LEFT JOIN nscore s ON s.user_id = r.user_id AND s.product_id = c.product_id
         WHERE NOT EXISTS (SELECT 1 FROM inter i WHERE i.user_id = r.user_id AND i.product_id = c.product_id AND i.rating > 0)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY floor(cf_score * 1e6 + 0.5) / 1e6 DESC, product_id) AS rank FROM cand)
SELECT request_id, CAST(rank AS INTEGER) AS rank, user_id, product_id, cf_score, product_name, category FROM ranked WHERE rank <= n"""

RECOMMEND_COLLABORATIVE_ALL_SQL = _with("inter", "catalog") + _CF + """
, cand AS (SELECT u.user_id, c.product_id, coalesce(s.cf_score, 0.0) AS cf_score
         FROM cf_users u CROSS JOIN catalog c
         LEFT JOIN nscore s ON s.user_id = u.user_id AND s.product_id = c.product_id
         WHERE NOT EXISTS (SELECT 1 FROM inter i WHERE i.user_id = u.user_id AND i.product_id = c.product_id AND i.rating > 0)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY floor(cf_score * 1e6 + 0.5) / 1e6 DESC, product_id) AS rank FROM cand)
SELECT user_id, CAST(rank AS INTEGER) AS rank, product_id, cf_score FROM ranked WHERE rank <= 5"""

TOP_UNSEEN_RATED_SQL = _with("train", "pool") + """
, users AS (SELECT DISTINCT user_id FROM train),
samp AS (SELECT user_id, product_id FROM (
  SELECT u.user_id, p.product_id,
         row_number() OVER (PARTITION BY u.user_id ORDER BY md5('42|' || u.user_id || '|' || p.product_id)) AS r
  FROM users u CROSS JOIN pool p) WHERE r <= 50),
cand AS (SELECT s.* FROM samp s WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = s.user_id AND t.product_id = s.product_id)),
rs AS (SELECT c.user_id, c.product_id,
              CASE WHEN max(p.avg_rating) OVER (PARTITION BY c.user_id) > 0
                   THEN p.avg_rating / max(p.avg_rating) OVER (PARTITION BY c.user_id) ELSE p.avg_rating END AS rating_score
       FROM cand c JOIN pool p USING (product_id)),
ranked AS (SELECT *, 0.3 * rating_score AS score,
                  row_number() OVER (PARTITION BY user_id ORDER BY floor(0.3 * rating_score * 1e6 + 0.5) / 1e6 DESC, product_id) AS rank
           FROM rs)
SELECT user_id, CAST(rank AS INTEGER) AS rank, product_id, score, rating_score FROM ranked WHERE rank <= 10"""


STREAM_PRODUCT_STATS_SQL = _with("clean") + """
SELECT product_id, count(*) AS n_reviews, avg(rating) AS avg_rating FROM clean GROUP BY product_id"""

STREAM_DAILY_REVIEW_COUNTS_SQL = _with("clean") + """
SELECT product_id, CAST(review_ts AS DATE) AS day, count(*) AS n_reviews, avg(rating) AS avg_rating
FROM clean
WHERE review_ts IS NOT NULL AND ingested_at <= review_ts + INTERVAL 48 HOUR
GROUP BY product_id, CAST(review_ts AS DATE)"""

UPSERT_REVIEWS_SQL = _with("latest") + "SELECT * FROM latest"

PREPARE_REVIEWS_SQL = _with("split") + """
SELECT c.review_id, c.user_id, c.product_id, c.rating, s.is_test FROM clean c JOIN split s USING (review_id)"""

HOLDOUT_HIT_RATE_SQL = _with("inter", "catalog", "test") + _CF + """
, cand AS (SELECT u.user_id, c.product_id, coalesce(s.cf_score, 0.0) AS cf_score
         FROM cf_users u CROSS JOIN catalog c
         LEFT JOIN nscore s ON s.user_id = u.user_id AND s.product_id = c.product_id
         WHERE NOT EXISTS (SELECT 1 FROM inter i WHERE i.user_id = u.user_id AND i.product_id = c.product_id AND i.rating > 0)),
recs AS (SELECT user_id, product_id FROM (
           SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY floor(cf_score * 1e6 + 0.5) / 1e6 DESC, product_id) AS rank
           FROM cand) WHERE rank <= 5),
tp AS (SELECT DISTINCT user_id, product_id FROM test),
ev AS (SELECT u.user_id, count(r.product_id) AS hits
       FROM (SELECT DISTINCT user_id FROM cf_users WHERE user_id IN (SELECT user_id FROM tp)) u
       LEFT JOIN recs r ON r.user_id = u.user_id AND EXISTS (SELECT 1 FROM tp WHERE tp.user_id = r.user_id AND tp.product_id = r.product_id)
       GROUP BY u.user_id)
SELECT count(*) AS n_users, avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate, avg(hits / 5.0) AS precision_at_5
FROM ev"""

_EXACT = _with("rc", "uvec", "uterm", "pterm", "pool", "catalog") + """
, sc AS (
  SELECT rc.*,
         CASE WHEN a.product_id IS NULL OR NOT a.ok OR NOT b.ok OR rc.anchor_id = rc.product_id THEN 0.0
              ELSE list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))) END AS cb_score,
         CASE WHEN u.ut IS NULL OR p.pt IS NULL THEN 0.0
              ELSE 1.0 / (1.0 + exp(-((u.ut + p.pt) + (SELECT bias FROM ncf_head)))) END AS ncf_score,
         CASE WHEN max(pl.avg_rating) OVER (PARTITION BY rc.request_id) > 0
              THEN pl.avg_rating / max(pl.avg_rating) OVER (PARTITION BY rc.request_id) ELSE pl.avg_rating END AS rating_score
  FROM rc LEFT JOIN uvec a ON a.product_id = rc.anchor_id JOIN uvec b ON b.product_id = rc.product_id
  LEFT JOIN uterm u ON u.user_id = rc.user_id LEFT JOIN pterm p ON p.product_id = rc.product_id
  JOIN pool pl ON pl.product_id = rc.product_id),
blended AS (SELECT *, 0.4 * cb_score + 0.3 * ncf_score + 0.3 * rating_score AS score FROM sc),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY floor(score * 1e6 + 0.5) / 1e6 DESC, product_id) AS rank
           FROM blended)
SELECT r.request_id, CAST(r.rank AS INTEGER) AS rank, r.user_id, r.anchor_id, r.product_id, c.product_name, c.category,
       r.score, r.cb_score, r.rating_score, r.ncf_score
FROM ranked r JOIN catalog c USING (product_id) WHERE r.rank <= r.n"""
RERANK_EXACT_CONTENT_SQL = _EXACT


def _as_user_requests(sql: str, users_sql: str) -> str:
    """The re-ranking SQL with every user of ``users_sql`` as one request (null anchor, top 10)."""
    out = sql.replace(
        "FROM rec_requests WHERE user_id IS NOT NULL",
        f"FROM (SELECT user_id AS request_id, user_id, CAST(NULL AS VARCHAR) AS anchor_product_id, 10 AS top_n FROM ({users_sql}))")
    out = out.replace("SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL", users_sql)
    return out


_HYBRID_COLS = """
SELECT user_id, rank, anchor_id, product_id, score, cb_score, rating_score, ncf_score FROM ("""
RECOMMEND_HYBRID_GIVEN_SQL = _HYBRID_COLS + _as_user_requests(SCORE_AND_RERANK_SQL, "SELECT DISTINCT user_id FROM train") + ")"
RECOMMEND_SAMPLED_USERS_SQL = _HYBRID_COLS + _as_user_requests(
    SCORE_AND_RERANK_SQL,
    "SELECT user_id FROM (SELECT user_id, row_number() OVER (ORDER BY md5('42|' || user_id)) AS r FROM "
    "(SELECT DISTINCT user_id FROM train WHERE user_id IN (SELECT user_id FROM ncf_user_emb))) WHERE r <= 5") + ")"

LATEST_RECOMMENDATIONS_PER_USER_SQL = """
SELECT a.user_id, a.rank, a.request_id, a.product_id, a.score FROM (""" + SCORE_AND_RERANK_SQL + """) a
JOIN (SELECT user_id, arg_max(request_id, (requested_at, request_id)) AS request_id
      FROM rec_requests WHERE user_id IS NOT NULL GROUP BY user_id) l USING (request_id)"""


NCF_HOLDOUT_RMSE_SQL = _with("train", "test", "uterm", "pterm") + """
, b AS (SELECT min(rating) AS lo, max(rating) AS hi FROM train),
l AS (SELECT t.user_id, t.product_id,
             CASE WHEN b.hi = b.lo THEN 0.5 ELSE (t.rating - b.lo) / (b.hi - b.lo) END AS label
      FROM test t CROSS JOIN b),
s AS (SELECT 1.0 / (1.0 + exp(-((u.ut + p.pt) + (SELECT bias FROM ncf_head)))) - l.label AS err
      FROM l JOIN uterm u USING (user_id) JOIN pterm p USING (product_id))
SELECT count(*) AS n_rows, sqrt(avg(err * err)) AS rmse, avg(abs(err)) AS mae FROM s"""


_TEST_PAIRS = _with("test") + "SELECT DISTINCT user_id, product_id FROM test"
_TRAIN_USERS = _with("train") + "SELECT DISTINCT user_id FROM train"
HYBRID_HOLDOUT_HIT_RATE_SQL = f"""
SELECT count(*) AS n_users, avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate,
       avg(hits / 10.0) AS precision_at_10
FROM (
  SELECT u.user_id, count(h.product_id) AS hits
  FROM ({_TRAIN_USERS}) u
  JOIN (SELECT DISTINCT user_id FROM ({_TEST_PAIRS})) tu USING (user_id)
  LEFT JOIN (SELECT r.user_id, r.product_id FROM ({RECOMMEND_HYBRID_GIVEN_SQL}) r
             JOIN ({_TEST_PAIRS}) t USING (user_id, product_id)) h USING (user_id)
  GROUP BY u.user_id)"""


CONTENT_HOLDOUT_HIT_RATE_SQL = _with("pranked", "best_row", "test") + """
, tp AS (SELECT DISTINCT user_id, product_id FROM test),
recs AS (SELECT b.user_id, p.product_id FROM best_row b JOIN pranked p ON p.anchor_id = b.product_id WHERE p.rank <= 10),
ev AS (SELECT u.user_id, count(h.product_id) AS hits
       FROM (SELECT DISTINCT user_id FROM train WHERE user_id IN (SELECT user_id FROM tp)) u
       LEFT JOIN (SELECT r.user_id, r.product_id FROM recs r JOIN tp USING (user_id, product_id)) h USING (user_id)
       GROUP BY u.user_id)
SELECT count(*) AS n_users, avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate, avg(hits / 10.0) AS precision_at_10
FROM ev"""


def all_queries() -> dict:
    """Query name -> reference SQL, for every job the SQL can state exactly."""
    out = {
        "clean_reviews": CLEAN_REVIEWS_SQL,
        "review_rejects": REVIEW_REJECTS_SQL,
        "parse_rating_count": PARSE_RATING_COUNT_SQL,
        "split_random": SPLIT_RANDOM_SQL,
        "split_stratified": SPLIT_STRATIFIED_SQL,
        "split_auto": SPLIT_AUTO_SQL,
        "dataset_counts": DATASET_COUNTS_SQL,
        "product_catalog": PRODUCT_CATALOG_SQL,
        "product_text": PRODUCT_TEXT_SQL,
        "interaction_matrix": INTERACTION_MATRIX_SQL,
        "user_history": USER_HISTORY_SQL,
        "index_ids": INDEX_IDS_SQL,
        "scale_ratings": SCALE_RATINGS_SQL,
        "top_rated_products": TOP_RATED_PRODUCTS_SQL,
        "vector_coverage": VECTOR_COVERAGE_SQL,
        "similar_products": SIMILAR_PRODUCTS_SQL,
        "recommend_content": RECOMMEND_CONTENT_SQL,
        "anchor_product": ANCHOR_PRODUCT_SQL,
        "sample_popular": SAMPLE_POPULAR_SQL,
        "generate_candidates": GENERATE_CANDIDATES_SQL,
        "rating_score": RATING_SCORE_SQL,
        "candidate_content_scores": CANDIDATE_CONTENT_SCORES_SQL,
        "candidate_ncf_scores": CANDIDATE_NCF_SCORES_SQL,
        "score_and_rerank": SCORE_AND_RERANK_SQL,
        "rerank_without_ncf": RERANK_WITHOUT_NCF_SQL,
        "rerank_without_content": RERANK_WITHOUT_CONTENT_SQL,
        "ncf_score": NCF_SCORE_SQL,
        "ncf_product_order": NCF_PRODUCT_ORDER_SQL,
        "recommend_ncf": RECOMMEND_NCF_SQL,
        "valid_requests": VALID_REQUESTS_SQL,
        "sample_users": SAMPLE_USERS_SQL,
        "similar_users": SIMILAR_USERS_SQL,
        "neighbour_scores": NEIGHBOUR_SCORES_SQL,
        "recommend_collaborative": RECOMMEND_COLLABORATIVE_SQL,
        "recommend_collaborative_all": RECOMMEND_COLLABORATIVE_ALL_SQL,
        "top_unseen_rated": TOP_UNSEEN_RATED_SQL,
        "holdout_hit_rate": HOLDOUT_HIT_RATE_SQL,
        "rerank_exact_content": RERANK_EXACT_CONTENT_SQL,
        "recommend_hybrid_given": RECOMMEND_HYBRID_GIVEN_SQL,
        "recommend_sampled_users": RECOMMEND_SAMPLED_USERS_SQL,
        "latest_recommendations_per_user": LATEST_RECOMMENDATIONS_PER_USER_SQL,
        "prepare_reviews": PREPARE_REVIEWS_SQL,
        "ingest_review_files": CLEAN_REVIEWS_SQL,
        "upsert_reviews": UPSERT_REVIEWS_SQL,
        "stream_reviews_ingest": CLEAN_REVIEWS_SQL,
        "stream_product_stats": STREAM_PRODUCT_STATS_SQL,
        "stream_daily_review_counts": STREAM_DAILY_REVIEW_COUNTS_SQL,
        "stream_request_scoring": SCORE_AND_RERANK_SQL,
        "ncf_holdout_rmse": NCF_HOLDOUT_RMSE_SQL,
        "hybrid_holdout_hit_rate": HYBRID_HOLDOUT_HIT_RATE_SQL,
        "content_holdout_hit_rate": CONTENT_HOLDOUT_HIT_RATE_SQL,
    }
    return out
