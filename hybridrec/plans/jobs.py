"""Batch jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

These are the entry points a scheduler calls.  Each reads the tables it
needs from ``data_dir`` (one Parquet file per table), runs one recommender
job, and returns its result; jobs whose purpose is to produce a stored table
also write it (overwriting) under the session's output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.operators import catalog as cat
from hybridrec.operators import cleaning
from hybridrec.operators import collaborative as cf
from hybridrec.operators import hybrid as hy
from hybridrec.operators import ncf as ncf_ops
from hybridrec.operators import similarity as sim
from hybridrec.operators import splitting
from hybridrec.operators import svd as svd_ops
from hybridrec.operators import training
from hybridrec.plans.inputs import Inputs
from hybridrec.plans.prepare import store, write_prepared
from hybridrec.session import default_output
from hybridrec.sources.feed import read_review_files
from hybridrec.sources.sinks import read_table, write_table

CONTENT_TOP_N = 5
CF_TOP_N = 5
DETAILS = ("product_name", "category")


# ---------------------------------------------------------------- cleaning and preparation

def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean, typed row per current review."""
    return cleaning.clean_reviews(Inputs(spark, data_dir).feed)


def review_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed record not kept, with the first reason that removed it."""
    return cleaning.review_rejects(Inputs(spark, data_dir).feed)


def parse_rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating-count text of each current review, in the fixed and legacy readings."""
    return cleaning.rating_counts(Inputs(spark, data_dir).feed)


def _clean_stored(inp: Inputs) -> DataFrame:
    return store(cleaning.clean_reviews(inp.feed).drop("review_content", "product_name", "category"), "clean")


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split with exactly ceil(0.2 N) test rows."""
    rows = splitting.split_random(_clean_stored(Inputs(spark, data_dir)))
    return rows.select("review_id", "user_id", "is_test")


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded per-user 80/20 split; every user keeps a training row."""
    rows = splitting.split_stratified(_clean_stored(Inputs(spark, data_dir)))
    return rows.select("review_id", "user_id", "is_test")


def split_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified split above 100 distinct users, random otherwise."""
    return Inputs(spark, data_dir).prepared.split_rows()


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, user, product and split counts of the clean rows."""
    p = Inputs(spark, data_dir).prepared
    return cat.dataset_counts(p.rows, p.stratified)


def dataset_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count and sketch estimates of distinct users and products."""
    return cat.dataset_counts_approx(cleaning.clean_reviews(Inputs(spark, data_dir).feed))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per training product: first name and category, mean rating."""
    return Inputs(spark, data_dir).catalog.select("product_id", "product_name", "category", "avg_rating")


def product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue product's joined review texts followed by its category."""
    inp = Inputs(spark, data_dir, texts=True)
    return cat.product_text(inp.train, inp.catalog)


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ratings per (user, product) pair, repeated pairs averaged."""
    return Inputs(spark, data_dir).interactions


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training user's products in review_id order."""
    return cat.user_history(Inputs(spark, data_dir).train)


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense codes for training users and products in id order."""
    return cat.training_index(Inputs(spark, data_dir).train)


def scale_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled training ratings (the neural model's labels)."""
    return cat.scale_ratings(Inputs(spark, data_dir).train)


def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 best-rated catalogue products (the popular pool)."""
    return cat.top_rated_products(Inputs(spark, data_dir).catalog, hy.POOL_SIZE)


def prepare_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole preparation job: clean, split, and write train/test/products/interactions/rejects."""
    from hybridrec.plans.prepare import prepare
    inp = Inputs(spark, data_dir)
    prepared = prepare(inp.feed, with_rejects=True)
    write_prepared(prepared, out_dir or default_output(spark, "prepared"))
    return prepared.rows.select("review_id", "user_id", "product_id", "rating", "is_test")


def _ingest(raw: DataFrame, out_dir: str) -> DataFrame:
    clean, rejects = cleaning.split_clean_and_rejects(raw)
    write_table(rejects, f"{out_dir.rstrip('/')}/rejects")
    return write_table(clean, f"{out_dir.rstrip('/')}/clean_reviews")


def ingest_review_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read raw review files under the declared schema, clean, quarantine, overwrite.

    Returns the clean review table as written.
    """
    from hybridrec.session import table_path
    return _ingest(read_review_files(spark, table_path(data_dir, "review_feed")), out_dir or default_output(spark, "ingest"))


def ingest_reviews_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """As ``ingest_review_files``, for the headed CSV files at ``path``."""
    return _ingest(read_review_files(spark, path, fmt="csv"), out_dir or default_output(spark, "ingest-csv"))


# ---------------------------------------------------------------- content

def vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which catalogue products lack a usable vector."""
    inp = Inputs(spark, data_dir)
    return sim.vector_status(inp.catalog, inp.vectors).select("product_id", "status")


def similar_products(spark: SparkSession, data_dir: str, k: int = CONTENT_TOP_N) -> DataFrame:
    """Five most similar other catalogue products of every catalogue product."""
    inp = Inputs(spark, data_dir)
    vecs = inp.product_vectors
    top = sim.top_k_cosine(vecs, vecs, k)
    return top.select("anchor_id", "rank", F.col("item_id").alias("product_id"), F.col("score").alias("cb_score"))


def similar_products_approx(spark: SparkSession, data_dir: str, k: int = CONTENT_TOP_N) -> DataFrame:
    """Approximate five nearest catalogue products by text vector."""
    inp = Inputs(spark, data_dir)
    vecs = inp.product_vectors
    top = sim.approx_top_k_cosine(vecs, vecs, k)
    return top.select("anchor_id", "rank", F.col("item_id").alias("product_id"), F.col("score").alias("cb_score"))


def recommend_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most similar catalogue products for each request that names a catalogue anchor."""
    inp = Inputs(spark, data_dir)
    vecs = inp.product_vectors
    req = (inp.requests.filter(F.col("anchor_product_id").isNotNull())
           .select("request_id", F.col("anchor_product_id").alias("anchor_id"),
                   F.coalesce("top_n", F.lit(CONTENT_TOP_N)).alias("n"))
           .join(inp.catalog.select(F.col("product_id").alias("anchor_id")), "anchor_id", "left_semi"))
    anchors = vecs.join(req.groupBy(F.col("anchor_id").alias("id")).agg(F.max("n").alias("most")), "id")
    top = sim.top_k_cosine(anchors, vecs, "most")
    rows = req.join(top, "anchor_id").filter(F.col("rank") <= F.col("n"))
    return rows.withColumnRenamed("item_id", "product_id").join(inp.catalog, "product_id").select(
        "request_id", "rank", "anchor_id", "product_id", F.col("score").alias("cb_score"),
        "product_name", "category", "avg_rating")


def candidate_content_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut-off content signal of each request's candidates."""
    inp = Inputs(spark, data_dir)
    rows = _request_candidates(inp)
    anchors = hy.anchor_product(rows.select("user_id").distinct(), inp.train, inp.pool)
    rows = rows.join(anchors.select("user_id", F.col("anchor_id").alias("_ua")), "user_id", "left")
    rows = rows.withColumn("anchor_id", F.coalesce("anchor_product_id", "_ua"))
    return hy.content_scores(rows, inp.catalog, inp.vectors, cutoff=True, usable=inp.product_vectors).select(
        "request_id", "product_id", "cb_score")


def _request_candidates(inp: Inputs) -> DataFrame:
    req = inp.requests.filter(F.col("user_id").isNotNull())
    users = req.select("user_id").distinct()
    cands = hy.counted_candidates(users, inp.train, inp.pool)
    return store(req.select("request_id", "user_id", "anchor_product_id", "top_n").join(cands, "user_id"), "request-candidates")


# ---------------------------------------------------------------- candidates and re-ranking

def anchor_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requesting user's anchor product and where it came from."""
    inp = Inputs(spark, data_dir)
    return hy.anchor_product(inp.requesting_users(), inp.train, inp.pool)


def sample_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of up to 50 pool products per requesting user."""
    inp = Inputs(spark, data_dir)
    return hy.sample_popular(inp.requesting_users(), inp.pool)


def generate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled pool products the requesting user has not reviewed in training."""
    inp = Inputs(spark, data_dir)
    return hy.generate_candidates(inp.requesting_users(), inp.train, inp.pool)


def rating_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of each candidate relative to the user's best candidate."""
    inp = Inputs(spark, data_dir)
    cands = hy.generate_candidates(inp.requesting_users(), inp.train, inp.pool)
    return hy.rating_score(cands, inp.pool).select("user_id", "product_id", "rating_score")


def candidate_ncf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neural signal of each request's candidates (0 for unknown ids)."""
    inp = Inputs(spark, data_dir)
    rows = _request_candidates(inp).select("request_id", "user_id", "product_id")
    return hy.neural_scores(rows, inp.ncf_model, inp.pool).select("request_id", "product_id", "ncf_score")


def _rerank(spark, data_dir, content_mode: str, neural: bool) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return hy.score_and_rerank(inp.requests, inp.train, inp.catalog, inp.pool,
                               inp.vectors if content_mode != "none" else None,
                               inp.ncf_model if neural else None, content_mode=content_mode,
                               usable=inp.product_vectors if content_mode != "none" else None)


def score_and_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend content, neural and rating signals per request; best ten."""
    return _rerank(spark, data_dir, "top_k", True)


def rerank_exact_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank with every candidate's own content similarity."""
    return _rerank(spark, data_dir, "exact", True)


def rerank_without_ncf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank with content and rating signals only."""
    return _rerank(spark, data_dir, "top_k", False).select(
        "request_id", "rank", "user_id", "anchor_id", "product_id", "score", "cb_score",
        "rating_score", "ncf_score")


def rerank_without_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank with neural and rating signals only."""
    return _rerank(spark, data_dir, "none", True).select(
        "request_id", "rank", "user_id", "product_id", "score", "cb_score", "rating_score", "ncf_score")


def top_unseen_rated(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten best unseen products per training user by the rating signal alone."""
    inp = Inputs(spark, data_dir)
    users = inp.train.select("user_id").distinct()
    cands = hy.generate_candidates(users, inp.train, inp.pool)
    rows = hy.rating_score(cands, inp.pool).withColumn("score", F.lit(0.3) * F.col("rating_score"))
    from hybridrec.functions.ranking import top_n_within
    ranked = top_n_within(rows, ["user_id"], "score", "product_id", 10).select(
        "user_id", "rank", "product_id", "score", "rating_score")
    return write_table(ranked, out_dir or default_output(spark, "top_unseen_rated"))


def _user_requests(users: DataFrame) -> DataFrame:
    return users.select(F.col("user_id").alias("_key"), "user_id", F.lit(None).cast("string").alias("anchor_product_id"),
                        F.lit(hy.DEFAULT_TOP_N).alias("top_n"))


def _hybrid_for_users(inp: Inputs, users: DataFrame, details: tuple = ()) -> DataFrame:
    ranked = hy.score_and_rerank(_user_requests(users), inp.train, inp.catalog, inp.pool, inp.vectors, inp.ncf_model,
                                 key="_key", usable=inp.product_vectors)
    return ranked.select("user_id", "rank", "anchor_id", "product_id", "score", "cb_score",
                         "rating_score", "ncf_score", *details)


def recommend_hybrid_given(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole hybrid job for every training user with the given models."""
    inp = Inputs(spark, data_dir)
    result = _hybrid_for_users(inp, inp.train.select("user_id").distinct())
    return write_table(result, out_dir or default_output(spark, "recommend_hybrid_given"))


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which parts of each request the data and models know."""
    inp = Inputs(spark, data_dir)
    req = inp.requests
    train_users = inp.train.select("user_id").distinct().withColumn("_uk", F.lit(True))
    cf_users = cf.collaborative_users(inp.train, inp.factors).select(
        F.col("id").alias("user_id")).withColumn("_ck", F.lit(True))
    ncf_users = inp.ncf_model.users.select(F.col("id").alias("user_id")).withColumn("_nk", F.lit(True))
    cat_ids = inp.catalog.select(F.col("product_id").alias("anchor_product_id")).withColumn("_ak", F.lit(True))
    cands = hy.generate_candidates(inp.requesting_users(), inp.train, inp.pool)
    n_cand = cands.groupBy("user_id").agg(F.count(F.lit(1)).alias("_nc"))
    j = (req.join(train_users, "user_id", "left").join(cf_users, "user_id", "left")
         .join(ncf_users, "user_id", "left").join(cat_ids, "anchor_product_id", "left")
         .join(n_cand, "user_id", "left"))
    return j.select(
        "request_id",
        F.coalesce("_uk", F.lit(False)).alias("user_known"),
        F.coalesce("_ck", F.lit(False)).alias("cf_known"),
        F.coalesce("_nk", F.lit(False)).alias("ncf_known"),
        F.when(F.col("anchor_product_id").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.coalesce("_ak", F.lit(False))).alias("anchor_known"),
        F.when(F.col("user_id").isNull(), F.lit(0)).otherwise(F.coalesce("_nc", F.lit(0))).cast("bigint")
        .alias("n_candidates"),
    )


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five seeded demo users that the neural model knows."""
    inp = Inputs(spark, data_dir)
    return _sample_users(inp)


def _sample_users(inp: Inputs, n: int = 5) -> DataFrame:
    from hybridrec.functions.hashing import seeded_md5
    from pyspark.sql import Window
    known = inp.ncf_model.users.select(F.col("id").alias("user_id"))
    pool = inp.train.select("user_id").distinct().join(known, "user_id", "left_semi")
    if pool.limit(1).count() == 0:
        pool = inp.test.select("user_id").distinct()
    picked = pool.withColumn("_h", seeded_md5("user_id")).orderBy("_h").limit(n)
    # At most n rows: a bounded window.
    return picked.select(F.row_number().over(Window.orderBy("_h")).cast("int").alias("rank"), "user_id")


def recommend_sampled_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hybrid top ten for the sampled users, written as a report."""
    from hybridrec.sources.sinks import write_report
    inp = Inputs(spark, data_dir)
    users = _sample_users(inp).select("user_id")
    result = _hybrid_for_users(inp, users, DETAILS).checkpoint(eager=True)
    anchors = result.select("user_id", "anchor_id").distinct()
    anchors = users.join(anchors, "user_id", "left")
    write_report(result, anchors, out_dir or default_output(spark, "recommendations_report"))
    return result.drop(*DETAILS)


def write_recommendations_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report text rows (user, line number, text) for the sampled users."""
    from hybridrec.sources.sinks import write_report
    inp = Inputs(spark, data_dir)
    users = _sample_users(inp).select("user_id")
    result = _hybrid_for_users(inp, users, DETAILS).checkpoint(eager=True)
    anchors = users.join(result.select("user_id", "anchor_id").distinct(), "user_id", "left")
    return write_report(result, anchors, out_dir or default_output(spark, "recommendations_report"))


def latest_recommendations_per_user(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Serving table: every user's answer to their most recent request, merged by user."""
    from hybridrec.plans.serving import merge_latest_answers
    inp = Inputs(spark, data_dir)
    answers = hy.score_and_rerank(inp.requests, inp.train, inp.catalog, inp.pool, inp.vectors, inp.ncf_model,
                                  usable=inp.product_vectors)
    from hybridrec.session import work_path
    # Without a named table, the merge targets a fresh table of this run.
    table = out_dir or work_path(spark, "latest-recommendations")
    return merge_latest_answers(spark, table, inp.requests, answers)


# ---------------------------------------------------------------- collaborative

def _cf_inputs(inp: Inputs):
    return inp.cf_users, inp.neighbours


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar other users of every collaborative user."""
    inp = Inputs(spark, data_dir)
    return _cf_inputs(inp)[1]


def similar_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ten nearest users by factor cosine."""
    inp = Inputs(spark, data_dir)
    users = store(cf.collaborative_users(inp.train, inp.factors), "cf-users")
    top = sim.approx_top_k_cosine(users, users, cf.NEIGHBOURS, width=cf.FACTOR_WIDTH)
    return top.select(F.col("anchor_id").alias("user_id"), "rank", F.col("item_id").alias("neighbour_id"),
                      F.col("score").alias("similarity"))


def neighbour_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours' mean rating of each product, unrated counting as 0."""
    inp = Inputs(spark, data_dir)
    return inp.cf_scores


def _cf_answer(inp: Inputs, requests: DataFrame, neighbours: DataFrame, key: str,
               scores: DataFrame | None = None) -> DataFrame:
    if scores is None:
        scores = store(cf.neighbour_scores(neighbours, inp.interactions), "cf-scores")
    return cf.rank_unrated(requests, scores, inp.interactions, inp.catalog_index, key=key)


def recommend_collaborative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrated catalogue products the user's neighbours rated highest, per request."""
    inp = Inputs(spark, data_dir)
    users = inp.cf_users
    neighbours = store(cf.similar_users(users, asking=inp.requesting_users()), "neighbours")
    req = (inp.requests.filter(F.col("user_id").isNotNull())
           .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
           .select("request_id", "user_id", F.coalesce("top_n", F.lit(CF_TOP_N)).alias("n")))
    ranked = _cf_answer(inp, req, neighbours, "request_id")
    return ranked.join(inp.catalog.select("product_id", "product_name", "category"), "product_id").select(
        "request_id", "rank", "user_id", "product_id", "cf_score", "product_name", "category")


def _cf_all(inp: Inputs):
    users, neighbours = _cf_inputs(inp)
    req = users.select(F.col("id").alias("user_id")).withColumn("_key", F.col("user_id")).withColumn(
        "n", F.lit(CF_TOP_N))
    ranked = _cf_answer(inp, req, neighbours, "_key", inp.cf_scores)
    return users, ranked.select("user_id", "rank", "product_id", "cf_score")


def recommend_collaborative_all(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five best unrated products by neighbour ratings for every collaborative user."""
    inp = Inputs(spark, data_dir)
    _, ranked = _cf_all(inp)
    return write_table(ranked, out_dir or default_output(spark, "recommend_collaborative_all"))


def holdout_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate and precision at five of the batch CF recommendations on test rows."""
    inp = Inputs(spark, data_dir)
    users, ranked = _cf_all(inp)
    return cf.hit_rate(ranked, users, inp.test)


def _svd(inp: Inputs):
    return svd_ops.fit_svd(inp.interactions, svd_ops.DEFAULT_RANK)


def svd_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading singular values of the training rating matrix."""
    inp = Inputs(spark, data_dir)
    return svd_ops.spectrum(_svd(inp), spark)


def svd_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-20 user factors (left vectors scaled by singular values)."""
    inp = Inputs(spark, data_dir)
    return svd_ops.user_factors(inp.interactions, _svd(inp))


def recommend_collaborative_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhood recommendations from factors fitted by truncated SVD."""
    inp = Inputs(spark, data_dir)
    model = _svd(inp)
    factors = store(svd_ops.user_factors(inp.interactions, model), "svd-factors")
    users = store(factors.select(F.col("user_id").alias("id"), F.col("factors").alias("vector")), "svd-users")
    neighbours = store(cf.similar_users(users, width=model.rank, asking=inp.requesting_users()), "svd-neighbours")
    req = (inp.requests.filter(F.col("user_id").isNotNull())
           .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
           .select("request_id", "user_id", F.coalesce("top_n", F.lit(CF_TOP_N)).alias("n")))
    ranked = _cf_answer(inp, req, neighbours, "request_id")
    return ranked.join(inp.catalog.select("product_id", "product_name", "category"), "product_id").select(
        "request_id", "rank", "user_id", "product_id", "cf_score", "product_name", "category")


# ---------------------------------------------------------------- neural

def ncf_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model score of every distinct training (user, product) pair."""
    inp = Inputs(spark, data_dir)
    pairs = inp.train.select("user_id", "product_id").distinct()
    return ncf_ops.score_pairs(pairs, inp.ncf_model).select("user_id", "product_id", "ncf_score")


def ncf_product_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product order the additive model imposes on every user."""
    return ncf_ops.product_order(Inputs(spark, data_dir).ncf_model)


def recommend_ncf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known product scored for each request of a known user, best first."""
    inp = Inputs(spark, data_dir)
    return ncf_ops.score_all_products(inp.requests, inp.ncf_model)


def ncf_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting parameters of the neural model for the training vocabulary."""
    inp = Inputs(spark, data_dir)
    return ncf_ops.parameter_rows(ncf_ops.init_model(inp.train, width=64))


def _labels(inp: Inputs) -> DataFrame:
    return store(cat.scale_ratings(inp.train), "labels")


def ncf_train(spark: SparkSession, data_dir: str, epochs: int = 15, lr: float = 0.01,
              batches: int = training.BATCHES) -> DataFrame:
    """Train the neural model with mini-batch Adam and return its parameter rows."""
    inp = Inputs(spark, data_dir)
    model = ncf_ops.init_model(inp.train, width=64)
    model, _ = training.train(model, _labels(inp), epochs, lr, batches)
    out = default_output(spark, "ncf_model")
    return write_table(ncf_ops.parameter_rows(model), out)


def ncf_loss_history(spark: SparkSession, data_dir: str, epochs: int = 15, lr: float = 0.01,
                     batches: int = training.BATCHES) -> DataFrame:
    """Mean training loss per epoch from a random start."""
    inp = Inputs(spark, data_dir)
    model = ncf_ops.init_model(inp.train, width=64)
    _, history = training.train(model, _labels(inp), epochs, lr, batches)
    return spark.createDataFrame(history, "epoch int, loss double")


def ncf_train_full_batch(spark: SparkSession, data_dir: str, steps: int = 2, lr: float = 5e-4) -> DataFrame:
    """Two full-batch Adam steps from the given parameters."""
    inp = Inputs(spark, data_dir)
    model = inp.ncf_model
    model, _ = training.train(model, _labels(inp), steps, lr, batches=1)
    return ncf_ops.parameter_rows(model)


def train_ncf_and_predict(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 15,
                          lr: float = 0.01, width: int = 64, batches: int = 4) -> DataFrame:
    """Train the neural model, store it, load it back, and score the held-out reviews of known users and products."""
    from hybridrec.sources.models import model_from_parameters
    inp = Inputs(spark, data_dir)
    out = out_dir or default_output(spark, "ncf_model")
    model, _ = training.train(ncf_ops.init_model(inp.train, width=width), _labels(inp), epochs, lr, batches)
    write_table(ncf_ops.parameter_rows(model), out)
    held_out = inp.test.select("review_id", "user_id", "product_id")
    scored = ncf_ops.score_pairs(held_out, model_from_parameters(read_table(spark, out)))
    return scored.select("review_id", "user_id", "product_id", "ncf_score")


# ---------------------------------------------------------------- merges

def upsert_reviews(spark: SparkSession, data_dir: str, table_root: str | None = None,
                   n_groups: int = 4) -> DataFrame:
    """Merge the feed, batch group by batch group, into a raw table keyed by review id."""
    from hybridrec.plans.upsert import upsert_batches
    from hybridrec.session import work_path
    inp = Inputs(spark, data_dir)
    root = table_root or work_path(spark, "raw-reviews")
    return upsert_batches(spark, inp.feed, root, n_groups)


# ---------------------------------------------------------------- encoder and the whole job

def _encode(inp: Inputs) -> DataFrame:
    from hybridrec.operators import encoder
    return encoder.hashed_product_vectors(inp.train, inp.catalog)


def embed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text vectors of every catalogue product, from a hashed bag of the words of all its reviews."""
    return _encode(Inputs(spark, data_dir, texts=True))


def vector_width(vectors: DataFrame) -> int:
    """The one width of all vectors that aren't null; an error if there are several."""
    sizes = vectors.where("vector is not null").agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if sizes[0] != sizes[1]:
        raise ValueError(f"vectors have widths from {sizes[0]} to {sizes[1]}")
    return sizes[0] or hy.VECTOR_WIDTH


def recommend_hybrid(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 15,
                     lr: float = 0.01, width: int = 64, batches: int = training.BATCHES,
                     vectors: DataFrame | None = None) -> DataFrame:
    """The whole job: prepare, encode product texts, train the neural model,
    sample users, then anchor, candidates, blend, and write the report.

    ``vectors(product_id, vector)`` of any one width replace the encoder's.
    The neural model is skipped when the training rows hold no rating; the
    demo users then come from the test rows.
    """
    from hybridrec.functions.hashing import seeded_md5
    from hybridrec.sources.sinks import write_report
    inp = Inputs(spark, data_dir, texts=vectors is None)
    out = (out_dir or default_output(spark, "recommend_hybrid")).rstrip("/")
    vectors = store(_encode(inp), "embedded") if vectors is None else vectors
    labels = _labels(inp)
    model = None
    if labels.limit(1).count() > 0:
        model, history = training.train(ncf_ops.init_model(inp.train, width=width), labels, epochs, lr, batches)
        spark.createDataFrame(history, "epoch int, loss double").write.mode("overwrite").parquet(f"{out}/loss")
        write_table(ncf_ops.parameter_rows(model), f"{out}/ncf_model")
        users = model.users.select(F.col("id").alias("user_id"))
    else:
        users = inp.test.select("user_id").distinct()
    sampled = (users.withColumn("_h", seeded_md5("user_id")).orderBy("_h").limit(5).select("user_id")
               .checkpoint(eager=True))
    req = sampled.select(F.col("user_id").alias("_key"), "user_id",
                         F.lit(None).cast("string").alias("anchor_product_id"),
                         F.lit(hy.DEFAULT_TOP_N).alias("top_n"))
    ranked = hy.score_and_rerank(req, inp.train, inp.catalog, inp.pool, vectors, model, key="_key",
                                 width=vector_width(vectors))
    result = ranked.select("user_id", "rank", "anchor_id", "product_id", "product_name", "category", "score",
                           "cb_score", "rating_score", "ncf_score").checkpoint(eager=True)
    anchors = sampled.join(result.select("user_id", "anchor_id").distinct(), "user_id", "left")
    write_report(result, anchors, f"{out}/report")
    return result


def _text_vectors(train: DataFrame, catalog: DataFrame, text_col: str) -> DataFrame:
    """``(id, vector)`` of token counts for every catalogue product, from its ``text`` or one of its own columns."""
    from hybridrec.operators import encoder
    if text_col == "text":  # all reviews and the category
        texts = train.select("product_id", F.col("review_content").alias("text")).unionByName(catalog.select("product_id", F.col("category").alias("text")))
    else:
        texts = catalog.select("product_id", F.col(text_col).alias("text"))
    return encoder.token_count_vectors(texts.withColumnRenamed("product_id", "id"))


def similar_products_by_text(spark: SparkSession, data_dir: str, text_cols: tuple = ("text", "product_name"), k: int = CONTENT_TOP_N) -> DataFrame:
    """Each catalogue product's five nearest others by the words of each of ``text_cols``."""
    from functools import reduce
    from hybridrec.operators.encoder import COUNT_WIDTH
    inp = Inputs(spark, data_dir, texts="text" in text_cols)
    found = []
    for text_col in text_cols:
        vectors = store(_text_vectors(inp.train, inp.catalog, text_col), "text-vectors")
        found.append(sim.top_k_cosine(vectors, vectors, k, width=COUNT_WIDTH).select(
            F.lit(text_col).alias("text_col"), "anchor_id", "rank", F.col("item_id").alias("product_id"), F.col("score").alias("cb_score")))
    return reduce(DataFrame.unionByName, found)


def recommend_hybrid_exact(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 15,
                           lr: float = 0.01, batches: int = 4) -> DataFrame:
    """The whole job with reproducible models: ten unseen products for every training user.

    Writes the prepared tables, the trained model, and a report with one block for each user.
    """
    from hybridrec.operators.encoder import COUNT_WIDTH
    from hybridrec.plans.prepare import prepare
    from hybridrec.sources.sinks import write_report
    out = (out_dir or default_output(spark, "recommend_hybrid_exact")).rstrip("/")
    prepared = prepare(Inputs(spark, data_dir).feed, with_rejects=True)
    train = write_prepared(prepared, f"{out}/prepared")["train"]
    catalog = store(prepared.catalog, "catalog")
    vectors = store(_text_vectors(train, catalog, "text"), "text-vectors")
    model, _ = training.train(ncf_ops.init_model(train), store(cat.scale_ratings(train), "labels"), epochs, lr, batches)
    write_table(ncf_ops.parameter_rows(model), f"{out}/ncf_model")
    users = store(train.select("user_id").distinct(), "users")
    pool = hy.popular_pool(catalog, hy.POOL_SIZE)
    ranked = hy.score_and_rerank(_user_requests(users), train, catalog, pool, vectors, model, key="_key", width=COUNT_WIDTH, usable=vectors)
    result = write_table(ranked.select("user_id", "rank", "anchor_id", "product_id", *DETAILS, "score", "cb_score", "rating_score", "ncf_score"),
                         f"{out}/recommendations")
    write_report(result, hy.anchor_product(users, train, pool), f"{out}/report")
    return result


# ---------------------------------------------------------------- evaluation

def tune_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of the top ten on test rows for every weighting of the three signals, in steps of ten percent."""
    from hybridrec.operators.evaluation import compare_weightings
    inp = Inputs(spark, data_dir)
    users = inp.train.select("user_id").distinct()
    asked = users.join(inp.test.select("user_id").distinct(), "user_id", "left_semi")
    scored = hy.scored_candidates(_user_requests(asked), inp.train, inp.catalog, inp.pool, inp.vectors, inp.ncf_model, key="_key",
                                  usable=inp.product_vectors)
    return compare_weightings(store(scored.select("user_id", "product_id", "cb_score", "ncf_score", "rating_score"), "scored"), users, inp.test, hy.DEFAULT_TOP_N)


def holdout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out pairs of user and product that are left after each stage of the hybrid job.

    A pair is tagged once with the last stage it passed.  Only users with a pair that reached the
    sample need recommendations.
    """
    from hybridrec.operators.evaluation import funnel
    inp = Inputs(spark, data_dir)
    pair, yes = ["user_id", "product_id"], F.lit(True)
    pairs = inp.test.select(*pair).distinct().join(inp.train.select("user_id").distinct(), "user_id", "left_semi")
    seen = inp.train.select(*pair).distinct().withColumn("seen", yes)
    pairs = pairs.join(inp.catalog.select("product_id").withColumn("known", yes), "product_id", "left").join(seen, pair, "left")
    popular = F.col("product_id").isin([p for p, _ in inp.pool])
    passed = F.when(F.isnull("known"), 1).when(F.col("seen"), 2).when(~popular, 3).otherwise(4)
    pairs = store(pairs.select(*pair, passed.alias("passed")), "held-out-pairs")
    open_ = pairs.where("passed = 4")
    sampled = store(open_.join(hy.sample_popular(open_.select("user_id").distinct(), inp.pool), pair, "left_semi"), "sampled-pairs")
    recommended = _hybrid_for_users(inp, sampled.select("user_id").distinct()).select(*pair).withColumn("recommended", yes)
    later = sampled.join(recommended, pair, "left").select(*pair, F.when(F.col("recommended"), 6).otherwise(5).alias("later"))
    return funnel(pairs.join(later, pair, "left").select(*pair, F.coalesce("later", "passed").alias("passed")))


def hybrid_holdout_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate and precision at ten of the hybrid top ten of every training user on test rows."""
    from hybridrec.operators.evaluation import holdout_hits
    inp = Inputs(spark, data_dir)
    users = inp.train.select("user_id").distinct()
    recs = store(_hybrid_for_users(inp, users), "hybrid-all")
    return holdout_hits(recs, users, inp.test, hy.DEFAULT_TOP_N)


def ncf_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the given neural model on the scaled ratings of the test rows."""
    from hybridrec.operators.evaluation import model_rmse
    inp = Inputs(spark, data_dir)
    return model_rmse(inp.test, inp.ncf_model, cat.rating_bounds(inp.train))


def content_holdout_hit_rate(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Hit rate and precision at ten of each training user's anchor neighbours on test rows.

    Every training user's anchor (their highest-rated training product) is
    answered with its ten most similar catalogue products; a hit is one of
    those that the user reviewed in the test rows.
    """
    from hybridrec.operators.evaluation import holdout_hits
    inp = Inputs(spark, data_dir)
    users = inp.train.select("user_id").distinct()
    anchors = hy.anchor_product(users, inp.train, inp.pool)
    vecs = inp.product_vectors
    top = sim.top_k_cosine(vecs.join(anchors.select(F.col("anchor_id").alias("id")).distinct(), "id", "left_semi"),
                           vecs, n)
    recs = anchors.join(top, "anchor_id").select("user_id", F.col("item_id").alias("product_id"))
    return holdout_hits(recs, users, inp.test, n)
