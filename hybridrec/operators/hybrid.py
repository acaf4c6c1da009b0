"""Candidate generation and hybrid re-ranking.

For each requesting user:

1. the popular pool is the top-rated catalogue products (a bounded list);
2. a seeded sample of up to 50 pool products is drawn per user;
3. candidates are the sampled products the user has not reviewed in training;
4. each candidate gets three signals: content (cosine to the request's anchor,
   counted only inside the anchor's top list as long as the candidate list),
   neural (the additive model's score) and rating (mean rating relative to
   the best candidate's);
5. ``score = 0.4 content + 0.3 neural + 0.3 rating`` ranks the candidates.

The pool is bounded by ``pool_size`` (500 by default), so it travels to every
task as a literal array and each user's sample is computed by array functions
on that user's row, with no join against the pool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hybridrec.functions.hashing import SEED
from hybridrec.functions.ranking import top_n_within
from hybridrec.operators import ncf as ncf_ops
from hybridrec.operators.catalog import top_rated_products
from hybridrec.operators.similarity import VECTOR_WIDTH, top_k_cosine, usable_vectors
from hybridrec.functions.vectors import cosine
from hybridrec.sources.sinks import stage

POOL_SIZE = 500
SAMPLE_SIZE = 50
DEFAULT_TOP_N = 10
WEIGHTS = {"content": 0.4, "neural": 0.3, "rating": 0.3}


def popular_pool(catalog: DataFrame, pool_size: int = POOL_SIZE) -> list:
    """Pool product ids with their mean rating, best first (at most ``pool_size`` rows)."""
    rows = top_rated_products(catalog, pool_size).orderBy("rank").collect()
    return [(r["product_id"], float(r["avg_rating"])) for r in rows]


def sample_popular(users: DataFrame, pool: list, sample_size: int = SAMPLE_SIZE,
                   seed: int = SEED) -> DataFrame:
    """Per user: the pool products with the smallest md5('seed|user|product').

    ``users`` has a ``user_id`` column; ``pool`` is the bounded pool list.
    The pool (a literal array of at most ``pool_size`` ids) is hashed within each
    user's row and cut to the ``sample_size`` smallest hashes before rows are made of
    it; the work per user is bounded by the pool size.
    """
    if not pool:
        return users.select("user_id").limit(0).withColumn("product_id", F.lit(None).cast("string"))
    # Hashing the pool for each user is the work here, so the users are spread
    # over the full shuffle width first; an explicit partition count is not
    # coalesced away by adaptive execution, which only sees the small input.
    spark = users.sparkSession
    parts = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    # One array literal keeps the plan small however long the pool is.
    hashed = F.transform(F.lit([p for p, _ in pool]), lambda p: F.struct(
        F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("user_id"), p)).alias("h"), p.alias("p")))
    picked = F.slice(F.sort_array(hashed), 1, min(sample_size, len(pool)))
    return (users.select("user_id").repartition(parts, "user_id")
            .select("user_id", F.explode(picked).alias("_x")).select("user_id", F.col("_x.p").alias("product_id")))


def generate_candidates(users: DataFrame, train: DataFrame, pool: list,
                        sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Sampled pool products minus everything the user reviewed in training."""
    sample = sample_popular(users, pool, sample_size)
    # Only reviews of pool products can remove a candidate, so a user's list is no longer than
    # the pool.  It joins by user, and the sample stays where it is.
    seen = (train.filter(F.col("product_id").isin([p for p, _ in pool]))
            .groupBy("user_id").agg(F.collect_set("product_id").alias("_seen")))
    return (sample.join(seen, "user_id", "left")
            .filter(F.isnull("_seen") | ~F.array_contains("_seen", F.col("product_id"))).drop("_seen"))


def counted_candidates(users: DataFrame, train: DataFrame, pool: list) -> DataFrame:
    """Candidates with ``m``, the number of the user's candidates."""
    each = Window.partitionBy("user_id")
    return generate_candidates(users, train, pool).withColumn("m", F.count(F.lit(1)).over(each))


def pool_frame(spark, pool: list) -> DataFrame:
    """The bounded pool as a small DataFrame (product_id, avg_rating)."""
    return spark.createDataFrame(pool, "product_id string, avg_rating double")


def rating_score(candidates: DataFrame, pool: list, key: str = "user_id") -> DataFrame:
    """avg_rating / M per candidate, M = best avg_rating among the key's candidates."""
    spark = candidates.sparkSession
    # Candidates come from the pool, so the ratings come from the bounded pool table.
    rated = candidates.join(F.broadcast(pool_frame(spark, pool)), "product_id")
    best = F.max("avg_rating").over(Window.partitionBy(key))
    return rated.withColumn(
        "rating_score", F.when(best > 0, F.col("avg_rating") / best).otherwise(F.col("avg_rating")))


def anchor_product(users: DataFrame, train: DataFrame, pool: list) -> DataFrame:
    """``(user_id, anchor_id, source)``: the product of the user's highest-rated
    training row (ties to the smaller product id), else the top-rated product."""
    best = train.groupBy("user_id").agg(
        F.min(F.struct((-F.col("rating")).alias("r"), F.col("product_id").alias("p"))).alias("_b"))
    top = pool[0][0] if pool else None
    j = users.select("user_id").join(best, "user_id", "left")
    return j.select(
        "user_id",
        F.coalesce(F.col("_b.p"), F.lit(top)).alias("anchor_id"),
        F.when(F.col("_b").isNotNull(), F.lit("history")).otherwise(F.lit("top_rated")).alias("source"),
    )


def content_scores(cands: DataFrame, catalog: DataFrame, vectors: DataFrame,
                   cutoff: bool = True, key: str = "request_id", width: int = VECTOR_WIDTH,
                   usable: DataFrame | None = None) -> DataFrame:
    """cb_score per candidate row ``(key, anchor_id, product_id, m)``.

    With ``cutoff``, a candidate scores its cosine only if it is among the
    anchor's ``m`` highest-ranked other catalogue products; ``m`` never
    exceeds the sample size, so one top-k search with k = max(m) over the
    distinct anchors serves every request.  Without ``cutoff`` each candidate
    gets its own cosine.  Anchors outside the catalogue, and a candidate equal
    to its anchor, score 0.
    """
    # ``usable``: already checked (id, vector) rows for the catalogue, if the caller has them.
    vecs = usable if usable is not None else usable_vectors(catalog, vectors, width=width)
    anchors = cands.select(F.col("anchor_id").alias("id")).distinct().join(vecs, "id")
    if cutoff:
        k = cands.agg(F.max("m").alias("k")).collect()[0]["k"] or 0
        # Few entries of the lists are candidates. Once these are stored, Spark knows how small they
        # are, and the candidate rows stay where they are.
        asked = F.broadcast(cands.select("product_id").distinct())
        top = stage(top_k_cosine(anchors, vecs, int(k), width=width).select(
            "anchor_id", F.col("item_id").alias("product_id"), F.col("rank").alias("_r"),
            F.col("score").alias("_cos")).join(asked, "product_id", "left_semi"), "candidates-in-lists")
        j = cands.join(top, ["anchor_id", "product_id"], "left")
        cb = F.when(F.col("_r") <= F.col("m"), F.col("_cos")).otherwise(F.lit(0.0))
        return j.withColumn("cb_score", F.coalesce(cb, F.lit(0.0))).drop("_r", "_cos")
    # Candidates are pool products: their vectors form a bounded table.
    cand_vecs = vecs.join(cands.select(F.col("product_id").alias("id")).distinct(), "id", "left_semi")
    j = (cands.join(anchors.select(F.col("id").alias("anchor_id"), F.col("vector").alias("_av")), "anchor_id", "left")
         .join(F.broadcast(cand_vecs.select(F.col("id").alias("product_id"), F.col("vector").alias("_cv"))),
               "product_id", "left"))
    cb = F.when(F.col("_av").isNull() | F.col("_cv").isNull() | (F.col("anchor_id") == F.col("product_id")),
                F.lit(0.0)).otherwise(cosine("_av", "_cv"))
    return j.withColumn("cb_score", cb).drop("_av", "_cv")


def neural_scores(cands: DataFrame, model, pool: list | None = None) -> DataFrame:
    """ncf_score per candidate row (0 when the user or the product is unknown).

    Rows that already hold their user's ``user_term`` (null if unknown) are not joined with the users.
    With ``pool`` (candidates are pool products), only the pool's product
    terms are needed: at most ``pool_size`` rows, broadcast, so the candidate
    rows are never shuffled by product.
    """
    if model is None:
        return cands.withColumn("ncf_score", F.lit(0.0))
    terms = ncf_ops.product_terms(model)
    if pool is not None:
        terms = F.broadcast(terms.filter(F.col("product_id").isin([p for p, _ in pool])))
    if "user_term" not in cands.columns:
        cands = cands.join(ncf_ops.user_terms(model), "user_id", "left")
    j = cands.join(terms, "product_id", "left")
    score = F.when(F.col("user_term").isNull() | F.col("product_term").isNull(), F.lit(0.0)).otherwise(
        ncf_ops.sigmoid_score(model))
    return j.withColumn("ncf_score", score).drop("user_term", "product_term")


def blend(df: DataFrame, weights=WEIGHTS) -> DataFrame:
    """score = 0.4 cb_score + 0.3 ncf_score + 0.3 rating_score (absent signals are 0).

    The weights are not renormalised.  An optional ``collaborative`` weight
    adds ``weight * cf_score`` when the rows carry a ``cf_score`` column.
    """
    score = (F.lit(weights["content"]) * F.col("cb_score") + F.lit(weights["neural"]) * F.col("ncf_score")
             + F.lit(weights["rating"]) * F.col("rating_score"))
    cf_weight = weights.get("collaborative", 0.0)
    if cf_weight and "cf_score" in df.columns:
        score = score + F.lit(cf_weight) * F.coalesce(F.col("cf_score"), F.lit(0.0))
    return df.withColumn("score", score)


def scored_candidates(requests: DataFrame, train: DataFrame, catalog: DataFrame, pool: list,
                      vectors: DataFrame | None, model, content_mode: str = "top_k",
                      default_top_n: int = DEFAULT_TOP_N, key: str = "request_id",
                      width: int = VECTOR_WIDTH, usable: DataFrame | None = None) -> DataFrame:
    """All candidates of each request with their three signals; parameters as in ``score_and_rerank``."""
    req = requests.filter(F.col("user_id").isNotNull()).select(
        key, "user_id", "anchor_product_id",
        F.coalesce(F.col("top_n"), F.lit(default_top_n)).alias("n"))
    users = req.select("user_id").distinct()
    if model is not None:
        # Taken along from here, where a request is one row and not yet one for each candidate.
        req = req.join(ncf_ops.user_terms(model), "user_id", "left")
    rows = rating_score(req.join(counted_candidates(users, train, pool), "user_id"), pool, key)
    if content_mode != "none":
        anchors = anchor_product(users, train, pool)
        rows = rows.join(anchors.select("user_id", F.col("anchor_id").alias("_ua")), "user_id", "left")
        rows = rows.withColumn("anchor_id", F.coalesce("anchor_product_id", "_ua")).drop("_ua")
    # The candidate rows feed several searches and joins: store them once.
    rows = stage(rows, "rerank-candidates")
    if content_mode == "none":
        rows = rows.withColumn("anchor_id", F.lit(None).cast("string")).withColumn("cb_score", F.lit(0.0))
    elif vectors is None:
        rows = rows.withColumn("cb_score", F.lit(0.0))
    else:
        rows = content_scores(rows, catalog, vectors, cutoff=(content_mode == "top_k"), key=key, width=width,
                              usable=usable)
    return neural_scores(rows, model, pool)


def score_and_rerank(requests: DataFrame, train: DataFrame, catalog: DataFrame, pool: list,
                     vectors: DataFrame | None, model, content_mode: str = "top_k",
                     default_top_n: int = DEFAULT_TOP_N, key: str = "request_id",
                     width: int = VECTOR_WIDTH, weights=WEIGHTS, cf_scores: DataFrame | None = None,
                     usable: DataFrame | None = None) -> DataFrame:
    """Blend the three signals for each request's candidates and keep the top ``n``.

    ``requests``: ``(key, user_id, anchor_product_id, top_n)``; requests with a
    null user are ignored.  ``content_mode``: 'top_k' (cut-off content score),
    'exact' (every candidate's cosine) or 'none' (no content signal, no anchor).
    ``model`` is an ``NcfModel`` or None (no neural signal).
    """
    rows = scored_candidates(requests, train, catalog, pool, vectors, model, content_mode, default_top_n, key, width, usable)
    if cf_scores is not None and weights.get("collaborative", 0.0):
        rows = rows.join(cf_scores.select("user_id", "product_id", "cf_score"), ["user_id", "product_id"], "left")
    rows = blend(rows, weights)
    # With one bound for all requests, most rows are dropped before they are shuffled for ranking.
    most = requests.agg(F.max(F.coalesce("top_n", F.lit(default_top_n)))).first()[0] or 0
    ranked = top_n_within(rows, [key], "score", "product_id", "n").filter(F.col("rank") <= most)
    details = F.broadcast(catalog.join(
        F.broadcast(pool_frame(catalog.sparkSession, pool).select("product_id")), "product_id", "left_semi")
        .select("product_id", "product_name", "category"))
    return ranked.join(details, "product_id", "left").select(
        key, "rank", "user_id", "anchor_id", "product_id", "product_name", "category",
        "score", "cb_score", "rating_score", "ncf_score")
