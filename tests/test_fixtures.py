"""Hand-worked cases for the cleaning, catalogue, collaborative, content and neural rules."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hybridrec.operators import catalog as cat
from hybridrec.operators import cleaning
from hybridrec.operators import collaborative as cf
from hybridrec.operators import hybrid as hy
from hybridrec.operators import ncf as ncf_ops
from hybridrec.operators import svd as svd_ops
from hybridrec.sources.feed import MissingColumnsError, read_review_files
from hybridrec.sources.models import NcfModel

# Training rows (user, product, rating); review ids give the row order.
RATINGS = [("u1", "p1", 5.0), ("u2", "p1", 4.0), ("u2", "p2", 2.0), ("u2", "p2", 4.0),
           ("u3", "p2", 5.0), ("u3", "p3", 1.0), ("u4", "p3", 2.0), ("u4", "p4", 0.0)]


@pytest.fixture(scope="module")
def train(spark):
    rows = [(f"r{i}", u, p, r, f"text {i}", f"name {p}", f"cat|{p}") for i, (u, p, r) in enumerate(RATINGS)]
    return spark.createDataFrame(rows, "review_id string, user_id string, product_id string, rating double, "
                                       "review_content string, product_name string, category string")


def collect_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


# ---------------------------------------------------------------- raw CSV feed

# Made-up review records for the test, with quoted commas, doubled quotes and a line break.
CSV = '''review_id,user_id,product_id,rating,review_content,product_name,category,rating_count,ingested_at,batch_id
r1,u1,p1,4.5,"good, ""solid"" cable",Cable,Tech|Cables,"24,269",2025-01-01 00:00:00,1
r2,"u2,u3",p1,4,shared row,Cable,Tech|Cables,10,2025-01-01 00:00:00,1
r3,u2,p2,|,bad rating,Remote,Tech|Remotes,10,2025-01-01 00:00:00,1
r4,u2,p2,NaN,missing rating,Remote,Tech|Remotes,10,2025-01-01 00:00:00,1
r5,u3,p2,3,,Remote,,3K,2025-01-01 00:00:00,1
r6,u4,p3,0,"two
lines",Brush,Home,1.5K,2025-01-01 00:00:00,1
r7,,p3,2,no user,Brush,Home,,2025-01-01 00:00:00,1
'''


def test_csv_feed_cleaning(spark, scratch):
    path = f"{scratch}/feed.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(CSV)
    feed = read_review_files(spark, path, fmt="csv")
    clean = {r["user_id"]: r for r in cleaning.clean_reviews(feed).collect()}
    assert set(clean) == {"u1", "u3", "u4"}
    assert clean["u1"]["rating_count"] == 24269 and clean["u1"]["review_content"] == 'good, "solid" cable'
    assert clean["u3"]["review_content"] == "" and clean["u3"]["category"] == "" and clean["u3"]["rating_count"] == 3000
    assert clean["u4"]["rating"] == 0 and clean["u4"]["rating_count"] == 1500
    assert clean["u4"]["review_content"] == "two\nlines"
    reasons = collect_map(cleaning.review_rejects(feed), "review_id", "reason")
    assert reasons == {"r2": "multi_user", "r3": "bad_rating", "r4": "bad_rating", "r7": "missing_user"}


def test_missing_columns_are_named(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("user_id,product_id,rating,text\nu1,p1,5,nice\n")
    with pytest.raises(MissingColumnsError) as err:
        read_review_files(spark, path, fmt="csv")
    assert "review_content" in str(err.value) and "product_name" in str(err.value) and "category" in str(err.value)


def test_rating_count_readings(spark):
    df = spark.createDataFrame([("24,269",), ("3K",), ("1.5K",), ("0K",), ("N/A",), ("—",), (None,)], "raw string")
    from hybridrec.functions.parsing import legacy_rating_count, parse_rating_count
    out = df.select("raw", parse_rating_count("raw").alias("v"), legacy_rating_count("raw").alias("l")).collect()
    got = {r["raw"]: (r["v"], r["l"]) for r in out}
    assert got["24,269"] == (24269.0, 24269.0)
    assert got["3K"] == (3000.0, 3000.0)
    assert got["1.5K"] == (1500.0, 1.5)
    assert got["0K"] == (0.0, 0.0)
    assert got["N/A"] == (None, None) and got["—"] == (None, None) and got[None] == (None, None)


# ---------------------------------------------------------------- catalogue and collaborative

def test_catalogue_and_matrix(train):
    means = collect_map(cat.product_catalog(train), "product_id", "avg_rating")
    assert means["p1"] == 4.5 and means["p3"] == 1.5 and means["p4"] == 0.0
    assert means["p2"] == pytest.approx(11 / 3)
    cells = {(r["user_id"], r["product_id"]): r["rating"] for r in cat.interaction_matrix(train).collect()}
    assert cells[("u2", "p2")] == 3.0 and cells[("u4", "p4")] == 0.0


def test_svd_rank_is_clamped(train):
    model = svd_ops.fit_svd(cat.interaction_matrix(train), 20)
    assert model.rank == 3


def _neighbourhood(spark, train, users):
    factors = spark.createDataFrame([(u, [1.0, float(i)]) for i, u in enumerate(["u1", "u2", "u3", "u4"])],
                                    "id string, vector array<double>")
    nbrs = cf.similar_users(factors, k=10, width=2)
    inter = cat.interaction_matrix(train)
    scores = cf.neighbour_scores(nbrs, inter)
    index = cat.index_ids(cat.product_catalog(train).select(F.col("product_id").alias("id"))) \
        .withColumnRenamed("id", "product_id")
    req = spark.createDataFrame([(u, u, 5) for u in users], "request_id string, user_id string, n int")
    known = req.join(factors.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    return cf.rank_unrated(known, scores, inter, index)


def test_collaborative_scores(spark, train):
    out = _neighbourhood(spark, train, ["u1", "u4", "nobody"]).collect()
    by_user = {}
    for r in out:
        by_user.setdefault(r["user_id"], {})[r["product_id"]] = r["cf_score"]
    assert by_user["u1"] == pytest.approx({"p2": 8 / 3, "p3": 1.0, "p4": 0.0})
    assert by_user["u4"] == pytest.approx({"p1": 3.0, "p2": 8 / 3, "p4": 0.0})
    assert "nobody" not in by_user


def test_candidates_and_anchors(spark, train):
    catalog = cat.product_catalog(train)
    pool = hy.popular_pool(catalog)
    users = spark.createDataFrame([("u1",), ("u2",), ("u3",), ("u4",), ("nobody",)], "user_id string")
    cands = hy.generate_candidates(users, train, pool)
    assert sorted(r["product_id"] for r in cands.filter("user_id = 'u4'").collect()) == ["p1", "p2"]
    assert cands.filter("user_id = 'nobody'").count() == 4
    anchors = collect_map(hy.anchor_product(users, train, pool), "user_id", "anchor_id")
    assert anchors == {"u1": "p1", "u2": "p1", "u3": "p2", "u4": "p3", "nobody": "p1"}


# ---------------------------------------------------------------- re-ranking

def test_rating_ratio_and_blend(spark):
    # Mean ratings A=5.0, B=3.1, C=4.3; given content and neural scores per candidate.
    pool = [("A", 5.0), ("C", 4.3), ("B", 3.1)]
    rows = [("u1", "A", 0.902301, 0.488596), ("u1", "B", 0.897031, 0.255800),
            ("u2", "A", 0.889534, 0.631638), ("u2", "C", 0.897031, 0.626044),
            ("u3", "C", 0.902301, 0.550790), ("u3", "B", 0.889534, 0.311213)]
    df = spark.createDataFrame(rows, "user_id string, product_id string, cb_score double, ncf_score double")
    scored = hy.blend(hy.rating_score(df, pool))
    got = {(r["user_id"], r["product_id"]): (r["rating_score"], r["score"]) for r in scored.collect()}
    want = {("u1", "A"): (1.0, 0.807499), ("u1", "B"): (0.62, 0.621553), ("u2", "A"): (1.0, 0.845305),
            ("u2", "C"): (0.86, 0.804626), ("u3", "C"): (1.0, 0.826157), ("u3", "B"): (0.72093, 0.665456)}
    for k, (rs, sc) in want.items():
        assert got[k][0] == pytest.approx(rs, abs=2e-6)
        assert got[k][1] == pytest.approx(sc, abs=2e-6)


def test_content_cut_off(spark):
    vecs = {"a": (1, 0), "b": (0.8, 0.6), "c": (0.6, 0.8), "d": (0.28, 0.96), "e": (-1, 0), "z": (0, 0)}
    vectors = spark.createDataFrame([(k, [float(x) for x in v]) for k, v in vecs.items()],
                                    "product_id string, vector array<float>")
    catalog = spark.createDataFrame([(k, f"n{k}", "c", 4.0 if k == "c" else 5.0 if k == "d" else 3.0) for k in vecs],
                                    "product_id string, product_name string, category string, avg_rating double")
    pool = [("d", 5.0), ("c", 4.0)]
    cands = spark.createDataFrame([(1, "u", "a", "c", 2), (1, "u", "a", "d", 2)],
                                  "request_id int, user_id string, anchor_id string, product_id string, m int")
    for cutoff, want in [(True, {"c": 0.48, "d": 0.3}), (False, {"c": 0.48, "d": 0.412})]:
        cb = hy.content_scores(cands, catalog, vectors, cutoff=cutoff, width=2)
        scored = hy.blend(hy.rating_score(cb, pool, "request_id").withColumn("ncf_score", F.lit(0.0)))
        got = collect_map(scored, "product_id", "score")
        assert got == pytest.approx(want)


def test_similar_products_exclude_by_id_and_keep_negatives(spark):
    from hybridrec.operators.similarity import top_k_cosine
    vecs = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [1.0, 0.0]), ("c", [-1.0, 0.0]), ("z", None)],
                                 "id string, vector array<double>")
    top = {(r["anchor_id"], r["rank"]): (r["item_id"], r["score"]) for r in top_k_cosine(vecs, vecs, 3, width=2).collect()}
    assert top[("a", 1)] == ("b", pytest.approx(1.0))
    assert top[("a", 2)] == ("z", 0.0)
    assert top[("a", 3)] == ("c", pytest.approx(-1.0))
    assert [top[("z", i)][0] for i in (1, 2, 3)] == ["a", "b", "c"]


# ---------------------------------------------------------------- neural model


def test_normal_initialisation(spark):
    ids = spark.range(2000).select(F.col("id").cast("string").alias("user_id"), F.lit("p").alias("product_id"))
    model = ncf_ops.init_model(ids, width=16)
    values = np.array([x for r in model.users.collect() for x in r["embedding"]])
    assert abs(values.mean()) < 0.02 and abs(values.std() - 1) < 0.02
    bound = 1 / math.sqrt(32)
    assert all(abs(w) <= bound for w in model.w_user + model.w_product)


def test_legacy_cleaning(spark, scratch):
    path = f"{scratch}/feed_legacy.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(CSV)
    feed = read_review_files(spark, path, fmt="csv")
    clean = {r["review_id"]: r for r in cleaning.clean_reviews(feed, legacy=True).collect()}
    assert set(clean) == {"r1", "r5", "r6", "r7"}
    assert clean["r5"]["review_content"] == "nan" and clean["r5"]["category"] == "nan"
    assert clean["r6"]["rating_count"] == 1.5 and clean["r7"]["user_id"] == "nan"


def test_pivot_for_a_short_product_list(train):
    wide = {r["user_id"]: r for r in cat.interaction_pivot(cat.interaction_matrix(train), ["p1", "p4"]).collect()}
    assert wide["u2"]["p1"] == 4.0 and wide["u2"]["p4"] == 0.0 and wide["u4"]["p4"] == 0.0
