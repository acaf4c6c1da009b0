"""What jobs move and hold as tables grow."""

import numpy as np
from pyspark.sql import functions as F

from hybridrec.operators import hybrid, ncf
from hybridrec.operators.similarity import approx_top_k_cosine, block_top_k, top_k_cosine


def _plan(df):
    return df._jdf.queryExecution().toString()


def test_search_copies_each_vector_to_few_tasks(spark):
    """30,000 short vectors fit one item block, so anchors are not copied at all."""
    rows = spark.range(30_000).select(F.col("id").cast("string").alias("id"), F.array(F.sin("id"), F.cos("id")).alias("vector"))
    plan = _plan(top_k_cosine(rows, rows, 3, width=2))
    assert "explode(sequence(0, 0" in plan


def test_block_search_agrees_with_sorting_all_scores():
    """Many equal, zero and scaled vectors, so that ties decide."""
    rng = np.random.default_rng(5)
    vectors = rng.integers(-1, 2, (3000, 4)).astype(float)
    vectors[::7] *= 3
    ids = np.array([f"p{i:04d}" for i in rng.permutation(3000)], object)
    lengths = np.linalg.norm(vectors, axis=1)
    for anchor, k in ((0, 1), (7, 30), (int(np.flatnonzero(lengths == 0)[0]), 12)):
        length = lengths[anchor] * lengths
        cos = np.where(length > 0, vectors @ vectors[anchor] / np.where(length > 0, length, 1), 0)
        order = np.lexsort((ids.astype(str), -np.floor(cos * 1e6 + 0.5)))
        got = block_top_k(ids[[anchor]], vectors[[anchor]], ids, vectors, k)
        assert list(got[1]) == [ids[j] for j in order if j != anchor][:k]


def test_approximate_search_finds_most_neighbours_without_clusters(spark):
    rng = np.random.default_rng(6)
    rows = [(f"v{i:04d}", [float(x) for x in v]) for i, v in enumerate(rng.standard_normal((2500, 6)))]
    rows += [(f"z{i}", [0.0] * 6) for i in range(3)]
    vecs = spark.createDataFrame(rows, "id string, vector array<double>")
    exact = {(r.anchor_id, r.item_id) for r in top_k_cosine(vecs, vecs, 5, width=6).collect()}
    found = [(r.anchor_id, r.item_id) for r in approx_top_k_cosine(vecs, vecs, 5, width=6, bucket_rows=50).collect()]
    assert len(found) == len(set(found)) == 5 * len(rows)
    assert len(exact & set(found)) >= 0.9 * len(exact)


def test_sample_keeps_one_row_a_user_until_it_is_drawn(spark):
    users = spark.createDataFrame([("a",), ("b",)], "user_id string")
    pool = [(f"p{i}", 4.0) for i in range(90)]
    train = spark.createDataFrame([("a", f"p{i}") for i in range(80)] + [("a", "p1"), ("c", "p3")], "user_id string, product_id string")
    sample = hybrid.sample_popular(users, pool, 20)
    assert "Window" not in _plan(sample)
    drawn = {tuple(r) for r in sample.collect()}
    assert {u: sum(x == u for x, _ in drawn) for u in "ab"} == {"a": 20, "b": 20}
    left = {tuple(r) for r in hybrid.generate_candidates(users, train, pool, 20).collect()}
    assert left == drawn - {("a", f"p{i}") for i in range(80)}


def _few_requests(spark):
    """Two users' requests over a pool of three products, with vectors and a neural model of width 2."""
    catalog = spark.createDataFrame([(p, f"name {p}", "c", 4.0) for p in "abcd"], "product_id string, product_name string, category string, avg_rating double")
    vectors = spark.createDataFrame([(p, [1.0, float(i)]) for i, p in enumerate("abcd")], "id string, vector array<double>")
    train = spark.createDataFrame([("u", "d", 5.0), ("v", "a", 3.0)], "user_id string, product_id string, rating double")
    requests = spark.createDataFrame([(1, "u", None, 2), (2, "v", "d", None), (3, "new", None, 1), (4, None, "a", 3)],
                                     "request_id int, user_id string, anchor_product_id string, top_n int")
    model = ncf.init_model(train, width=2)
    return requests, train, catalog, [(p, 4.0) for p in "abc"], vectors, model


def test_neural_scores_do_not_shuffle_candidates_by_user(spark):
    requests, train, catalog, pool, vectors, model = _few_requests(spark)
    scored = hybrid.scored_candidates(requests, train, catalog, pool, vectors, model, content_mode="none")
    assert "Exchange hashpartitioning(user_id" not in _plan(scored).split("Physical Plan")[-1]
    alone = hybrid.neural_scores(scored.select("request_id", "user_id", "product_id"), model, pool)
    got, want = ({(r.request_id, r.product_id): r.ncf_score for r in rows.collect()} for rows in (scored, alone))
    assert got == want and len(got) == 8 and got[3, "a"] == 0 < got[1, "a"]


def test_content_scores_do_not_shuffle_candidates(spark):
    requests, train, catalog, pool, vectors, _ = _few_requests(spark)
    rows = spark.createDataFrame([(1, "d", p, 2) for p in "abc"], "request_id int, anchor_id string, product_id string, m int")
    scored = hybrid.content_scores(rows, catalog, None, width=2, usable=vectors)
    assert "Exchange hashpartitioning" not in _plan(scored).split("Physical Plan")[-1]
    assert {r.product_id: r.cb_score > 0 for r in scored.collect()} == {"a": False, "b": True, "c": True}


def test_candidates_are_cut_before_they_are_shuffled_for_ranking(spark):
    requests, train, catalog, pool, vectors, model = _few_requests(spark)
    ranked = hybrid.score_and_rerank(requests, train, catalog, pool, None, model)
    assert "WindowGroupLimit" in _plan(ranked).split("Physical Plan")[-1]
    assert {(r.request_id, r["rank"]) for r in ranked.collect()} == {(1, 1), (1, 2), (2, 1), (2, 2), (3, 1)}
