"""Jobs without fixed output, checked by brute force, round trips or stated laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from hybridrec.plans import jobs
from hybridrec.plans.serving import merge_latest_answers
from tests.oracle import duck
from hybridrec.plans import reference_sql


def test_distinct_estimates_within_two_percent(spark, medium_dir):
    exact = jobs.dataset_counts(spark, medium_dir).collect()[0]
    est = jobs.dataset_counts_approx(spark, medium_dir).collect()[0]
    assert est["n_rows"] == exact["n_rows"]
    assert abs(est["n_users_est"] - exact["n_users"]) <= 0.02 * exact["n_users"]
    assert abs(est["n_products_est"] - exact["n_products"]) <= 0.02 * exact["n_products"]


def test_approximate_neighbours_on_the_tables(spark, medium_dir):
    for exact_job, approx_job, key, other in [
            (jobs.similar_users, jobs.similar_users_approx, "user_id", "neighbour_id"),
            (jobs.similar_products, jobs.similar_products_approx, "anchor_id", "product_id")]:
        exact = {(r[key], r[other]) for r in exact_job(spark, medium_dir).collect()}
        approx = approx_job(spark, medium_dir).collect()
        pairs = {(r[key], r[other]) for r in approx}
        assert len(pairs) == len(approx) and all(a != b for a, b in pairs)
        assert len(exact & pairs) >= 0.9 * len(exact)


def test_svd_factors_match_dense_decomposition(spark, small_dir):
    inter = duck(small_dir).execute(reference_sql.INTERACTION_MATRIX_SQL).df()
    users = {u: i for i, u in enumerate(sorted(inter.user_id.unique()))}
    prods = {p: i for i, p in enumerate(sorted(inter.product_id.unique()))}
    x = np.zeros((len(users), len(prods)))
    for r in inter.itertuples():
        x[users[r.user_id], prods[r.product_id]] = r.rating
    u, s, _ = np.linalg.svd(x, full_matrices=False)
    got = {r["user_id"]: np.array(r["factors"]) for r in jobs.svd_user_factors(spark, small_dir).collect()}
    f = np.array([got[k] for k in sorted(users)])
    k = f.shape[1]
    want = u[:, :k] * s[:k]
    for j in range(k):
        sign = 1.0 if f[:, j] @ want[:, j] >= 0 else -1.0
        np.testing.assert_allclose(sign * f[:, j], want[:, j], atol=1e-6 * s[0])


def test_report_round_trip(spark, small_dir, scratch):
    out = f"{scratch}/report"
    rows = jobs.write_recommendations_report(spark, small_dir, out_dir=out)
    text = [r["value"] for r in spark.read.text(out).collect()]
    users = [r["user_id"] for r in jobs.sample_users(spark, small_dir).collect()]
    assert sum(1 for line in text if line == "=" * 50) == len(users)
    assert sorted(line[len("User: "):] for line in text if line.startswith("User: ")) == sorted(users)
    assert len(text) == rows.count()
    # Overwrite, not append.
    jobs.write_recommendations_report(spark, small_dir, out_dir=out)
    assert len([r for r in spark.read.text(out).collect()]) == len(text)


def test_serving_merge_is_idempotent_and_keeps_newer(spark, scratch):
    # Made-up requests and answers for the test.
    reqs = spark.createDataFrame(
        [(1, "A", "2026-01-01"), (2, "A", "2026-01-02"), (3, "B", "2026-01-01")],
        "request_id bigint, user_id string, requested_at string").withColumn("requested_at", F.to_timestamp("requested_at"))
    answers = spark.createDataFrame(
        [(1, 1, "A", "x", 0.5), (2, 1, "A", "y", 0.4), (3, 1, "B", "z", 0.3), (3, 2, "B", "w", 0.2)],
        "request_id bigint, rank int, user_id string, product_id string, score double")
    table = f"{scratch}/serving"
    first = sorted(tuple(r) for r in merge_latest_answers(spark, table, reqs, answers).collect())
    again = sorted(tuple(r) for r in merge_latest_answers(spark, table, reqs, answers).collect())
    assert first == again == [("A", 1, 2, "y", 0.4), ("B", 1, 3, "z", 0.3), ("B", 2, 3, "w", 0.2)]
    # An older request arriving later does not replace the newer answer.
    old = reqs.filter("request_id = 1")
    after = sorted(tuple(r) for r in merge_latest_answers(spark, table, old, answers).collect())
    assert after == first


def test_whole_job_runs_and_writes_a_report(spark, small_dir, scratch):
    out = f"{scratch}/whole"
    recs = jobs.recommend_hybrid(spark, small_dir, out_dir=out, epochs=3)
    users = {r["user_id"] for r in recs.collect()}
    assert 0 < len(users) <= 5
    loss = spark.read.parquet(f"{out}/loss").orderBy("epoch").collect()
    assert len(loss) == 3 and loss[-1]["loss"] < loss[0]["loss"]
    assert spark.read.text(f"{out}/report").count() > 0


def test_rating_signal_alone(spark, small_dir):
    """With neither content nor neural signal the blend is 0.3 x the rating signal."""
    from hybridrec.operators import hybrid as hy
    from hybridrec.plans.inputs import Inputs
    inp = Inputs(spark, small_dir)
    out = hy.score_and_rerank(inp.requests, inp.train, inp.catalog, inp.pool, None, None,
                              content_mode="none").collect()
    assert out
    for r in out:
        assert r["cb_score"] == 0 and r["ncf_score"] == 0 and r["anchor_id"] is None
        assert r["score"] == pytest.approx(0.3 * r["rating_score"])
    by_request = {}
    for r in out:
        by_request.setdefault(r["request_id"], []).append((r["rank"], round(r["score"], 6), r["product_id"]))
    for rows in by_request.values():
        rows.sort()
        assert [k for k, _, _ in rows] == list(range(1, len(rows) + 1))
        assert [(-s, p) for _, s, p in rows] == sorted((-s, p) for _, s, p in rows)


def test_content_signal_works_for_wide_vectors(spark, small_dir, scratch):
    products = jobs.product_catalog(spark, small_dir).select("product_id")
    wide = products.select("product_id", F.transform(F.sequence(F.lit(1), F.lit(768)), lambda i: (
        1 + F.pmod(F.xxhash64("product_id", i), F.lit(100)) / 100).cast("float")).alias("vector"))
    recs = jobs.recommend_hybrid(spark, small_dir, out_dir=scratch, epochs=1, vectors=wide).collect()
    assert any(r.cb_score > 0 for r in recs)
    with pytest.raises(ValueError):
        jobs.vector_width(wide.unionByName(wide.withColumn("vector", F.slice("vector", 1, 64))))


def test_a_second_run_leaves_the_first_result_readable(spark, small_dir, scratch):
    first = jobs.top_unseen_rated(spark, small_dir, out_dir=scratch)
    second = jobs.top_unseen_rated(spark, small_dir, out_dir=scratch)
    assert first.count() == second.count() > 0
