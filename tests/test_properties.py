"""Properties: splits, distributed rank, radix selection, search invariants, merges, plans."""

import hashlib
import random

from pyspark.sql import functions as F

from hybridrec.operators import catalog as cat
from hybridrec.operators import splitting
from hybridrec.operators.similarity import approx_top_k_cosine, top_k_cosine
from hybridrec.plans import jobs


def test_splits_are_disjoint_complete_and_sized(spark, medium_dir):
    from hybridrec.plans.inputs import Inputs
    inp = Inputs(spark, medium_dir)
    clean = jobs._clean_stored(inp)
    n = clean.count()
    rnd = splitting.split_random(clean)
    assert rnd.count() == n and rnd.select("review_id").distinct().count() == n
    assert rnd.filter("is_test").count() == -((-n) // 5)
    strat = splitting.split_stratified(clean)
    per_user = strat.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"),
                                           F.sum(F.col("is_test").cast("int")).alias("t")).collect()
    for r in per_user:
        assert r["t"] == min(r["n"] - 1, (2 * r["n"] + 5) // 10)


def test_radix_selection_over_several_levels(spark, monkeypatch):
    monkeypatch.setattr(splitting, "FINAL_ROWS", 3)
    values = [hashlib.md5(str(i).encode()).hexdigest() for i in range(3000)]
    # Share long prefixes on purpose so selection has to descend.
    values += ["abcd" + v[4:] for v in values[:500]]
    df = spark.createDataFrame([(v,) for v in values], "h string")
    ordered = sorted(values)
    for k in [1, 17, 499, 1800, len(values)]:
        assert splitting.kth_smallest_hex(df, "h", k) == ordered[k - 1]


def test_index_ids_dense_and_ordered(spark):
    ids = ["b", "a", "a ", "B", "é", "z", "a"] * 3
    df = spark.createDataFrame([(x,) for x in ids], "id string").repartition(5)
    out = sorted((r["idx"], r["id"]) for r in cat.index_ids(df).collect())
    assert [i for i, _ in out] == list(range(6))
    assert [x for _, x in out] == sorted(set(ids))


def _vectors(spark, n, width, seed=3, clusters=20):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(clusters)]
    rows = []
    for i in range(n):
        c = centres[i % clusters]
        rows.append((f"v{i:05d}", [x + rng.gauss(0, 0.3) for x in c]))
    return spark.createDataFrame(rows, "id string, vector array<double>")


def test_exact_search_is_partition_independent(spark):
    vecs = _vectors(spark, 600, 8)
    a = {(r["anchor_id"], r["rank"]): r["item_id"] for r in top_k_cosine(vecs, vecs, 5, width=8).collect()}
    b = {(r["anchor_id"], r["rank"]): r["item_id"]
         for r in top_k_cosine(vecs.repartition(7), vecs.repartition(3), 5, width=8, block_rows=97).collect()}
    assert a == b


def test_each_anchor_may_have_its_own_depth(spark):
    vecs = _vectors(spark, 200, 8)
    full = {(r["anchor_id"], r["rank"]): r["item_id"] for r in top_k_cosine(vecs, vecs, 199, width=8).collect()}
    depth = {f"v{i:05d}": i % 7 - 1 for i in range(0, 200, 3)} | {"v00001": 500}
    asking = vecs.join(spark.createDataFrame(list(depth.items()), "id string, most int"), "id")
    got = {(r["anchor_id"], r["rank"]): r["item_id"] for r in top_k_cosine(asking, vecs, "most", width=8, block_rows=30).collect()}
    assert got == {(a, rank): item for (a, rank), item in full.items() if rank <= depth.get(a, 0)}


def test_approximate_search_recall(spark):
    vecs = _vectors(spark, 3000, 8)
    exact = {(r["anchor_id"], r["item_id"]) for r in top_k_cosine(vecs, vecs, 5, width=8).collect()}
    approx = approx_top_k_cosine(vecs, vecs, 5, width=8, bucket_rows=200).collect()
    pairs = {(r["anchor_id"], r["item_id"]) for r in approx}
    assert len(pairs) == len(approx)
    assert all(a != i for a, i in pairs)
    assert len(exact & pairs) / len(exact) >= 0.9
    per_anchor = {}
    for a, _ in pairs:
        per_anchor[a] = per_anchor.get(a, 0) + 1
    assert len(per_anchor) == 3000 and set(per_anchor.values()) == {5}


def test_plans_have_no_cartesian_product_or_row_udf(spark, small_dir):
    for name in ["score_and_rerank", "recommend_collaborative", "top_unseen_rated", "recommend_ncf"]:
        plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan, name


def test_feed_filters_reach_the_scan(spark, small_dir):
    from hybridrec.plans.inputs import Inputs
    req = Inputs(spark, small_dir).requests.filter(F.col("anchor_product_id").isNotNull())
    plan = req._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(anchor_product_id)]" in plan


def test_dedup_limits_before_the_shuffle(spark, small_dir):
    plan = jobs.clean_reviews(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    # A group limit runs on each side of the exchange, so copies are dropped map-side.
    before, _, after = plan.partition("Exchange")
    assert "WindowGroupLimit" in before and "WindowGroupLimit" in after


def test_feed_scan_reads_only_needed_columns(spark, small_dir):
    plan = jobs.clean_reviews(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scan = plan[plan.index("FileScan parquet"):].split("]")[0]
    assert "review_id" in scan and "rating_count" in scan
    assert "review_title" not in scan and "price" not in scan and "user_name" not in scan
