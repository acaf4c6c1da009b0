import random

import pytest

from hybridrec.operators import collaborative


@pytest.mark.parametrize("bucket", [1, 4, 4096])
def test_best_unrated_products_match_brute_force(spark, bucket, monkeypatch):
    monkeypatch.setattr(collaborative, "CODES_PER_BUCKET", bucket)
    pick = random.Random(bucket)
    products = [f"p{i:02}" for i in range(19)]
    share = {"all": 1.0, "most": 0.8, "some": 0.3, "none": 0.0, "first": 0.0}
    rated = {(u, p): float(pick.randint(0, 5)) for u, part in share.items() for p in products if pick.random() < part}
    rated |= {("first", p): 3.0 for p in products[:9]} | {("all", p): 4.0 for p in products}
    scores = {(u, p): pick.choice([0.0, 1e-9, 0.5, 2.0]) for u in share for p in products if pick.random() < 0.3}
    asked = [(i, u, n) for i, (u, n) in enumerate([(u, n) for u in share for n in (1, 5, 40)])] + [(99, "nobody", 3), (98, "some", 0)]
    got = collaborative.rank_unrated(
        spark.createDataFrame(asked, "request_id long, user_id string, n int"),
        spark.createDataFrame([(*k, v) for k, v in scores.items()], "user_id string, product_id string, cf_score double"),
        spark.createDataFrame([(*k, v) for k, v in rated.items()], "user_id string, product_id string, rating double"),
        spark.createDataFrame(list(zip(products, range(19))), "product_id string, idx long")).collect()
    want = set()
    for request, user, n in asked:
        left = [p for p in products if rated.get((user, p), 0) <= 0]
        left.sort(key=lambda p: (-round(scores.get((user, p), 0.0), 6), p))
        want |= {(request, rank, p) for rank, p in enumerate(left[:n], 1)}
    assert {(r.request_id, r["rank"], r.product_id) for r in got} == want and len(got) == len(want)


def test_zero_scores_are_filled_in_only_for_users_with_too_few_scores(spark, monkeypatch):
    stored = {}
    monkeypatch.setattr(collaborative, "stage", lambda rows, name: stored.setdefault(name, rows.checkpoint()))
    scores = [("many", "p1", 2.0), ("many", "p2", 1.0), ("few", "p1", 2.0), ("few", "p2", 1.0), ("few", "p3", 1e-9)]
    got = collaborative.rank_unrated(
        spark.createDataFrame([(1, "many", 2), (2, "few", 2)], "request_id long, user_id string, n int"),
        spark.createDataFrame(scores, "user_id string, product_id string, cf_score double"),
        spark.createDataFrame([("few", "p1", 4.0)], "user_id string, product_id string, rating double"),
        spark.createDataFrame([(f"p{i}", i) for i in range(4)], "product_id string, idx long")).collect()
    assert {(r.request_id, r["rank"], r.product_id) for r in got} == {(1, 1, "p1"), (1, 2, "p2"), (2, 1, "p2"), (2, 2, "p0")}
    assert [r.user_id for r in stored["users-to-fill"].collect()] == ["few"]
