import math

from hybridrec.operators import ncf
from hybridrec.sources.models import NcfModel


def test_ranks_follow_rounded_scores_then_ids(spark):
    # terms far from 0 give scores that round to 0 or 1, so many products tie for some users and few for others
    terms = [-40.0, -30.0, -2.0, -1.5, -1.5, 0.0, 1e-9, 0.3, 0.7, 25.0, 31.0, 40.0, None]
    products = [(f"p{(i * 5) % 13:02}", None if t is None else [t]) for i, t in enumerate(terms)]
    users = [("a", [0.0]), ("b", [30.0]), ("c", [-25.0]), ("d", None)]
    schema = "id string, embedding array<double>"
    model = NcfModel(spark.createDataFrame(users, schema), spark.createDataFrame(products, schema), [1.0], [1.0], 0.25)
    asked = [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, None), (6, "unknown"), (7, "a")]
    got = ncf.score_all_products(spark.createDataFrame(asked, "request_id long, user_id string"), model, block_rows=3)
    got = {(r.request_id, r.product_id): (r["rank"], r.ncf_score) for r in got.collect()}
    assert len(got) == 5 * 13
    of = dict(users)
    for request, user in asked[:4] + asked[6:]:
        scores = {p: None if v is None or of[user] is None else 1 / (1 + math.exp(-(of[user][0] + v[0] + 0.25))) for p, v in products}
        order = sorted(scores, key=lambda p: (-1 if scores[p] is None else math.floor(scores[p] * 1e6 + 0.5)) * -1e3 + int(p[1:]))
        assert [p for p, _ in sorted(((p, got[request, p][0]) for p in scores), key=lambda x: x[1])] == order
        assert sorted(got[request, p][0] for p in scores) == list(range(1, 14))
