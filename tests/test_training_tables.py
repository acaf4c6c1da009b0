"""Training on the test tables, checked against a direct NumPy computation."""

import hashlib

import numpy as np
from hybridrec.plans import jobs, reference_sql
from hybridrec.plans.inputs import Inputs
from hybridrec.sources.sinks import read_table
from tests.oracle import duck


def adam(params, steps, lr):
    """Parameters after one Adam step for each list of (user, product, label) rows."""
    params = {k: np.array(v, float) for k, v in params.items()}
    m = {k: np.zeros_like(v) for k, v in params.items()}
    s = {k: np.zeros_like(v) for k, v in params.items()}
    wu, wi, bias = (("head", name) for name in ("w_user", "w_product", "bias"))
    for t, rows in enumerate(steps, 1):
        g = {k: np.zeros_like(v) for k, v in params.items()}
        for u, i, y in rows:
            p = 1 / (1 + np.exp(-(params[wu] @ params[("user", u)] + params[wi] @ params[("product", i)] + params[bias][0])))
            c = 2 * (p - y) * p * (1 - p) / len(rows)
            g[("user", u)] += c * params[wu]
            g[("product", i)] += c * params[wi]
            g[wu] += c * params[("user", u)]
            g[wi] += c * params[("product", i)]
            g[bias] += c
        for k in params:
            m[k] = 0.9 * m[k] + 0.1 * g[k]
            s[k] = 0.999 * s[k] + 0.001 * g[k] ** 2
            params[k] = params[k] - lr * (m[k] / (1 - 0.9 ** t)) / (np.sqrt(s[k] / (1 - 0.999 ** t)) + 1e-8)
    return params


def assert_parameters(rows, want):
    got = {(r["kind"], r["id"]): np.array(r["value"]) for r in rows}
    assert set(got) == set(want)
    for k, v in want.items():
        np.testing.assert_allclose(got[k], v, rtol=1e-9, atol=1e-12)


def test_two_full_batch_adam_steps(spark, small_dir):
    con = duck(small_dir)
    labels = con.execute(reference_sql.SCALE_RATINGS_SQL).df()
    params = {("user", r.user_id): r.embedding for r in con.execute("SELECT * FROM ncf_user_emb").df().itertuples()}
    params |= {("product", r.product_id): r.embedding for r in con.execute("SELECT * FROM ncf_product_emb").df().itertuples()}
    rows = [(r.user_id, r.product_id, r.label) for r in labels.itertuples() if ("user", r.user_id) in params and ("product", r.product_id) in params]
    head = con.execute("SELECT * FROM ncf_head").df().iloc[0]
    params |= {("head", "w_user"): head.w_user, ("head", "w_product"): head.w_product, ("head", "bias"): [head.bias]}
    assert_parameters(jobs.ncf_train_full_batch(spark, small_dir).collect(), adam(params, [rows, rows], 5e-4))


def test_svd_spectrum_matches_dense_svd(spark, small_dir):
    inter = duck(small_dir).execute(reference_sql.INTERACTION_MATRIX_SQL).df()
    users = {u: i for i, u in enumerate(sorted(inter.user_id.unique()))}
    prods = {p: i for i, p in enumerate(sorted(inter.product_id.unique()))}
    x = np.zeros((len(users), len(prods)))
    for r in inter.itertuples():
        x[users[r.user_id], prods[r.product_id]] = r.rating
    want = np.linalg.svd(x, compute_uv=False)
    got = jobs.svd_spectrum(spark, small_dir).orderBy("component").toPandas()
    k = min(20, len(prods) - 1)
    assert len(got) == min(k, int(np.sum(want > want[0] * 1e-9)))
    np.testing.assert_allclose(got.singular_value.to_numpy(), want[:len(got)], rtol=1e-6)


def test_loss_falls(spark, small_dir):
    h = jobs.ncf_loss_history(spark, small_dir).orderBy("epoch").toPandas()
    assert list(h.epoch) == list(range(1, 16))
    assert h.loss.between(0, 1).all() and h.loss.iloc[-1] < h.loss.iloc[0]


def starting_value(name, width):
    """What the starting parameters are, worked out from the hashes directly."""
    digits = hashlib.md5(f"42|{name}".encode()).hexdigest()
    a, b = ((int(digits[k:k + 8], 16) + 0.5) / 2**32 for k in (0, 8))
    if name.startswith(("user|", "product|")):
        return np.sqrt(-2 * np.log(a)) * np.cos(2 * np.pi * b)
    return (2 * a - 1) / np.sqrt(2 * width)


def test_training_then_scores_of_held_out_reviews(spark, small_dir, tmp_path):
    con, width = duck(small_dir), 64
    rows = list(con.execute(reference_sql.SCALE_RATINGS_SQL).df().itertuples())
    params = {(side, i): [starting_value(f"{side}|{i}|{j}", width) for j in range(width)]
              for side in ("user", "product") for i in {getattr(r, f"{side}_id") for r in rows}}
    params |= {("head", w): [starting_value(f"{w}|{j}", width) for j in range(width)] for w in ("w_user", "w_product")}
    params["head", "bias"] = [starting_value("bias", width)]
    steps = []
    for epoch in range(1, 5):
        batch = {r.review_id: int(hashlib.md5(f"42|{epoch}|{r.review_id}".encode()).hexdigest()[:8], 16) % 4 for r in rows}
        steps += [[(r.user_id, r.product_id, r.label) for r in rows if batch[r.review_id] == b] for b in range(4)]
    want = adam(params, [s for s in steps if s], 0.01)
    got = jobs.train_ncf_and_predict(spark, small_dir, out_dir=str(tmp_path / "model"), epochs=4).collect()
    test = {r.review_id: r for r in Inputs(spark, small_dir).test.collect()}
    assert {r.review_id for r in got} == {k for k, r in test.items() if ("user", r.user_id) in want and ("product", r.product_id) in want}
    for r in got:
        z = want["head", "w_user"] @ want["user", r.user_id] + want["head", "w_product"] @ want["product", r.product_id] + want["head", "bias"][0]
        assert abs(r.ncf_score - 1 / (1 + np.exp(-z))) < 1e-7
    assert read_table(spark, str(tmp_path / "model")).where("kind = 'head'").count() == 3
