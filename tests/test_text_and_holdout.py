"""Text neighbours, the whole exact job, and what becomes of held-out reviews, against plain Python."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from hybridrec.operators import hybrid as hy
from hybridrec.plans import jobs
from hybridrec.plans.inputs import Inputs
from hybridrec.sources.sinks import read_table


def counts(text):
    vector = np.zeros(768)
    for token in regex.findall(r"[\p{L}\p{N}]+", (text or "").lower()):
        vector[int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % 768] += 1
    return vector


def test_neighbours_by_either_text(spark, small_dir):
    names = {r.product_id: r.product_name for r in jobs.product_catalog(spark, small_dir).collect()}
    texts = {r.product_id: r.text for r in jobs.product_text(spark, small_dir).collect()}
    got = {(r.text_col, r.anchor_id, r.rank): (r.product_id, r.cb_score) for r in jobs.similar_products_by_text(spark, small_dir).collect()}
    want = {}
    for column, own in (("text", texts), ("product_name", names)):
        ids = sorted(own)
        vectors = np.array([counts(own[i]) for i in ids])
        size = np.linalg.norm(vectors, axis=1)
        for a, i in enumerate(ids):
            with np.errstate(invalid="ignore"):
                cos = np.nan_to_num(vectors @ vectors[a] / (size * size[a]))
            order = sorted((k for k in range(len(ids)) if k != a), key=lambda k: (-np.floor(cos[k] * 1e6 + 0.5), ids[k]))
            want |= {(column, i, rank): (ids[k], cos[k]) for rank, k in enumerate(order[:5], 1)}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1], abs=1e-9) for k in want)


@pytest.fixture(scope="module")
def held_out(spark, medium_dir):
    inp = Inputs(spark, medium_dir)
    train, test = ({(r.user_id, r.product_id) for r in rows.select("user_id", "product_id").distinct().collect()} for rows in (inp.train, inp.test))
    return inp, train, test


def test_every_weighting_equals_brute_force(spark, medium_dir, held_out):
    inp, train, test = held_out
    users = {u for u, _ in train}
    scored = hy.scored_candidates(jobs._user_requests(inp.train.select("user_id").distinct()), inp.train, inp.catalog, inp.pool, inp.vectors, inp.ncf_model, key="_key")
    candidates = defaultdict(list)
    for r in scored.collect():
        candidates[r.user_id].append(r)
    evaluated = {u for u, _ in test} & users
    want = {}
    for cb in range(0, 101, 10):
        for ncf in range(0, 101 - cb, 10):
            hits = Counter()
            for u in evaluated:
                best = sorted(candidates[u], key=lambda r: (-np.floor((cb * r.cb_score + ncf * r.ncf_score + (100 - cb - ncf) * r.rating_score) / 100 * 1e6 + 0.5), r.product_id))
                hits[u] = sum((u, r.product_id) in test for r in best[:10])
            want[cb, ncf] = (len(evaluated), sum(hits.values()), sum(h > 0 for h in hits.values()) / len(evaluated))
    got = jobs.tune_blend_weights(spark, medium_dir).orderBy("rank").collect()
    assert {(r.cb_pct, r.ncf_pct): (r.n_users, r.hits, pytest.approx(r.hit_rate)) for r in got} == want
    assert [(r.cb_pct, r.ncf_pct) for r in got] == sorted(want, key=lambda w: (-want[w][1], w)) and sum(r.hits for r in got) > 0
    assert all(r.precision_at_10 == pytest.approx(r.hits / 10 / r.n_users) for r in got)


def test_funnel_equals_following_each_pair(spark, medium_dir, held_out):
    inp, train, test = held_out
    left = {p for p in test if p[0] in {u for u, _ in train}}
    pool = [p for p, _ in inp.pool]
    catalog = {r.product_id for r in inp.catalog.collect()}
    recommended = {(r.user_id, r.product_id) for r in jobs.recommend_hybrid_given(spark, medium_dir).collect()}
    sample = {u: set(sorted(pool, key=lambda p: hashlib.md5(f"42|{u}|{p}".encode()).hexdigest())[:50]) for u, _ in left}
    want = []
    for stage, passes in enumerate((lambda p: True, lambda p: p[1] in catalog, lambda p: p not in train, lambda p: p[1] in pool,
                                    lambda p: p[1] in sample[p[0]], lambda p: p in recommended), 1):
        left = {p for p in left if passes(p)}
        want.append((stage, len(left), len({u for u, _ in left})))
    got = jobs.holdout_funnel(spark, medium_dir).orderBy("stage").collect()
    assert [(r.stage, r.n_pairs, r.n_users) for r in got] == want
    assert [r.share for r in got] == [pytest.approx(n / want[0][1]) for _, n, _ in want]


def test_whole_exact_job(spark, small_dir, tmp_path):
    got = jobs.recommend_hybrid_exact(spark, small_dir, str(tmp_path), epochs=1).collect()
    train = read_table(spark, str(tmp_path / "prepared/train"))
    users = {r.user_id for r in train.select("user_id").distinct().collect()}
    lines = [r.value for r in spark.read.text(str(tmp_path / "report")).collect()]
    assert sorted(line[6:] for line in lines if line.startswith("User: ")) == sorted(users)
    seen = {(r.user_id, r.product_id) for r in train.collect()}
    assert got and all(r.ncf_score > 0 and (r.user_id, r.product_id) not in seen for r in got)
    assert any(r.cb_score > 0 for r in got)
    assert all(r.score == pytest.approx(0.4 * r.cb_score + 0.3 * r.ncf_score + 0.3 * r.rating_score) for r in got)
