import random
from hashlib import sha256

import numpy as np

from hybridrec.llm.repeated_passages import LENGTH, IndexFamily, _passages, repeated_passages


def slow_removal(rows):
    """Look every string of 50 bytes up in a table of the smallest id that holds it."""
    first = {}
    texts = [((1 << 70) if d is None else d, d, (t or "").encode()) for d, t in rows]
    for order, _, raw in texts:
        for i in range(len(raw) - 49):
            s = raw[i:i + 50]
            first[s] = min(order, first.get(s, order))
    out = []
    for order, doc, raw in texts:
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - 49):
            if first[raw[i:i + 50]] < order:
                gone[i:i + 50] = True
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((doc, len(raw), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_results_match_brute_force(spark):
    pick = random.Random(3)
    words = "the of and théorie über a tion ing re".split()

    def prose(n):
        return "".join(pick.choice(words) + " " * (pick.random() < 0.7) for _ in range(n))
    shared = [prose(n) for n in (14, 18, 25, 60, 200)]
    rows = []
    for doc in range(60):
        parts = [prose(pick.randint(0, 40)), pick.choice(shared), prose(pick.randint(0, 9)), pick.choice(shared)[pick.randint(0, 30):]]
        rows.append((doc * 7 % 61, "".join(parts[:pick.randint(0, 4)])))
    rows += [(100, "x" * 120), (101, "x" * 49), (102, "x" * 50), (103, None), (104, ""), (None, shared[3]), (None, shared[3]),
             (5, rows[3][1]), (5, rows[3][1]), (105, prose(20000)), (106, rows[9][1] + shared[4])]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(7)).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == slow_removal(rows)
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in got)


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_levels_grow_geometrically_and_keep_the_first_document():
    random_keys, family, first = np.random.default_rng(1), IndexFamily(), {}
    for _ in range(40):
        keys, docs = random_keys.integers(0, 3000, 100).astype(np.uint64), random_keys.integers(0, 50, 100)
        order = np.argsort(keys, kind="stable")
        family.add(keys[order], docs[order])
        for k, d in zip(keys.tolist(), docs.tolist()):
            first[k] = min(d, first.get(k, d))
        sizes = [len(k) for k, _ in family.levels]
        assert all(a > 2 * b for a, b in zip(sizes, sizes[1:]))
    keys, docs = family.merged()
    assert dict(zip(keys.tolist(), docs.tolist())) == first


def test_different_passages_around_one_anchor_have_different_keys():
    texts = [b"Permission is hereby granted, free of charge, to any person %08x" % (i * 2654435761 % (1 << 32)) for i in range(300_000)]
    data = b"".join(texts)
    starts, ends, _, keys, _ = _passages(np.frombuffer(data, np.uint8), np.arange(len(texts) + 1) * len(texts[0]))
    assert len(np.unique(keys)) == len({data[a:b + LENGTH - 1] for a, b in zip(starts.tolist(), ends.tolist())})
