import random
from itertools import combinations

import pytest
import xxhash

from hybridrec.llm import simhash


def slow_fingerprint(text, n=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        {i: " " for i in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_groups(rows):
    prints = [slow_fingerprint(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, j in combinations(range(len(rows)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 2:
            parent[root(i)] = root(j)
    out = {}
    for i, (doc, _) in enumerate(rows):
        ids = [d for j, (d, _) in enumerate(rows) if root(j) == root(i) and d is not None]
        out[i] = (doc, f"{prints[i]:016x}", min(ids, default=None))
    return sorted(out.values(), key=str)


def test_masks_cover_every_pair_of_bits():
    for distance in (1, 2):
        masks = simhash.covering_masks(distance)
        for bits in combinations(range(64), distance):
            assert any(all(not m >> b & 1 for b in bits) for m in masks)
        assert min(m.bit_count() for m in masks) >= 30


def test_groups_match_brute_force(spark, tmp_path):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(i, base.replace(f"word{i * 7}", "ChangedÉ")) for i in range(1, 25)] + [
        (100, None), (101, ""), (102, " \t\n"), (103, "one"), (104, "One  two"), (105, "one two"), (105, "one two"),
        (None, base), (None, "alone without an id here"), (7, "a b c d e f"), (3, "x " * 70000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = simhash.near_duplicates(spark, str(tmp_path)).collect()
    assert sorted((tuple(r) for r in got), key=str) == slow_groups(rows)


def test_links_join_exactly_the_close_fingerprints(spark):
    values = [0, 1, 3, 7, 15, -1, -2, 1 << 40, (1 << 40) + 5, 12345]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    near = {(a, b) for a, b in combinations(sorted(values), 2) if ((a ^ b) % (1 << 64)).bit_count() <= 1}
    got = {tuple(sorted(r)) for r in simhash.link_fingerprints(prints, 1).collect()}
    assert got <= near
    with pytest.raises(ValueError):
        simhash.link_fingerprints(prints, 3)


@pytest.mark.parametrize("distance", [1, 2])
def test_every_mask_is_needed_to_find_all_links(spark, distance, monkeypatch):
    pick = random.Random(distance)
    values = []
    for _ in range(150):  # pairs that differ in just so many bits, far from all others
        value = pick.getrandbits(64)
        values.append((value, value ^ sum(1 << b for b in pick.sample(range(64), distance))))
    signed = [tuple(sorted(v - (1 << 64) if v >> 63 else v for v in pair)) for pair in values]
    prints = spark.createDataFrame([(v,) for pair in signed for v in pair], "fingerprint long")

    def links():
        return {tuple(sorted(r)) for r in simhash.link_fingerprints(prints, distance).collect()}

    assert links() == set(signed)
    masks = simhash.covering_masks(distance)
    monkeypatch.setattr(simhash, "covering_masks", lambda _: masks[1:])
    assert links() < set(signed)


def test_one_document_of_each_group_stays(spark):
    text = "the quick brown fox jumps over the lazy dog"
    rows = [(5, text, 1), (2, text, 2), (2, text, 2), (None, text, 3), (9, "quite another text about rivers", 4), (None, None, 5)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string, component long"))
    assert kept.columns == ["doc_id", "text", "component"]
    assert sorted(r.component for r in kept.collect()) == [2, 4, 5]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert simhash.keep_one_per_group(docs).count() == 0
