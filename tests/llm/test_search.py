"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hybridrec.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    total = sum(1 for _, c in counts if c)
    words = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in set(items):
        scores = []
        for doc_id, c in counts:
            m = 100 - 25 + 25 * sum(c.values()) * total // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, k, doc_id, -s) for k, (s, _, doc_id) in enumerate(sorted(x for x in scores if x[0])[:20], 1)]
    return sorted(out)


@pytest.mark.parametrize("parts", [1, 7])
def test_equals_scoring_every_document(spark, parts):
    # Made-up texts over few words, so that scores tie and every item has frequent and rare words.
    rng = random.Random(parts)
    words = [f"w{k}" for k in range(60)] + ["Über", "naïve", "ÉTÉ", "x_y", "A-b"]
    pick = lambda n: " ".join(words[min(int(rng.expovariate(0.08)), len(words) - 1)] for _ in range(n))
    docs = [(k, pick(rng.randint(0, 80))) for k in range(600)] + [(1000 + k, "same w3 w40 text") for k in range(50)]
    docs += [(2000, None), (2001, ""), (None, "w1 w50"), (5, docs[5][1]), (3000, "w2 " * 20000), (3001, "... !")]
    items = [(k, pick(rng.randint(1, 30))) for k in range(40)] + [(100, "same same W3 w40"), (101, ""), (102, None), (103, "nowhere"), (100, "same same W3 w40")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(parts)
    got = search.search(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == brute_force(docs, [i for i in items if i[1]])


def test_pair_bounds_skip_documents_that_term_maxima_let_through(spark):
    # "left" and "right" each score high in some document, but none holds both.
    docs = [(k, "left " * 9 if k % 2 else "right " * 9) for k in range(100)] + [(k, "filler") for k in range(100, 300)]
    queries = search.Queries(["left right"])
    table = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    row = table.mapInArrow(search._index_blocks(queries.vocabulary), search.INDEX_COLUMNS).toArrow()
    queries.weigh(np.array([50, 50]), 300, 1100)
    block = search.Block({c: row[c][0] for c in row.column_names}, queries)
    (key,) = queries.pair_keys
    assert block.joint_maximum(*key) == (0, -1)
    both = int(block.most.sum())
    touched = []
    block.holding = lambda term: touched.append(term)
    joint = np.zeros(1, int)
    assert not len(block.search(0, joint, both)[0]) and not touched


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "some text")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert search.search(docs.where("false"), items).collect() == []
    assert search.search(docs, items.where("false")).collect() == []
    assert search.search(docs.withColumn("score", F.lit("x")), items.withColumn("rank", F.lit("y"))).count() == 1
