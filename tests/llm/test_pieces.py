"""SentencePiece ids and texts against the sentencepiece library."""

import random
from hashlib import sha256

import numpy as np
import pytest

from hybridrec.llm import pieces


@pytest.fixture(scope="module")
def tokenizer():
    return pieces.loaded(pieces.default_model())


def encoded(tokenizer, texts):
    raw = [t.encode() for t in texts]
    ids, cuts = tokenizer.encode(np.frombuffer(b"".join(raw), np.uint8), np.append(0, np.cumsum([len(r) for r in raw])))
    return ids, cuts, [ids[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:])]


def test_random_texts_equal_the_library(tokenizer):
    # Made-up texts: words, runs of spaces, signs without a piece, and the names of control signs.
    rng = random.Random(5)
    parts = ["a", "the", " ", "  ", "       ", "\t", "\n", "▁", "é", "中", "梦", "😀", "\0", "<s>", "</s>", "aaaa", "www", "23", "-----", "ing", " th", "ation", "ﬁ", "　", "ل"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 50))) for _ in range(3000)]
    texts += ["a" * 20001, " " * 30011, "ab " * 9000, "".join(rng.choice("abcdefghijklmnop") for _ in range(20000))]
    ids, cuts, got = encoded(tokenizer, texts)
    want = tokenizer.library.encode(texts, add_bos=True, add_eos=True)
    assert got == want
    assert tokenizer.decode(ids, cuts) == tokenizer.library.decode(want)


def test_bytes_that_are_no_text_decode_as_in_the_library(tokenizer):
    rng = random.Random(6)
    lists = [[rng.randrange(3, 400) for _ in range(rng.randint(1, 9))] for _ in range(2000)] + [[0], [1, 2], [300, 0]]
    cuts = np.append(0, np.cumsum([len(x) for x in lists]))
    assert tokenizer.decode(np.array(sum(lists, []), np.int32), cuts) == tokenizer.library.decode(lists)


def test_job_on_odd_rows(spark, tmp_path, tokenizer):
    rows = [(1, "Two words"), (2, None), (3, ""), (None, " x"), (1, "Two words"), (4, "long " * 30000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    table.withColumn("ids", table.text).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(map(tuple, pieces.round_trip(spark, str(tmp_path)).collect()), key=str)
    want = []
    for doc_id, text in rows:
        ids = tokenizer.library.encode(text or "", add_bos=True, add_eos=True)
        want.append((doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256((text or "").encode()).hexdigest()))
    assert got == sorted(want, key=str)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert pieces.round_trip(spark, str(tmp_path)).collect() == []
