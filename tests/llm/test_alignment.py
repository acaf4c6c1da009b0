"""Token alignment against a version that compares every token with every other one."""

from collections import Counter
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from hybridrec.llm import alignment, bpe, pieces

# Made-up rows: special names as text, a sign that the pieces do not give back, repeated rows, a long text.
ROWS = [(1, "Tokenizers disagree about unbelievable words, e.g. 12345 or  naïve 中文 😀."), (2, None), (3, ""), (4, "a ▁ b"), (5, "<|endoftext|> and </s>"),
        (None, "no id"), (1, "Tokenizers disagree about unbelievable words, e.g. 12345 or  naïve 中文 😀."), (7, "disagree " * 500), (8, "   \n\tx")]


def brute_force(rows):
    a = Tokenizer.from_file(bpe.default_tokenizer())
    a.encode_special_tokens = True
    b = pieces.loaded(pieces.default_model()).library
    bytes_of = bpe.WordTableTokenizer(bpe.default_tokenizer()).pieces
    found, pairs = [], Counter()
    for _, text in rows:
        ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        other = b.encode(text) if text else []
        raw = [bytes_of[i].as_py() for i in ids]
        shown = [bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b.id_to_piece(i)) for i in other)]
        if not text or b"".join(shown) != (" " + text).encode():
            found.append(([], [], [], []))
            continue
        ends = [[sum(map(len, side[:k + 1])) for k in range(len(side))] for side in (raw, shown)]
        links = [(x, y) for i, x in enumerate(ids) for j, y in enumerate(other)
                 if max(ends[0][i] - len(raw[i]), ends[1][j] - len(shown[j])) < min(ends[0][i], ends[1][j])]
        groups, last = [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            here = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append((ids[last[0]:here[0]], other[last[1]:here[1]]))
            last = here
        pairs.update(links)
        found.append((ids, other, groups, links))
    best = Counter()
    for (_, y), n in pairs.items():
        best[y] = max(best[y], n)
    out = []
    for (doc_id, _), (ids, other, groups, links) in zip(rows, found):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((doc_id, len(ids), len(other), len(groups), len(links), sum(pairs[p] == best[p[1]] for p in links),
                    sum(pairs[p] for p in links), sha256(text.encode()).hexdigest() if text else ""))
    return found, out


@pytest.mark.parametrize("parts", [1, 5])
def test_equals_brute_force(spark, tmp_path, parts):
    spark.createDataFrame(ROWS, "doc_id long, text string").repartition(parts).write.parquet(str(tmp_path / "documents.parquet"))
    got = alignment.align_tokenizers(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(brute_force(ROWS)[1], key=str)


def test_groups_as_lists(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    groups = docs.select(alignment.token_groups(docs.text, bpe.default_tokenizer(), pieces.default_model())).collect()
    assert [[(g.a, g.b) for g in row[0]] for row in groups] == [f[2] for f in brute_force(ROWS)[0]]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(docs, bpe.default_tokenizer(), pieces.default_model()).collect() == []
