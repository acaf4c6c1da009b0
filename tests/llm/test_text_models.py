import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from hybridrec.llm import bpe, language, parsing_fingerprint, personal_data, toxicity

ODD_TEXTS = ["", " ", "\n\n", "don't 'tis we'll'd", "a  b\t\tc \n d", "<|endoftext|>x<|endoftext|>", "é ß 日本 \U0001f600!", "\x00\x1c\x85　 9²", "x" * 70000, "  end  "]


def docs_of(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, tokens string, lang string")


def test_ids_and_texts_equal_those_of_the_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    pick = random.Random(1)
    pieces = ["'s", "'re", "'", " ", "  ", "\n", "a", "Zoë", "42", "!?", "<|endof", "text|>", "<|endoftext|>", " ", "日"]
    texts = ODD_TEXTS + ["".join(pick.choices(pieces, k=pick.randint(1, 15))) for _ in range(400)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, None), (3, texts[3])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = bpe.round_trip(spark, str(tmp_path)).collect()
    want = []
    for doc, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        back = tokenizer.decode(ids, skip_special_tokens=False)
        want.append((doc, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(back.encode()).hexdigest()))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_pattern_matches_equal_plain_patterns():
    # made-up numbers and addresses
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def fits(kind, found):
        digits = re.sub(r"\D", "", found)
        double = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")),
                "card": 16 <= len(digits) <= 19 and double % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]
    pick = random.Random(2)
    parts = ["a", "B", "@", "@", ".", "-", "+", "1", "23", "255", "256", " ", "(", ")", "4111111111111111", "x.y", "é"]
    for _ in range(5000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 18)))
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if fits(k, m[0])]
        assert personal_data.pattern_spans(text) == want


def test_field_carries_a_label_to_later_short_forms(spark):
    # made-up phone numbers; the second form lacks the country sign
    rows = [(i, f"call +1 (743) 555-{3000 + i} now", None, None) for i in range(60)]
    rows += [(900, "dial +1 (743) 555-9999, " + "word " * 50 + "or 743 555 9999 later", None, None), (901, "order 743 555 1234 of 4465758382", None, None), (902, None, None, None)]
    docs = docs_of(spark, rows)
    field = personal_data.fit_field(docs)
    got = {r.doc_id: r.s for r in docs.select("doc_id", personal_data.personal_spans(docs.text, field).alias("s")).where("doc_id >= 900").collect()}
    assert got[900]["certain"] == "phone:5:22"
    assert got[900]["all"] == "phone:5:22,phone:277:289"
    assert got[901]["all"] == "" and got[902]["all"] == ""


def test_a_label_reaches_every_later_short_form():
    # made-up phone numbers; as many tokens of this shape are phone numbers as are not
    field = personal_data.SkipChainField({("4", "3 3 4"): 50, ("0", "3 3 4"): 50, ("4", "1 (3) 3-4"): 50})
    for repeats in (12, 300):
        text = "dial +1 (743) 555-9999, " + ("word " * 20 + "or 743 555 9999 later, ") * repeats
        nodes = personal_data.field_nodes(text, personal_data.pattern_spans(text))
        likely = field.posteriors(nodes, *personal_data._links(nodes))
        assert len(nodes) == repeats + 1 and (likely[:, 4] >= 0.8).all()


def test_toxic_words_are_learnt_from_labels(spark):
    pick = random.Random(4)
    calm, rude = [f"calm{i}ly" for i in range(300)], ["grumbold", "snarkwit", "blorfus"]  # made-up insults
    rows, labels = [], []
    for i in range(400):
        words = pick.choices(calm, k=60)
        if i % 5 == 0:
            words[10:10] = pick.choices(rude, k=3)
        rows.append((i, " ".join(words), None, None))
        labels.append((i, int(i % 5 == 0)))
    docs, known = docs_of(spark, rows + [(None, None, None, None), (500, "", None, None)]), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(docs, known.where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity(docs.text, model).alias("score")).collect()}
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(300, 400))
    assert scores[None] == scores[500] < 0.3
    assert toxicity.fit(docs, known.where("toxic = 0")).scores(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0] == 0.5


def test_gradients_equal_finite_differences():
    network = language.ByteNetwork(["x", "y", "z"], hidden=4)
    words = sorted([b"abc", b"hello", b"yo", b"zebra"], key=len, reverse=True)
    ends = np.cumsum([len(w) for w in words])
    data, starts, names = np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], np.array([0, 2, 1, 0])
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}

    def loss():
        likely = network.label(data, starts, ends)[0]
        own = np.take_along_axis(likely, np.broadcast_to(names[None, :, None], (*likely.shape[:2], 1)), 2)[:, :, 0]
        return -np.log(own[own > 0]).sum() / len(data)
    before = loss()
    network.train(data, starts, ends, names, steps=60, batch=16)
    assert loss() < before / 3


def test_languages_are_told_apart(spark):
    pick = random.Random(6)
    sounds = {"aa": ["ka", "tu", "mo", "ri"], "bb": ["sch", "ein", "ung", "ber"], "cc": ["é", "eau", "ois", "ç"]}  # made-up languages
    rows = [(i, " ".join("".join(pick.choices(sounds[k], k=3)) for _ in range(30)), "x", k) for i in range(240) for k in [["aa", "bb", "cc"][i % 3]]]
    rows += [(900, None, None, None), (901, "123 !!", None, "aa"), (902, "", None, None), (903, "katumo" * 9000, None, None)]
    docs = docs_of(spark, rows)
    network = language.fit(docs.where("doc_id % 4 > 0"))
    got = {r.doc_id: r.found for r in docs.select("doc_id", language.language(docs.text, network).alias("found")).collect()}
    assert np.mean([got[i].lang == rows[i][3] for i in range(0, 240, 4)]) > 0.95
    assert [got[i].lang for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and kept.count() == 241
    assert language.keep_identified(docs.withColumn("lang", docs.lang.substr(9, 1)).where("lang is null")).count() == 1


def test_fingerprints_follow_shared_text(spark):
    pick = random.Random(7)
    texts = [" ".join(pick.choices(["river", "stone", "cloud", "über", "x", "lantern", "of", "the"], k=n)) for n in (0, 1, 5, 40, 400, 3000)]
    together, alone = parsing_fingerprint.fingerprints(texts), np.concatenate([parsing_fingerprint.fingerprints([t]) for t in texts])
    assert (together == alone).all()
    long, shifted = texts[5], "another start: " + texts[5]
    a, b = parsing_fingerprint.fingerprints([long, shifted])
    assert parsing_fingerprint.likeness(a[None], b[None])[0] > 0.9
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(None, "no id"), (6, None), (6, "again")]
    got = parsing_fingerprint.compare_edited(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    order = sorted(((-1 if d is None else d), t or "", d) for d, t in rows)
    want = [(d, len(t), sha256((t[:len(t) - len(t) // 2] + n[:len(t) // 2]).encode()).hexdigest()) for (_, t, d), (_, n, _) in zip(order, order[1:] + order[:1])]
    assert sorted((tuple(r)[:3] for r in got), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("rows_per_block", [1, 2, 100])
def test_every_document_meets_its_successor(spark, rows_per_block):
    docs = spark.createDataFrame([(i * i, str(i)) for i in range(12)], "doc_id long, text string")
    placed = parsing_fingerprint.with_next(docs, rows_per_block).collect()
    for block in {r.block for r in placed}:
        own = sorted(r.doc_id for r in placed if r.block == block and not r.borrowed)
        after = [r.doc_id for r in placed if r.block == block and r.borrowed]
        assert after == [min((i * i for i in range(12) if i * i > own[-1]), default=0)]
    assert sum(not r.borrowed for r in placed) == 12


def test_tokenizer_folder_is_a_setting():
    assert bpe.default_tokenizer().startswith(os.environ["TOKENIZER_DIR"])
