"""Personal data in texts: pattern matches, extended by a skip-chain conditional random field.

Patterns find what is certain.  The field then labels every number and address-like token of a
document together: neighbours are linked in a chain, and tokens that repeat the same number or
mailbox are linked across any distance, each to the last one and to a certain one.  Messages
passed along both kinds of links until they settle carry the label of a full phone number to
all its short forms.  Pattern matches are fixed in the field,
so it only adds spans.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.llm.common import documents, hash_sample

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
TRAINING_DOCUMENTS = 4000
SETTLED = 1e-3  # largest change of a message, in log odds
PATIENCE = 200
NEARBY = 40

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9]{7,}|[0-9]{1,4}(?![0-9])(?:[ ().-]{1,2}[0-9]{1,4}(?![0-9]))+")
_DIGITS = re.compile(r"[0-9]+")
_HOST = re.compile(r"[A-Za-z0-9.-]*")
_NO_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return total % 10 == 0


def _possible(kind: str, token: str) -> bool:
    """Whether a token can be of this kind at all."""
    digits = "".join(_DIGITS.findall(token))
    if kind == "ip":
        return len(parts := token.split(".")) == 4 and all(p.isdigit() and int(p) <= 255 for p in parts)
    if kind == "card":
        return 16 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or len(digits) <= 15


def _mailboxes(text: str) -> list[tuple[int, int, int]]:
    """Start, sign and end of everything around an ``@``, in one pass over the text."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _NO_LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        end = domain.end() if domain else at + 1
        out.append((start, at, end if domain else -_HOST.match(text, at + 1).end()))
        done, at = end, text.find("@", end)
    return out


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Certain matches by kind and start; ends are exclusive, positions count code points."""
    found = [("email", a, b) for a, _, b in _mailboxes(text) if b > 0]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(d):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15:
            found.append(("phone", *m.span()))
    return found


def field_nodes(text: str, certain: list[tuple[str, int, int]]) -> list[tuple[int, int, str, str, int]]:
    """Tokens that may be personal: start, end, shape, what links repeats, and the certain label or 0.

    The shape has the lengths of digit groups and the signs between them, so it does not tell a
    pattern match from the same number without its country sign.
    """
    nodes = [(m.start(), m.end(), _DIGITS.sub(lambda d: str(len(d[0])), m[0][:60])[:24], "".join(_DIGITS.findall(m[0]))[-7:])
             for m in _NUMBER.finditer(text) if m.end() - m.start() >= 7]
    nodes = [n for n in nodes if len(n[3]) == 7]
    nodes += [(a, abs(b), "@" if b > 0 else "@?", text[a:at].lower()) for a, at, b in _mailboxes(text) if a < at and abs(b) > at + 1]
    nodes.sort()
    spans, out, k = sorted(certain, key=lambda s: s[1:]), [], 0
    for a, b, shape, same in nodes:
        while k < len(spans) and spans[k][2] <= a:
            k += 1
        out.append((a, b, shape, same, LABELS.index(spans[k][0]) if k < len(spans) and spans[k][1] < b else 0))
    return out


def _links(nodes: list[tuple]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs of neighbours, and pairs of each token with the last one that it repeats and with a certain one.

    The certain one is the last before the token, or else the first after it.
    """
    chain = [(i, i + 1) for i in range(len(nodes) - 1) if nodes[i + 1][0] - nodes[i][1] <= NEARBY]
    last: dict[str, int] = {}
    certain = {node[3]: i for i, node in reversed(list(enumerate(nodes))) if node[4]}
    skip = set()
    for i, node in enumerate(nodes):
        if node[3] in last:
            skip.add((last[node[3]], i))
        last[node[3]] = i
        if node[4]:
            certain[node[3]] = i
        elif node[3] in certain:
            skip.add((min(i, certain[node[3]]), max(i, certain[node[3]])))
    return chain, sorted(skip)


class SkipChainField:
    """Potentials of the field, each factor estimated on its own from counts of certain labels."""

    def __init__(self, counts: dict[tuple[str, str], int]):
        k = len(LABELS)
        self.shapes: dict[str, np.ndarray] = {}
        total, chain = np.ones(k), np.ones((k, k))
        agree = np.array([1.0, 50.0])  # before any pair is seen, repeats agree in 50 of 51 cases
        for (what, value), n in counts.items():
            if what == "chain":
                a, b = map(int, value.split())
                chain[a, b] += n
                chain[b, a] += n
            elif what == "skip":
                agree[int(value)] += n
            else:
                self.shapes.setdefault(value, np.zeros(k))[int(what)] += n
                total[int(what)] += n
        self.prior = total / total.sum()
        share = chain.sum(axis=1) / chain.sum()
        self.chain = np.clip(np.log(chain / chain.sum() / np.outer(share, share)), -1, 1)
        odds = np.log(agree[1] / agree[0])
        self.skip = np.eye(k) * np.clip(odds, 2, 8)

    def unary(self, shape: str) -> np.ndarray:
        seen = self.shapes.get(shape, np.zeros(len(LABELS)))
        return np.log((seen + self.prior) / (seen.sum() + 1))

    def posteriors(self, nodes: list[tuple], chain: list[tuple[int, int]], skip: list[tuple[int, int]]) -> np.ndarray:
        """Label probabilities of all nodes by loopy sum-product message passing.

        Messages are passed until none changes any more.  Should they swing, steps get smaller
        after every ``PATIENCE`` rounds without a new least change, so that they settle too.
        """
        own = np.array([self.unary(n[2]) if not n[4] else np.where(np.arange(len(LABELS)) == n[4], 0.0, -np.inf) for n in nodes])
        pairs = np.array(chain + skip, np.int64).reshape(-1, 2)
        source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
        back = np.roll(np.arange(len(source)), len(pairs))
        potential = np.array([self.chain] * len(chain) + [self.skip] * len(skip)).reshape(-1, len(LABELS), len(LABELS))
        potential = np.concatenate([potential, potential])
        messages = np.zeros((len(source), len(LABELS)))
        belief, step, change, least, waited = own, 0.5, np.inf, np.inf, 0
        while len(source) and change > SETTLED:
            into = (belief[source] - messages[back])[:, :, None] + potential
            top = into.max(axis=1)
            new = top + np.log(np.exp(into - top[:, None]).sum(axis=1))
            move = new - new.max(axis=1, keepdims=True) - messages
            messages += step * move
            change, waited = step * np.abs(move).max(), waited + 1
            if change < least:
                least, waited = change, 0
            elif waited >= PATIENCE:
                step, waited = step / 2, 0
            belief = own.copy()
            np.add.at(belief, target, messages)
        weight = np.exp(belief - belief.max(axis=1, keepdims=True))
        return weight / weight.sum(axis=1, keepdims=True)


def fit_field(docs: DataFrame, text_col: str = "text", sample: int = TRAINING_DOCUMENTS) -> SkipChainField:
    """Estimate the field from about ``sample`` documents, picked by a hash of the row.

    Pattern matches are the labels.  Spark counts factors; only their distinct values reach the driver.
    """
    @F.arrow_udf("array<string>")
    def factors(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            nodes = field_nodes(text or "", pattern_spans(text or ""))
            chain, skip = _links(nodes)
            rows.append([f"{n[4]}|{n[2]}" for n in nodes] + [f"chain|{nodes[a][4]} {nodes[b][4]}" for a, b in chain]
                        + [f"skip|{int(nodes[a][4] == nodes[b][4])}" for a, b in skip if nodes[a][4] and nodes[b][4]])
        return pa.array(rows, pa.list_(pa.string()))

    some = hash_sample(docs, sample, *docs.columns).select(F.col(text_col).alias("text"))
    counts = some.select(F.explode(factors("text")).alias("factor")).groupBy("factor").count().collect()
    return SkipChainField(Counter({tuple(r["factor"].split("|", 1)): r["count"] for r in counts}))


def _written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def personal_spans(text: Column, field: SkipChainField, threshold: float = 0.8) -> Column:
    """Struct of ``certain`` and ``all`` spans, each as ``kind:start:end`` by kind and start, comma-joined.

    A token becomes a further span if the field gives one kind at least ``threshold``.
    Null and empty texts have no spans.
    """
    @F.arrow_udf("certain string, all string")
    def find(texts: pa.Array) -> pa.Array:
        certain, spans = [], []
        for text in texts:
            text = text.as_py() or ""
            certain.append(pattern_spans(text))
            spans.append(list(certain[-1]))
            nodes = field_nodes(text, certain[-1])
            if all(n[4] for n in nodes):
                continue
            likely = field.posteriors(nodes, *_links(nodes))  # by document, so that others don't change when it settles
            for i in np.flatnonzero(likely[:, 1:].max(axis=1) >= threshold):
                kind, (a, b) = KINDS[int(likely[i, 1:].argmax())], nodes[i][:2]
                if not nodes[i][4] and _possible(kind, text[a:b]):
                    spans[-1].append((kind, a, b))
        return pa.StructArray.from_arrays([pa.array(map(_written, x), pa.string()) for x in (certain, spans)], ["certain", "all"])

    return find(text)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of certain matches by kind, their digest, and all spans, for every document."""
    docs = documents(spark, data_dir, "doc_id", "text")
    found = docs.select("doc_id", personal_spans(F.col("text"), fit_field(docs)).alias("s"))
    counts = [F.regexp_count("s.certain", F.lit(f"{k}:")).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2("s.certain", 256).alias("base_sha256"), F.col("s.all").alias("spans"))
