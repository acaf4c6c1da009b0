"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads each word byte by byte in both directions and labels every position with a
language; a document's probabilities are the mean over its positions.  It is trained in NumPy by
backpropagation through time on a bounded sample.  The state starts anew at each word, so each
distinct word of a block of texts is read once, however often it stands there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.llm.common import BYTE_CODES, SpanHashes, documents, fold, hash_sample, text_slices

HIDDEN = 8
LONGEST_WORD = 24
BLOCK_BYTES = 2 << 20
DOCUMENTS_PER_LANGUAGE = 300
WORDS_PER_LANGUAGE = 20_000
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
LETTER = np.array([c > 127 or 97 <= c <= 122 for c in range(256)])


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, and start and end of each run of letters; longer runs are cut in pieces."""
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = LETTER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    pieces = -(-(ends - starts) // LONGEST_WORD)
    if len(pieces) and pieces.max() > 1:
        first = np.cumsum(pieces) - pieces
        starts = np.repeat(starts, pieces) + LONGEST_WORD * (np.arange(pieces.sum()) - np.repeat(first, pieces))
        ends = np.minimum(starts + LONGEST_WORD, np.repeat(ends, pieces))
    return data, starts, ends


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class ByteNetwork:
    """Weights by name; the two directions have their own input, state and output weights."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 7):
        self.languages, self.hidden = languages, hidden
        random = np.random.default_rng(seed)
        self.weights = {"bias": np.zeros(len(languages), np.float32)}
        for way in ("ahead", "back"):
            self.weights[f"{way}_in"] = random.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
            self.weights[f"{way}_state"] = random.normal(0, hidden ** -0.5, (hidden, 3 * hidden)).astype(np.float32)
            self.weights[f"{way}_out"] = random.normal(0, hidden ** -0.5, (hidden, len(languages))).astype(np.float32)

    def _read(self, way: str, codes: np.ndarray, active: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each position, ``(position, word, hidden)``; at position t the first ``active[t]`` words go on."""
        h, w, u = self.hidden, self.weights[f"{way}_in"], self.weights[f"{way}_state"]
        states = np.zeros((len(active), codes.shape[1], h), np.float32)
        state = np.zeros((codes.shape[1], h), np.float32)
        for t, n in enumerate(active):
            before, x = state[:n], w[codes[t, :n]]
            y = before @ u
            gates = _sigmoid(x[:, :2 * h] + y[:, :2 * h])
            keep, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(x[:, 2 * h:] + reset * y[:, 2 * h:])
            state = new + keep * (before - new)
            states[t, :n] = state
            if trace is not None:
                trace.append((before, y[:, 2 * h:], keep, reset, new))
        return states

    def _learn(self, way: str, codes: np.ndarray, active: np.ndarray, trace: list, slope: np.ndarray, into: dict) -> None:
        """Backpropagation through time of ``slope``, the loss's gradient by each state."""
        h, u = self.hidden, self.weights[f"{way}_state"]
        later = np.zeros((codes.shape[1], h), np.float32)
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            before, y, keep, reset, new = trace[t]
            d = later[:n] + slope[t, :n]
            d_new = d * (1 - keep) * (1 - new * new)
            d_gates = np.concatenate([d * (before - new) * keep * (1 - keep), d_new * y * reset * (1 - reset)], axis=1)
            d_y = np.concatenate([d_gates, d_new * reset], axis=1)
            np.add.at(into[f"{way}_in"], codes[t, :n], np.concatenate([d_gates, d_new], axis=1))
            into[f"{way}_state"] += before.T @ d_y
            later[:n] = d * keep + d_y @ u.T

    @staticmethod
    def _layout(data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Bytes by position for words sorted by falling length, ahead and back."""
        length = ends - starts
        active = np.array([np.searchsorted(-length, -t, "left") for t in range(length[0] if len(length) else 0)])
        steps = np.arange(len(active))[:, None]
        ahead = data[np.minimum(starts + steps, len(data) - 1)]
        back = data[np.maximum(ends - 1 - steps, 0)]
        mirror = np.maximum(length - 1 - steps, 0)
        return active, ahead, back, mirror

    def label(self, data, starts, ends, traces=(None, None)):
        """Language probabilities of every position, ``(position, word, language)``, states and layout.

        Words come sorted by falling length.  Positions after a word's end have no probabilities.
        """
        active, ahead, back, mirror = layout = self._layout(data, starts, ends)
        one, two = self._read("ahead", ahead, active, traces[0]), self._read("back", back, active, traces[1])
        scores = one @ self.weights["ahead_out"] + self.weights["bias"]
        scores += np.take_along_axis(two @ self.weights["back_out"], mirror[:, :, None], 0)
        np.exp(scores - scores.max(axis=2, keepdims=True), out=scores)
        scores *= (np.arange(len(active))[:, None] < ends - starts)[:, :, None] / scores.sum(axis=2, keepdims=True)
        return scores, (one, two), layout

    def train(self, data, starts, ends, language, steps=600, batch=512, rate=0.01, seed=11) -> None:
        random = np.random.default_rng(seed)
        moment = {k: np.zeros((2, *v.shape), np.float32) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = random.integers(0, len(starts), batch)
            pick = pick[np.argsort(starts[pick] - ends[pick], kind="stable")]
            traces: tuple[list, list] = ([], [])
            error, (one, two), (active, ahead, back, mirror) = self.label(data, starts[pick], ends[pick], traces)
            real = (np.arange(len(active))[:, None] < (ends - starts)[pick])[:, :, None]
            error = (error - real * np.eye(len(self.languages), dtype=np.float32)[language[pick]]) / active.sum()
            error_back = np.take_along_axis(error, mirror[:, :, None], 0) * real
            slope = {k: np.zeros_like(v) for k, v in self.weights.items()}
            slope["bias"] = error.sum(axis=(0, 1))
            for way, states, codes, own, tr in (("ahead", one, ahead, error, traces[0]), ("back", two, back, error_back, traces[1])):
                slope[f"{way}_out"] = np.tensordot(states, own, ([0, 1], [0, 1]))
                self._learn(way, codes, active, tr, (own @ self.weights[f"{way}_out"].T).astype(np.float32), slope)
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, v in self.weights.items():
                m = moment[k]
                m[0] += 0.1 * (slope[k] - m[0])
                m[1] += 0.01 * (slope[k] ** 2 - m[1])
                v -= now * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8)

    def pooled(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean language probabilities over the letter positions of each document; even without any."""
        k = len(self.languages)
        data, starts, ends = words_of(data, offsets)
        sums = np.zeros((len(offsets) - 1, k))
        if len(starts):
            _, first, word = np.unique(SpanHashes(BYTE_CODES[data]).of(starts, ends), return_index=True, return_inverse=True)
            by_length = np.argsort(starts[first] - ends[first], kind="stable")
            order, place = first[by_length], np.empty(len(first), np.int64)
            place[by_length] = np.arange(len(first))
            known = np.zeros((len(order), k))
            for at in range(0, len(order), 1 << 13):
                part = order[at:at + (1 << 13)]
                known[at:at + len(part)] = self.label(data, starts[part], ends[part])[0].sum(axis=0)
            of_document = np.searchsorted(offsets, starts, "right") - 1
            for i in range(k):
                sums[:, i] = np.bincount(of_document, known[place[word], i], len(sums))
        total = sums.sum(axis=1, keepdims=True)
        return np.where(total > 0, sums / np.maximum(total, 1e-300), 1 / max(k, 1))


def fit(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> ByteNetwork:
    """Train on about ``per_language`` documents of each language of ``labelled(doc_id, text, lang)``.

    Only this sample reaches the driver; of its words, at most 20,000 a language are drawn.
    Without labelled text, the network knows no language.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    some = hash_sample(labelled, per_language, "doc_id", "text", by="lang").toPandas().sort_values(["lang", "text"])
    languages = sorted(some["lang"].unique())
    network = ByteNetwork(languages)
    random = np.random.default_rng(3)
    words, names = [], []
    for k, language in enumerate(languages):
        own = []
        for _, _, data, offsets in text_slices(pa.array(some["text"][some["lang"] == language], pa.string())):
            data, starts, ends = words_of(data, offsets)
            raw = data.tobytes()
            pick = np.sort(random.permutation(len(starts))[:WORDS_PER_LANGUAGE])
            own += [raw[a:b] for a, b in zip(starts[pick], ends[pick])]
        own = [own[i] for i in random.permutation(len(own))[:WORDS_PER_LANGUAGE]]
        words += own
        names += [k] * len(own)
    if words:
        ends = np.cumsum([len(w) for w in words])
        network.train(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends, np.array(names))
    return network


def language(text: Column, network: ByteNetwork) -> Column:
    """Struct of ``lang`` and ``score``: the likeliest language and its mean probability.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    @F.arrow_udf("lang string, score double")
    def read(texts: pa.Array) -> pa.Array:
        names = np.array(network.languages or ["und"], object)
        best, score = [], []
        for _, _, data, offsets in text_slices(texts, BLOCK_BYTES):
            likely = network.pooled(data, offsets) if network.languages else np.zeros((len(offsets) - 1, 1))
            best.extend(names[likely.argmax(axis=1)])
            score.append(likely.max(axis=1))
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(np.concatenate([np.zeros(0), *score]))], ["lang", "score"])

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False)), read(text)).otherwise(unknown)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a network that never saw the held-out third."""
    docs = documents(spark, data_dir, "doc_id", "text", "lang").withColumn("held_out", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)))
    network = fit(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def keep_identified(docs: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` without the rows that are in no language: no letter, or no language with mean probability ``least``.

    The network learns from the rows' own ``lang``.  If none is given, all rows with a letter stay.
    """
    network = fit(docs)
    found = language(F.col("text"), network)
    kept = found["lang"] != "und" if network.languages else F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False))
    return docs.where(kept & (found["score"] >= (least if network.languages else 0.0)))
