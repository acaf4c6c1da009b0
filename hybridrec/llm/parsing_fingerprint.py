"""Document fingerprints by locally consistent parsing.

A text is cut into phrases where deterministic coin tossing on neighbouring symbols has a local
maximum.  The cut depends on a few symbols around it only, so equal substrings are cut alike at
any offset, except near their ends.  Phrases get names and are parsed again, level by level.  The
fingerprint keeps the smallest hashed phrase name of each of 64 bins, and two fingerprints agree
on the bins whose phrases the texts share.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.llm.common import SpanHashes, documents, mix

BINS = 64
LEVELS = (2, 3)  # phrases of about 9 and 27 characters
SLICE_CHARACTERS = 1 << 20
ROWS_PER_BLOCK = 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each label becomes the place and value of its lowest bit that differs from the label before.

    Neighbours that differ still differ afterwards, and labels shrink to a few values.
    """
    before = np.empty_like(labels)
    before[1:] = labels[:-1]
    before[first] = ~labels[first]
    change = labels ^ before
    place = np.bitwise_count((change & (~change + labels.dtype.type(1))) - labels.dtype.type(1))
    return (2 * place + ((labels >> place.astype(labels.dtype)) & labels.dtype.type(1)).astype(np.uint8)).astype(np.uint8)


def parse_level(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of one level, and where each text's phrases begin; texts aren't empty."""
    start = np.empty(len(names), bool)
    start[1:] = names[1:] != names[:-1]
    start[first] = True
    runs = np.flatnonzero(start)
    length = np.diff(np.append(runs, len(names)))
    symbols = names[runs] + (length - 1).astype(np.uint64) * _STEP
    first = np.searchsorted(runs, first)
    labels = _toss(symbols, first)
    for _ in range(3):
        labels = _toss(labels, first)
    top = np.zeros(len(labels), bool)
    top[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    top[first[1:] - 1] = False  # the end of a text is no top, whatever follows
    top[first] = True
    cuts = np.flatnonzero(top)
    return SpanHashes(symbols).of(cuts, np.append(cuts[1:], len(symbols))), np.searchsorted(cuts, first)


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of 64 unsigned 16-bit values for each text; 0 marks an empty bin."""
    out = np.zeros((len(texts), BINS), np.uint16)
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= SLICE_CHARACTERS):
            size += len(texts[end])
            end += 1
        rows = np.array([i for i in range(at, end) if texts[i]], np.int64)
        if len(rows):
            names = np.frombuffer("".join(texts[at:end]).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
            first = np.cumsum([0] + [len(texts[i]) for i in rows[:-1]])
            found, owner = [], []
            for level in range(1, max(LEVELS) + 1):
                names, first = parse_level(names, first)
                if level in LEVELS:
                    found.append(names)
                    owner.append(np.repeat(np.arange(len(rows), dtype=np.uint64), np.diff(np.append(first, len(names)))))
            hashes, owner = mix(np.concatenate(found)), np.concatenate(owner)
            slot = owner * np.uint64(BINS) + (hashes >> np.uint64(58))
            best = np.sort((slot << np.uint64(36)) | (hashes & np.uint64((1 << 36) - 1)))
            slot = (best >> np.uint64(36)).astype(np.int64)
            least = np.flatnonzero(np.diff(slot, prepend=-1))
            out[rows[slot[least] // BINS], slot[least] % BINS] = (best[least] & np.uint64((1 << 36) - 1)) % np.uint64(65535) + np.uint64(1)
        at = end
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common phrases, 0 to 1, for each pair of rows; two empty texts are alike."""
    used = ((a > 0) | (b > 0)).sum(axis=1)
    same = ((a == b) & (a > 0)).sum(axis=1)
    return np.where(used > 0, 2 * same / np.maximum(used + same, 1), 1.0)


def _hex(prints: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in prints.astype(">u2")], pa.string())


def fingerprint(text):
    """Column of fingerprints (256 hexadecimal digits) of a string column; null counts as empty."""
    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return _hex(fingerprints(texts.fill_null("").to_pylist()))

    return of(text)


def with_next(docs: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``docs(doc_id, text)`` in blocks of neighbouring ids: columns ``block``, ``borrowed``, ``doc_id``, ``text``.

    The first document of each block also goes to the block before as a borrowed row, and the
    first of all to the last block, so every document meets its successor without a global sort.
    Block limits are a few numbers per block; rows without an id come first.
    """
    order = F.coalesce("doc_id", F.lit(-(1 << 63)).cast("long"))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), order.alias("order"))
    blocks = max(1, docs.count() // rows_per_block)
    shares = [k / blocks for k in range(1, blocks)]
    limits = np.unique(np.array(docs.approxQuantile("order", shares, 0.1 / blocks) if shares else [], np.float64).astype(np.int64))

    @F.arrow_udf("int")
    def block_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(limits, ids.to_numpy(), "right").astype(np.int32))

    first = sorted(docs.select(block_of("order").alias("block"), "order").groupBy("block").agg(F.min("order")).collect())
    starts = np.array([r[1] for r in first], np.int64)
    before = np.roll([r[0] for r in first], 1)

    @F.arrow_udf("array<int>")
    def places(ids: pa.Array) -> pa.Array:
        ids = ids.to_numpy()
        own = np.searchsorted(limits, ids, "right")
        found = np.minimum(np.searchsorted(starts, ids), len(starts) - 1)
        return pa.array([[2 * b] + [2 * int(before[f]) + 1] * hit for b, f, hit in zip(own.tolist(), found.tolist(), (starts[found] == ids).tolist())], pa.list_(pa.int32()))

    placed = docs.select("doc_id", "text", "order", F.explode(places("order")).alias("place"))
    return placed.select(F.floor(F.col("place") / 2).cast("int").alias("block"), (F.col("place") % 2).alias("borrowed"), "order", "doc_id", "text")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text and of the same text with its second half replaced.

    The last ``floor(n / 2)`` characters give way to as many from the start of the next document
    in order of ids; the last document is followed by the first.  Rows that share an id follow
    each other by text.  ``near_edited`` and ``near_next`` compare a text with its edited form
    and with the next document.  Null texts are empty.
    """
    columns = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def compare(block: pa.Table) -> pa.Table:
        block = block.select(["borrowed", "order", "text", "doc_id"]).sort_by([("borrowed", "ascending"), ("order", "ascending"), ("text", "ascending")])
        n = len(block) - int(np.count_nonzero(block["borrowed"].to_numpy()))
        texts = block["text"].slice(0, n + 1).to_pylist()
        edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts[:n], texts[1:])]
        own, other = fingerprints(texts), fingerprints(edited)
        return pa.table({
            "doc_id": block["doc_id"].slice(0, n),
            "n_chars": pa.array([len(t) for t in texts[:n]], pa.int64()),
            "edited_sha256": pa.array([sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": _hex(own[:n]),
            "edited_fingerprint": _hex(other),
            "near_edited": pa.array(likeness(own[:n], other), pa.float64()),
            "near_next": pa.array(likeness(own[:n], own[1:n + 1]), pa.float64())})

    return with_next(docs).groupBy("block").applyInArrow(compare, columns)


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with the likeness of both."""
    return compare_edited(documents(spark, data_dir, "doc_id", "text"))
