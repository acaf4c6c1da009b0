"""Exact removal of passages that also stand in an earlier document, by a family of suffix indexes.

Every string of 50 bytes has an anchor: the place in it whose next 20 bytes hash lowest.  Equal
strings have equal anchors at any offset, so only suffixes that start at anchors are indexed,
about one in sixteen.  Each batch of texts becomes a sorted run of such suffixes.  Runs are
dealt out by ranges of anchors; within a range they enter a family of levels whose sizes grow
geometrically, equal-sized levels being merged, and are then scanned against the levels for the
earliest document that holds the same passage.

An anchor's passage is all text around it that it answers for.  Where a whole passage stands in
an earlier document, it is settled at once.  Where only the anchor recurs, as at the edges of a
copied part, each of its strings of 50 bytes goes through the same family by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.llm.common import BYTE_CODES, SpanHashes, documents, mix, text_slices

LENGTH = 50
ANCHOR = 20
BYTES_PER_RANGE = 32_000_000
BYTES_PER_BUCKET = 16_000_000
_PLACE = np.uint64((1 << 28) - 1)
LAST = (1 << 63) - 1


class IndexFamily:
    """Sorted levels of keys with the first document that holds each; a level is over twice the next."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    @staticmethod
    def _first(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys with their first document, from sorted keys."""
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        new = np.flatnonzero(new)
        return keys[new], np.minimum.reduceat(docs, new)

    def _merge(self, one: tuple, two: tuple) -> tuple[np.ndarray, np.ndarray]:
        keys, docs = map(np.concatenate, zip(one, two))
        order = np.argsort(keys, kind="stable")  # merges two sorted runs in linear time
        return self._first(keys[order], docs[order])

    def add(self, keys: np.ndarray, docs: np.ndarray) -> None:
        """Take in a run of sorted keys and merge it with levels up to twice its size."""
        run = self._first(keys, docs)
        while self.levels and len(self.levels[-1][0]) <= 2 * len(run[0]):
            run = self._merge(self.levels.pop(), run)
        self.levels.append(run)

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        while len(self.levels) > 1:
            self.levels.append(self._merge(self.levels.pop(), self.levels.pop()))
        return self.levels[0]


def _passages(data: np.ndarray, offsets: np.ndarray):
    """First and end start of the strings each anchor answers for, their hashes by start, and the hashes of the passages and their anchors."""
    n = len(data) - LENGTH + 1
    hashes = SpanHashes(BYTE_CODES[data])
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), hashes, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    grams = hashes.windows(ANCHOR)
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width, target = 1, LENGTH - ANCHOR + 1
    while width < target:
        step = min(width, target - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & _PLACE).astype(np.int64)
    inside = np.zeros(n + 1, np.int32)
    begin = np.minimum(offsets[:-1], n)
    np.add.at(inside, begin, 1)
    np.add.at(inside, np.clip(offsets[1:] - LENGTH + 1, begin, n), -1)
    inside = np.concatenate([[False], np.cumsum(inside[:-1]) > 0, [False]])
    changed = np.ones(n + 1, bool)
    changed[1:-1] = anchor[1:] != anchor[:-1]
    starts = np.flatnonzero(inside[1:-1] & (changed[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (changed[1:] | ~inside[2:])) + 1
    return starts, ends, hashes, hashes.of(starts, ends + LENGTH - 1), grams[anchor[starts]]


def _runs(keys: np.ndarray, anchors: np.ndarray, ranges: np.ndarray, owner: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """One row for each range of keys: the keys, their anchors if they have any, whose they are, and the documents' ids."""
    order = np.lexsort((keys, ranges))
    keys, anchors, ranges, owner = keys[order], anchors[order] if len(anchors) else anchors, ranges[order], owner[order].astype(np.uint16 if len(ids) < 65536 else np.uint32)
    present, first = np.unique(ranges, return_index=True)
    cuts = [*first.tolist(), len(keys)]
    pieces = list(zip(cuts[:-1], cuts[1:]))
    return pa.RecordBatch.from_arrays([
        pa.array(present.astype(np.int32)), pa.array([keys[a:b].tobytes() for a, b in pieces], pa.binary()),
        pa.array([anchors[a:b].tobytes() for a, b in pieces], pa.binary()), pa.array([owner[a:b].tobytes() for a, b in pieces], pa.binary()), pa.array([ids.tobytes()] * len(pieces), pa.binary())],
        ["range", "keys", "anchors", "owner", "ids"])


RUNS = pa.schema([("range", pa.int32()), ("keys", pa.binary()), ("anchors", pa.binary()), ("owner", pa.binary()), ("ids", pa.binary())])
RUN_COLUMNS = "range int, keys binary, anchors binary, owner binary, ids binary"
FOUND_COLUMNS = "bucket int, ids binary, keys binary, settled binary"


def bucket_of(ids: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each document, so that what ranges find meets its text again."""
    return (mix(ids.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)


def _scan(whole: bool, buckets: int):
    """Scan the runs of one range against their family: which keys of each document stand in an earlier one.

    With ``whole``, keys are passages, and the first document of a passage whose anchor has other
    passages too gets the key as not settled.  Anchors that only seem equal cost a closer look.  Findings are packed by bucket of documents.
    """
    def scan(runs: pa.Table) -> pa.Table:
        family, read = IndexFamily(), []
        for keys, anchors, owner, ids in zip(*(runs[c].to_pylist() for c in ("keys", "anchors", "owner", "ids"))):
            keys = np.frombuffer(keys, np.uint64)
            owner = np.frombuffer(owner, np.uint16 if len(owner) == 2 * len(keys) else np.uint32)
            docs = np.frombuffer(ids, np.int64)[owner]
            family.add(keys, docs)
            read.append((keys, np.frombuffer(anchors, np.uint32), docs))
        keys, first = family.merged()
        several = np.zeros(len(keys), bool)
        if whole:
            anchor = np.zeros(len(keys), np.uint32)
            for own, anchors, _ in read:
                anchor[np.searchsorted(keys, own)] = anchors
            order = np.argsort(anchor)
            groups = np.flatnonzero(np.append(True, np.diff(anchor[order]) > 0))
            low, high = np.minimum.reduceat(first[order], groups), np.maximum.reduceat(first[order], groups)
            several[order] = np.repeat(low < high, np.diff(np.append(groups, len(keys))))
        found = []
        for own, _, docs in read:
            at = np.searchsorted(keys, own)
            settled = docs > first[at]
            kept = settled | several[at]
            found.append((docs[kept], own[kept], settled[kept]))
        docs, own, settled = map(np.concatenate, zip(*found))
        bucket = bucket_of(docs, buckets)
        order = np.lexsort((docs, bucket))
        docs, own, settled, bucket = docs[order], own[order], settled[order], bucket[order]
        present, cuts = np.unique(bucket, return_index=True)
        pieces = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(docs)]))
        return pa.table([pa.array(present, pa.int32())] + [pa.array([x[a:b].tobytes() for a, b in pieces], pa.binary()) for x in (docs, own, settled)],
                        ["bucket", "ids", "keys", "settled"])

    return scan


class _Findings:
    """What the ranges found for the documents of one bucket."""

    def __init__(self, found: pa.Table):
        ids, keys, settled = (np.frombuffer(b"".join(found[c].to_pylist()), kind) for c, kind in (("ids", np.int64), ("keys", np.uint64), ("settled", bool)))
        order = np.argsort(ids, kind="stable")
        self.ids, self.keys, self.settled = ids[order], keys[order], settled[order]

    def of(self, doc: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of a document that an earlier one holds, and keys that are to be looked at closer."""
        own = slice(np.searchsorted(self.ids, doc, "left"), np.searchsorted(self.ids, doc, "right"))
        return self.keys[own][self.settled[own]], self.keys[own][~self.settled[own]]


def _spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from ``starts`` to ``ends``."""
    n = ends - starts
    return np.arange(n.sum()) + np.repeat(starts - (np.cumsum(n) - n), n)


def _finish(text: bytes, starts: np.ndarray) -> tuple[int, int, int, str, list[dict]]:
    """Cut out the strings at ``starts``; size, bytes and spans removed, digest of the rest, and the spans."""
    spans = []
    if len(starts):
        starts = np.unique(starts)
        new = np.flatnonzero(np.diff(starts, prepend=-1 - LENGTH) > LENGTH)
        spans = [(int(starts[a]), int(starts[b - 1]) + LENGTH) for a, b in zip(new, [*new[1:], len(starts)])]
    digest, at = sha256(), 0
    for a, b in spans:
        digest.update(text[at:a])
        at = b
    digest.update(text[at:])
    return len(text), sum(b - a for a, b in spans), len(spans), digest.hexdigest(), [{"start": a, "end": b} for a, b in spans]


RESULT = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string(),
          "spans": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))}
RESULT_COLUMNS = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start int, end int>>"


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Bytes of each text of ``docs(doc_id, text)`` that an earlier document holds too.

    A byte goes if a string of 50 bytes over it also starts in a document with a smaller id,
    judged on the input alone.  Rows without an id come after all others; rows that share an id
    don't count as earlier.  Null texts are empty.  ``spans`` are byte positions, ends exclusive.
    Passages are compared by 64-bit hashes.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges, buckets = np.uint64(max(1, -(-size // BYTES_PER_RANGE))), max(1, -(-size // BYTES_PER_BUCKET))

    @F.arrow_udf("struct<bucket: int, packed: binary>")
    def sent(ids: pa.Array, texts: pa.Array) -> pa.Array:
        """The bucket a text goes to, and the text packed for its way there."""
        pack = zstandard.ZstdCompressor(level=5).compress
        return pa.StructArray.from_arrays([pa.array(bucket_of(ids.to_numpy(), buckets)), pa.array([pack(t.as_buffer()) for t in texts.cast(pa.binary())], pa.binary())], ["bucket", "packed"])

    def unpacked(texts: pa.Table) -> pa.Array:
        unpack = zstandard.ZstdDecompressor().decompress
        return pa.array([unpack(t.as_buffer()) for t in texts["packed"]], pa.large_binary()).cast(pa.large_string())

    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(LAST)).alias("order"), F.coalesce("text", F.lit("")).alias("text"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["order"].to_numpy()
            for row, end, data, offsets in text_slices(batch["text"]):
                starts, _, _, keys, anchors = _passages(data, offsets)
                if len(keys):
                    owner = np.searchsorted(offsets, starts, "right") - 1
                    yield _runs(keys, (anchors >> np.uint64(32)).astype(np.uint32), (anchors & np.uint64(0xFFFFFFFF)) % ranges, owner, ids[row:end])

    found = docs.select("order", "text").mapInArrow(index, RUN_COLUMNS).groupBy("range").applyInArrow(_scan(True, buckets), FOUND_COLUMNS)

    def look_closer(texts: pa.Table, found: pa.Table) -> pa.Table:
        """Runs of the single strings of passages that aren't settled."""
        found, out = _Findings(found), [RUNS.empty_table()]
        ids = texts["order"].to_numpy()
        for row, end, data, offsets in text_slices(unpacked(texts)):
            starts, ends, hashes, keys, _ = _passages(data, offsets)
            cuts = np.searchsorted(starts, offsets)
            unsure = [np.isin(keys[a:b], found.of(int(doc))[1]) for a, b, doc in zip(cuts[:-1], cuts[1:], ids[row:end])]
            unsure = np.concatenate([np.zeros(0, bool), *unsure])
            strings = _spread(starts[unsure], ends[unsure])
            if len(strings):
                names = hashes.of(strings, strings + LENGTH)
                out.append(pa.Table.from_batches([_runs(names, np.zeros(0, np.uint32), names % ranges, np.searchsorted(offsets, strings, "right") - 1, ids[row:end])]))
        return pa.concat_tables(out)

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        """Take out all strings that an earlier document holds."""
        found, rows = _Findings(found), []
        ids, names = texts["order"].to_numpy(), texts["doc_id"].to_pylist()
        for row, end, data, offsets in text_slices(unpacked(texts)):
            starts, ends, hashes, keys, _ = _passages(data, offsets)
            cuts = np.searchsorted(starts, offsets)
            for i in range(end - row):
                own = slice(cuts[i], cuts[i + 1])
                settled, unsure = found.of(int(ids[row + i]))
                known, asked = np.isin(keys[own], settled), np.isin(keys[own], unsure)
                strings = _spread(starts[own][asked], ends[own][asked])
                strings = strings[np.isin(hashes.of(strings, strings + LENGTH), settled)]
                gone = np.concatenate([_spread(starts[own][known], ends[own][known]), strings]) - offsets[i]
                rows.append((names[row + i], *_finish(data[offsets[i]:offsets[i + 1]].tobytes(), gone)))
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * len(RESULT), RESULT.values())], list(RESULT))

    # both steps read the texts from the same exchange
    texts = docs.select("doc_id", "order", sent("order", "text").alias("sent")).select("doc_id", "order", "sent.*").groupBy("bucket")
    strings = texts.cogroup(found.groupBy("bucket")).applyInArrow(look_closer, RUN_COLUMNS).groupBy("range").applyInArrow(_scan(False, buckets), FOUND_COLUMNS)
    return texts.cogroup(found.unionByName(strings).groupBy("bucket")).applyInArrow(cut, RESULT_COLUMNS)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return repeated_passages(documents(spark, data_dir, "doc_id", "text"))
