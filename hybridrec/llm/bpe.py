"""Byte-level BPE over whole corpora: encode each distinct word once, join ids back by position.

Documents are split into words by the tokenizer's own rule, worked out for a block of texts at
once.  The block's distinct words form a small table; each is encoded once and its ids are
joined back to every position where the word stands.  Decoding joins each id to its piece.
Blocks are independent, so nothing is shuffled and a frequent word costs no more than a rare one.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hybridrec.llm.common import SpanHashes, documents, text_slices

BLOCK_BYTES = 2 << 20
KEPT_WORDS = 150_000
OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(1)
def _character_classes() -> np.ndarray:
    every = "".join(map(chr, [*range(0xD800), *[0x40] * 0x800, *range(0xE000, 0x110000)]))
    classes = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            classes[found.start():found.end()] = kind
    return classes


def word_starts(codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where words start in code points ``codes``; no word crosses a position in ``edges``.

    A word is a contraction after an apostrophe, or a run of letters, of digits or of other
    signs, each with the one space before it, or a run of white space without its last
    character when text follows.
    """
    n = len(codes)
    kind = _character_classes()[codes]
    edge = np.zeros(n + 1, bool)
    edge[edges] = True
    edge[0] = edge[n] = True
    changed = edge[:-1].copy()
    changed[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    before_text = np.zeros(n, bool)
    before_text[:-1] = space[:-1] & ~space[1:] & ~edge[1:-1]
    starts = changed | before_text
    joined = np.flatnonzero(before_text & (codes == 32)) + 1
    starts[joined] = False
    quotes = np.flatnonzero(starts[:-1] & (codes[:-1] == 39) & (kind[1:] == LETTER) & ~edge[1:-1]) if n > 1 else []
    for q in quotes:
        rest = codes[q + 1:q + 3].tolist()
        for ending in CONTRACTIONS:
            end = q + 1 + len(ending)
            if rest[:len(ending)] == [ord(c) for c in ending] and not edge[q + 1:end].any():
                starts[q + 1] = False
                if end < n:
                    starts[end] |= kind[end] == LETTER
                break
    return starts


class WordTableTokenizer:
    """Encodes and decodes blocks of texts with the byte-level BPE of a ``tokenizers`` JSON file.

    Without ``special``, the names of special tokens are ordinary text.
    """

    def __init__(self, path: str, special: bool = True):
        with open(path, encoding="utf-8") as file:
            text = file.read()
        split = json.loads(text).get("pre_tokenizer") or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError(f"{path} does not hold a byte-level BPE without prefix space")
        tokenizer = Tokenizer.from_str(text)
        self.known: dict[bytes, list[int]] = {}
        added = tokenizer.get_added_tokens_decoder()
        self.added = regex.compile(b"|".join(regex.escape(t.content.encode()) for t in added.values())) if added and special else None
        # byte-level vocabularies write each byte as one printable character: itself, or the next free one from 256
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        as_byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        pieces = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for piece, i in vocabulary.items():
            pieces[i] = piece.encode() if i in added else bytes(as_byte[c] for c in piece)
        self.pieces = pa.array(pieces, pa.large_binary())
        self.added_ids = {t.content.encode(): [i] for i, t in added.items()}
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in json.loads(text)["model"]["merges"]]
        order = [vocabulary[m] for m in merged]
        if order != sorted(order):
            raise ValueError(f"{path} has merges in another order than their ids")
        ranks = {piece: i for i, piece in enumerate(pieces) if piece and i not in added}
        self.merges = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def _ids(self, words: list[bytes]) -> list[list[int]]:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known.clear()
            new = words
        self.known.update((w, self.added_ids.get(w) or self.merges.encode_ordinary(w.decode())) for w in new)
        return [self.known[w] for w in words]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents in a row, and the offsets that cut them into documents."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        raw = data.tobytes()
        codes = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        at_byte = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        special = [m.span() for m in self.added.finditer(raw)] if self.added else []
        special = [(a, b) for a, b in special if np.searchsorted(offsets, a, "right") == np.searchsorted(offsets, b, "left")]
        inner = np.searchsorted(at_byte, np.array(special, np.int64).reshape(-1, 2))
        edges = np.searchsorted(at_byte, offsets)
        starts = word_starts(codes, np.concatenate([edges, inner.ravel()]))
        for a, b in inner:
            starts[a + 1:b] = False
        begin = np.flatnonzero(starts)
        end = np.append(begin[1:], len(codes))
        names = SpanHashes(codes.astype(np.uint64) + np.uint64(1)).of(begin, end)
        _, first, word = np.unique(names, return_index=True, return_inverse=True)
        table = self._ids([raw[a:b] for a, b in zip(at_byte[begin[first]].tolist(), at_byte[end[first]].tolist())])
        size = np.fromiter(map(len, table), np.int64, len(table))
        flat = np.fromiter((i for ids in table for i in ids), np.int32, int(size.sum()))
        n = size[word]
        ends = np.concatenate([[0], np.cumsum(n)])
        ids = flat[np.arange(ends[-1]) + np.repeat((np.cumsum(size) - size)[word] - ends[:-1], n)]
        return ids, ends[np.searchsorted(begin, edges)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that are no UTF-8 become replacement characters."""
        joined = self.pieces.take(pa.array(ids))
        ends = np.frombuffer(joined.buffers()[1], np.int64, len(ids) + 1)[offsets] if len(ids) else offsets * 0
        raw = joined.buffers()[2]
        raw = raw.to_pybytes() if raw is not None else b""
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


@lru_cache(2)
def loaded(path: str) -> WordTableTokenizer:
    """One tokenizer per file and Python worker."""
    return WordTableTokenizer(path)


def encode(text: Column, tokenizer_file: str) -> Column:
    """Token ids (array of int) of a string column; null and empty texts give an empty array."""
    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        ids, ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for _, _, data, offsets in text_slices(texts, BLOCK_BYTES):
            found, cuts = loaded(tokenizer_file).encode(data, offsets)
            ids.append(found)
            ends.append(cuts[1:] + ends[-1][-1])
        return pa.ListArray.from_arrays(np.concatenate(ends).astype(np.int32), np.concatenate(ids))

    return ids_of(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """Text of an array of token ids; a null array gives an empty text."""
    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        lists = lists.fill_null([])
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return pa.array(loaded(tokenizer_file).decode(lists.flatten().to_numpy(), offsets - offsets[0]), pa.string())

    return text_of(ids)


def little_endian_sha256(ids: Column) -> Column:
    """SHA-256 of ids written as unsigned 32-bit little-endian integers, in lowercase hexadecimal digits."""
    from hashlib import sha256

    @F.arrow_udf("string")
    def digest(lists: pa.Array) -> pa.Array:
        raw, ends = lists.flatten().to_numpy().astype("<u4").tobytes(), (lists.offsets.to_numpy() - lists.offsets[0].as_py()) * 4
        return pa.array([sha256(raw[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])], pa.string())

    return digest(ids)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_table(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``docs`` with the column ``tokens``, which replaces a column of that name."""
    return docs.withColumn("tokens", encode(F.col("text"), tokenizer_file or default_tokenizer()))


def round_trip(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    file = tokenizer_file or default_tokenizer()
    tokens = documents(spark, data_dir, "doc_id", "text").select("doc_id", encode(F.col("text"), file).alias("ids"))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         little_endian_sha256(F.col("ids")).alias("ids_sha256"),
                         F.sha2(decode(F.col("ids"), file), 256).alias("decoded_sha256"))
