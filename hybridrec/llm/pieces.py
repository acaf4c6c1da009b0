"""SentencePiece BPE over whole corpora by vectorised merge rounds.

A block of texts becomes one flat array of symbols, cut into words wherever no piece of the
vocabulary holds the two neighbouring characters, so no merge can cross a cut.  The block's
distinct words that are new to the worker are merged together: every round finds each word's best pair, joins all its
occurrences from the left, and closes the gaps, until no word has a pair left.  Runs of spaces
are joined last and one by one, since all their pieces rank alike.  Blocks are
independent, so nothing is shuffled and a frequent word costs no more than a rare one.
"""

from __future__ import annotations

import os
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hybridrec.llm.bpe import little_endian_sha256
from hybridrec.llm.common import SpanHashes, documents, text_slices

BLOCK_BYTES = 2 << 20
KEPT_WORDS = 150_000  # words whose ids a worker remembers for its next blocks
SPACE = "▁"  # the sign that stands for a space in pieces
NO_PAIR = np.iinfo(np.int32).max


class PieceTokenizer:
    """Encodes and decodes blocks of texts with a SentencePiece BPE model that falls back to bytes.

    A symbol is the id of a piece, or the number of pieces plus the code point of a character
    that is no piece.
    """

    def __init__(self, path: str):
        self.library = model = SentencePieceProcessor(model_file=path)
        self.size = n = model.get_piece_size()
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.control = np.array([model.is_control(i) for i in range(n)])
        byte = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(n) if model.is_byte(i)}
        if len(byte) != 256 or model.normalize("a  ﬁ") != f"{SPACE}a{SPACE * 2}ﬁ":
            raise ValueError(f"{path} has no byte pieces, or changes texts before it encodes them")
        self.byte_ids = np.array([byte[b] for b in range(256)], np.int32)
        plain = {model.id_to_piece(i): i for i in range(n) if not (self.control[i] or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))}

        self.symbol = np.arange(0x110000, dtype=np.int64) + n
        for piece, i in plain.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        self._learn_merges(plain)
        characters = sorted(set("".join(plain)))
        self.group = np.zeros(0x110000, np.int32)
        self.group[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        self.touching = np.zeros((len(characters) + 1,) * 2, bool)
        for piece in plain:
            groups = self.group[[ord(c) for c in piece]]
            self.touching[groups[:-1], groups[1:]] = True

        of_byte = {i: bytes([b]) for b, i in byte.items()}
        self.pieces = pa.array([of_byte.get(i) or self._shown(i) for i in range(n)], pa.large_binary())
        self.spaced = np.array([model.id_to_piece(i).startswith(SPACE) for i in range(n)])
        self._forget_words()
        probe = "".join(plain).replace(SPACE, " ")
        raw = np.frombuffer(probe.encode(), np.uint8)
        if self.encode(raw, np.array([0, len(raw)]))[0].tolist() != model.encode(probe, add_bos=True, add_eos=True):
            raise ValueError(f"{path} is no BPE model")

    def _shown(self, i: int) -> bytes:
        if self.control[i] or self.library.is_unknown(i):
            return self.library.decode([i]).encode()
        return self.library.id_to_piece(i).replace(SPACE, " ").encode()

    def _learn_merges(self, plain: dict[str, int]) -> None:
        """The pairs of symbols that make a piece, sorted, with that piece and its rank."""
        score = {piece: self.library.get_score(i) for piece, i in plain.items()}
        rank = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        merges = []
        for piece, i in plain.items():
            for cut in range(1, len(piece)):
                halves = [plain.get(half, self.size + ord(half) if len(half) == 1 else None) for half in (piece[:cut], piece[cut:])]
                if None not in halves:
                    merges.append((self._pair(*halves), rank[score[piece]], i))
        pairs, ranks, made = zip(*sorted(merges))
        alike = {rank[v] for v, n in Counter(score.values()).items() if n > 1}
        self.last = len(rank) - 1 if alike else NO_PAIR
        if alike - {self.last}:
            raise ValueError("pieces share a rank that is not the last one")
        self.joined_last = {p: i for p, r, i in merges if r == self.last}
        self.pairs, self.ranks, self.made = np.array(pairs, np.int64), np.array(ranks, np.int32), np.array(made, np.int64)

    @staticmethod
    def _pair(left, right):
        return left * (1 << 32) + right

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair among the merges, or -1."""
        pair = self._pair(left, right)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, at, -1)

    def _join_from_left(self, symbols: list[int]) -> list[int]:
        """Symbols left of a word in which all pairs rank alike, so the leftmost one is always next."""
        left: list[int] = []
        for symbol in symbols:
            while left and (made := self.joined_last.get(self._pair(left[-1], symbol))) is not None:
                left.pop()
                symbol = made
            left.append(symbol)
        return left

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols that are left of each word, and the word of each; ``word`` rises along ``symbols``."""
        done = []
        merge = np.full(len(symbols), -1)
        inner = np.flatnonzero(word[1:] == word[:-1])
        merge[inner] = self._lookup(symbols[inner], symbols[inner + 1])
        while len(symbols):
            rank = np.where(merge >= 0, self.ranks[merge], NO_PAIR)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            length = np.diff(np.append(first, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, first), length)
            for k in np.flatnonzero((best[first] == self.last) & (best[first] != NO_PAIR)).tolist():
                joined = self._join_from_left(symbols[first[k]:first[k] + length[k]].tolist())
                done.append((np.array(joined), np.full(len(joined), word[first[k]])))
            busy = best < self.last
            if not busy.all():
                whole = best == NO_PAIR
                done.append((symbols[whole], word[whole]))
                symbols, word, merge, rank, best = (x[busy] for x in (symbols, word, merge, rank, best))
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            # of overlapping pairs, as in "aaa", the left ones count
            run = np.maximum.accumulate(np.where(np.append(True, at[1:] != at[:-1] + 1), np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.made[merge[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, word, merge = symbols[keep], word[keep], merge[keep]
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            merge[changed] = -1
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            merge[changed] = self._lookup(symbols[changed], symbols[changed + 1])
        if not done:
            return symbols, word
        symbols, word = map(np.concatenate, zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _table(self, codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at ``begin`` to ``end``, and how many each has."""
        length = end - begin
        word = np.repeat(np.arange(len(begin)), length)
        within = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
        symbols, word = self.merge(self.symbol[codes[np.repeat(begin, length) + within]], word)
        odd = np.flatnonzero(symbols >= self.size)
        size = np.ones(len(symbols), np.int64)
        if len(odd):
            raw = [chr(c).encode() for c in (symbols[odd] - self.size).tolist()]
            size[odd] = [len(r) for r in raw]
            ids = np.repeat(symbols, size)
            ids[np.repeat(symbols, size) >= self.size] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        else:
            ids = symbols
        return ids.astype(np.int32), np.bincount(word, size, len(begin)).astype(np.int64)

    def _forget_words(self) -> None:
        self.word_names, self.word_ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.word_start, self.word_size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _known_words(self, names: np.ndarray, codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each word start in ``word_ids``, and how many there are; new words are merged first."""
        if len(self.word_names) > KEPT_WORDS:
            self._forget_words()
        new = np.flatnonzero(~np.isin(names, self.word_names, assume_unique=True))
        if len(new):
            ids, size = self._table(codes, begin[new], end[new])
            names_now = np.concatenate([self.word_names, names[new]])
            order = np.argsort(names_now, kind="stable")
            self.word_names = names_now[order]
            self.word_start = np.concatenate([self.word_start, len(self.word_ids) + np.cumsum(size) - size])[order]
            self.word_size = np.concatenate([self.word_size, size])[order]
            self.word_ids = np.concatenate([self.word_ids, ids])
        at = np.searchsorted(self.word_names, names)
        return self.word_start[at], self.word_size[at]

    def encode(self, data: np.ndarray, offsets: np.ndarray, ends: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents in a row, and the offsets that cut them into documents.

        With ``ends``, each document starts with the begin id and stops with the end id.
        """
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        at_byte = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        edges = np.searchsorted(at_byte, offsets)
        filled = np.flatnonzero(np.diff(edges))
        codes = np.insert(np.where(codes == 32, ord(SPACE), codes), edges[filled], ord(SPACE))
        edges = edges + np.append(0, np.cumsum(np.diff(edges) > 0))
        if len(codes):
            group = self.group[codes]
            cut = np.append(True, ~self.touching[group[:-1], group[1:]])
            cut[edges[:-1][filled]] = True
            begin = np.flatnonzero(cut)
            stop = np.append(begin[1:], len(codes))
            names = SpanHashes(codes.astype(np.uint64) + np.uint64(1)).of(begin, stop)
            _, first, word = np.unique(names, return_index=True, return_inverse=True)
            start, size = self._known_words(names[first], codes, begin[first], stop[first])
            n = size[word]
            until = np.append(0, np.cumsum(n))
            ids = self.word_ids[np.arange(until[-1]) + np.repeat(start[word] - until[:-1], n)]
            cuts = until[np.searchsorted(begin, edges)]
        else:
            ids, cuts = np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        if not ends:
            return ids, cuts
        places = np.stack([cuts[:-1], cuts[1:]], axis=1).ravel()
        signs = np.tile(np.array([self.begin, self.end], np.int32), len(cuts) - 1)
        return np.insert(ids, places, signs), cuts + 2 * np.arange(len(cuts))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each run of ids, without the space that encoding puts before a text."""
        joined = self.pieces.take(pa.array(ids))
        ends = np.frombuffer(joined.buffers()[1], np.int64, len(ids) + 1)[offsets] if len(ids) else offsets * 0
        raw = joined.buffers()[2].to_pybytes() if len(ids) and joined.buffers()[2] is not None else b""
        shown = np.append(np.flatnonzero(~self.control[ids]), len(ids))
        first = shown[np.searchsorted(shown, offsets[:-1])]
        spaced = np.append(self.spaced[ids], False)[np.minimum(first, len(ids))] & (first < offsets[1:])
        texts = []
        for k, (a, b, space) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), spaced.tolist())):
            try:
                texts.append(raw[a + space:b].decode())
            except UnicodeDecodeError:
                texts.append(self.library.decode(ids[offsets[k]:offsets[k + 1]].tolist()))
        return texts


@lru_cache(2)
def loaded(path: str) -> PieceTokenizer:
    """One tokenizer per file and Python worker."""
    return PieceTokenizer(path)


def encode(text: Column, model_file: str) -> Column:
    """Piece ids (array of int) of a string column, with begin and end ids; null counts as an empty text."""
    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        ids, ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for _, _, data, offsets in text_slices(texts, BLOCK_BYTES):
            found, cuts = loaded(model_file).encode(data, offsets)
            ids.append(found)
            ends.append(cuts[1:] + ends[-1][-1])
        return pa.ListArray.from_arrays(np.concatenate(ends).astype(np.int32), np.concatenate(ids))

    return ids_of(text)


def decode(ids: Column, model_file: str) -> Column:
    """Text of an array of piece ids; a null array gives an empty text."""
    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        lists = lists.fill_null([])
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return pa.array(loaded(model_file).decode(lists.flatten().to_numpy(), offsets - offsets[0]), pa.string())

    return text_of(ids)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def round_trip(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Number of piece ids of every document, and digests of its ids and of the text decoded from them.

    Null and empty texts have the begin and end ids only.  Repeated rows give repeated results.
    """
    file = model_file or default_model()
    pieces = documents(spark, data_dir, "doc_id", "text").select("doc_id", encode(F.col("text"), file).alias("ids"))
    return pieces.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         little_endian_sha256(F.col("ids")).alias("ids_sha256"),
                         F.sha2(decode(F.col("ids"), file), 256).alias("decoded_sha256"))
