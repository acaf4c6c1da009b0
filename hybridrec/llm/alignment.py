"""Alignment of two tokenizers: which tokens of one cover the same text as which tokens of the other.

Both tokenizers cut the same bytes.  Each side has a dictionary from the byte offset where a token
ends to the token's place; the offsets in both dictionaries cut the two id lists into groups
that cover equal text.  Tokens of a group are linked where their bytes overlap.

How often each pair of ids is linked in the whole corpus comes from two passes.  The first one
aligns blocks of texts and keeps a table of the distinct pairs of each block.  These small
tables are summed by pair and joined back, so a pair costs one row a block, however frequent it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.llm import bpe, pieces
from hybridrec.llm.common import documents, stored, text_slices

BLOCK_BYTES = 2 << 20
SIDE_BITS = 32  # a pair of ids is one number: the first id above these bits, the second below
BLOCK_COLUMNS = ("block long, docs array<struct<doc_id: {id}, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>>, "
                 "until array<int>, code array<int>, n array<int>, pair array<long>, links array<long>")


def common_cuts(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of each side lie before every offset where a token of both sides ends."""
    at_a, at_b = dict(zip(ends_a, count(1))), dict(zip(ends_b, count(1)))
    common = sorted(at_a.keys() & at_b.keys())
    return [at_a[end] for end in common], [at_b[end] for end in common]


class Tokenizers:
    """A byte-level BPE (side a) and a SentencePiece model (side b)."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a, self.b = bpe.WordTableTokenizer(byte_file, special=False), pieces.loaded(piece_file)
        self.length_a, self.length_b = (np.diff(np.frombuffer(t.pieces.buffers()[1], np.int64, len(t.pieces) + 1)) for t in (self.a, self.b))
        ids = [str(i) for i in range(max(len(self.length_a), len(self.length_b)))]
        self.words = len(ids)
        self.written = pa.array([i + sign for sign in ",|;" for i in ids], pa.large_string())


@lru_cache(1)
def loaded(byte_file: str, piece_file: str) -> Tokenizers:
    """One pair of tokenizers per Python worker."""
    return Tokenizers(byte_file, piece_file)


def _joined(table: pa.Array, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The entries of ``table`` for ``ids`` in a row, and where each ends, after a 0."""
    if not len(ids):
        return b"", np.zeros(1, np.int64)
    taken = table.take(pa.array(ids))
    return taken.buffers()[2].to_pybytes(), np.frombuffer(taken.buffers()[1], np.int64, len(ids) + 1)


class AlignedTexts:
    """Ids of both sides for a slice of texts, in a row, and the cuts between texts and groups.

    Empty texts, and those that a side does not give back byte by byte, have no tokens.  ``cut_a`` and ``cut_b`` hold 0 and then the end of every group.
    """

    def __init__(self, tokenizers: Tokenizers, data: np.ndarray, offsets: np.ndarray):
        self.tokenizers = tokenizers
        filled = np.flatnonzero(np.diff(offsets))
        spaced = np.insert(data, offsets[filled], 32)
        starts = offsets + np.append(0, np.cumsum(np.diff(offsets) > 0))
        sides = tokenizers.a.encode(spaced, starts), tokenizers.b.encode(data, offsets, ends=False)
        same = np.ones(len(offsets) - 1, bool)
        whole = spaced.tobytes()
        for side, (ids, cuts) in zip((tokenizers.a, tokenizers.b), sides):
            shown, ends = _joined(side.pieces, ids)
            if shown != whole:
                ends = ends[cuts]
                same &= [shown[a:b] == whole[c:d] for a, b, c, d in zip(ends[:-1], ends[1:], starts[:-1], starts[1:])]
        (self.a, self.until_a), (self.b, self.until_b) = (
            (ids[np.repeat(same, np.diff(cuts))], np.append(0, np.cumsum(np.where(same, np.diff(cuts), 0)))) for ids, cuts in sides)
        self.ends_a, self.ends_b = np.cumsum(tokenizers.length_a[self.a]), np.cumsum(tokenizers.length_b[self.b])
        ends_a, ends_b, a, b = self.ends_a.tolist(), self.ends_b.tolist(), self.until_a.tolist(), self.until_b.tolist()
        cut_a, cut_b, groups = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], [0]
        for k in range(len(same)):
            in_a, in_b = common_cuts(ends_a[a[k]:a[k + 1]], ends_b[b[k]:b[k + 1]])
            cut_a.append(np.array(in_a, np.int64) + a[k])
            cut_b.append(np.array(in_b, np.int64) + b[k])
            groups.append(len(in_a))
        self.cut_a, self.cut_b, self.until_groups = np.concatenate(cut_a), np.concatenate(cut_b), np.cumsum(groups)

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        n = self.tokenizers.words
        order = np.zeros(len(self.a) + len(self.b), np.int64)
        for ids, cuts, other, last in ((self.a, self.cut_a, self.cut_b[:-1], n), (self.b, self.cut_b, self.cut_a[1:], 2 * n)):
            written = ids.astype(np.int64)
            written[cuts[1:] - 1] += last
            order[np.arange(len(ids)) + np.repeat(other, np.diff(cuts))] = written
        text, ends = _joined(self.tokenizers.written, order)
        ends = ends[self.until_a + self.until_b]
        return [sha256(text[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The pair of ids of every link, and how many links the texts before each text have."""
        first = np.searchsorted(self.ends_b, self.ends_a - self.tokenizers.length_a[self.a], "right")
        n = np.searchsorted(self.ends_b, self.ends_a, "left") + 1 - first
        until = np.append(0, np.cumsum(n))
        other = np.arange(until[-1]) + np.repeat(first - until[:-1], n)
        return np.repeat(self.a.astype(np.int64) << SIDE_BITS, n) | self.b[other], until[self.until_a]


def token_groups(text: Column, byte_file: str, piece_file: str) -> Column:
    """Groups of ids of both tokenizers that cover the same text, as ``array<struct<a, b>>``."""
    @F.arrow_udf("array<struct<a: array<int>, b: array<int>>>")
    def groups_of(texts: pa.Array) -> pa.Array:
        parts = []
        for _, _, data, offsets in text_slices(texts, BLOCK_BYTES):
            found = AlignedTexts(loaded(byte_file, piece_file), data, offsets)
            sides = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int32())) for cuts, ids in ((found.cut_a, found.a), (found.cut_b, found.b))]
            parts.append(pa.ListArray.from_arrays(pa.array(found.until_groups, pa.int32()), pa.StructArray.from_arrays(sides, ["a", "b"])))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.struct({"a": pa.list_(pa.int32()), "b": pa.list_(pa.int32())})))

    return groups_of(text)


def _one_list(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def _aligned_blocks(byte_file: str, piece_file: str):
    """One row per block of texts: what is known of each text, and the linked pairs of ids."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch["text"], BLOCK_BYTES):
                texts = AlignedTexts(loaded(byte_file, piece_file), data, offsets)
                links, until = texts.links()
                pair, code, total = np.unique(links, return_inverse=True, return_counts=True)
                # a text's links to one pair are one entry
                of_text = np.repeat(np.arange(len(until) - 1), np.diff(until))
                entry, n = np.unique(of_text * max(len(pair), 1) + code, return_counts=True)
                of_text, code = np.divmod(entry, max(len(pair), 1))
                docs = pa.StructArray.from_arrays(
                    [batch["doc_id"].slice(begin, end - begin), *(pa.array(np.diff(u), pa.int64()) for u in (texts.until_a, texts.until_b, texts.until_groups, until)),
                     pa.array(texts.digests(), pa.string())], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([next(number)], pa.int64()), pa.ListArray.from_arrays(pa.array([0, end - begin], pa.int32()), docs),
                     _one_list(np.searchsorted(of_text, np.arange(end - begin), "right"), pa.int32()), _one_list(code, pa.int32()), _one_list(n, pa.int32()),
                     _one_list(pair, pa.int64()), _one_list(total, pa.int64())], ["block", "docs", "until", "code", "n", "pair", "links"])

    return blocks


def _sums_by_text(until: Column, code: Column, n: Column, counts: Column) -> Column:
    """For each text of a block: links to the best partner, and the sum of the counts of all links."""
    @F.arrow_udf("array<struct<n_best: long, count_sum: long>>")
    def sums_of(until: pa.Array, code: pa.Array, n: pa.Array, counts: pa.Array) -> pa.Array:
        rows = []
        for until, code, n, counts in zip(until, code, n, counts):
            code, n, cuts = code.values.to_numpy(), n.values.to_numpy().astype(np.int64), np.append(0, until.values.to_numpy())
            if counts.values is None:  # no text of the block has a token
                sums = np.zeros((2, len(cuts) - 1), np.int64)
            else:
                of_pair = (counts.values.field(f).to_numpy(zero_copy_only=False) for f in ("best", "total"))
                sums = [np.diff(np.append(0, np.cumsum(n * value[code]))[cuts]) for value in of_pair]
            rows.append(pa.StructArray.from_arrays([pa.array(s, pa.int64()) for s in sums], ["n_best", "count_sum"]))
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(r) for r in rows])), pa.int32()), pa.concat_arrays(rows))

    return sums_of(until, code, n, counts)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``(pair, total, best)``: links of each pair of ids in the corpus, and whether no other pair with that second id has more."""
    totals = blocks.select(F.inline(F.arrays_zip("pair", "links"))).groupBy("pair").agg(F.sum("links").alias("total"))
    totals = stored(totals.withColumn("b", F.col("pair").bitwiseAND((1 << SIDE_BITS) - 1)), "pair-counts")
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    return totals.join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))


def align(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Numbers of tokens, groups and links of every row of ``docs``, and how usual its links are.

    ``n_best`` counts the links to the partner that an id of the second tokenizer has most often,
    and ``count_sum`` adds up how often the pair of each link is linked in all rows.  Null and
    empty texts have zeros; repeated rows count each time.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = stored(docs.select("doc_id", "text").mapInArrow(_aligned_blocks(byte_file, piece_file), BLOCK_COLUMNS.format(id=id_type)), "aligned-blocks")
    place = blocks.select("block", F.posexplode("pair").alias("place", "pair"))
    counts = place.join(pair_counts(blocks), "pair").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("place", "total", "best"))).alias("counts"))
    sums = _sums_by_text(F.col("until"), F.col("code"), F.col("n"), F.col("counts"))
    rows = blocks.join(counts, "block", "left").select(F.inline(F.arrays_zip("docs", sums.alias("sums"))))
    return rows.select("docs.doc_id", "docs.n_a", "docs.n_b", "docs.n_groups", "docs.n_links", "sums.n_best", "sums.count_sum", "docs.groups_sha256")


def align_tokenizers(spark: SparkSession, data_dir: str, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Every document's tokens in the byte-level and the SentencePiece vocabulary, aligned by the text they cover."""
    return align(documents(spark, data_dir, "doc_id", "text"), byte_file or bpe.default_tokenizer(), piece_file or pieces.default_model())
