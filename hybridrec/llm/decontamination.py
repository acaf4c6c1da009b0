"""Benchmark decontamination: documents that hold a test item, even edited or paraphrased.

All word n-grams of the test items are looked up in all documents; items shorter than an n-gram
are looked up whole.  Documents that share an n-gram with an item are aligned with it word by
word (Smith-Waterman), and the alignment's score decides.  A frequent phrase brings many
candidates, but where too few of an item's words are near, no alignment is computed.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.llm.common import BYTE_CODES, SpanHashes, documents, stored, text_slices
from hybridrec.session import table_path

NGRAM = 3  # a copy with every fourth word changed still has three words in a row
THRESHOLD = 0.6
MATCH, MISMATCH, GAP = 2, -1, -1
FILTER_BITS = 22
PLAIN = np.array([c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 or 48 <= c <= 57 else 0 for c in range(256)], np.uint8)


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of letters and digits, A-Z lower-cased), and each text's first word."""
    plain = PLAIN[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = plain > 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return SpanHashes(BYTE_CODES[plain]).of(starts, ends), np.searchsorted(starts, offsets)


def word_ngrams(text: Column, size: int = NGRAM, wanted: np.ndarray | None = None, once: bool = False) -> Column:
    """Place (in words) and hash of every n-gram of a text, or of those that the bit set ``wanted`` may hold.

    With ``once``, a text gives only the first place of each n-gram.
    """
    @F.arrow_udf("array<struct<place int, gram long>>")
    def ngrams(texts: pa.Array) -> pa.Array:
        counts, places, grams = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for _, _, data, offsets in text_slices(texts):
            codes, first = word_codes(data, offsets)
            found = SpanHashes(codes).windows(size)
            inside = np.zeros(len(found) + 1, np.int32)
            begin, end = np.minimum(first[:-1], len(found)), np.minimum(np.maximum(first[1:] - size + 1, first[:-1]), len(found))
            np.add.at(inside, begin, 1)
            np.add.at(inside, end, -1)
            keep = np.cumsum(inside[:-1]) > 0
            if wanted is not None:
                bit = (found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                keep &= (wanted[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0
            at = np.flatnonzero(keep)
            document = np.searchsorted(first, at, "right") - 1
            if once:
                order = np.lexsort((at, found[at], document))
                new = np.ones(len(at), bool)
                new[1:] = (np.diff(found[at][order]) > 0) | (np.diff(document[order]) > 0)
                at, document = at[order][new], document[order][new]
            counts.append(np.bincount(document, minlength=len(offsets) - 1))
            places.append((at - first[document]).astype(np.int32))
            grams.append(found[at].view(np.int64))
        cuts = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays([np.concatenate(places), np.concatenate(grams)], ["place", "gram"]))

    return ngrams(text)


def _bit_set(grams: DataFrame) -> np.ndarray:
    """A bit set of fixed size that holds the upper bits of all ``gram`` values: at most 2**22 numbers reach the driver."""
    bits = grams.select(F.shiftrightunsigned("gram", 64 - FILTER_BITS).cast("int").alias("bit")).distinct().toPandas()["bit"].to_numpy()
    held = np.zeros(1 << FILTER_BITS, np.uint8)
    held[bits] = 1
    return np.packbits(held, bitorder="little")


def smith_waterman(item: np.ndarray, text: np.ndarray) -> int:
    """Best local alignment score of two sequences of word codes."""
    steps = np.arange(len(text) + 1) * -GAP
    row, best = np.zeros(len(text) + 1, np.int64), 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + steps) - steps  # gaps in the item
        best = max(best, int(row.max()))
    return best


def alignment_scores(text: Column, item: Column, starts: Column, least: float = 0.0) -> Column:
    """Best alignment score of ``item`` near any of ``starts`` in ``text``, as a share of a perfect one.

    No score exceeds the share of the item's words that are near, so places where that share is
    below ``least`` count as 0.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array, items: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for text, item, begin in zip(texts, items, starts.to_pylist()):
            words, item = (word_codes(raw, np.array([0, len(raw)]))[0] for raw in (np.frombuffer((s.as_py() or "").encode(), np.uint8) for s in (text, item)))
            slack, best, done = max(8, len(item) // 4), 0, -np.inf  # an item that lacks its first words starts before the text
            for at in sorted(begin):
                if at > done:
                    done = at + slack // 2
                    near = words[max(0, at - slack):max(0, done + len(item) + slack)]
                    if np.isin(item, near).mean() >= least:
                        best = max(best, smith_waterman(item, near))
            out.append(best / (MATCH * max(len(item), 1)))
        return pa.array(out, pa.float64())

    return score(text, item, starts)


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(row_key, doc_id, item_id, score)`` for documents of ``docs`` that hold an item of ``benchmark``.

    ``score`` is the alignment score against a perfect copy; a word that is changed costs a
    word and a half.  Items under three words must stand in a document as they are.  Null texts and
    items without a word match nothing, and repeated rows give repeated results.  ``row_key`` is a hash of id and text.
    """
    items = benchmark.select("item_id", F.col("text").alias("item")).where("item is not null").distinct()
    grams = items.select("item_id", "item", F.lit(NGRAM).alias("size"), F.explode(word_ngrams(F.col("item"))).alias("g"))
    for size in range(1, NGRAM):
        own = items.select("item_id", "item", F.lit(size).alias("size"), word_ngrams(F.col("item"), size).alias("own"))
        grams = grams.unionByName(own.where("size(own) = 1").withColumn("g", F.col("own")[0]).drop("own"))  # these have just so many words
    grams = stored(grams.select("item_id", "item", "size", "g.*"), "benchmark-ngrams")
    key = F.xxhash64("doc_id", "text").alias("row_key")
    wanted = _bit_set(grams)
    hits = [docs.select(key, F.explode(word_ngrams(F.col("text"), size, wanted, size < NGRAM)).alias("g")).select("row_key", "g.*")
            for size in sorted({NGRAM} | {r["size"] for r in grams.select("size").distinct().collect()})]
    seeds = grams.select("item_id", "item", "gram", F.col("place").alias("item_place"))
    found = (reduce(DataFrame.unionByName, hits).join(seeds, "gram").groupBy("row_key", "item_id", "item")
             .agg(F.collect_set(F.col("place") - F.col("item_place")).alias("starts")))
    texts = docs.select(key, "doc_id", "text").join(found, "row_key")
    scored = texts.select("row_key", "doc_id", "item_id", alignment_scores(F.col("text"), F.col("item"), F.col("starts"), threshold).alias("score"))
    return scored.where(F.col("score") >= threshold)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that hold a test item."""
    gone = contaminated(docs, benchmark, threshold).select(F.col("row_key").alias("__row_key")).distinct()
    return docs.withColumn("__row_key", F.xxhash64("doc_id", "text")).join(gone, "__row_key", "left_anti").select(*docs.columns)


def find_contaminated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the alignment score."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return contaminated(documents(spark, data_dir, "doc_id", "text"), benchmark).drop("row_key")
