"""Ranked lexical search of a set of queries over all documents, with bounds for pairs of terms.

Documents are indexed in blocks: for every query term, the rows that hold it and how often.  With
the statistics of the whole table, each block also gets lists for pairs of terms: the highest
sum of scores that one document of the block reaches with both.  A pair can add no more to any
document than that sum or what one of its terms adds alone, which is often far less than the two
terms' own maxima together.

The documents that reach those maxima are scored first.  Their scores give each query a threshold
that its last result must reach.  A search then skips blocks whose bounds together stay below
the threshold, and in the others it only looks at documents that hold a term which is needed
to get there.  Results are the same as if every document were scored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hybridrec.llm.common import documents, stored, text_slices
from hybridrec.llm.decontamination import word_codes
from hybridrec.session import table_path

RESULTS = 20
ITEMS_AT_ONCE = 2000  # queries that are sent to all tasks together; more take further passes over the documents
NO_ID = np.iinfo(np.int64).max  # stands for a missing id, which comes last among equal scores
INDEX_COLUMNS = "doc_id array<long>, n array<int>, until array<int>, doc array<int>, tf array<int>"


class Queries:
    """Terms of a set of texts: a sorted vocabulary, and each text's terms with their repeats."""

    def __init__(self, texts: list[str]):
        raw = [np.frombuffer(t.encode(), np.uint8) for t in texts]
        counts = [Counter(word_codes(r, np.array([0, len(r)]))[0].tolist()) for r in raw]
        self.vocabulary = np.array(sorted(set().union(*counts)), np.uint64)
        place = {t: k for k, t in enumerate(self.vocabulary.tolist())}
        self.terms = [{place[t]: n for t, n in c.items()} for c in counts]

    def weigh(self, holding: np.ndarray, documents: int, words: int) -> None:
        """Set term weights from the number of documents that hold each term, and pair each query's terms by weight."""
        self.documents, self.words = documents, words
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        numbers: dict[tuple, int] = {}
        self.pairs = []
        for terms in self.terms:
            order = sorted(terms, key=lambda t: (-self.weights[t], t))
            self.pairs.append([(a, b, numbers.setdefault((a, terms[a], b, terms[b]), len(numbers))) for a, b in zip(order, order[1:])])
        self.pair_keys = list(numbers)


def _index_blocks(vocabulary: np.ndarray):
    """One row per batch of documents: ids, numbers of terms, and for each term of the vocabulary the rows that hold it."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, term, doc = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for row, _, data, offsets in text_slices(batch["text"]):
                words, first = word_codes(data, offsets)
                length.append(np.diff(first))
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                wanted = np.flatnonzero(vocabulary[at] == words)
                term.append(at[wanted])
                doc.append(np.searchsorted(first, wanted, "right") - 1 + row)
            if length:
                posting, tf = np.unique(np.concatenate(term) * batch.num_rows + np.concatenate(doc), return_counts=True)
                term, doc = np.divmod(posting, batch.num_rows)
                until = np.searchsorted(term, np.arange(len(vocabulary) + 1))
                columns = [batch["doc_id"].cast(pa.int64()).fill_null(NO_ID), np.concatenate(length), until, doc, tf]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c, t))
                                                  for c, t in zip(columns, [pa.int64()] + [pa.int32()] * 4)], ["doc_id", "n", "until", "doc", "tf"])

    return blocks


class Block:
    """Scores of one block of the index: what each query term adds to each document that holds it."""

    def __init__(self, row: dict[str, pa.Scalar], queries: Queries):
        self.queries = queries
        self.doc_id, n, self.until, self.doc, tf = (row[c].values.to_numpy() for c in ("doc_id", "n", "until", "doc", "tf"))
        tf, n = tf.astype(np.int64), n.astype(np.int64)
        length = 75 + 25 * n * queries.documents // max(queries.words, 1)
        self.score = np.repeat(queries.weights, np.diff(self.until)) * (1_000_000_000 * tf // (1000 * tf + 12 * length[self.doc]))
        self.most = np.zeros(len(queries.weights), np.int64)
        held = np.flatnonzero(np.diff(self.until))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.score, self.until[held])

    def holding(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with a term, and what it adds to each."""
        a, b = self.until[term], self.until[term + 1]
        return self.doc[a:b], self.score[a:b]

    def added(self, term: int, docs: np.ndarray) -> np.ndarray:
        """What a term adds to each of ``docs``."""
        held, score = self.holding(term)
        if not len(held):
            return np.zeros(len(docs), np.int64)
        at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
        return np.where(held[at] == docs, score[at], 0)

    def joint_maximum(self, a: int, times_a: int, b: int, times_b: int) -> tuple[int, int]:
        """Most that two terms add to a document that holds both, and that document; (0, -1) if there is none."""
        if self.until[a + 1] - self.until[a] > self.until[b + 1] - self.until[b]:
            a, times_a, b, times_b = b, times_b, a, times_a
        docs, score = self.holding(a)
        other = self.added(b, docs)
        both = np.where(other > 0, times_a * score + times_b * other, 0)
        best = int(np.argmax(both)) if len(both) else 0
        return (int(both[best]), int(docs[best])) if len(both) and both[best] else (0, -1)

    def search(self, query: int, joint: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``threshold`` for a query, and their scores."""
        times = self.queries.terms[query]
        most = {t: n * int(self.most[t]) for t, n in times.items() if self.most[t]}
        # join terms whose common bound saves most; a term is in one pair at most
        saving = []
        for a, b, number in self.queries.pairs[query]:
            if a in most and b in most:
                bound = max(int(joint[number]), most[a], most[b])
                saving.append((most[a] + most[b] - bound, bound, a, b))
        units, free = [], set(most)
        for _, bound, a, b in sorted(saving, reverse=True):
            if a in free and b in free:
                units.append((bound, (a, b)))
                free -= {a, b}
        units = sorted(units + [(most[t], (t,)) for t in free])
        below = np.cumsum([bound for bound, _ in units])
        needed = int(np.searchsorted(below, threshold))  # units before it can't reach the threshold together
        if needed == len(units):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        total = np.zeros(len(self.doc_id), np.int64)
        for _, terms in units[needed:]:
            for t in terms:
                docs, score = self.holding(t)
                total[docs] += times[t] * score
        docs = np.flatnonzero(total)
        total = total[docs]
        for k in range(needed - 1, -1, -1):
            open_ = total + below[k] >= threshold
            docs, total = docs[open_], total[open_]
            for t in units[k][1]:
                total = total + times[t] * self.added(t, docs)
        found = total >= threshold
        return docs[found], total[found]


def _pair_lists(queries: Queries):
    """Blocks with ``joint``, the maxima of their pairs of terms, and ``reached``: for each query, scores of the documents that have them."""
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                block = Block({c: row[c][0] for c in row.schema.names}, queries)
                joint, docs = np.array([block.joint_maximum(*key) for key in queries.pair_keys], np.int64).reshape(-1, 2).T
                reached = []
                for terms, pairs in zip(queries.terms, queries.pairs):
                    alone = [block.holding(t) for t in terms if block.most[t]]
                    best = np.unique([docs[p] for *_, p in pairs if docs[p] >= 0] + [held[np.argmax(score)] for held, score in alone]).astype(np.int64)
                    scores = sum((n * block.added(t, best) for t, n in terms.items()), np.zeros(len(best), np.int64))
                    reached.append(np.sort(scores)[::-1][:RESULTS])
                cuts = pa.array(np.append(0, np.cumsum([len(r) for r in reached])), pa.int32())
                scores = pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(reached), pa.int64()))
                yield pa.RecordBatch.from_arrays([*row.columns, pa.array([joint], pa.list_(pa.int64())), pa.ListArray.from_arrays(pa.array([0, len(reached)], pa.int32()), scores)],
                                                 [*row.schema.names, "joint", "reached"])

    return lists


def _best(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return np.lexsort((ids, -scores))[:RESULTS]


def _search_blocks(queries: Queries, thresholds: list[int]):
    """The best documents of a task's blocks for each query."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = list(thresholds)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(least)
        for batch in batches:
            for k in range(batch.num_rows):
                block = Block({c: batch[c][k] for c in batch.schema.names}, queries)
                joint = batch["joint"][k].values.to_numpy()
                for q in range(len(least)):
                    docs, scores = block.search(q, joint, least[q])
                    if len(docs):
                        scores, ids = (np.concatenate(c) for c in zip(found[q], (scores, block.doc_id[docs])))
                        best = _best(scores, ids)
                        found[q] = scores[best], ids[best]
                        if len(best) == RESULTS:
                            least[q] = max(least[q], int(scores[best[-1]]))
        n = [len(scores) for scores, _ in found]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(found)), n), pa.int32()), *(pa.array(np.concatenate(c), pa.int64()) for c in zip(*found))],
                                         ["query", "score", "doc_id"])

    return search


def _ranked(rows: DataFrame, *order) -> DataFrame:
    """The first rows of each query in ``order``, with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy("query").orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= RESULTS)


def _search_together(docs: DataFrame, texts: list[str]) -> DataFrame:
    """``(query, rank, doc_id, score)`` for a bounded list of texts."""
    spark, queries = docs.sparkSession, Queries(texts)
    nothing = spark.createDataFrame([], "query int, rank int, doc_id long, score long")
    if not len(queries.vocabulary):
        return nothing
    index = stored(docs.select("doc_id", "text").mapInArrow(_index_blocks(queries.vocabulary), INDEX_COLUMNS), "search-blocks")
    sizes = index.select(F.explode("n").alias("n")).agg(F.count_if(F.col("n") > 0), F.sum(F.col("n").cast("long"))).first()
    if not sizes[0]:
        return nothing
    held = index.select(F.posexplode(F.zip_with(F.slice("until", 2, len(queries.vocabulary)), "until", lambda b, a: b - a)).alias("term", "n"))
    holding = np.zeros(len(queries.vocabulary), np.int64)
    for row in held.where("n > 0").groupBy("term").agg(F.sum("n").alias("n")).collect():
        holding[row["term"]] = row["n"]
    queries.weigh(holding, *sizes)

    index = stored(index.mapInArrow(_pair_lists(queries), INDEX_COLUMNS + ", joint array<long>, reached array<array<long>>"), "search-index")
    reached = index.select(F.posexplode("reached").alias("query", "scores")).select("query", F.explode("scores").alias("score"))
    thresholds = [1] * len(texts)
    for row in _ranked(reached, F.desc("score")).where(F.col("rank") == RESULTS).collect():
        thresholds[row["query"]] = max(1, row["score"])
    found = index.drop("reached").mapInArrow(_search_blocks(queries, thresholds), "query int, score long, doc_id long")
    return _ranked(found, F.desc("score"), "doc_id").select("query", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The 20 documents with the highest score for each of ``items``: ``(item_id, rank, doc_id, score)``.

    Terms are runs of letters, digits and characters beyond ASCII; only A to Z are lower-cased.  Rare terms
    count more, repeats in a document add ever less, and long documents are held back.  Equal
    scores are ordered by id.  Null texts have no terms, documents that share no term with an item
    are not returned, and repeated rows of ``docs`` are ranked each on their own.  Repeated rows
    of ``items`` count once.
    """
    spark = docs.sparkSession
    rows, parts = items.select("item_id", "text").where("text is not null").distinct().toLocalIterator(), []
    while batch := list(islice(rows, ITEMS_AT_ONCE)):
        names = spark.createDataFrame([(k, r["item_id"]) for k, r in enumerate(batch)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        parts.append(_search_together(docs, [r["text"] for r in batch]).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    if not parts:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    return reduce(DataFrame.unionByName, parts)


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(documents(spark, data_dir, "doc_id", "text"), spark.read.parquet(table_path(data_dir, "benchmark")))
