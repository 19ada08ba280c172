"""Ranked lexical search: the documents whose weighted term vectors have the largest inner product with a query's.

A document's vector holds an impact for each query term in it, so that a score is a sum of weight times impact.
Vectors are written in order of their length and searched in buckets of similar length, the longest first. By the
Cauchy-Schwarz inequality a bucket whose longest vector is too short for a query's best scores so far is skipped
whole. Inside a bucket the coordinates of the query's weightiest terms are read, the others are bounded by what is
left of both lengths, and only documents that may still enter the best are scored, exactly and in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.session import fresh_folder
from demandcast.sources.tables import materialise

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased.
_TO_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_STRETCH = 4 << 20
_FOCUS = 8
_CELLS = 4 << 20
_SAFE = 1 + 1e-9  # bounds are doubles, scores integers

_COUNTED = "doc_id long, n long, terms array<int>, counts array<long>"
_COUNTED_ARROW = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])
_VECTORS = "doc_id long, length double, terms array<int>, impacts array<int>"
_VECTORS_ARROW = pa.schema([("doc_id", pa.int64()), ("length", pa.float64()), ("terms", pa.list_(pa.int32())), ("impacts", pa.list_(pa.int32()))])
_HITS = "query int, doc_id long, score long"
_HITS_ARROW = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a whole text, in stretches of a few megabytes."""
    marked, start = (text or "").encode().translate(_TO_TERMS), 0
    while start < len(marked):
        end = marked.find(b" ", start + _STRETCH)
        end = len(marked) if end < 0 else end
        yield marked[start:end].split()
        start = end


@dataclass
class Queries:
    """Queries as sparse vectors over the terms that they use."""

    vocabulary: dict[bytes, int]
    counts: list[dict[int, int]]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @classmethod
    def of(cls, texts: list[list[str | None]]) -> Queries:
        vocabulary: dict[bytes, int] = {}
        counts = [Counter(vocabulary.setdefault(t, len(vocabulary)) for text in own for part in terms_of(text) for t in part) for own in texts]
        return cls(vocabulary, counts)


def _count_terms(vocabulary: dict[bytes, int]):
    """Per document its number of terms, and how often each query term occurs."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, offsets, terms, counts = [], [0], [], []
            for text in batch.column(1):
                n, found = 0, Counter()
                for part in terms_of(text.as_py()):
                    n += len(part)
                    found.update(map(vocabulary.get, part))
                found.pop(None, None)
                sizes.append(n)
                terms.extend(found)
                counts.extend(found.values())
                offsets.append(len(terms))
            at = pa.array(offsets, pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(values, kind)) for values, kind in ((terms, pa.int32()), (counts, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], schema=_COUNTED_ARROW)

    return run


def _weigh(weights: np.ndarray, documents: int, all_terms: int):
    """Impacts of the terms of each document, and the length of its vector with every coordinate scaled by its term's weight."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, tf, terms = (c.to_numpy(zero_copy_only=False) for c in (batch.column(1), batch.column(3).flatten(), batch.column(2).flatten()))
            held = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
            m = 100 - 25 + (25 * n * documents) // all_terms
            impacts = (1_000_000_000 * tf) // (1000 * tf + 12 * np.repeat(m, held))
            offsets = np.r_[0, np.cumsum(held)]
            row = np.repeat(np.arange(len(n)), held)
            square = np.bincount(row, weights[terms] * impacts.astype(float) ** 2, minlength=len(n))
            at = pa.array(offsets, pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(values, pa.int32())) for values in (terms, impacts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.sqrt(square)), *lists], schema=_VECTORS_ARROW)

    return run


class BestDocuments:
    """The best documents found so far for every query; ``least`` is the score that a new one must reach."""

    def __init__(self, queries: Queries, count: int, least: np.ndarray):
        self._count, self.least = count, least.copy()
        self._found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.counts]
        self._terms, self._times = [], []
        for counts in queries.counts:
            terms, times = np.fromiter(counts, np.int64, len(counts)), np.fromiter(counts.values(), np.int64, len(counts))
            order = np.argsort(-queries.weights[terms] * times.astype(float) ** 2, kind="stable")
            self._terms.append(terms[order])
            self._times.append(times[order])
        self._weights, self._size = queries.weights, max(1, len(queries.weights))
        parts = [queries.weights[t] * n.astype(float) ** 2 for t, n in zip(self._terms, self._times)]
        self._lengths = np.sqrt([p.sum() for p in parts])
        self._rests = np.sqrt([p[_FOCUS:].sum() for p in parts])

    def search(self, doc_ids: np.ndarray, lengths: np.ndarray, held: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Look through documents in the order given, in buckets of bounded size."""
        ends, rows = np.r_[0, np.cumsum(held)], max(1, min(1024, _CELLS // self._size))
        for start in range(0, len(doc_ids), rows):
            stop = min(start + rows, len(doc_ids))
            active = np.flatnonzero(self._lengths * lengths[start:stop].max() * _SAFE >= self.least)
            if not len(active):
                continue
            part = slice(ends[start], ends[stop])
            bucket = np.zeros((self._size, stop - start), np.int32)
            bucket[terms[part], np.repeat(np.arange(stop - start), held[start:stop])] = impacts[part]
            for query in active.tolist():
                self._search_bucket(query, doc_ids[start:stop], lengths[start:stop], bucket)

    def _search_bucket(self, query: int, doc_ids: np.ndarray, lengths: np.ndarray, bucket: np.ndarray) -> None:
        terms, times = self._terms[query], self._times[query]
        weights = self._weights[terms]
        focus = bucket[terms[:_FOCUS]].astype(float)
        known = (weights[:_FOCUS] * times[:_FOCUS]) @ focus
        left = np.sqrt(np.maximum(0, lengths**2 * _SAFE - weights[:_FOCUS] @ focus**2))
        may = np.flatnonzero((known + self._rests[query] * left) * _SAFE >= self.least[query])
        if not len(may):
            return
        scores = (weights * times) @ bucket[terms[:, None], may].astype(np.int64)
        good = scores >= self.least[query]
        if good.any():
            scores, ids = np.r_[self._found[query][0], scores[good]], np.r_[self._found[query][1], doc_ids[may[good]]]
            best = np.lexsort((ids, -scores))[: self._count]
            self._found[query] = scores[best], ids[best]
            if len(best) == self._count:
                self.least[query] = scores[best[-1]]

    def hits(self) -> pa.RecordBatch:
        sizes = [len(ids) for _, ids in self._found]
        scores, ids = (np.concatenate([f[i] for f in self._found] or [np.zeros(0, np.int64)]) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(sizes)), sizes), pa.int32()), pa.array(ids), pa.array(scores)], schema=_HITS_ARROW)


def _search(queries: Queries, count: int, least: np.ndarray):
    def run(batches) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(queries, count, least)
        for batch in batches:
            doc_ids, lengths, held, terms, impacts = (
                c.to_numpy(zero_copy_only=False)
                for c in (batch.column(0), batch.column(1), batch.column(2).value_lengths(), batch.column(2).flatten(), batch.column(3).flatten())
            )
            best.search(doc_ids, lengths, held, terms, impacts)
        yield best.hits()

    return run


def _first(hits: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _search_block(docs: DataFrame, queries: Queries, count: int, long_share: float) -> DataFrame:
    """``query, rank, doc_id, score`` for queries few enough to send to every task."""
    spark = docs.sparkSession
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_count_terms(queries.vocabulary), _COUNTED).where("n > 0")
    counted = materialise(counted, fresh_folder(spark, "term-counts"))
    documents, all_terms = counted.agg(F.count("*"), F.sum("n")).first()
    held_by = np.zeros(len(queries.vocabulary), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held_by[term] = df
    queries.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held_by.tolist()], np.int64)

    named = counted.where("doc_id is not null and size(terms) > 0")
    vectors = named.mapInArrow(_weigh(queries.weights, documents, all_terms or 1), _VECTORS).sortWithinPartitions(F.desc("length"))
    vectors = materialise(vectors, fresh_folder(spark, "term-vectors"))
    # The longest vectors of all come first: their scores are what every other document has to reach.
    least = np.ones(len(queries.counts), np.int64)
    long_from = vectors.agg(F.percentile_approx("length", 1 - long_share, 1000)).first()[0] or 0.0
    hits = materialise(_first(vectors.where(F.col("length") >= long_from).mapInArrow(_search(queries, count, least), _HITS), count), fresh_folder(spark, "term-hits"))
    for query, score in hits.where(F.col("rank") == count).select("query", "score").collect():
        least[query] = score
    others = vectors.where(F.col("length") < long_from).mapInArrow(_search(queries, count, least), _HITS)
    return _first(hits.drop("rank").unionByName(others), count)


def ranked_documents(docs: DataFrame, items: DataFrame, count: int = 20, long_share: float = 0.05, block_chars: int = 8 << 20) -> DataFrame:
    """The ``count`` best documents for every item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``. A term's weight grows with its rarity, its
    impact with its share of a document; both are whole numbers, and so are scores. Only scores above 0 count, and
    equal ones go to the smaller ``doc_id``. Null and empty texts have no terms. Rows with the same ``item_id`` are
    one item with the terms of its distinct texts. Documents without an id count in the statistics but are not
    returned; a repeated document is ranked as often as it occurs. Items are searched in blocks of about
    ``block_chars`` characters, each of which reads all documents.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").where("text is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).groupBy("item_id").agg(F.sort_array(F.collect_list("text"))).collect()
        if not rows:
            continue
        names = spark.createDataFrame([(i, row[0]) for i, row in enumerate(rows)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        hits = _search_block(docs, Queries.of([row[1] for row in rows]), count, long_share)
        found.append(hits.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))  # as many as a block has items
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)
