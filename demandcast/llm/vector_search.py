"""Nearest vectors by largest inner product, from balanced posting lists.

Centroids come from splitting a bounded sample in halves again and again, so lists are about equally long. A
vector enters the list of its nearest centroid and those of others that are nearly as near, so that vectors
on a boundary are found from either side, and finds the centroids through a neighbour graph in memory. A query
reads its nearest lists, within a ratio of the nearest one's distance. How many and which ratio is measured: a
sample of queries is compared with all vectors, and enough lists are read to find the wanted share of its true
neighbours. Lists and the queries that read them meet in blocks of bounded size, whose scores are exact.

Equal vectors are one point that knows its smallest ids, however many rows share them. Inner products become
distances by an extra component that gives all points the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.session import fresh_folder
from demandcast.sources.tables import materialise

_BLOCK = 4096
_TINY = 1e-12  # keeps ratios finite where a vector is its list's centroid
_ROUTED = "list int, point long, embedding array<float>"
_ROUTED_ARROW = pa.schema([("list", pa.int32()), ("point", pa.int64()), ("embedding", pa.list_(pa.float32()))])
_FOUND = "query long, point long, score double"
_FOUND_ARROW = pa.schema([("query", pa.int64()), ("point", pa.int64()), ("score", pa.float64())])


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def balanced_centroids(sample: np.ndarray, lists: int, seed: int = 3) -> np.ndarray:
    """Centres of about ``lists`` equally large parts, each made by halving a larger one."""
    rng, parts = np.random.default_rng(seed), [sample]
    while len(parts) < lists:
        halves = []
        for part in parts:
            if len(part) < 2:
                halves.append(part)
                continue
            a, b = part[rng.choice(len(part), 2, replace=False)]
            for _ in range(6):  # two means, cut at the median of their difference
                order = np.argsort(part @ (a - b), kind="stable")
                low, high = part[order[: len(part) // 2]], part[order[len(part) // 2 :]]
                a, b = high.mean(axis=0), low.mean(axis=0)
            halves += [low, high]
        if len(halves) == len(parts):
            break
        parts = halves
    return np.array([p.mean(axis=0) for p in parts])


class CentroidGraph:
    """Centroids linked to their nearest ones; a search walks the links from a few fixed entries."""

    def __init__(self, centroids: np.ndarray, links: int = 16, entries: int = 32):
        self.centroids = centroids
        self._square = (centroids**2).sum(axis=1)
        count = len(centroids)
        near = [np.argsort(self._square - 2 * (centroids[i : i + 512] @ centroids.T), axis=1, kind="stable")[:, : links + 1] for i in range(0, count, 512)]
        self._links = np.concatenate(near)
        self._entries = np.unique(np.linspace(0, count - 1, min(entries, count)).astype(int))

    def nearest(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids of each vector that the walk reaches, and their squared distances, nearest first.

        The walk goes on from the ``width`` nearest ones so far, until their links lead to no nearer one.
        """
        count, square = len(self.centroids), (vectors**2).sum(axis=1)
        width, rows = min(width, count), np.arange(len(vectors))[:, None]
        distance = np.full((len(vectors), count), np.inf)
        ahead = np.zeros(distance.shape, bool)
        ahead[:, self._entries] = True
        beam = np.empty((len(vectors), 0), np.int64)
        while True:
            row, at = np.nonzero(ahead & np.isinf(distance))  # every centroid is measured once
            for start in range(0, len(row), 65_536):
                r, c = row[start : start + 65_536], at[start : start + 65_536]
                distance[r, c] = np.maximum(0, square[r] + self._square[c] - 2 * np.einsum("nd,nd->n", vectors[r], self.centroids[c]))
            last, beam = beam, np.sort(np.argpartition(distance, width - 1, axis=1)[:, :width], axis=1)
            if np.array_equal(beam, last):
                break
            ahead[:] = False
            ahead[rows[:, :, None], self._links[beam]] = True
        best = np.take_along_axis(distance, beam, axis=1)
        order = np.argsort(best, axis=1, kind="stable")
        return np.take_along_axis(beam, order, axis=1), np.take_along_axis(best, order, axis=1)

    def ranked(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``nearest``, but measured against every centroid."""
        distance = np.maximum(0, (vectors**2).sum(axis=1)[:, None] + self._square - 2 * vectors @ self.centroids.T)
        order = np.argsort(distance, axis=1, kind="stable")[:, :width]
        return order, np.take_along_axis(distance, order, axis=1)


def _route(graph: CentroidGraph, longest: float, as_query: bool, width: int, ratio: float):
    """Rows for every list that a point or a query belongs to."""
    rows = max(1, min(1024, (1 << 21) // len(graph.centroids)))

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                vectors = _matrix(part.column(1))
                room = np.zeros(len(vectors)) if as_query else np.sqrt(np.maximum(0, longest - (vectors**2).sum(axis=1)))
                lists, distance = graph.nearest(np.c_[vectors, room], max(32, width))
                lists, distance = lists[:, :width], distance[:, :width]
                row, column = np.nonzero(np.isfinite(distance) & (distance <= ratio**2 * (distance[:, :1] + _TINY)))
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(lists[row, column], pa.int32()), taken.column(0), taken.column(1)], schema=_ROUTED_ARROW)

    return run


def _best(count: int):
    """The ``count`` best points of a block for each query of it."""

    def run(queries: pa.Table, points: pa.Table) -> pa.Table:
        if not queries.num_rows or not points.num_rows:
            return _FOUND_ARROW.empty_table()
        q, p = _matrix(queries["embedding"]), _matrix(points["embedding"])
        query_ids, point_ids = queries["point"].to_numpy(), points["point"].to_numpy()
        at, found = [], []
        for start in range(0, len(q), 256):
            scores = q[start : start + 256] @ p.T
            least = np.partition(scores, -min(count, len(p)), axis=1)[:, -min(count, len(p))]
            row, column = np.nonzero(scores >= least[:, None] - 1e-9 * np.abs(least[:, None]))
            at.append(row + start)
            found.append(column)
        at, found = np.concatenate(at), np.concatenate(found)
        score = (q[at] * p[found]).sum(axis=1)  # the same sum whatever block a pair meets in
        return pa.table([query_ids[at], point_ids[found], score], schema=_FOUND_ARROW)

    return run


def _best_of_all(ids: np.ndarray, queries: np.ndarray, count: int):
    """The ``count`` best points of a task for each of a few queries, other than the query itself."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        points, scores = np.empty((len(ids), 0), np.int64), np.empty((len(ids), 0))
        for batch in batches:
            own = batch.column(0).to_numpy()
            new = np.where(ids[:, None] == own, -np.inf, queries @ _matrix(batch.column(1)).T)
            points, scores = np.c_[points, np.tile(own, (len(ids), 1))], np.c_[scores, new]
            best = np.argsort(-scores, axis=1, kind="stable")[:, :count]
            points, scores = np.take_along_axis(points, best, axis=1), np.take_along_axis(scores, best, axis=1)
        row, column = np.nonzero(np.isfinite(scores))
        yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(points[row, column]), pa.array(scores[row, column])], schema=_FOUND_ARROW)

    return run


def lists_to_read(
    placed: DataFrame, listed: DataFrame, sample: DataFrame, graph: CentroidGraph, count: int, recall: float, probes: int, ratio: float
) -> tuple[int, float]:
    """How many lists a query reads and up to which ratio of distances, at least ``probes`` and ``ratio``.

    The lists then hold ``recall`` of the ``count`` nearest points of the queries in ``sample``, which are found
    by comparing these few queries with all points.
    """
    rows = placed.join(F.broadcast(sample), "point").select("point", "embedding").collect()
    ids, queries = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.float64)
    if not len(ids):
        return probes, ratio
    first = Window.partitionBy("query").orderBy(F.desc("score"), "point")
    true = placed.select("point", "embedding").mapInArrow(_best_of_all(ids, queries, count), _FOUND).withColumn("n", F.row_number().over(first)).where(F.col("n") <= count)
    order, distance = graph.ranked(np.c_[queries, np.zeros(len(queries))], len(graph.centroids))
    rank, at, nearest = np.argsort(order, axis=1), {query: i for i, query in enumerate(ids.tolist())}, {}
    for query, point, number in listed.join(F.broadcast(true), "point").select("query", "point", "list").collect():
        row = at[query]
        nearest[row, point] = min(nearest.get((row, point), len(order[0])), int(rank[row, number]))
    if not nearest:
        return probes, ratio
    row, needed = np.array([row for row, _ in nearest]), np.array([*nearest.values()])
    apart = np.sqrt(distance[row, needed] / (distance[row, 0] + _TINY))
    ratio = max(ratio, float(np.quantile(apart, (1 + recall) / 2, method="higher")) * (1 + 1e-9))
    within = np.where(apart <= ratio, needed, len(graph.centroids) - 1)
    return max(probes, 1 + int(np.quantile(within, recall, method="higher"))), ratio


def _points(vectors: DataFrame, count: int) -> DataFrame:
    """``same, other, point, ids``: distinct vectors by two hashes, with their ``count`` smallest ids."""
    salted = Window.partitionBy("same", "other", F.pmod("vec_id", F.lit(64))).orderBy("vec_id")
    overall = Window.partitionBy("same", "other").orderBy("vec_id")
    return (
        vectors.select("same", "other", "vec_id")
        .withColumn("n", F.row_number().over(salted)).where(F.col("n") <= count)  # a common vector's rows are thinned in 64 parts first
        .withColumn("n", F.row_number().over(overall)).where(F.col("n") <= count)
        .groupBy("same", "other").agg(F.min("vec_id").alias("point"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, count: int = 20, sample_rows: int = 131_072, list_points: int = 400,
    max_lists: int = 16_384, copies: int = 4, copy_ratio: float = 1.1, probes: int = 32, probe_ratio: float = 1.4,
    recall: float = 0.95, measured_queries: int = 256,
) -> DataFrame:
    """The ``count`` nearest vectors found for every query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id, embedding``; ``queries`` has the ``vec_id`` of those to search for, which are not
    their own neighbours. Ties go to the smaller id. Null or zero vectors, vectors with a null or non-finite
    component and vectors whose length is not the most frequent one take no part; a repeated id with the same
    vector counts once. Centroids are fitted on about ``sample_rows`` vectors at most; every vector is in a list.
    A query reads ``probes`` lists within ``probe_ratio``, and more where ``measured_queries`` of the queries show
    that it takes more to find ``recall`` of the true neighbours.
    """
    spark = vectors.sparkSession
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) <= 3.4028235e38D) and exists(embedding, x -> x != 0)"
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding")).where(
        f"vec_id is not null and embedding is not null and {finite}"
    )
    usual = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    marked = usable.where(F.size("embedding") == usual["n"]).select(
        "vec_id", "embedding", F.xxhash64("embedding").alias("same"), F.xxhash64(F.reverse("embedding")).alias("other")
    ).dropDuplicates(["vec_id", "same", "other"])
    marked = materialise(marked, fresh_folder(spark, "vectors"))
    points = materialise(_points(marked, count + 1), fresh_folder(spark, "points"))
    placed = points.select(F.col("point").alias("vec_id"), "same", "other").join(marked, ["vec_id", "same", "other"]).select(F.col("vec_id").alias("point"), "embedding")

    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    longest = marked.agg(F.max(square)).first()[0]
    total = points.count()
    share = min(1.0, sample_rows / max(1, total))  # a hash of the point decides, so every run has the same sample
    chosen = placed.where(F.pmod(F.xxhash64("point"), F.lit(1 << 30)) < int(share * (1 << 30)) + (share == 1)).select("embedding").toArrow()
    sample = _matrix(chosen["embedding"])
    room = np.sqrt(np.maximum(0, longest - (sample**2).sum(axis=1)))
    lists = int(min(max_lists, max(1, total // list_points), max(1, len(sample) // 8)))
    graph = CentroidGraph(balanced_centroids(np.c_[sample, room], lists))

    asked = marked.join(queries.select("vec_id").distinct(), "vec_id").select("vec_id", "same", "other").join(
        points.select("same", "other", "point", "ids"), ["same", "other"]
    ).select(F.col("vec_id").alias("query_id"), "point")
    asked = materialise(asked, fresh_folder(spark, "queries"))
    listed = materialise(placed.mapInArrow(_route(graph, longest, False, copies, copy_ratio), _ROUTED), fresh_folder(spark, "lists"))
    measured = asked.select("point").distinct().orderBy(F.xxhash64("point")).limit(measured_queries)
    probes, probe_ratio = lists_to_read(placed, listed, measured, graph, count, recall, probes, probe_ratio)
    reading = materialise(
        placed.join(asked.select("point").distinct(), "point").select("point", "embedding").mapInArrow(_route(graph, longest, True, probes, probe_ratio), _ROUTED),
        fresh_folder(spark, "reading"),
    )

    def blocks(routed: DataFrame):
        """Per list, the number of blocks that its rows make up; one number for each centroid."""
        sizes = {r["list"]: -(-r["count"] // _BLOCK) for r in routed.groupBy("list").count().collect()}
        return F.element_at(F.array(*[F.lit(sizes.get(i, 1)) for i in range(len(graph.centroids))]), F.col("list") + 1)

    def dealt(routed: DataFrame, own: str, own_blocks, other: str, other_blocks) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), other_blocks - 1))
        return routed.select("*", F.pmod(F.xxhash64("point"), own_blocks).cast("int").alias(own), every.alias(other))

    point_blocks, query_blocks = blocks(listed), blocks(reading)
    cell = ["list", "point_block", "query_block"]
    found = (
        dealt(reading, "query_block", query_blocks, "point_block", point_blocks).groupBy(*cell)
        .cogroup(dealt(listed, "point_block", point_blocks, "query_block", query_blocks).groupBy(*cell))
        .applyInArrow(_best(count + 1), _FOUND)
        .distinct()
    )
    ids = points.select("point", F.explode("ids").alias("vec_id"))
    by_point = Window.partitionBy("query").orderBy(F.desc("score"), "point")
    by_id = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    nearest = (
        found.withColumn("n", F.row_number().over(by_point)).where(F.col("n") <= count + 1).drop("n")
        .join(ids, "point")
        .withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= count + 1)
        .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("nearest"))
    )
    others = F.slice(F.filter("nearest", lambda x: x["vec_id"] != F.col("query_id")), 1, count)
    return (
        asked.join(nearest, F.col("point") == F.col("query"))
        .select("query_id", F.posexplode(others).alias("pos", "hit"))
        .select("query_id", (F.col("pos") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score")
    )
