"""Near-duplicate documents by SimHash: fingerprints a few bits apart, found with vantage-point trees.

Equal fingerprints are one point, however many documents share them. Points are dealt to shards by their
exact value in one of ``max_bits + 1`` blocks: two fingerprints that differ in at most ``max_bits`` bits
agree in some block, so some shard holds both. A large shard is divided again by its other bits. Within a shard a vantage-point tree partitions the points by
their distance from a vantage point; by the triangle inequality only points within ``max_bits`` of the
boundary have neighbours across it, and only they are looked up on the other side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.arrow import batched
from demandcast.llm.components import components
from demandcast.session import fresh_folder
from demandcast.sources.tables import materialise

SHINGLE_SEED = 42
_LEAF = 64
_LINKS_ARROW = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a whole text as an unsigned 64-bit number.

    Words are runs without ASCII white space, A-Z in lower case; shingles count as often as they occur. A text
    with fewer words than a shingle is one shingle, a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest, seed = xxhash.xxh64_intdigest, SHINGLE_SEED
    hashes = np.array([digest(s, seed) for s in map(b" ".join, runs)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 50_000):
        ones += np.unpackbits(hashes[i : i + 50_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(shingle_words: int):
    """A column function from text to fingerprint, as the long with the same 64 bits."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint(t.as_py() or "", shingle_words) for t in texts], "<u8")
        return pa.array(values.view("<i8"))

    return of


def _leaf_links(points: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join each component of the points; every point is compared with those not yet reached.

    A dense group is thus used up by its first members instead of being compared pair by pair.
    """
    rest = np.arange(len(points))
    while len(rest) > 1:
        root, rest = int(rest[0]), rest[1:]
        reached = [root]
        while reached and len(rest):
            near = np.bitwise_count(points[rest] ^ points[reached.pop()]) <= max_bits
            if near.any():
                found = rest[near].tolist()
                yield from ((root, other) for other in found)
                reached += found
                rest = rest[~near]


def tree_links(points: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Index pairs that connect all points within ``max_bits`` of each other, directly or by way of others."""
    todo = [np.arange(len(points))]
    while todo:
        own = todo.pop()
        if len(own) > _LEAF:
            far = np.bitwise_count(points[own] ^ points[own[len(own) // 2]]).astype(np.int16)  # from the vantage point
            radius = int(np.median(far))
            inside, beyond = far <= radius, far > radius - max_bits
            if max(inside.sum(), beyond.sum()) <= 0.8 * len(own):
                todo += [own[inside], own[beyond]]
                continue
        for a, b in _leaf_links(points[own], max_bits):
            yield int(own[a]), int(own[b])


def _shard_links(max_bits: int):
    """Links within every shard; rows (block, value, fingerprint, node) come sorted by shard."""

    def linked(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int]]:
        if sum(len(nodes) for _, nodes in parts) > 1:
            points, nodes = (np.concatenate(x) for x in zip(*parts))
            for a, b in tree_links(points.view(np.uint64), max_bits):
                yield int(nodes[a]), int(nodes[b])

    def links(batches) -> Iterator[tuple[int, int]]:
        shard, parts = None, []
        for batch in batches:
            block, value, points, nodes = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            starts = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (value[1:] != value[:-1])][: len(block)])
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(block)]):
                if (block[start], value[start]) != shard:
                    yield from linked(parts)
                    shard, parts = (block[start], value[start]), []
                parts.append((points[start:end], nodes[start:end]))
        yield from linked(parts)

    return lambda batches: batched(links(batches), _LINKS_ARROW)


def _blocks(bits: Column, low: int, high: int, count: int) -> Column:
    """An array of ``number, value`` for ``count`` about equal blocks of the bits from ``low`` to ``high``."""
    edges = [low + (high - low) * i // count for i in range(count + 1)]
    return F.array(*[
        F.struct(F.lit(i).alias("number"), F.shiftrightunsigned(F.shiftleft(bits, 64 - end), 64 - end + start).alias("value"))
        for i, (start, end) in enumerate(zip(edges, edges[1:]))
    ])


def _shards(points: DataFrame, max_bits: int, shard_points: int) -> DataFrame:
    """``block, value, fingerprint, node``: every point once for each of its blocks.

    A shard of more than ``shard_points`` points is divided in the same way by the bits outside its block.
    """
    width = 64 // (max_bits + 1)
    dealt = points.select("fingerprint", "node", F.explode(_blocks(F.col("fingerprint"), 0, width * (max_bits + 1), max_bits + 1)).alias("shard")).select(
        F.col("shard.number").alias("block"), F.col("shard.value").alias("value"), "fingerprint", "node"
    )
    # At most 4 large shards for every `shard_points` points.
    large = [(r["block"], r["value"]) for r in dealt.groupBy("block", "value").count().where(F.col("count") > shard_points).select("block", "value").collect()]
    if not large:
        return dealt
    named = F.broadcast(points.sparkSession.createDataFrame(large, "block int, value long"))
    # The bits after the block, then those before it.
    turned = F.col("fingerprint")
    for block in range(1, max_bits + 1):
        at = width * block
        turned = F.when(F.col("block") == block, F.shiftleft("fingerprint", 64 - at).bitwiseOR(F.shiftrightunsigned("fingerprint", at))).otherwise(turned)
    divided = (
        dealt.join(named, ["block", "value"]).select("block", "value", "fingerprint", "node", F.explode(_blocks(turned, width, 64, max_bits + 1)).alias("part"))
        .select((F.col("block") + (max_bits + 1) * (1 + F.col("part.number"))).alias("block"), F.shiftleft("value", 64 - width).bitwiseOR(F.col("part.value")).alias("value"), "fingerprint", "node")
    )
    return dealt.join(named, ["block", "value"], "left_anti").unionByName(divided)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, shard_points: int = 1_000_000) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Fingerprints link when at most ``max_bits`` bits differ; ``component_id`` is the smallest ``doc_id``
    that can be reached over links, the document's own included. Null texts count as empty, and all texts
    without words link to each other. Documents without an id are left out; a repeated one keeps its rows.
    """
    spark = docs.sparkSession
    marked = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), fingerprints(shingle_words)("text").alias("fingerprint"))
    marked = materialise(marked, fresh_folder(spark, "fingerprints"))
    points = materialise(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), fresh_folder(spark, "points"))
    links = (
        _shards(points, max_bits, shard_points)
        .repartition("block", "value")
        .sortWithinPartitions("block", "value")
        .mapInArrow(_shard_links(max_bits), "a long, b long")
    )
    joined = components(links)
    named = points.join(joined, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
