"""Connected components of a graph too large for one machine.

Links are contracted where they lie first: every task joins the nodes of its links and keeps one link for each node.
Links that fit one task are done with that. For more, rounds of alternating stars follow: they point the larger
neighbours of each node at its smallest neighbour, then do the same for the smaller ones. Paths shrink by a constant
factor a round, so long chains need few rounds. A node's smallest neighbour is an aggregate that is combined before
it is shuffled, so a node with a great many links costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.arrow import batched
from demandcast.session import cut_lineage

_LINKS_ARROW = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _contract(batches) -> Iterator[pa.RecordBatch]:
    """A link from every node of a task's links to the smallest node that they connect it with."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.get(node, node)) != node:
            parent[node] = node = parent.get(above, above)
        return node

    for batch in batches:
        for one, two in zip(*(c.to_pylist() for c in batch.columns)):
            one, two = root(one), root(two)
            if one != two:
                parent[max(one, two)] = min(one, two)
    yield from batched(((node, root(node)) for node in [*parent] if root(node) != node), _LINKS_ARROW)


def _point_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()


def _point_smaller(edges: DataFrame) -> DataFrame:
    """``edges`` run from the larger node ``a`` to the smaller ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """``node, component`` for every node that is linked: the smallest node it reaches.

    ``edges`` has two columns of longs; direction, repeats and links of a node to itself do not matter.
    """
    one, two = edges.columns
    now = cut_lineage(edges.select(F.col(one).alias("a"), F.col(two).alias("b")).where("a != b"))
    mark = None
    while True:
        seen = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())
        tasks = -(-seen[0] // links_per_task)
        if tasks > 1 and seen != mark:
            mark = seen
            now = cut_lineage(_point_smaller(_point_larger(now.coalesce(tasks).mapInArrow(_contract, "a long, b long"))))
            continue
        if tasks == 1:
            now = cut_lineage(now.coalesce(1).mapInArrow(_contract, "a long, b long"))
        return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
