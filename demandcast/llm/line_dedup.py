"""Drop lines that many documents share, with an index that documents can enter and leave.

The index keeps these tables in a folder:

* ``entries``: the lines of every document that entered, written once for each insertion.
* ``members``: the documents that are in the index, each with the insertion that brought it.
* ``counts``: the exact number of documents that hold a line, and the largest of them. An insertion adds its own
  counts to it; a deletion counts the lines it touches anew.
* ``filters``: a cuckoo filter of the repeated lines per shard of the key space. Lines that became repeated are
  added; a shard that lines left is built anew from the exact table.
* ``state``: which versions of the others belong together. It is written last, so an insertion or deletion that was
  stopped has no effect and can be repeated.

To clean documents, their line keys go to their shard's filter, and the few that it holds to the exact table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.cuckoo import CuckooFilter
from demandcast.sources.tables import materialise
from demandcast.sources.versions import new_version, newest_version

_BLANK = b" \t\n\v\f\r"
_SALTS = 16  # a line of very many documents goes to several tasks, each with a copy of its filter
_CANDIDATES_ARROW = pa.schema([("doc_id", pa.int64()), ("key", pa.binary())])


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line without ASCII white space around it, A-Z in lower case; None if it is short."""
    key = line.strip(_BLANK)
    if len(key) < min_chars or len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key.lower())


def _keys(text: str | None, min_chars: int) -> set[bytes]:
    return {k for line in (text or "").encode().split(b"\n") if (k := line_key(line, min_chars))}


class LineIndex:
    """Line counts of a set of documents (``doc_id, text``) kept in ``folder``; one job writes at a time.

    Keys are lines of at least ``min_chars`` characters without the white space around them, A-Z in lower
    case. Documents without an id are not counted, and rows that share an id are one document. A document that is
    in the index already is not counted again. ``shards`` stays the same for the life of a folder.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = 5, min_chars: int = 40, shards: int = 64):
        self._spark, self._folder = spark, folder
        self._min_docs, self._min_chars, self._shards = min_docs, min_chars, shards

    def insert(self, docs: DataFrame) -> None:
        state, batch = self._state(), uuid.uuid4().hex
        named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        entries = named.select("doc_id", F.lit(batch).alias("batch"), F.explode(self._keys()("text")).alias("key"))
        entries = materialise(entries, self._entries(batch))
        new = named.select("doc_id").distinct()
        if state is None:
            self._publish(None, [batch], new.withColumn("batch", F.lit(batch)), self._count(entries))
            return
        members, counts = (self._spark.read.parquet(state[name]) for name in ("members", "counts"))
        new = new.join(members, "doc_id", "left_anti")
        added = self._count(entries.join(new, "doc_id", "left_semi"))
        counts = counts.unionByName(added).groupBy("key").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))
        self._publish(state, [*state["batches"], batch], members.unionByName(new.withColumn("batch", F.lit(batch))), counts)

    def delete(self, docs: DataFrame) -> None:
        """Take out the documents with these ``doc_id``; others are passed over."""
        state = self._state()
        if state is None:
            return
        members, counts = (self._spark.read.parquet(state[name]) for name in ("members", "counts"))
        entries = self._spark.read.parquet(*map(self._entries, state["batches"]))
        ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
        left, own = members.join(ids, "doc_id", "left_anti"), ["doc_id", "batch"]
        touched = entries.join(members.join(ids, "doc_id", "left_semi"), own, "left_semi").select("key").distinct()
        anew = self._count(entries.join(touched, "key", "left_semi").join(left, own, "left_semi"))
        self._publish(state, state["batches"], left, counts.join(touched, "key", "left_anti").unionByName(anew))

    def repeated(self) -> DataFrame:
        """``key, docs, keeper``: the lines that at least ``min_docs`` documents hold."""
        return self._repeated(self._state())

    def _state(self) -> Row | None:
        path = newest_version(self._spark, f"{self._folder}/state")
        return self._spark.read.parquet(path).first() if path else None

    def _entries(self, batch: str) -> str:
        return f"{self._folder}/entries/{batch}"

    def _repeated(self, state: Row | None) -> DataFrame:
        if state is None:
            return self._spark.createDataFrame([], "key binary, docs long, keeper long")
        return self._spark.read.parquet(state["counts"]).where(F.col("docs") >= self._min_docs)

    def _keys(self):
        min_chars = self._min_chars

        @F.arrow_udf("array<binary>")
        def keys(texts: pa.Array) -> pa.Array:
            return pa.array([list(_keys(t.as_py(), min_chars)) for t in texts], pa.list_(pa.binary()))

        return keys

    def _count(self, entries: DataFrame) -> DataFrame:
        return entries.select("key", "doc_id").distinct().groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))

    def _shard(self):
        return F.pmod(F.xxhash64("key"), F.lit(self._shards)).cast("int")

    def _publish(self, before: Row | None, batches: list[str], members: DataFrame, counts: DataFrame) -> None:
        """Write new versions of all tables, and last the state that names them."""
        paths = {name: new_version(f"{self._folder}/{name}") for name in ("members", "counts", "filters")}
        materialise(members, paths["members"])
        now = materialise(counts, paths["counts"]).where(F.col("docs") >= self._min_docs)
        materialise(self._new_filters(before, now), paths["filters"])
        state = self._spark.createDataFrame([(batches, *paths.values())], "batches array<string>, members string, counts string, filters string")
        materialise(state.coalesce(1), new_version(f"{self._folder}/state"))

    def _new_filters(self, state: Row | None, now: DataFrame) -> DataFrame:
        """Add the lines that became repeated to their shards' filters; build those anew that lines have left."""

        def update(old: pd.DataFrame, added: pd.DataFrame) -> pd.DataFrame:
            filter_ = CuckooFilter.load(old["filter"].iloc[0]) if len(old) else CuckooFilter()
            for hash_ in added["hash"]:
                filter_.add(int(hash_) & 0xFFFFFFFFFFFFFFFF)
            shard = (old if len(old) else added)["shard"].iloc[0]
            return pd.DataFrame({"shard": [shard], "filter": [filter_.dump()]})

        filters, added = self._filters(state), now
        if state is not None:
            before = self._repeated(state)
            left = [r[0] for r in before.join(now, "key", "left_anti").select(self._shard()).distinct().collect()]
            entered = now.join(before, "key", "left_anti")
            added = entered.where(~self._shard().isin(left)).unionByName(now.where(self._shard().isin(left)))
            filters = filters.where(~F.col("shard").isin(left))
        added = added.select(self._shard().alias("shard"), F.xxhash64("key").alias("hash"))
        return filters.groupBy("shard").cogroup(added.groupBy("shard")).applyInPandas(update, "shard int, filter binary")

    def _filters(self, state: Row | None) -> DataFrame:
        return self._spark.read.parquet(state["filters"]) if state else self._spark.createDataFrame([], "shard int, filter binary")

    def _candidates(self, docs: DataFrame, state: Row) -> DataFrame:
        """``doc_id, key`` of the lines that their shard's filter holds."""
        lines = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(self._keys()("text")).alias("key"))
        lines = lines.select(self._shard().alias("shard"), F.pmod("doc_id", F.lit(_SALTS)).cast("int").alias("salt"), "doc_id", "key", F.xxhash64("key").alias("hash"))
        filters = self._filters(state).select("shard", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"), "filter")
        group = ["shard", "salt"]

        def screen(batches) -> Iterator[pa.RecordBatch]:
            """A shard's filter comes before its lines; lines of a shard without one are not repeated."""
            now, held = None, None
            for batch in batches:
                place = batch.column(0).to_numpy() * _SALTS + batch.column(1).to_numpy()
                starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][: len(place)]).tolist()
                hashes = batch.column(4).fill_null(0).to_numpy().view(np.uint64)
                found = np.zeros(len(place), bool)
                for start, end in zip(starts, [*starts[1:], len(place)]):
                    if place[start] != now:
                        now, filter_ = place[start], batch.column(5)[start].as_py()
                        held = CuckooFilter.load(filter_) if filter_ else None
                        start += held is not None
                    if held is not None and start < end:
                        found[start:end] = held.contains(hashes[start:end])
                kept = batch.filter(pa.array(found))
                yield pa.RecordBatch.from_arrays([kept.column(2), kept.column(3)], schema=_CANDIDATES_ARROW)

        return (
            lines.unionByName(filters, allowMissingColumns=True)
            .repartition(*group).sortWithinPartitions(*group, F.col("filter").isNull())
            .mapInArrow(screen, "doc_id long, key binary")
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``kept_text``, ``n_lines`` and ``n_dropped``.

        A repeated line stays in the document with the largest id that holds it, as often as it occurs there,
        and goes from all others. Other lines stay as they are; null text counts as one empty line.
        """
        min_chars, state = self._min_chars, self._state()
        candidates = self._candidates(docs, state) if state else self._spark.createDataFrame([], "doc_id long, key binary")
        drops = (
            candidates.join(self._repeated(state), "key").where("doc_id != keeper")
            .groupBy("doc_id").agg(F.collect_set("key").alias("_drops"))
        )

        @F.arrow_udf("struct<kept_text: string, n_lines: long, n_dropped: long>")
        def rewrite(texts: pa.Array, dropped: pa.Array) -> pa.Array:
            rows = []
            for text, drop in zip(texts, dropped):
                lines, gone = (text.as_py() or "").encode().split(b"\n"), set(drop.as_py() or ())
                kept = [line for line in lines if line_key(line, min_chars) not in gone] if gone else lines
                rows.append({"kept_text": b"\n".join(kept).decode(), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
            return pa.array(rows, pa.struct([("kept_text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

        columns = [F.col(f"`{c}`") for c in docs.columns]
        return docs.join(drops, "doc_id", "left").select(*columns, rewrite("text", "_drops").alias("_lines")).select(*columns, "_lines.*")
