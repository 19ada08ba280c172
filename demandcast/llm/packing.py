"""Pack tokenised documents into sequences of a fixed length, by bounded-space online best fit.

Each task tokenises its documents and packs them as they come. At most ``open_sequences`` stay open; a
bitset holds a bit for every free length among them, so the tightest fit is one shift and one lowest-bit
search away. When nothing fits and all are open, the fullest closes. What the tasks leave half full at
their end is taken apart and packed again together, so that small input partitions cost no sequences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.arrow import Rows, slices, texts_of
from demandcast.llm.tokens import KEPT_BYTES, word_encoder
from demandcast.session import fresh_folder

PACKED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
_PACKED_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
     ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)
_ID_BYTES = 4


class OpenSequences:
    """The open sequences, found by their free length."""

    def __init__(self, size: int, limit: int):
        self._size, self._limit = size, limit
        self._free = 0  # bit f is set while an open sequence has f free places
        self._by_free: dict[int, list[list]] = defaultdict(list)
        self._open = 0

    def _take(self, free: int) -> list:
        sequence = self._by_free[free].pop()
        if not self._by_free[free]:
            self._free &= ~(1 << free)
        self._open -= 1
        return sequence

    def place(self, item, length: int) -> Iterator[list]:
        """Put an item into the tightest sequence that holds it; yields the sequences that this closes."""
        fits = self._free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            if self._open == self._limit:
                yield self._take((self._free & -self._free).bit_length() - 1)
            free, sequence = self._size, []
        sequence.append(item)
        left = free - length
        if left:
            self._by_free[left].append(sequence)
            self._free |= 1 << left
            self._open += 1
        else:
            yield sequence

    def rest(self) -> Iterator[tuple[int, list]]:
        """The sequences still open, with their free lengths."""
        for free, sequences in self._by_free.items():
            for sequence in sequences:
                yield free, sequence


def pieces(ids: bytes, size: int) -> Iterator[tuple[int, int, bytes]]:
    """(number, start, ids) of a document's pieces: all of full length but the first, which takes the rest."""
    total = len(ids) // _ID_BYTES
    start, end, number = 0, total % size or min(total, size), 0
    while start < total:
        yield number, start, ids[start * _ID_BYTES : end * _ID_BYTES]
        start, end, number = end, end + size, number + 1


def _emit(out: Rows, sequence: list, sequence_id: int | None) -> Iterator[pa.RecordBatch]:
    offset = 0
    for doc_id, number, start, ids in sequence:
        length = len(ids) // _ID_BYTES
        out.add((doc_id, number, start, length, ids, sequence_id, None if sequence_id is None else offset), len(ids))
        offset += length
        if out.full():
            yield from out.take()


def _pack(items: Iterator[list], size: int, limit: int, first_id: int, loose_over: int | None) -> Iterator[pa.RecordBatch]:
    """Pack lists of (doc_id, number, start, ids); sequences with more than ``loose_over`` free end unplaced."""
    opened, out, sequence_id = OpenSequences(size, limit), Rows(_PACKED_ARROW), first_id
    for group in items:
        for item in sorted(group, key=lambda x: -len(x[3])):  # what arrived together goes in longest first
            for sequence in opened.place(item, len(item[3]) // _ID_BYTES):
                yield from _emit(out, sequence, sequence_id)
                sequence_id += 1
    for free, sequence in opened.rest():
        loose = loose_over is not None and free > loose_over
        yield from _emit(out, sequence, None if loose else sequence_id)
        sequence_id += not loose
    yield from out.take()


def pack_documents(
    docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 0, open_sequences: int = 1024,
    partitions_per_merge: int = 64, chunk_bytes: int = 16 << 20, lower_case_words: bool = False,
) -> DataFrame:
    """One row per piece of a document, with its ids and its place in a sequence of ``size`` ids.

    Reads ``doc_id`` and ``text`` (null: empty); ``end_id`` follows every document, so an empty text is one
    id. Documents longer than ``size`` are cut into full pieces after a first one that may be shorter. A
    repeated document is packed as often as it occurs. Sequences hold their pieces gapless from offset 0.
    """

    def tokenised(batches) -> Iterator[list]:
        encoder, end = word_encoder(tokenizer_path, lower_case_words), end_id.to_bytes(_ID_BYTES, "little")
        group, held = [], 0
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), texts_of(batch.column(1))
            for first, part in slices(texts):
                for i, ids in enumerate(encoder.encode(part), first):
                    group.extend((doc_ids[i], *piece) for piece in pieces(ids + end, size))
                    held += len(ids)
                if held >= chunk_bytes:
                    yield group
                    group, held = [], 0
        yield group
        encoder.forget(KEPT_BYTES)

    def pack_partition(batches):
        first_id = TaskContext.get().partitionId() << 32
        yield from _pack(tokenised(batches), size, open_sequences, first_id, size // 128)

    def pack_loose(batches):
        first_id = (1 << 62) | (TaskContext.get().partitionId() << 32)
        rows = ([tuple(r.values())] for b in batches for r in b.select(["doc_id", "piece", "start", "ids"]).to_pylist())
        yield from _pack(rows, size, open_sequences, first_id, None)

    spark = docs.sparkSession
    folder = fresh_folder(spark, "packed")
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack_partition, PACKED)
    own.withColumn("merge", F.floor(F.spark_partition_id() / partitions_per_merge)).write.option(
        "compression", "zstd"
    ).parquet(folder)
    packed = spark.read.parquet(folder)
    loose = packed.where("sequence_id is null")
    merged = (
        loose.repartition("merge")
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece")
        .drop("merge")
        .mapInArrow(pack_loose, PACKED)
    )
    return packed.where("sequence_id is not null").drop("merge").unionByName(merged)
