"""Exact deduplication by Grace hashing: partition records by hash until each bucket's texts fit a table.

1. Every task keeps the texts it meets in a bounded hash table and writes each distinct one once. A text
   with millions of copies leaves a task as one entry, so no key is hot afterwards.
2. Bucket sizes are measured, and buckets are partitioned further by more bits of the hash until the
   distinct texts of each fit in memory. The shuffle that follows spills them to disk by bucket.
3. One bucket at a time, an open-addressing table (a Python dict of the texts themselves) compares complete
   contents, so equal hashes of different texts never join two documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.arrow import Rows
from demandcast.session import fresh_folder
from demandcast.sources.tables import materialise

# The white space that does not count when texts are compared.
IGNORED = b" \t\n\v\f\r"
_NO_ID = (1 << 63) - 1  # a missing document id sorts last

_STAGED = (
    "entry long, row long, doc_id long, text_sha256 string, "  # a document
    "digits long, content binary, copies long, chars long, best_id long, best_row long"  # a distinct text of a task
)
_STAGED_ARROW = pa.schema(
    [("entry", pa.int64()), ("row", pa.int64()), ("doc_id", pa.int64()), ("text_sha256", pa.string()),
     ("digits", pa.int64()), ("content", pa.binary()), ("copies", pa.int64()), ("chars", pa.int64()),
     ("best_id", pa.int64()), ("best_row", pa.int64())]
)
_CLASSES = "entry long, keep_id long, keep_row long, group_size long"
_CLASSES_ARROW = pa.schema([("entry", pa.int64()), ("keep_id", pa.int64()), ("keep_row", pa.int64()), ("group_size", pa.int64())])


def _distinct_texts(table_bytes: int):
    """Rows for all documents and, whenever the table is full, for the distinct texts it holds."""

    def flush(table: dict, out: Rows) -> Iterator[pa.RecordBatch]:
        for content, (entry, copies, (less_chars, best_id, best_row), digits) in table.items():
            out.add((entry, None, None, None, digits, content, copies, -less_chars, best_id, best_row), len(content))
            if out.full():
                yield from out.take()
        table.clear()

    def run(batches) -> Iterator[pa.RecordBatch]:
        row = entry = TaskContext.get().partitionId() << 33
        table: dict[bytes, list] = {}
        held, out = 0, Rows(_STAGED_ARROW)
        for batch in batches:
            text = pc.fill_null(batch.column(1), "")
            for doc_id, chars, raw in zip(batch.column(0).to_pylist(), pc.utf8_length(text).to_pylist(), text.cast(pa.binary())):
                content = raw.as_py().translate(None, IGNORED)
                sha = hashlib.sha256(content)
                best = (-chars, _NO_ID if doc_id is None else doc_id, row)
                known = table.get(content)
                if known is None:
                    known = table[content] = [entry, 1, best, int.from_bytes(sha.digest()[:8], "big", signed=True)]
                    entry += 1
                    held += len(content) + 300
                else:
                    known[1] += 1
                    known[2] = min(known[2], best)
                out.add((known[0], row, doc_id, sha.hexdigest(), None, None, None, None, None, None), 150)
                row += 1
                if held > table_bytes:
                    yield from flush(table, out)
                    held = 0
                if out.full():
                    yield from out.take()
        yield from flush(table, out)
        yield from out.take()

    return run


def _classes(batches) -> Iterator[pa.RecordBatch]:
    """Join the entries of each bucket by complete content; batches come sorted by bucket."""
    out, bucket = Rows(_CLASSES_ARROW), None
    table: dict[bytes, list] = {}
    members: list[tuple[int, list]] = []

    def close() -> Iterator[pa.RecordBatch]:
        for entry, (best, size) in members:
            out.add((entry, None if best[1] == _NO_ID else best[1], best[2], size))
            if out.full():
                yield from out.take()

    for batch in batches:
        columns = [batch.column(n).to_pylist() for n in ("bucket", "entry", "content", "copies", "chars", "best_id", "best_row")]
        for at, entry, content, copies, chars, best_id, best_row in zip(*columns):
            if at != bucket:
                yield from close()
                bucket, table, members = at, {}, []
            best = (-chars, best_id, best_row)
            known = table.setdefault(content, [best, 0])
            known[0], known[1] = min(known[0], best), known[1] + copies
            members.append((entry, known))
    yield from close()
    yield from out.take()


def _bucket_bits(entries: DataFrame, bucket_bytes: int) -> int:
    """Bits of the hash that split the distinct texts into buckets of at most ``bucket_bytes``."""
    sizes = entries.groupBy("digits").agg(F.max(F.length("content") + 300).alias("bytes"))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    bits = max(1, (total // bucket_bytes).bit_length() + 1)
    while bits < 60:
        buckets = sizes.groupBy(F.shiftright("digits", 64 - bits)).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
        if buckets.where((F.col("bytes") > bucket_bytes) & (F.col("n") > 1)).isEmpty():
            break
        bits += 2
    return bits


def exact_duplicates(docs: DataFrame, table_bytes: int = 32 << 20, bucket_bytes: int = 64 << 20) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical without their ASCII white space; null counts as empty, and
    empty texts are copies of each other. Of equal texts the one with the most characters, white space
    included, stays; then the smallest ``doc_id``, a missing id last; of repeated rows exactly one stays.
    ``text_sha256`` is the digest of the text as compared.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "distinct-texts")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _distinct_texts(table_bytes), _STAGED
    ).write.option("compression", "zstd").parquet(folder)
    staged = spark.read.parquet(folder)
    entries = staged.where("row is null")
    bits = _bucket_bits(entries, bucket_bytes)
    classes = (
        entries.select(F.shiftright("digits", 64 - bits).alias("bucket"), "entry", "content", "copies", "chars", "best_id", "best_row")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_classes, _CLASSES)
    )
    return (
        staged.where("row is not null")
        .select("entry", "row", "doc_id", "text_sha256")
        .join(classes, "entry")
        .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without exact copies, all columns unchanged.

    Document ids are taken to be unique: rows that share one stay or go together, but of repeated rows one stays.
    """
    found = materialise(exact_duplicates(docs), fresh_folder(docs.sparkSession, "copies"))
    kept = found.where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    left = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")
    repeats = found.where(~F.col("kept") & F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return left if repeats.isEmpty() else left.dropDuplicates(["doc_id", "text"])
