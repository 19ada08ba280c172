"""Token id files that can be read document by document.

A file holds one independent zstandard frame per document with its ids (little-endian unsigned 32-bit), a
frame with the document ids, and a seek table in a skippable frame at the end, as the zstandard seekable
format lays it down: compressed size, plain size and the low half of the XXH64 of each frame. Any zstandard
tool can unpack the file; a reader that wants some documents decompresses only their frames.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.arrow import Rows, slices, texts_of
from demandcast.llm.stores import Stretch, create
from demandcast.llm.tokens import KEPT_BYTES, word_encoder
from demandcast.session import fresh_folder

# The zstandard seekable format: magic numbers, and the flag for checksums in the footer.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_FOOTER = np.dtype([("frames", "<u4"), ("flags", "u1"), ("magic", "<u4")])
_NO_ID = -(1 << 63)

_READ = "doc_id long, start long, n_tokens long, ids binary"
_READ_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


class TokenFileWriter:
    def __init__(self, stream, level: int = 1):
        self._stream, self._pack = stream, zstandard.ZstdCompressor(level=level, write_content_size=True).compress
        self._entries: list[tuple[int, int, int]] = []
        self._doc_ids: list[int] = []

    def _frame(self, plain: bytes) -> None:
        packed = self._pack(plain)
        self._stream.write(packed)
        self._entries.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._frame(ids)
        self._doc_ids.append(_NO_ID if doc_id is None else doc_id)

    def close(self) -> None:
        self._frame(np.array(self._doc_ids, "<i8").tobytes())
        table = np.array(self._entries, _ENTRY).tobytes()
        footer = np.array([(len(self._entries), CHECKSUMS, SEEKABLE_MAGIC)], _FOOTER).tobytes()
        self._stream.write(np.array([SKIPPABLE_MAGIC, len(table) + len(footer)], "<u4").tobytes() + table + footer)
        self._stream.close()


class TokenFile:
    """A token file opened for reading."""

    def __init__(self, path: str):
        self._file = Stretch(path)
        end = self._file.size
        footer = np.frombuffer(self._file.read(end - _FOOTER.itemsize, _FOOTER.itemsize), _FOOTER)[0]
        if footer["magic"] != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        length = int(footer["frames"]) * _ENTRY.itemsize
        self._entries = np.frombuffer(self._file.read(end - _FOOTER.itemsize - length, length), _ENTRY)
        self._at = np.r_[0, np.cumsum(self._entries["packed"], dtype=np.int64)]
        self.lengths = self._entries["plain"][:-1].astype(np.int64) // 4
        self.doc_ids = np.frombuffer(self._frame(len(self._entries) - 1), "<i8")

    def _frame(self, i: int) -> bytes:
        packed, size, checksum = self._entries[i].tolist()
        plain = zstandard.ZstdDecompressor().decompress(self._file.read(int(self._at[i]), packed), max_output_size=size) if packed else b""
        if len(plain) != size or xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {i} is damaged")
        return plain

    def read(self, doc_ids: Iterable[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """(document id, number of ids before it in the file, ids) of all documents, or of those asked for."""
        starts = np.r_[0, np.cumsum(self.lengths)]
        wanted = range(len(self.doc_ids)) if doc_ids is None else np.flatnonzero(np.isin(self.doc_ids, list(doc_ids))).tolist()
        for i in wanted:
            yield (None if self.doc_ids[i] == _NO_ID else int(self.doc_ids[i])), int(starts[i]), self._frame(i)

    def close(self) -> None:
        self._file.close()


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int = 1, lower_case_words: bool = True) -> list[tuple[str, int]]:
    """Write all documents in ascending ``doc_id`` order; returns (path, number of ids) of the files in that order.

    Reads ``doc_id`` and ``text`` (null: empty); ``end_id`` follows every document. A missing id comes first,
    documents that share an id are ordered by text. One file is written for each range of ids that a task
    sorts; the list has one entry per file.
    """
    folder = fresh_folder(docs.sparkSession, "token-files")

    def write(batches) -> Iterator[pa.RecordBatch]:
        encoder, end, total, writer = word_encoder(tokenizer_path, lower_case_words), end_id.to_bytes(4, "little"), 0, None
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), texts_of(batch.column(1))
            for first, part in slices(texts):
                for i, ids in enumerate(encoder.encode(part), first):
                    if writer is None:
                        stream, path = create(folder, ".tokens.zst")
                        writer = TokenFileWriter(stream)
                    writer.add(doc_ids[i], ids + end)
                    total += len(ids) // 4 + 1
        encoder.forget(KEPT_BYTES)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "path": path, "n_tokens": total}])

    rows = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, "part long, path string, n_tokens long")
        .collect()
    )
    return [(r["path"], r["n_tokens"]) for r in sorted(rows, key=lambda r: r["part"])]


def read_token_files(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """All documents of the files: ``doc_id, start, n_tokens, ids``; ``start`` counts the ids in all files before."""
    before, listed = 0, []
    for path, n_tokens in files:
        listed.append((path, before))
        before += n_tokens

    def read(batches) -> Iterator[pa.RecordBatch]:
        out = Rows(_READ_ARROW)
        for batch in batches:
            for path, first in zip(*(c.to_pylist() for c in batch.columns)):
                file = TokenFile(path)
                for doc_id, start, ids in file.read():
                    out.add((doc_id, first + start, len(ids) // 4, ids), len(ids))
                    if out.full():
                        yield from out.take()
                file.close()
        yield from out.take()

    return spark.createDataFrame(listed, "path string, first long").repartition(max(1, len(listed))).mapInArrow(read, _READ)
