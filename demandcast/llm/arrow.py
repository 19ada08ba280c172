"""Helpers for functions that run on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def slices(texts: list[str], max_chars: int = 1_000_000) -> Iterator[tuple[int, list[str]]]:
    """Consecutive runs of texts of about ``max_chars`` characters, each with the index of its first text."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= max_chars:
            yield start, texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


class Rows:
    """Collects output rows and hands them over as record batches of bounded size."""

    def __init__(self, schema: pa.Schema, max_bytes: int = 8 << 20, max_rows: int = 20_000):
        self._schema, self._max_bytes, self._max_rows = schema, max_bytes, max_rows
        self._rows: list[tuple] = []
        self._bytes = 0

    def add(self, row: tuple, size: int = 0) -> None:
        self._rows.append(row)
        self._bytes += size

    def full(self) -> bool:
        return self._bytes >= self._max_bytes or len(self._rows) >= self._max_rows

    def take(self) -> Iterator[pa.RecordBatch]:
        """The rows so far as one batch; nothing if there are none."""
        if self._rows:
            columns = zip(*self._rows)
            arrays = [pa.array(c, f.type) for c, f in zip(columns, self._schema)]
            self._rows, self._bytes = [], 0
            yield pa.RecordBatch.from_arrays(arrays, schema=self._schema)


def texts_of(column: pa.Array) -> list[str]:
    """Strings of a text column, null as empty."""
    return [t or "" for t in column.to_pylist()]


def batched(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches, for rows without large values."""
    out = Rows(schema)
    for row in rows:
        out.add(row)
        if out.full():
            yield from out.take()
    yield from out.take()
