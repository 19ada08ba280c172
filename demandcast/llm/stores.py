"""Binary files that tasks write to and read from shared storage: local or mounted folders, HDFS, S3 or GCS.

A task gives every file a name of its own and reports it only when the file is complete, so files of lost or
repeated attempts are never read.
"""

from __future__ import annotations

import os
import uuid

import pyarrow.fs as pafs


def _locate(path: str):
    return pafs.FileSystem.from_uri(path if "://" in path else "file://" + os.path.abspath(path))


def create(folder: str, suffix: str):
    """An output stream in ``folder`` and the path of its new file."""
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, inner = _locate(path)
    store.create_dir(os.path.dirname(inner), recursive=True)
    return store.open_output_stream(inner, compression=None), path


class Stretch:
    """Random access to a file through one buffered stretch, for readers that mostly move forwards."""

    def __init__(self, path: str, stretch: int = 4 << 20):
        store, inner = _locate(path)
        self._file = store.open_input_file(inner)
        self.size = self._file.size()
        self._stretch, self._at, self._held = stretch, 0, b""

    def read(self, at: int, length: int) -> bytes:
        """Up to ``length`` bytes from position ``at``; fewer at the end of the file."""
        if at < self._at or at + length > self._at + len(self._held):
            if at >= self.size:
                return b""
            self._file.seek(at)
            self._at, self._held = at, self._file.read(max(length, self._stretch))
        return self._held[at - self._at : at - self._at + length]

    def close(self) -> None:
        self._file.close()
