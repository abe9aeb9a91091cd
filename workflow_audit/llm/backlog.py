"""Spillable per-task buffer for the rows and backpointers of a sequence that has not been fully read yet."""

from __future__ import annotations

import uuid
from collections import deque

import pandas as pd
from pyarrow import feather, fs


class SpillableBuffer:
    """An indexed buffer that keeps the most recent ``held`` chunks in memory and spills older ones to files.

    Each buffer spills to a unique directory under ``spill_uri``, so a retried task never sees files from an earlier
    attempt. Backpointers are stored in separate files because they are read in reverse order without the rows.
    """

    def __init__(self, spill_uri: str, held: int):
        self._spill_uri, self._held = spill_uri, held
        self._newest: deque[tuple[pd.DataFrame, bytes]] = deque()
        self._spilled = 0
        self._storage = None
        self._folder = None

    def __len__(self) -> int:
        return self._spilled + len(self._newest)

    def add(self, rows: pd.DataFrame, backpointers: bytes) -> None:
        self._newest.append((rows, backpointers))
        if len(self._newest) > self._held:
            self._spill(*self._newest.popleft())

    def rows(self, chunk_index: int) -> pd.DataFrame:
        if chunk_index >= self._spilled:
            return self._newest[chunk_index - self._spilled][0]
        with self._storage.open_input_file(
            f"{self._folder}/{chunk_index}.rows"
        ) as file:
            return feather.read_feather(file)

    def pointers(self, chunk_index: int) -> bytes:
        if chunk_index >= self._spilled:
            return self._newest[chunk_index - self._spilled][1]
        with self._storage.open_input_file(
            f"{self._folder}/{chunk_index}.pointers"
        ) as file:
            return file.read()

    def clear(self) -> None:
        if self._folder is not None:
            self._storage.delete_dir(self._folder)
        self._newest.clear()
        self._spilled, self._folder = 0, None

    def _spill(self, rows: pd.DataFrame, backpointers: bytes) -> None:
        if self._folder is None:
            self._storage, spill_dir = fs.FileSystem.from_uri(
                f"{self._spill_uri}/{uuid.uuid4().hex}"
            )
            self._storage.create_dir(spill_dir)
            self._folder = spill_dir
        with self._storage.open_output_stream(
            f"{self._folder}/{self._spilled}.rows"
        ) as file:
            feather.write_feather(rows, file)
        with self._storage.open_output_stream(
            f"{self._folder}/{self._spilled}.pointers"
        ) as file:
            file.write(backpointers)
        self._spilled += 1
