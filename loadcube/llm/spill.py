"""File-backed arrays and a priority queue for spilling data that exceeds task memory.

Spill files are anonymous. They are removed when the task ends, and each retry creates its own.
"""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

QUEUE_BATCHES = 16


@dataclass(frozen=True)
class Spill:
    """Spill settings: the directory (None for in-memory files) and the batch size in items."""

    folder: str | None
    batch: int = 1 << 16

    def file(self) -> BinaryIO:
        if self.folder is None:
            return open(os.memfd_create("spill"), "w+b")
        return tempfile.TemporaryFile(dir=self.folder)

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array backed by a new memory-mapped file."""
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length + 1))[:length]

    def gather(
        self, chunks: Iterator[np.ndarray], dtype: DTypeLike, padding: int = 0
    ) -> np.ndarray:
        """Concatenate `chunks` and `padding` trailing zeros into a new memory-mapped array."""
        with self.file() as file:
            for chunk in chunks:
                file.write(chunk.astype(dtype))
            file.write(np.zeros(padding + 1, dtype))
            file.flush()
            return np.asarray(np.memmap(file, dtype, "r"))[:-1]

    def batches(self, length: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.batch, length))
            for start in range(0, length, self.batch)
        )


class SpillQueue:
    """A bucket priority queue of integer triples, where the first element is the priority.

    Bucket `i` holds priorities in `[bounds[i], bounds[i + 1])`, in FIFO order. When the in-memory
    buffer exceeds its limit, all buffered rows are spilled to the file.
    """

    def __init__(self, file: BinaryIO, bounds: np.ndarray, batch: int):
        self._file = file
        self._bounds = bounds
        self._batch = batch
        self._stored: dict[int, deque[tuple[int, int]]] = defaultdict(deque)
        self._waiting: dict[int, deque[np.ndarray]] = defaultdict(deque)
        self._in_memory = 0

    def push(self, rows: np.ndarray) -> None:
        """Enqueue rows, which must already be sorted by priority."""
        offsets = np.searchsorted(rows[:, 0], self._bounds)
        for bucket in np.flatnonzero(np.diff(offsets)).tolist():
            self._waiting[bucket].append(
                rows[offsets[bucket] : offsets[bucket + 1]].copy()
            )
        self._in_memory += len(rows)
        if self._in_memory > QUEUE_BATCHES * self._batch:
            self._flush()

    def holds(self, bucket: int) -> bool:
        return bool(self._stored.get(bucket) or self._waiting.get(bucket))

    def pop(self, bucket: int) -> np.ndarray:
        """Dequeue roughly one batch of a bucket's oldest rows, or all of them if fewer remain."""
        chunks = [np.zeros((0, 3), np.int64)]
        row_count = 0
        while row_count <= self._batch and self.holds(bucket):
            if self._stored.get(bucket):
                offset, num_bytes = self._stored[bucket].popleft()
                self._file.seek(offset)
                chunks.append(
                    np.frombuffer(self._file.read(num_bytes), np.int64).reshape(-1, 3)
                )
            else:
                chunks.append(self._waiting[bucket].popleft())
                self._in_memory -= len(chunks[-1])
            row_count += len(chunks[-1])
        return np.concatenate(chunks)

    def _flush(self) -> None:
        self._file.seek(0, os.SEEK_END)
        for bucket, chunks in self._waiting.items():
            rows = np.concatenate(chunks) if chunks else ()
            for start in range(0, len(rows), self._batch):
                offset = self._file.tell()
                self._stored[bucket].append(
                    (offset, self._file.write(rows[start : start + self._batch]))
                )
        self._waiting.clear()
        self._in_memory = 0
