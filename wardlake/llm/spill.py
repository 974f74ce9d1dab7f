"""Task-local arrays and priority queues that spill to disk when they exceed their memory budget.

Spill files are anonymous temporary files in Spark's local directories and do not outlive the task. Nothing else reads
them, so a failed task can safely be retried.
"""

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import groupby
from typing import BinaryIO, NamedTuple

import numpy as np


class SpillWorkspace(NamedTuple):
    """Divides a task's `memory_bytes` budget among the few arrays and queues in use at the same time."""

    memory_bytes: int

    @property
    def share(self) -> int:
        """The memory budget of one array or queue, in bytes."""
        return self.memory_bytes // 8

    @property
    def block(self) -> int:
        """The number of items to process per block."""
        return max(1, self.memory_bytes // 2048)

    def blocks(self, count: int) -> Iterator[slice]:
        """Yield consecutive block-sized slices covering `count` items."""
        return (
            slice(start, min(start + self.block, count))
            for start in range(0, count, self.block)
        )

    def zeros(self, count: int, dtype: type | np.dtype) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the per-array budget."""
        if count * np.dtype(dtype).itemsize <= self.share:
            return np.zeros(count, dtype)
        with _spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=count))


class SpooledArray:
    """An append-only array that spills to disk when it exceeds its memory budget."""

    def __init__(self, workspace: SpillWorkspace, dtype: type) -> None:
        self._share, self._dtype = workspace.share, dtype
        self._buffer, self._file = bytearray(), None

    def append(self, values: np.ndarray) -> None:
        """Append values to the array."""
        self._buffer += values.astype(self._dtype, copy=False).tobytes()
        if len(self._buffer) > self._share:
            self._file = self._file or _spill_file()
            self._file.write(self._buffer)
            self._buffer = bytearray()

    def finish(self) -> np.ndarray:
        """Return the complete array, memory-mapped if it has spilled."""
        if self._file is None:
            return np.frombuffer(self._buffer, self._dtype)
        with self._file as file:
            file.write(self._buffer)
            file.flush()
            self._buffer = bytearray()
            return np.asarray(np.memmap(file, self._dtype, "r+"))


class BucketQueue:
    """A priority queue of 64-bit items with a small range of priorities. Order is preserved within a priority."""

    def __init__(self, workspace: SpillWorkspace) -> None:
        self._share = workspace.share
        self._held = 0
        self._file = None
        # Each run is either an in-memory array or a byte range in the spill file.
        self._runs: dict[int, deque[np.ndarray | range]] = defaultdict(deque)

    def __enter__(self) -> "BucketQueue":
        return self

    def __exit__(self, *_: object) -> None:
        if self._file:
            self._file.close()

    def push(self, priority: int, items: np.ndarray, front: bool = False) -> None:
        """Append items to the bucket for `priority`, or prepend them if `front` is set."""
        runs = self._runs[priority]
        (runs.appendleft if front else runs.append)(items.copy())
        self._held += items.nbytes
        if self._held > self._share:
            self._spill()

    def pop(self, priority: int, min_items: float = np.inf) -> np.ndarray:
        """Dequeue whole runs for `priority` until at least `min_items` are collected or the bucket is empty."""
        runs = self._runs[priority]
        popped = [np.empty(0, np.int64)]
        while runs and min_items > 0:
            run = runs.popleft()
            if isinstance(run, range):
                self._file.seek(run.start)
                run = np.frombuffer(self._file.read(len(run)), np.int64)
            else:
                self._held -= run.nbytes
            popped.append(run)
            min_items -= len(run)
        return np.concatenate(popped)

    def _spill(self) -> None:
        self._file = self._file or _spill_file()
        end = self._file.seek(0, os.SEEK_END)
        for priority, runs in self._runs.items():
            self._runs[priority] = spilled = deque()
            for on_disk, adjacent_runs in groupby(
                runs, lambda run: isinstance(run, range)
            ):
                if on_disk:
                    spilled.extend(adjacent_runs)
                else:
                    start = end
                    end = end + self._file.write(np.concatenate(list(adjacent_runs)))
                    spilled.append(range(start, end))
        self._held = 0


def _spill_file() -> BinaryIO:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)
