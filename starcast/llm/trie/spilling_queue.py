"""An external-memory priority queue that spills to storage to keep memory usage bounded."""

from __future__ import annotations

import heapq
from collections.abc import Generator, Iterable, Iterator
from contextlib import closing
from itertools import chain, count, islice
from typing import NamedTuple

import pyarrow as pa

from starcast.llm.storage import SpillFiles, open_random_access

# A message is a destination key, which is also its priority, followed by any numeric values.
Message = tuple

_RUNS_PER_MERGE = 32
_MESSAGES_PER_PAGE = 1024


class _SortedRun(NamedTuple):
    """A sorted spill file of messages. ``generation`` counts the merge passes that produced it."""

    head: Message
    number: int
    generation: int
    rest: Generator[Message, None, None]


class SpillingQueue:
    """Min-priority queue of messages that holds at most ``capacity`` of them in its heap.

    A full heap is spilled to ``folder`` as a sorted run, of which only one page stays in memory.
    Runs of the same generation are merged once there are ``_RUNS_PER_MERGE`` of them, so the number
    of runs grows logarithmically.
    """

    def __init__(self, folder: str, capacity: int):
        self._files = SpillFiles(folder)
        self._capacity = capacity
        self._heap: list[Message] = []
        self._runs: list[_SortedRun] = []
        self._numbers = count()

    def push(self, message: Message) -> None:
        heapq.heappush(self._heap, message)
        if len(self._heap) >= self._capacity:
            self._spill(sorted(self._heap), generation=0)
            self._heap = []

    def pop_due(self, max_key: bytes) -> list[Message]:
        """Remove and return all messages with a key up to and including ``max_key``."""
        due = []
        while self._heap and self._heap[0][0] <= max_key:
            due.append(heapq.heappop(self._heap))
        while self._runs and self._runs[0].head[0] <= max_key:
            run = heapq.heappop(self._runs)
            due.append(run.head)
            if (head := next(run.rest, None)) is not None:
                heapq.heappush(self._runs, _SortedRun(head, *run[1:]))
        return due

    def close(self) -> None:
        for run in self._runs:
            run.rest.close()
        self._files.close()

    def _spill(self, sorted_messages: Iterable[Message], generation: int) -> None:
        reader = _read_run(self._write(iter(sorted_messages)))
        heapq.heappush(
            self._runs,
            _SortedRun(next(reader), next(self._numbers), generation, reader),
        )
        mergeable_runs = [run for run in self._runs if run.generation == generation]
        if len(mergeable_runs) >= _RUNS_PER_MERGE:
            self._runs = sorted(
                run for run in self._runs if run.generation != generation
            )
            merged = heapq.merge(
                *(chain([run.head], run.rest) for run in mergeable_runs)
            )
            self._spill(merged, generation + 1)

    def _write(self, messages: Iterator[Message]) -> str:
        pages = (
            pa.record_batch(
                {str(index): column for index, column in enumerate(zip(*page))}
            )
            for page in iter(lambda: list(islice(messages, _MESSAGES_PER_PAGE)), [])
        )
        first_page = next(pages)
        path, file = self._files.create()
        with file, closing(pa.ipc.new_stream(file, first_page.schema)) as writer:
            for page in chain([first_page], pages):
                writer.write_batch(page)
        return path


def _read_run(path: str) -> Generator[Message, None, None]:
    with open_random_access(path) as file:
        for page in pa.ipc.open_stream(file):
            yield from zip(*(column.to_pylist() for column in page.columns))
