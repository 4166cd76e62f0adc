"""Small slices of Arrow batches, so that a task holds few long texts at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in order, at most ``rows`` to a batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class Memo(dict):
    """Results of ``function`` by argument, forgotten when there are ``limit`` of them."""

    def __init__(self, function, limit: int = 1_000_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value
