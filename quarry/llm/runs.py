"""Runs: rows that share a key, kept together and in order, and read as a stream.

A task holds one batch of rows at a time, however many rows a key has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import slices


def in_runs(df: DataFrame, key: str, *order: str | Column) -> DataFrame:
    """``df`` with the rows of a key next to each other in one partition, sorted by ``order``."""
    return df.repartition(key).sortWithinPartitions(key, *order)


def run_digests(runs: DataFrame, key: str, line: Column, between: str) -> DataFrame:
    """(key, sha256) of each run: the hex digest of its lines in UTF-8, joined by ``between``.

    ``runs`` is the result of ``in_runs``, or of a step that keeps the order of its
    rows. A null line counts as an empty one.
    """
    rows = runs.select(F.col(key).alias("key"), F.coalesce(line, F.lit("")).alias("line"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_type, now, digest = None, None, None
        for batch in slices(batches, 4096):
            key_type, done = batch.column(0).type, []
            for name, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or name != now:
                    if digest is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = name, hashlib.sha256()
                else:
                    digest.update(between.encode())
                digest.update(line.encode("utf-8", "surrogatepass"))
            yield _rows(done, key_type)
        if digest is not None:
            yield _rows([(now, digest.hexdigest())], key_type)

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, sha256 STRING").withColumnRenamed("key", key)


def _rows(done: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], key_type),
                                       pa.array([d for _, d in done], pa.string())], names=["key", "sha256"])
