"""Intermediate tables in the shared folder, and texts that take little space in shuffles."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from quarry.llm.batches import slices
from quarry.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a compressed table to a new folder below the shared one and read it back.

    Like a checkpoint it cuts the lineage and survives lost executors, but takes
    a fraction of the space where rows hold text.
    """
    folder = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def packed(df: DataFrame, text_col: str) -> DataFrame:
    """``df`` with each text compressed by itself, which takes about two thirds of the space
    in a shuffle; ``unpacked`` restores it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for batch in slices(batches):
            at = batch.schema.get_field_index(text_col)
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            yield batch.set_column(at, text_col, pa.array(
                [None if t is None else compress(t) for t in texts], pa.binary()))

    return df.mapInArrow(run, StructType([
        StructField(f.name, BinaryType()) if f.name == text_col else f for f in df.schema]))


def unpacked(value: bytes | None) -> bytes:
    """The UTF-8 bytes of a packed text; null has none."""
    return b"" if value is None else zstandard.ZstdDecompressor().decompress(value)
