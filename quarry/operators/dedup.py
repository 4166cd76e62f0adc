"""Deduplication of redelivered records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the first under ``order`` (ties: any of the tied rows).

    Planned as a window ``row_number() = 1``; Spark adds a partial
    WindowGroupLimit before the shuffle, so each map task already drops the
    later copies it holds and only survivors cross the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
