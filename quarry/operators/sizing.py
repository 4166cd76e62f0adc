"""Spreading of few large files over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when it has fewer partitions than cores.

    Costly per-row work (tokenising, hashing, regexes) on a scan of a few
    large files would otherwise run in a handful of tasks. Inputs already
    split into enough partitions are returned unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
