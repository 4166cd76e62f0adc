"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other (``<=>``).

    The result keeps one copy of each key column, taken from the left side
    (from the right side for rows only the right side has, in outer joins).
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    for k in keys:
        joined = joined.withColumn(k, F.coalesce(left[k], renamed[f"__r_{k}"])) \
            if how in ("full", "full_outer", "outer", "right", "right_outer") else joined
    return joined.drop(*[f"__r_{k}" for k in keys])
