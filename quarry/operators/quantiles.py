"""Exact order-statistic quantiles without gathering a group into one task.

For a group of n values, the q-quantile here is the value at 1-based position
ceil(q * n) of the ascending order (a value present in the data).

The values are first reduced to a histogram of distinct values, then to
counts per fixed-width bucket. A prefix sum over the (few) buckets of each
group locates the bucket holding each target position, and only that bucket's
histogram rows are ranked. Work per task is bounded by buckets per group and
distinct values per bucket, not by the group size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import join_null_safe


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                      probs: Mapping[str, float], bucket_width: float,
                      count_name: str = "n") -> DataFrame:
    """One row per group: ``count_name`` (non-null values) and one column per quantile."""
    g = list(group_cols)
    values = df.where(F.col(value_col).isNotNull())
    hist = (values.groupBy(*g, F.col(value_col).alias("v"))
            .agg(F.count(F.lit(1)).alias("c"))
            .withColumn("b", F.floor(F.col("v") / F.lit(bucket_width)).cast("bigint")))
    buckets = hist.groupBy(*g, "b").agg(F.sum("c").alias("bc"))
    by_group = Window.partitionBy(*g)
    ordered = by_group.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (buckets
               .withColumn("before", F.coalesce(F.sum("bc").over(ordered), F.lit(0)))
               .withColumn("n", F.sum("bc").over(by_group)))
    # one target row per (group, quantile): the bucket holding position ceil(q * n)
    targets = buckets.select(
        *g, "b", "before", "bc", "n",
        F.explode(F.array(*[F.struct(F.lit(name).alias("q"), F.lit(p).alias("p"))
                            for name, p in probs.items()])).alias("t"))
    targets = (targets
               .withColumn("pos", F.greatest(F.ceil(F.col("t.p") * F.col("n")), F.lit(1)))
               .where((F.col("pos") > F.col("before"))
                      & (F.col("pos") <= F.col("before") + F.col("bc")))
               .select(*g, "b", "n", F.col("t.q").alias("q"),
                       (F.col("pos") - F.col("before")).alias("local_pos")))
    in_bucket = Window.partitionBy(*g, "b", "q").orderBy("v").rowsBetween(
        Window.unboundedPreceding, 0)
    picked = (join_null_safe(hist, targets, [*g, "b"])
              .withColumn("cum", F.sum("c").over(in_bucket))
              .where((F.col("cum") >= F.col("local_pos"))
                     & (F.col("cum") - F.col("c") < F.col("local_pos")))
              .select(*g, "n", "q", "v"))
    result = picked.groupBy(*g).agg(
        *[F.max(F.when(F.col("q") == name, F.col("v"))).alias(name) for name in probs])
    counts = buckets.groupBy(*g).agg(F.sum("bc").alias(count_name))
    return join_null_safe(counts, result, g, "left").select(
        *g, F.col(count_name).cast("bigint"), *[F.col(q) for q in probs])
