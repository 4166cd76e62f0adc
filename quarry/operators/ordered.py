"""Order-dependent per-key computations that tolerate hot keys.

A window partitioned by a key sends all rows of the key to one task; one
device or account holding a large share of the rows would then dominate the
job. These operators partition by (key, bucket) instead, where ``bucket`` is
a coarse column that is non-decreasing in the row order (for example the day
of the timestamp). Work inside a bucket is a normal window; what crosses
buckets is carried by a small per-(key, bucket) summary table whose own
window runs over at most one row per bucket of a key.

A (key, bucket) group holding more than ``max_group_rows`` rows is split
further into equal slices of the range of its first order column, so even a
key with a third of all rows inside one bucket is spread over many tasks.
Only such hot groups are listed (at most ``rows / max_group_rows`` of them),
and that list is what gets broadcast; it is checkpointed into the shared
checkpoint folder (``spark.checkpoint.dir``) when one is set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType, TimestampType

# Rows a (key, bucket) group may hold before it is split into time slices.
DEFAULT_GROUP_ROWS = 2_000_000
# Upper bound on the slices of one group.
MAX_SPLITS = 1 << 20


def _shared(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``: the row-level window and the bucket summary both read it.

    Without this each branch would recompute (and re-shuffle) the input,
    because the branches prune different columns and Spark cannot reuse one
    exchange for both. Nothing stays in memory; without a checkpoint folder
    each branch computes the input again.
    """
    return df.checkpoint() if df.sparkSession.sparkContext.getCheckpointDir() else df


def _order_struct(order_cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order_cols])


def _as_long(df: DataFrame, c: str) -> Column:
    """``c`` as a BIGINT that preserves its order (microseconds for timestamps)."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, TimestampType):
        return F.unix_micros(F.col(c))
    if isinstance(dtype, TimestampNTZType):
        return F.unix_micros(F.col(c).cast("timestamp"))
    if isinstance(dtype, NumericType):
        return F.floor(F.col(c)).cast("bigint")
    raise TypeError(f"cannot split buckets on column {c} of type {dtype}")


def _split_hot(df: DataFrame, keys: Sequence[str], order_col: str, bucket: str,
               max_rows: int) -> DataFrame:
    """Add ``__bk`` = bucket * MAX_SPLITS + slice: groups over ``max_rows``
    rows get ``ceil(rows / max_rows)`` equal slices of their ``order_col``
    range, every other group slice 0. Slices rise with ``order_col``, so
    ``__bk`` is non-decreasing in the row order whenever ``bucket`` is.
    ``bucket`` must be an integer (such as a day number) small enough for
    the product to fit a BIGINT; ANSI arithmetic fails loudly otherwise."""
    t = _as_long(df, order_col)
    hot = (df.groupBy(*keys, bucket)
           .agg(F.count(F.lit(1)).alias("__n"), F.min(t).alias("__lo"), F.max(t).alias("__hi"))
           .where(F.col("__n") > max_rows)
           .select(*keys, bucket, "__lo", "__hi",
                   F.least(F.ceil(F.col("__n") / max_rows), F.lit(MAX_SPLITS)).cast("bigint")
                   .alias("__parts")))
    span = (F.col("__hi") - F.col("__lo") + 1).cast("double")
    part = F.floor((t - F.col("__lo")).cast("double") / span * F.col("__parts"))
    # At most rows / max_rows groups can exceed max_rows rows, so the list is
    # small; it is checkpointed (one pass over the persisted input) so that
    # every branch below reads it instead of re-aggregating the input. With
    # no checkpoint folder set, each branch aggregates it again.
    if df.sparkSession.sparkContext.getCheckpointDir():
        hot = hot.checkpoint(eager=True)
    return (df.join(F.broadcast(hot), [*keys, bucket], "left")
            .withColumn("__bk", F.col(bucket).cast("bigint") * F.lit(MAX_SPLITS)
                        + F.least(F.coalesce(part, F.lit(0)), F.lit(MAX_SPLITS - 1))
                        .cast("bigint"))
            .drop("__lo", "__hi", "__parts"))


def _prepare(df: DataFrame, keys: Sequence[str], order_col: str, bucket: str,
             max_rows: int | None) -> DataFrame:
    return _split_hot(_shared(df), keys, order_col, bucket,
                      DEFAULT_GROUP_ROWS if max_rows is None else max_rows)


def _previous(df: DataFrame, keys: list[str], order_cols: list[str], bucket: str,
              value_cols: list[str], prefix: str) -> DataFrame:
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order_cols)
    out = df
    for c in value_cols:
        out = out.withColumn(prefix + c, F.lag(c).over(in_bucket))
    out = out.withColumn("__first_in_bucket", F.row_number().over(in_bucket) == 1)

    last_of_bucket = (df.groupBy(*keys, bucket)
                      .agg(F.max_by(F.struct(*[F.col(c) for c in value_cols]),
                                    _order_struct(order_cols)).alias("__last")))
    prior = Window.partitionBy(*keys).orderBy(bucket)
    carried = last_of_bucket.select(*keys, bucket,
                                    F.lag("__last").over(prior).alias("__carry"))
    out = out.join(carried, [*keys, bucket], "left")
    for c in value_cols:
        out = out.withColumn(prefix + c, F.when(F.col("__first_in_bucket"),
                                                F.col(f"__carry.{c}"))
                             .otherwise(F.col(prefix + c)))
    return out.drop("__first_in_bucket", "__carry")


def with_previous(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], bucket: str,
                  value_cols: Sequence[str], prefix: str = "prev_",
                  max_group_rows: int | None = None) -> DataFrame:
    """Add ``prev_<col>`` holding ``col`` of the previous row of the same key.

    Rows are ordered by ``order_cols`` (ascending, which must be a total
    order within a key) and ``bucket`` must be non-decreasing in that order.
    The first row of a key gets nulls.
    """
    keys, order_cols, value_cols = list(keys), list(order_cols), list(value_cols)
    df = _prepare(df, keys, order_cols[0], bucket, max_group_rows)
    return _previous(df, keys, order_cols, "__bk", value_cols, prefix).drop("__bk")


def _running(df: DataFrame, keys: list[str], order_cols: list[str], bucket: str,
             value_col: str, out_col: str) -> DataFrame:
    # a range, not rows: repeated rows share one total, however a task orders them
    in_bucket = (Window.partitionBy(*keys, bucket).orderBy(*order_cols)
                 .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    out = df.withColumn("__local", F.sum(value_col).over(in_bucket))
    totals = df.groupBy(*keys, bucket).agg(F.sum(value_col).alias("__total"))
    prior = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, bucket,
                            F.coalesce(F.sum("__total").over(prior), F.lit(0)).alias("__offset"))
    return (out.join(offsets, [*keys, bucket], "left")
            .withColumn(out_col, F.col("__offset") + F.coalesce(F.col("__local"), F.lit(0)))
            .drop("__local", "__offset"))


def running_sum(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], bucket: str,
                value_col: str, out_col: str, max_group_rows: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over the key's rows up to this one and its ties."""
    keys, order_cols = list(keys), list(order_cols)
    df = _prepare(df, keys, order_cols[0], bucket, max_group_rows)
    return _running(df, keys, order_cols, "__bk", value_col, out_col).drop("__bk")


def gap_sessions(df: DataFrame, keys: Sequence[str], time_col: str, tiebreak_col: str,
                 gap_micros: int, bucket: str, out_col: str = "session_index",
                 max_group_rows: int | None = None) -> DataFrame:
    """Number each key's sessions 1, 2, ...; a gap above ``gap_micros`` starts a new one.

    Rows are ordered by (``time_col``, ``tiebreak_col``). A gap of exactly
    ``gap_micros`` continues the session. Both passes (previous row, then
    running count of session starts) share one persisted input and one
    bucket split.
    """
    keys, order_cols = list(keys), [time_col, tiebreak_col]
    df = _prepare(df, keys, time_col, bucket, max_group_rows)
    with_prev = _previous(df, keys, order_cols, "__bk", [time_col], "prev_")
    prev = F.col("prev_" + time_col)
    starts = with_prev.withColumn(
        "__start",
        F.when(prev.isNull() | (F.timestamp_diff("MICROSECOND", prev, F.col(time_col))
                                > F.lit(gap_micros)), 1).otherwise(0))
    return (_running(starts, keys, order_cols, "__bk", "__start", out_col)
            .withColumn(out_col, F.col(out_col).cast("int"))
            .drop("__start", "prev_" + time_col, "__bk"))


def carry_last(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], bucket: str,
               value_col: str, out_col: str, max_group_rows: int | None = None) -> DataFrame:
    """Add ``out_col``: the last non-null ``value_col`` of the key at or before each row."""
    keys, order_cols = list(keys), list(order_cols)
    df = _prepare(df, keys, order_cols[0], bucket, max_group_rows)
    b = "__bk"
    in_bucket = (Window.partitionBy(*keys, b).orderBy(*order_cols)
                 .rowsBetween(Window.unboundedPreceding, 0))
    out = df.withColumn("__local", F.last(value_col, ignorenulls=True).over(in_bucket))
    # one row per (key, bucket): the bucket's last non-null value, if any
    summary = (df.groupBy(*keys, b)
               .agg(F.max_by(F.when(F.col(value_col).isNotNull(), F.col(value_col)),
                             F.when(F.col(value_col).isNotNull(), _order_struct(order_cols)))
                    .alias("__last")))
    prior = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, b,
                             F.last("__last", ignorenulls=True).over(prior).alias("__carry"))
    return (out.join(summary, [*keys, b], "left")
            .withColumn(out_col, F.coalesce(F.col("__local"), F.col("__carry")))
            .drop("__local", "__carry", b))
