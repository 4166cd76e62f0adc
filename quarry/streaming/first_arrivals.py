"""First arrivals of redelivered events, kept by a stateful operator.

Ids seen within the last day are state, dealt over buckets by a hash of the id. A
bucket reads its ids once for each micro-batch, compares all its new rows with them
at once, and forgets those that no copy can follow any more.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

# Buckets of ids: many enough that one holds no more than some megabytes.
BUCKETS = 64
# Rows may arrive this much out of order.
DELAY = "10 minutes"

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which custom stateful operators need."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


class _FirstArrivals(StatefulProcessor):
    """Passes on the earliest row of every id that the bucket has not seen within ``horizon``."""

    def __init__(self, columns: list[str], horizon: pd.Timedelta):
        self.columns, self.horizon = columns, horizon

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "ids BINARY, times BINARY")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows), ignore_index=True).sort_values(["received_at", "event_id"], kind="stable")
        new = new.drop_duplicates("event_id")
        before = self.seen.get()
        ids, times = (np.frombuffer(b, np.int64) for b in before) if before else (np.zeros(0, np.int64),) * 2
        new = new[~new["event_id"].isin(ids)]
        ids = np.concatenate([ids, new["event_id"].to_numpy(np.int64)])
        times = np.concatenate([times, new["received_at"].astype("datetime64[us]").astype(np.int64)])
        kept = times >= times.max(initial=0) - self.horizon // pd.Timedelta("1us")
        self.seen.update((ids[kept].tobytes(), times[kept].tobytes()))
        yield new[self.columns]

    def close(self) -> None:
        pass


def first_arrivals(events: DataFrame, horizon: str = "24 hours") -> DataFrame:
    """The earliest-received row of every event_id of a stream with event_id and received_at.

    Later copies have to arrive within ``horizon``. Only rows with both columns count.
    The result keeps received_at as the stream's event time.
    """
    # clock ticks have no event_id: they have to reach the watermark, which a condition on the time ensures
    real = F.when(F.col("received_at").isNotNull(), F.col("event_id")).isNotNull()
    rows = (events.withWatermark("received_at", DELAY).where(real)
            .withColumn("bucket", F.pmod(F.xxhash64("event_id"), F.lit(BUCKETS)).cast("int")))
    return rows.groupBy("bucket").transformWithStateInPandas(
        _FirstArrivals(events.columns, pd.Timedelta(horizon)), events.schema, "Append", "EventTime",
        eventTimeColumnName="received_at")
