"""First-arrival deduplication and ingest of event streams.

Each micro-batch is handled by ``foreachBatch``:

1. the batch keeps the first copy of every key it holds;
2. keys already written by earlier batches are removed with an anti join
   against the output table, reading only the date partitions a redelivery
   can still fall into (``horizon`` back from the batch's oldest row);
3. the survivors are written into partitions (date, batch id), replacing
   only those partitions.

Step 3 makes a replayed batch (after a failure or restart) rewrite exactly
what it wrote before, and the stream checkpoint records which files were
consumed, so a restart neither loses nor duplicates a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.app_events import CLEAN_COLUMNS, DEDUP_SQL, normalise, reject_reason
from quarry.operators.sizing import spread
from quarry.session import run_dir
from quarry.streaming.sources import table_stream

# columns of the raw app event log, in table order
APP_COLUMNS = [c for c in CLEAN_COLUMNS if c != "event_date"]
EVENT_COLUMNS = ["event_id", "ts", "user_id", "event_type", "value", "props"]


def _read_prior(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _write_partitions(df: DataFrame, path: str, batch_id: int, day: str = "part_date") -> None:
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(day, "batch").parquet(path))


def first_arrivals(batch: DataFrame, batch_id: int, out: str, key: str, order: list[Column],
                   time_col: str, horizon: str, date_of: Callable[[Column], Column],
                   day: str = "part_date") -> DataFrame:
    """Rows of ``batch`` whose ``key`` is new: first copy in the batch, not in ``out``.

    Rows of ``out`` older than ``horizon`` before the batch are not read, unless the batch
    has rows without a time, which can repeat any of them.
    """
    spark = batch.sparkSession
    w = Window.partitionBy(key).orderBy(*order)
    firsts = (batch.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
              .drop("__rn"))
    prior = _read_prior(spark, out)
    if prior is not None:
        oldest, untimed = batch.agg(F.min(time_col), F.count_if(F.col(time_col).isNull())).first()
        if oldest is not None or untimed:
            seen = prior.where(F.col("batch") < batch_id)
            if not untimed:
                recent = date_of(F.lit(oldest) - F.expr(f"INTERVAL {horizon}"))
                seen = seen.where((F.col(day) >= recent) | F.col(day).isNull())
            seen = seen.select(key)
            firsts = firsts.join(seen, key, "left_anti")
    return firsts


def _utc_date(c: Column) -> Column:
    from quarry.functions.timecols import utc_date
    return utc_date(c)


def app_first_arrivals_batch(out: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        new = first_arrivals(batch, batch_id, out, "event_id", [F.col("received_at")],
                             "received_at", "24 HOURS", _utc_date)
        _write_partitions(new.withColumn("part_date", _utc_date(F.col("received_at"))),
                          out, batch_id)
    return handle


def run_app_dedup(spark: SparkSession, source: str, base: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Run (or resume) the redelivery filter over the app event stream to the end of input."""
    stream = table_stream(spark, source, "app_events", max_files_per_trigger)
    (stream.writeStream.foreachBatch(app_first_arrivals_batch(f"{base}/events"))
     .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True)
     .start().awaitTermination())


def stream_app_dedup(spark: SparkSession, root: str) -> DataFrame:
    """First arrivals of every event of the app event log read as a stream."""
    base = run_dir(spark, "stream_app_dedup")
    run_app_dedup(spark, f"{root}/app_events.parquet", base)
    return spark.read.parquet(f"{base}/events").select(*APP_COLUMNS)


STREAM_APP_DEDUP_SQL = DEDUP_SQL + "SELECT * FROM ev"


def ingest_batch(out: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = spread(batch).withColumn("reason", reject_reason()) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        valid = tagged.where(F.col("reason").isNull()).drop("reason")
        new = first_arrivals(valid, batch_id, out, "event_id", [F.col("received_at")],
                             "received_at", "24 HOURS", _utc_date, "event_date")
        _write_partitions(normalise(new).select(*CLEAN_COLUMNS), out, batch_id, "event_date")
        _write_partitions(tagged.where(F.col("reason").isNotNull())
                          .withColumn("part_date", _utc_date(F.col("received_at"))),
                          quarantine, batch_id)
        tagged.unpersist()
    return handle


def run_ingest(spark: SparkSession, source: str, base: str,
               max_files_per_trigger: int | None = None) -> None:
    """Run (or resume) the streaming ingest into ``base``/events and ``base``/quarantine."""
    stream = table_stream(spark, source, "app_events", max_files_per_trigger)
    (stream.writeStream.foreachBatch(ingest_batch(f"{base}/events", f"{base}/quarantine"))
     .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True)
     .start().awaitTermination())


def stream_ingest_app_events(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the app event log as a stream into the clean, deduplicated event table."""
    base = run_dir(spark, "stream_ingest_app_events")
    run_ingest(spark, f"{root}/app_events.parquet", base)
    return spark.read.parquet(f"{base}/events").select(*CLEAN_COLUMNS)


def _ntz_date(c: Column) -> Column:
    return F.to_date(c)


def events_first_batch(out: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.withColumn("__pos", F.monotonically_increasing_id())
        new = first_arrivals(ordered, batch_id, out, "event_id", [F.col("__pos")], "ts",
                             "1 HOUR", _ntz_date).drop("__pos")
        _write_partitions(new.withColumn("part_date", F.to_date("ts")), out, batch_id)
    return handle


def run_events_dedup(spark: SparkSession, source: str, base: str,
                     max_files_per_trigger: int | None = None) -> None:
    stream = table_stream(spark, source, "events", max_files_per_trigger)
    (stream.writeStream.foreachBatch(events_first_batch(f"{base}/events"))
     .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True)
     .start().awaitTermination())


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Drop redelivered events from ``events`` read as a stream, keeping first copies."""
    base = run_dir(spark, "stream_dedup")
    run_events_dedup(spark, f"{root}/events.parquet", base)
    return spark.read.parquet(f"{base}/events").select(*EVENT_COLUMNS)
