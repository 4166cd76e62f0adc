"""A table of each account's activity per day, kept up to date load by load.

The events of one arrival day are loaded at a time. New ones are stored by arrival day,
also added up per account, device and day of the event, and only the days that they touch
are computed anew from these sums. A load replaces what it wrote before, so it can be
repeated at any time, also after it broke off.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.timecols import utc_date
from quarry.operators.dedup import keep_first
from quarry.plans.app_events import DAY_SQL, DEDUP_SQL, NAME_SQL, event_name, raw_events
from quarry.session import run_dir

ARRIVALS = ("event_id BIGINT, received_at TIMESTAMP, event_time TIMESTAMP, device_id STRING, account_id BIGINT, "
            "event_name STRING, arrived DATE")
LOADED = ("event_id BIGINT, account_id BIGINT, event_time TIMESTAMP, is_purchase BOOLEAN, device_id STRING, "
          "day DATE, arrived DATE")
DEVICE_DAYS = ("account_id BIGINT, day DATE, device_id STRING, events BIGINT, purchases BIGINT, first_at TIMESTAMP, "
               "last_at TIMESTAMP, late_events BIGINT, arrived DATE")
ACCOUNT_DAYS = ("account_id BIGINT, events BIGINT, purchases BIGINT, devices BIGINT, first_at TIMESTAMP, "
                "last_at TIMESTAMP, late_events BIGINT, updated_on DATE, day DATE")
COLUMNS = ["account_id", "day", "events", "purchases", "devices", "first_at", "last_at", "late_events", "updated_on"]


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty if nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _replace(df: DataFrame, path: str, partition: str) -> None:
    """Write ``df`` in place of the partitions that it has rows for."""
    (df.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def load_arrival_day(events: DataFrame, arrived: date, base: str) -> None:
    """Load the ``events`` received on the UTC day ``arrived`` into the table at ``base``/account_days.

    Copies of events that arrived on an earlier day are left out. Where ids rise with time,
    the search for them reads only those files whose ids overlap with the new ones.
    """
    spark = events.sparkSession
    today = events.where(utc_date(F.col("received_at")) == F.lit(arrived))
    lo, hi = today.agg(F.min("event_id"), F.max("event_id")).first()
    earlier = (_stored(spark, f"{base}/loaded", LOADED)
               .where((F.col("arrived") < F.lit(arrived)) & F.col("event_id").between(F.lit(lo), F.lit(hi))))
    # the many earlier ids are looked up among those of one day, and needn't be sorted for it
    known = earlier.select("event_id").join(today.select("event_id").hint("shuffle_hash"), "event_id", "left_semi")
    new = keep_first(today, ["event_id"], ["received_at"]).join(known, "event_id", "left_anti").select(
        "event_id", "account_id", "event_time", F.coalesce(event_name() == "purchase", F.lit(False)).alias("is_purchase"),
        "device_id", utc_date(F.col("event_time")).alias("day"), F.lit(arrived).alias("arrived"))
    _replace(new, f"{base}/loaded", "arrived")
    loaded = _stored(spark, f"{base}/loaded", LOADED).where(F.col("arrived") == F.lit(arrived))
    _replace(_device_days(loaded), f"{base}/device_days", "arrived")
    sums = _stored(spark, f"{base}/device_days", DEVICE_DAYS)
    days = [row["day"] for row in sums.where(F.col("arrived") == F.lit(arrived)).select("day").distinct().collect()]
    if days:
        _replace(_account_days(sums.where(F.col("day").isin(days))), f"{base}/account_days", "day")


def _device_days(loaded: DataFrame) -> DataFrame:
    """Sums of one load per account, day and device."""
    return loaded.where("account_id IS NOT NULL AND day IS NOT NULL").groupBy(
        "account_id", "day", "device_id", "arrived").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("is_purchase").alias("purchases"),
        F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at"),
        F.count_if(F.col("arrived") > F.col("day")).alias("late_events"))


def _account_days(sums: DataFrame) -> DataFrame:
    """One row per account and day. Devices are counted in two steps, so that an account with
    many of them is added up in several tasks."""
    added = [F.sum(c).alias(c) for c in ("events", "purchases", "late_events")]
    span = [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]
    devices = sums.groupBy("account_id", "day", "device_id").agg(*added, *span, F.max("arrived").alias("updated_on"))
    return devices.groupBy("account_id", "day").agg(
        *added, *span, F.count("device_id").alias("devices"), F.max("updated_on").alias("updated_on"))


def read_account_days(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, f"{base}/account_days", ACCOUNT_DAYS).select(*COLUMNS)


def account_days_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Load every arrival day of the event log in turn, and return the final table.

    The log is first dealt into one folder per arrival day, so that a load reads its own day only.
    """
    base = run_dir(spark, "account_days")
    log = raw_events(spark, root).withColumn("arrived", utc_date(F.col("received_at"))).where("arrived IS NOT NULL")
    _replace(log.select("event_id", "received_at", "event_time", "device_id", "account_id", "event_name", "arrived"),
             f"{base}/arrivals", "arrived")
    arrivals = _stored(spark, f"{base}/arrivals", ARRIVALS)
    for row in arrivals.select("arrived").distinct().orderBy("arrived").collect():
        load_arrival_day(arrivals.where(F.col("arrived") == F.lit(row["arrived"])), row["arrived"], base)
    return read_account_days(spark, base)


ACCOUNT_DAYS_SQL = DEDUP_SQL + f""",
e AS (SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS day, {DAY_SQL} AS arrived FROM ev
      WHERE account_id IS NOT NULL AND event_time IS NOT NULL)
SELECT account_id, day, COUNT(*) AS events, COUNT(*) FILTER (WHERE {NAME_SQL} = 'purchase') AS purchases,
  COUNT(DISTINCT device_id) AS devices, min(event_time) AS first_at, max(event_time) AS last_at,
  COUNT(*) FILTER (WHERE arrived > day) AS late_events, max(arrived) AS updated_on
FROM e GROUP BY 1, 2
"""
