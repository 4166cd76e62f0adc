"""Profiles: one wide row per account, and one row per column of any table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType

from quarry.functions.timecols import utc_date
from quarry.plans.accounts import MERGE_ACCOUNT_UPDATES_SQL, changes, merge_changes
from quarry.plans.app_events import DAY_SQL, DEDUP_SQL, deduped
from quarry.plans.payments import PAYMENTS_LEDGER_SQL, ledger
from quarry.session import run_dir
from quarry.sources import read_table
from quarry.sources.tables import SCHEMAS

_EVENT_COUNTS = ["events", "devices", "active_days"]
_MONEY = {"orders": 0, "charged_usd": 0.0, "refunded_usd": 0.0, "unconverted": 0}


def account_activity(events: DataFrame) -> DataFrame:
    """Counts per account. Events are first counted per device, day and platform, of which even
    the busiest account has few."""
    small = (events.where("account_id IS NOT NULL")
             .groupBy("account_id", "device_id", "platform", utc_date(F.col("received_at")).alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.max("received_at").alias("last_at")).checkpoint())
    platforms = small.groupBy("account_id", "platform").agg(F.sum("n").alias("n"))
    main = platforms.groupBy("account_id").agg(
        F.min_by("platform", F.struct(-F.col("n"), "platform")).alias("main_platform"))
    return small.groupBy("account_id").agg(
        F.sum("n").alias("events"), F.count_distinct("device_id").alias("devices"),
        F.count_distinct("day").alias("active_days"), F.max("last_at").alias("last_seen_at")).join(main, "account_id")


def account_money(payments: DataFrame) -> DataFrame:
    """Orders and US dollars charged and refunded per account, from the ledger's successful payments."""
    ok, charge = payments.where("status = 'succeeded'"), F.col("kind") == "charge"
    orders = (ok.where(charge).select("account_id", "order_ref").distinct()
              .groupBy("account_id").agg(F.count("order_ref").alias("orders")))
    sums = ok.groupBy("account_id").agg(
        F.sum(F.when(charge, F.col("amount_usd"))).alias("charged_usd"),
        F.sum(F.when(F.col("kind") == "refund", F.col("amount_usd"))).alias("refunded_usd"),
        F.count_if(F.col("amount_usd").isNull()).alias("unconverted"))
    return sums.join(orders, "account_id", "left")


def account_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Write one row per current account with its activity, orders and money; return the table."""
    accounts = merge_changes(read_table(spark, root, "accounts"), changes(spark, root))
    events = deduped(spark, root, "account_id", "device_id", "platform")
    profiles = (accounts.select("account_id", "created_at", "plan", "country")
                .join(account_activity(events), "account_id", "left")
                .join(account_money(ledger(spark, root)), "account_id", "left")
                .fillna(0, _EVENT_COUNTS).fillna(_MONEY))
    folder = run_dir(spark, "account_profiles")
    profiles.select("account_id", "created_at", "plan", "country", *_EVENT_COUNTS, "last_seen_at", "main_platform",
                    *_MONEY).write.parquet(folder)
    return spark.read.parquet(folder)


ACCOUNT_PROFILES_SQL = DEDUP_SQL + f""",
ledger AS ({PAYMENTS_LEDGER_SQL}), merged AS ({MERGE_ACCOUNT_UPDATES_SQL}),
e AS (SELECT account_id, COUNT(*) AS events, COUNT(DISTINCT device_id) AS devices,
        COUNT(DISTINCT {DAY_SQL}) AS active_days, max(received_at) AS last_seen_at FROM ev GROUP BY 1),
m AS (SELECT account_id, platform AS main_platform FROM ev GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY COUNT(*) DESC, platform) = 1),
p AS (SELECT account_id, COUNT(DISTINCT order_ref) FILTER (WHERE kind = 'charge') AS orders,
        sum(amount_usd) FILTER (WHERE kind = 'charge') AS charged_usd,
        sum(amount_usd) FILTER (WHERE kind = 'refund') AS refunded_usd,
        COUNT(*) FILTER (WHERE amount_usd IS NULL) AS unconverted
      FROM ledger WHERE status = 'succeeded' GROUP BY 1)
SELECT account_id, created_at, plan, country, coalesce(events, 0) AS events, coalesce(devices, 0) AS devices,
  coalesce(active_days, 0) AS active_days, last_seen_at, main_platform, coalesce(orders, 0) AS orders,
  coalesce(charged_usd, 0) AS charged_usd, coalesce(refunded_usd, 0) AS refunded_usd,
  coalesce(unconverted, 0) AS unconverted
FROM merged LEFT JOIN e USING (account_id) LEFT JOIN m USING (account_id) LEFT JOIN p USING (account_id)
"""


def profile_columns(df: DataFrame, name: str, registers_log2: int = 14) -> DataFrame:
    """One row per column of ``df``: nulls, distinct values, and extremes or greatest length, whichever
    its type has. One pass computes all. Distinct values are estimated from a sketch of hashes, with a
    standard error of about 0.8 % for 2^14 registers."""
    profiles = []
    for field in df.schema:
        c, kind = F.col(f"`{field.name}`"), field.dataType
        number, time = isinstance(kind, NumericType), isinstance(kind, DateType | TimestampType | TimestampNTZType)

        def extreme(of, has: bool, to: str, c: Column = c) -> Column:
            return (of(c) if has else F.lit(None)).cast(to)

        hashes = F.when(c.isNotNull(), F.xxhash64(c))
        distinct = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashes, registers_log2)), F.lit(0))
        profiles.append(F.struct(
            F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("rows"),
            F.count_if(c.isNull()).alias("nulls"), distinct.alias("distinct_values"),
            extreme(F.min, number, "double").alias("smallest"), extreme(F.max, number, "double").alias("largest"),
            extreme(F.min, time, "timestamp").alias("earliest"), extreme(F.max, time, "timestamp").alias("latest"),
            extreme(lambda x: F.max(F.char_length(x)), isinstance(kind, StringType), "bigint").alias("max_chars")))
    return (df.agg(F.array(*profiles).alias("profiles"))
            .select(F.lit(name).alias("table_name"), F.explode("profiles").alias("profile"))
            .select("table_name", "profile.*"))


def table_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of all columns of all tables."""
    first, *others = (profile_columns(read_table(spark, root, name), name) for name in SCHEMAS)
    for profile in others:
        first = first.unionByName(profile)
    return first
