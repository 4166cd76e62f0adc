"""Jobs over the generic ``events`` table (user events with a JSON ``props``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.functions.timecols import whole_seconds
from quarry.operators.ordered import carry_last, gap_sessions
from quarry.sources import read_table

SESSION_GAP = 30 * 60_000_000


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "events")


def _day(ts: str) -> F.Column:
    """Day number of a TIMESTAMP_NTZ (no time zone involved)."""
    return F.unix_date(F.to_date(F.col(ts)))


def events_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly event counts, sums of the JSON property k and of value, by event type."""
    ev = _events(spark, root).where(F.col("ts").isNotNull())
    k = J.int_member(J.parse(F.col("props")), "k")
    return (ev.groupBy(F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz").alias("hour"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.sum(k).cast("bigint").alias("k_sum"),
                 F.sum(F.round(F.col("value") * 100, 0).cast("bigint")).alias("value_e2")))


EVENTS_HOURLY_SQL = """
SELECT date_trunc('hour', ts) AS hour, event_type, COUNT(*) AS events,
  CAST(SUM(CASE WHEN json_valid(props) AND json_type(CAST(props AS JSON)) = 'OBJECT'
                 AND json_type(CAST(props AS JSON), 'k') IN ('BIGINT', 'UBIGINT')
            THEN CAST(CAST(props AS JSON) ->> 'k' AS BIGINT) END) AS BIGINT) AS k_sum,
  CAST(SUM(CAST(round(value * 100) AS BIGINT)) AS BIGINT) AS value_e2
FROM events WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def sessionize(spark: SparkSession, root: str) -> DataFrame:
    """Split each user's events into sessions at gaps of more than 30 minutes."""
    ev = (_events(spark, root).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
          .select("event_id", "user_id", "ts").withColumn("__day", _day("ts")))
    return gap_sessions(ev, ["user_id"], "ts", "event_id", SESSION_GAP, "__day") \
        .select("event_id", "user_id", "ts", "session_index")


SESSIONIZE_SQL = """
WITH t AS (SELECT event_id, user_id, ts,
             epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts, event_id)
               AS gap
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT event_id, user_id, ts,
  CAST(SUM(CASE WHEN gap IS NULL OR gap > 1800000000 THEN 1 ELSE 0 END) OVER
       (PARTITION BY user_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS INTEGER) AS session_index
FROM t
"""


def asof_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase with the same user's latest click at or before it.

    An as-of join written as a carry-forward: clicks and purchases of a user
    are ordered by (ts, clicks first, event_id) and each purchase takes the
    last click seen so far.
    """
    ev = _events(spark, root).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    clicks = ev.where(F.col("event_type") == "click").select(
        "user_id", "ts", "event_id", F.lit(0).alias("kind"),
        F.struct(F.col("ts").alias("t"), F.col("event_id").alias("id")).alias("click"))
    buys = ev.where(F.col("event_type") == "purchase").select(
        "user_id", "ts", "event_id", F.lit(1).alias("kind"),
        F.lit(None).cast("struct<t: timestamp_ntz, id: bigint>").alias("click"))
    both = clicks.unionByName(buys).withColumn("__day", _day("ts"))
    looked_up = carry_last(both, ["user_id"], ["ts", "kind", "event_id"], "__day", "click",
                           "last_click")
    return (looked_up.where(F.col("kind") == 1)
            .select(F.col("event_id").alias("purchase_id"), "user_id",
                    F.col("ts").alias("purchase_ts"), F.col("last_click.id").alias("click_id"),
                    F.col("last_click.t").alias("click_ts"),
                    whole_seconds(F.col("last_click.t"), F.col("ts")).alias("gap_s")))


ASOF_ATTRIBUTION_SQL = """
WITH e AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT * FROM e WHERE event_type = 'purchase'),
c AS (SELECT * FROM e WHERE event_type = 'click')
SELECT p.event_id AS purchase_id, p.user_id, p.ts AS purchase_ts,
  (SELECT c.event_id FROM c WHERE c.user_id = p.user_id AND c.ts <= p.ts
   ORDER BY c.ts DESC, c.event_id DESC LIMIT 1) AS click_id,
  (SELECT c.ts FROM c WHERE c.user_id = p.user_id AND c.ts <= p.ts
   ORDER BY c.ts DESC, c.event_id DESC LIMIT 1) AS click_ts,
  CAST(floor((epoch_us(p.ts) - epoch_us((SELECT max(c.ts) FROM c WHERE c.user_id = p.user_id
       AND c.ts <= p.ts))) / 1000000) AS BIGINT) AS gap_s
FROM p
"""
