"""Engagement jobs over the event log: attribution, active accounts, funnels,
cohorts and search terms. All work on first deliveries of each event."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.timecols import iso_week_monday, utc_date
from quarry.functions.urls import query_param
from quarry.operators.ordered import carry_last
from quarry.plans.app_events import DEDUP_SQL, NAME_SQL, day_bucket, deduped, event_name
from quarry.sources import read_table

DAY = 86_400_000_000


def campaign_attribution(spark: SparkSession, root: str, lookback_days: int = 7) -> DataFrame:
    """Credit each purchase to the utm_source of the device's latest tagged visit.

    A purchase takes the same device's latest touch (an event whose URL has a
    non-empty utm_source) at or before it and at most ``lookback_days``
    earlier; ties go to the larger event_id. Purchases without one are
    'direct'. The lookup is an as-of join written as a carry-forward over the
    device's events, bucketed by day so a busy device spreads over many tasks.
    """
    ev = (deduped(spark, root, "device_id", "account_id", "event_time", "event_name", "page_url")
          .where(F.col("event_time").isNotNull()))
    source = query_param(F.col("page_url"), "utm_source")
    touches = ev.where(source.isNotNull()).select(
        "device_id", "event_time", "event_id", F.lit(0).alias("kind"),
        F.struct(F.col("event_time").alias("t"), source.alias("source")).alias("touch"),
        F.lit(None).cast("bigint").alias("account_id"))
    purchases = ev.where(event_name() == "purchase").select(
        "device_id", "event_time", "event_id", F.lit(1).alias("kind"),
        F.lit(None).cast("struct<t: timestamp, source: string>").alias("touch"), "account_id")
    both = touches.unionByName(purchases).withColumn("__day", day_bucket("event_time"))
    looked_up = carry_last(both, ["device_id"], ["event_time", "kind", "event_id"], "__day",
                           "touch", "last_touch")
    credited = (looked_up.where(F.col("kind") == 1)
                .withColumn("source", F.when(
                    F.timestamp_diff("MICROSECOND", F.col("last_touch.t"), F.col("event_time"))
                    <= lookback_days * DAY, F.col("last_touch.source")).otherwise("direct")))
    return credited.groupBy("source").agg(F.count(F.lit(1)).alias("purchases"),
                                          F.count_distinct("account_id").alias("accounts"))


CAMPAIGN_ATTRIBUTION_SQL = f"""
{DEDUP_SQL},
v AS (SELECT * FROM ev WHERE event_time IS NOT NULL),
t AS (SELECT device_id, event_time AS tt, event_id AS tid,
             regexp_extract(page_url, '[?&]utm_source=([^&#]+)', 1) AS src
      FROM v WHERE regexp_extract(page_url, '[?&]utm_source=([^&#]+)', 1) <> ''),
p AS (SELECT * FROM v WHERE {NAME_SQL} = 'purchase'),
m AS (SELECT p.event_id, p.account_id,
             arg_max(t.src, (t.tt, t.tid)) AS src
      FROM p LEFT JOIN t ON t.device_id = p.device_id AND t.tt <= p.event_time
                          AND t.tt >= p.event_time - INTERVAL 7 DAY
      GROUP BY 1, 2)
SELECT coalesce(src, 'direct') AS source, COUNT(*) AS purchases,
       COUNT(DISTINCT account_id) AS accounts
FROM m GROUP BY 1
"""


def daily_active_accounts(spark: SparkSession, root: str, first_day: str = "2026-03-01",
                          last_day: str = "2026-03-31") -> DataFrame:
    """Daily, 7-day and 30-day distinct active accounts for every day in a range.

    Each distinct (account, active day) covers the following days until the
    account's next active day or the end of the window, whichever is first.
    Turning those spans into +1/-1 marks per day and summing them gives
    distinct counts without exploding each activity over 30 days.
    """
    lo = F.to_date(F.lit(first_day))
    hi = F.to_date(F.lit(last_day))
    ev = deduped(spark, root, "account_id", "event_time").where(
        F.col("account_id").isNotNull() & F.col("event_time").isNotNull())
    days = (ev.select("account_id", utc_date(F.col("event_time")).alias("d"))
            .where((F.col("d") >= F.date_sub(lo, 29)) & (F.col("d") <= hi)).distinct())
    nxt = F.lead("d").over(Window.partitionBy("account_id").orderBy("d"))
    spans = days.withColumn("next_d", nxt)

    def marks(width: int, name: str) -> DataFrame:
        end = F.date_add(F.col("d"), width)
        stop = F.when(F.col("next_d").isNull() | (F.col("next_d") > end), end) \
            .otherwise(F.col("next_d"))
        return spans.select(F.explode(F.array(
            F.struct(F.col("d").alias("day"), F.lit(1).alias("delta")),
            F.struct(stop.alias("day"), F.lit(-1).alias("delta")))).alias("m")) \
            .select("m.day", F.col("m.delta").alias(name))

    deltas = (marks(1, "dau").unionByName(marks(7, "wau"), allowMissingColumns=True)
              .unionByName(marks(30, "mau"), allowMissingColumns=True)
              .groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c)
                                    for c in ("dau", "wau", "mau")]))
    # the calendar has one row per day of the window plus the 29 days before it
    calendar = (spark.range(1).select(F.explode(F.sequence(F.date_sub(lo, 29), hi)).alias("day")))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = calendar.join(deltas, "day", "left").select(
        "day", *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(running).cast("bigint").alias(c)
                 for c in ("dau", "wau", "mau")])
    return filled.where(F.col("day") >= lo)


DAILY_ACTIVE_ACCOUNTS_SQL = f"""
{DEDUP_SQL},
a AS (SELECT DISTINCT account_id, CAST(timezone('UTC', event_time) AS DATE) AS d FROM ev
      WHERE account_id IS NOT NULL AND event_time IS NOT NULL),
cal AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2026-03-01', DATE '2026-04-01',
                                                      INTERVAL 1 DAY))
SELECT day,
  (SELECT COUNT(DISTINCT account_id) FROM a WHERE d = day) AS dau,
  (SELECT COUNT(DISTINCT account_id) FROM a WHERE d BETWEEN day - 6 AND day) AS wau,
  (SELECT COUNT(DISTINCT account_id) FROM a WHERE d BETWEEN day - 29 AND day) AS mau
FROM cal
"""


def funnel_conversion(spark: SparkSession, root: str, horizon_hours: int = 24) -> DataFrame:
    """Daily funnel of signed-in accounts: page view, cart, checkout, purchase.

    The funnel of an (account, day) starts at its first page view that day;
    each later step is the earliest matching event at or after the previous
    step and within ``horizon_hours`` of the start. An event can only belong
    to the funnels starting on its own day or the day before, so candidate
    events join the starts on exactly those two days: at most two rows per
    event, whatever the account's activity.
    """
    horizon = horizon_hours * 3_600_000_000
    ev = (deduped(spark, root, "account_id", "event_time", "event_name")
          .where(F.col("account_id").isNotNull() & F.col("event_time").isNotNull())
          .withColumn("name", event_name()))
    starts = (ev.where(F.col("name") == "page_view")
              .groupBy("account_id", utc_date(F.col("event_time")).alias("day"))
              .agg(F.min("event_time").alias("start")))
    steps = ev.where(F.col("name").isin("add_to_cart", "checkout_start", "purchase"))
    d = utc_date(F.col("event_time"))
    cands = (steps.select("account_id", "event_time", "name",
                          F.explode(F.array(d, F.date_sub(d, 1))).alias("day"))
             .join(starts, ["account_id", "day"])
             .where((F.col("event_time") >= F.col("start"))
                    & (F.timestamp_diff("MICROSECOND", F.col("start"), F.col("event_time"))
                       <= horizon)))

    def next_step(prev: DataFrame, prev_col: str, name: str, out: str) -> DataFrame:
        before = prev.select("account_id", "day", F.col(prev_col).alias("__prev"))
        return (cands.where(F.col("name") == name).join(before, ["account_id", "day"])
                .where(F.col("event_time") >= F.col("__prev"))
                .groupBy("account_id", "day").agg(F.min("event_time").alias(out)))

    carted = next_step(starts, "start", "add_to_cart", "t2")
    checked = next_step(carted, "t2", "checkout_start", "t3")
    bought = next_step(checked, "t3", "purchase", "t4")

    def per_day(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("day").agg(F.count(F.lit(1)).alias(name))

    return (per_day(starts, "entered").join(per_day(carted, "carted"), "day", "left")
            .join(per_day(checked, "checked_out"), "day", "left")
            .join(per_day(bought, "purchased"), "day", "left")
            .select("day", "entered",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("carted", "checked_out", "purchased")]))


FUNNEL_CONVERSION_SQL = f"""
{DEDUP_SQL},
v AS (SELECT account_id, event_time AS t, {NAME_SQL} AS name FROM ev
      WHERE account_id IS NOT NULL AND event_time IS NOT NULL),
s AS (SELECT account_id, CAST(timezone('UTC', t) AS DATE) AS day, min(t) AS s1 FROM v
      WHERE name = 'page_view' GROUP BY 1, 2),
s2 AS (SELECT s.*, (SELECT min(t) FROM v WHERE v.account_id = s.account_id
        AND name = 'add_to_cart' AND t >= s1 AND t <= s1 + INTERVAL 24 HOUR) AS t2 FROM s),
s3 AS (SELECT s2.*, (SELECT min(t) FROM v WHERE v.account_id = s2.account_id
        AND name = 'checkout_start' AND t >= t2 AND t <= s1 + INTERVAL 24 HOUR) AS t3 FROM s2),
s4 AS (SELECT s3.*, (SELECT min(t) FROM v WHERE v.account_id = s3.account_id
        AND name = 'purchase' AND t >= t3 AND t <= s1 + INTERVAL 24 HOUR) AS t4 FROM s3)
SELECT day, COUNT(*) AS entered, COUNT(t2) AS carted, COUNT(t3) AS checked_out,
       COUNT(t4) AS purchased
FROM s4 GROUP BY day
"""


def retention_cohorts(spark: SparkSession, root: str, first_week: str = "2026-02-23",
                      last_week: str = "2026-03-30", max_weeks_after: int = 4) -> DataFrame:
    """Weekly signup cohorts and the share of each active in each following week."""
    lo, hi = F.to_date(F.lit(first_week)), F.to_date(F.lit(last_week))
    cohorts = (read_table(spark, root, "accounts").select(
        "account_id", iso_week_monday(utc_date(F.col("created_at"))).alias("cohort_week"))
        .where(F.col("cohort_week").between(lo, hi)).dropDuplicates(["account_id"]))
    active = (deduped(spark, root, "account_id", "event_time")
              .where(F.col("account_id").isNotNull() & F.col("event_time").isNotNull())
              .select("account_id",
                      iso_week_monday(utc_date(F.col("event_time"))).alias("week"))
              .distinct())
    weeks_after = (F.datediff(F.col("week"), F.col("cohort_week")) / 7).cast("int")
    hits = (active.join(cohorts, "account_id")
            .withColumn("weeks_after", weeks_after)
            .where(F.col("weeks_after").between(0, max_weeks_after) & (F.col("week") <= hi))
            .groupBy("cohort_week", "weeks_after").agg(F.count(F.lit(1)).alias("active")))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = (sizes.select("cohort_week", "cohort_size",
                         F.explode(F.sequence(F.lit(0), F.lit(max_weeks_after)))
                         .alias("weeks_after"))
            .where(F.date_add(F.col("cohort_week"), F.col("weeks_after") * 7) <= hi))
    return (grid.join(hits, ["cohort_week", "weeks_after"], "left")
            .select("cohort_week", F.col("weeks_after").cast("int"), "cohort_size",
                    F.coalesce("active", F.lit(0)).cast("bigint").alias("active"))
            .withColumn("retention", F.col("active") / F.col("cohort_size")))


RETENTION_COHORTS_SQL = f"""
{DEDUP_SQL},
c AS (SELECT account_id, CAST(date_trunc('week', CAST(timezone('UTC', created_at) AS DATE))
             AS DATE) AS cohort_week FROM accounts),
c2 AS (SELECT * FROM c WHERE cohort_week BETWEEN DATE '2026-02-23' AND DATE '2026-03-30'),
a AS (SELECT DISTINCT account_id, CAST(date_trunc('week', CAST(timezone('UTC', event_time)
             AS DATE)) AS DATE) AS week FROM ev
      WHERE account_id IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT cohort_week, COUNT(*) AS cohort_size, CAST(unnest(range(0, 5)) AS INTEGER) AS weeks_after
      FROM c2 GROUP BY 1)
SELECT g.cohort_week, CAST(weeks_after AS INTEGER) AS weeks_after, cohort_size,
  (SELECT COUNT(*) FROM c2 JOIN a USING (account_id) WHERE c2.cohort_week = g.cohort_week
     AND a.week = g.cohort_week + 7 * weeks_after) AS active,
  (SELECT COUNT(*) FROM c2 JOIN a USING (account_id) WHERE c2.cohort_week = g.cohort_week
     AND a.week = g.cohort_week + 7 * weeks_after) / cohort_size AS retention
FROM g WHERE g.cohort_week + 7 * weeks_after <= DATE '2026-03-30'
"""


def normalise_terms(s: pd.Series) -> pd.Series:
    """NFC, Unicode lower case, white space collapsed and stripped ('' when nothing left)."""
    return s.map(lambda t: None if t is None else
                 " ".join(unicodedata.normalize("NFC", t).lower().split()))


def top_search_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent normalised search terms (ties: term in code-point order)."""
    ev = deduped(spark, root, "event_name", "search_term", "device_id",
                 where=(event_name() == "search") & F.col("search_term").isNotNull())
    terms = (ev.select(F.pandas_udf(normalise_terms, "string")(F.col("search_term")).alias("term"),
                     "device_id")
             .where(F.col("term") != ""))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("searches"),
                                       F.count_distinct("device_id").alias("devices"))
    top = counts.orderBy(F.col("searches").desc(), F.col("term").asc()).limit(k)
    # at most k rows remain: numbering them in one partition is free
    return top.select(F.row_number().over(Window.orderBy(F.col("searches").desc(),
                                                         F.col("term").asc()))
                      .cast("int").alias("rank"), "term", "searches", "devices")
