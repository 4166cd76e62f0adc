"""Jobs over the shop app's client event log (``app_events``).

The log is redelivered at least once for a few percent of events: copies share
``event_id`` and differ in a later ``received_at``. Unless a job says
otherwise, it works on the first-received copy of each event
(:func:`first_deliveries`). One monitoring account and its devices send a
large share of all rows, so per-device ordered work goes through the
bucketed operators of :mod:`quarry.operators.ordered`, and per-account
joins pre-aggregate the log to one row per account first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.functions.text import norm_name
from quarry.functions.timecols import MICROS_PER_DAY, floor_div, utc_date, whole_seconds
from quarry.functions.urls import query_param, url_path
from quarry.operators.dedup import keep_first
from quarry.operators.ordered import gap_sessions, with_previous
from quarry.operators.quantiles import exact_percentiles
from quarry.operators.sizing import spread
from quarry.operators.topk import top_k_per_group
from quarry.session import run_dir
from quarry.sources.versions import commit_version, live_version, new_version, table_home
from quarry.sources import read_table

# Event names the app emits (after trimming and lower-casing).
EVENT_NAMES = ["page_view", "app_open", "search", "add_to_cart", "checkout_start", "login",
               "logout", "error", "share", "purchase", "signup"]
EVENT_NAMES_SQL = ", ".join(f"'{n}'" for n in EVENT_NAMES)

MINUTE = 60_000_000
HOUR = 60 * MINUTE

# DuckDB: first-received copy of every event, and helpers used by the SQL oracles.
DEDUP_SQL = """
WITH ev AS (SELECT * FROM app_events
            QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)
"""
NAME_SQL = "lower(trim(event_name))"
DAY_SQL = "CAST(timezone('UTC', received_at) AS DATE)"


def raw_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_events")


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the earliest received_at."""
    return keep_first(events, ["event_id"], [F.col("received_at").asc()])


def deduped(spark: SparkSession, root: str, *cols: str,
            where: Column | None = None) -> DataFrame:
    """First deliveries of the event log, projected to ``cols`` (+ event_id, received_at).

    ``where``, a condition that few events meet, is applied before anything but ids
    and times is shuffled. As later copies can differ, a row that meets it counts
    only if no copy of its event came earlier.
    """
    keep = list(dict.fromkeys(["event_id", "received_at", *cols]))
    events = raw_events(spark, root).select(*keep)
    return first_deliveries(events) if where is None else first_among(events, events.where(where))


def first_among(events: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``chosen``, a part of ``events``, that are their event's first delivery."""
    first = events.groupBy("event_id").agg(F.min("received_at").alias("__first"))
    return first_deliveries(chosen.join(first, "event_id").where("received_at <= __first").drop("__first"))


def event_name(c: str = "event_name"):
    return norm_name(F.col(c))


def day_bucket(ts: str) -> F.Column:
    """Day number of a timestamp: the bucket for skew-tolerant per-device windows."""
    return floor_div(F.unix_micros(F.col(ts)), MICROS_PER_DAY)


# ---------------------------------------------------------------- ingest ---

def reject_reason() -> F.Column:
    """Why the ingest quarantines a raw row, or null for a valid row."""
    name = event_name()
    bad_name = name.isNull() | ~name.isin(EVENT_NAMES)
    bad_payload = F.col("payload").isNotNull() & ~J.is_json_object_text(F.col("payload"))
    return F.when(bad_name, "bad_name").when(bad_payload, "bad_payload")


CLEAN_COLUMNS = ["event_id", "received_at", "event_time", "device_id", "account_id",
                 "event_name", "platform", "app_version", "page_url", "referrer", "search_term",
                 "order_ref", "amount_minor", "currency", "payload", "geo", "flags", "event_date"]


def normalise(raw: DataFrame) -> DataFrame:
    """Apply the clean-table column rules to raw rows (no filtering or dedup)."""
    return (raw.withColumn("event_name", event_name())
            .withColumn("currency", F.upper(F.col("currency")))
            .withColumn("event_date", utc_date(F.col("received_at"))))


def quarantined(raw: DataFrame) -> DataFrame:
    """Rejected rows (every copy) with their reason and arrival day."""
    return (raw.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())
            .withColumn("event_date", utc_date(F.col("received_at"))))


def by_day_files(df: DataFrame) -> DataFrame:
    """Group rows by ``event_date`` for a day-partitioned write, without one
    task per day: the rebalance lets adaptive execution split a large day
    into several tasks (files) of the advisory size and merge small days."""
    return df.hint("rebalance", "event_date")


def write_ingest(raw: DataFrame, table_dir: str) -> tuple[str, str]:
    """Write the clean table and the quarantine below ``table_dir``.

    Both are partitioned by ``event_date`` and written with dynamic partition
    overwrite: a rerun over the same input replaces the partitions it
    produced instead of appending a second copy. One pass checks the rows and
    writes both tables: rejected rows, of which all copies stay, each count as an
    event of their own.
    """
    checked = spread(raw).withColumn("reason", reject_reason())
    rejected = F.col("reason").isNotNull()
    firsts = keep_first(checked.withColumn("own", F.when(rejected, F.monotonically_increasing_id())),
                        ["event_id", "own"], ["received_at"])
    raw_values = {f"raw_{c}": F.col(c) for c in ("event_name", "currency")}
    both = normalise(firsts.withColumns(raw_values)).withColumns(
        {c: F.when(rejected, F.col(f"raw_{c}")).otherwise(F.col(c)) for c in ("event_name", "currency")})
    (both.withColumn("part", F.when(rejected, "quarantine").otherwise("events"))
     .select(*CLEAN_COLUMNS, "reason", "part").hint("rebalance", "part", "event_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("part", "event_date").parquet(table_dir))
    return f"{table_dir}/part=events", f"{table_dir}/part=quarantine"


def read_clean(spark: SparkSession, events_path: str) -> DataFrame:
    return spark.read.parquet(events_path).select(*CLEAN_COLUMNS)


def ingest_app_events(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the raw log into a clean, deduplicated table partitioned by arrival day.

    The clean table and the quarantine are a new version of one table per input
    folder; it becomes the live one once both are complete, so a rerun replaces
    what an earlier run published. Returns the live clean table.
    """
    table_dir = table_home(spark, "ingest_app_events", root)
    version = new_version()
    write_ingest(raw_events(spark, root), f"{table_dir}/{version}")
    commit_version(spark, table_dir, version)
    return read_clean(spark, f"{live_version(spark, table_dir)}/part=events")


INGEST_APP_EVENTS_SQL = f"""
WITH v AS (SELECT * FROM app_events
           WHERE {NAME_SQL} IN ({EVENT_NAMES_SQL})
             AND (payload IS NULL OR json_type(try_cast(payload AS JSON)) = 'OBJECT')
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)
SELECT event_id, received_at, event_time, device_id, account_id, {NAME_SQL} AS event_name,
       platform, app_version, page_url, referrer, search_term, order_ref, amount_minor,
       upper(currency) AS currency, payload, geo, flags, {DAY_SQL} AS event_date
FROM v
"""


def event_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rows the ingest quarantines, by arrival day and reason (every copy counts)."""
    return (quarantined(raw_events(spark, root).select("event_id", "received_at", "event_name",
                                                       "payload"))
            .groupBy("event_date", "reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("events")))


EVENT_REJECTS_SQL = f"""
WITH r AS (SELECT event_id, {DAY_SQL} AS event_date,
  CASE WHEN {NAME_SQL} IS NULL OR {NAME_SQL} NOT IN ({EVENT_NAMES_SQL}) THEN 'bad_name'
       WHEN payload IS NOT NULL AND coalesce(json_type(try_cast(payload AS JSON)) <> 'OBJECT', true)
         THEN 'bad_payload' END AS reason
  FROM app_events)
SELECT event_date, reason, COUNT(*) AS rows, COUNT(DISTINCT event_id) AS events
FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
"""

# ------------------------------------------------------------- erasure ---

ERASED_COLUMNS = ["event_id", "received_at", "event_time", "event_name", "account_id",
                  "device_id", "page_url", "search_term", "geo_country"]


def erased_accounts(updates: DataFrame) -> DataFrame:
    """Accounts whose latest change (highest change_id) is a delete."""
    return (updates.groupBy("account_id")
            .agg(F.max_by("op", "change_id").alias("last_op"),
                 F.max_by("changed_at", "change_id").alias("deleted_at"))
            .where(F.col("last_op") == "d").select("account_id", "deleted_at"))


def erasable_events(raw: DataFrame) -> DataFrame:
    """The event table the erasure job maintains: first deliveries, personal columns."""
    return (first_deliveries(raw.select("event_id", "received_at", "event_time", "event_name",
                                        "account_id", "device_id", "page_url", "search_term",
                                        "geo"))
            .select("event_id", "received_at", "event_time", event_name().alias("event_name"),
                    "account_id", "device_id", "page_url", "search_term",
                    F.col("geo.country").alias("geo_country"),
                    utc_date(F.col("received_at")).alias("event_date")))


def erase(events: DataFrame, erased: DataFrame) -> DataFrame:
    """Null the personal columns of events of ``erased`` accounts."""
    hit = erased.select(F.col("account_id").alias("__erased_id"), F.lit(True).alias("__erase"))
    j = events.join(hit, events.account_id == hit.__erased_id, "left")
    e = F.coalesce(F.col("__erase"), F.lit(False))
    return j.select(
        "event_id", "received_at", "event_time", "event_name",
        F.when(e, F.lit(None).cast("bigint")).otherwise(F.col("account_id")).alias("account_id"),
        F.when(e, F.lit("erased")).otherwise(F.col("device_id")).alias("device_id"),
        F.when(e, F.lit(None).cast("string")).otherwise(F.col("page_url")).alias("page_url"),
        F.when(e, F.lit(None).cast("string")).otherwise(F.col("search_term"))
        .alias("search_term"),
        F.when(e, F.lit(None).cast("string")).otherwise(F.col("geo_country"))
        .alias("geo_country"),
        *[c for c in events.columns if c == "event_date"])


def apply_erasure(spark: SparkSession, table_path: str, updates: DataFrame,
                  log_path: str) -> DataFrame:
    """Erase deleted accounts from the event table at ``table_path`` in place.

    Only the ``event_date`` partitions that hold events of erased accounts
    are rewritten (dynamic partition overwrite); each erased account_id is
    appended to the erasure log at ``log_path`` with the time of erasure.
    The rewritten partitions are first staged next to the table so that the
    overwrite never reads the files it replaces.
    """
    erased = erased_accounts(updates)
    table = spark.read.parquet(table_path)
    affected_days = (table.join(erased.select("account_id"), "account_id", "left_semi")
                     .select("event_date").distinct())
    affected_days = affected_days.checkpoint(eager=True)
    if affected_days.isEmpty():
        erased.select("account_id", F.current_timestamp().alias("erased_at")) \
            .write.mode("append").parquet(log_path)
        return spark.read.parquet(table_path)
    staged = f"{table_path}.__staged"
    (erase(table.join(affected_days, "event_date", "left_semi"), erased)
     .write.mode("overwrite").partitionBy("event_date").parquet(staged))
    (spark.read.parquet(staged).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date")
     .parquet(table_path))
    (erased.select("account_id", F.current_timestamp().alias("erased_at"))
     .write.mode("append").parquet(log_path))
    return spark.read.parquet(table_path)


def erase_deleted_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Build the event table, erase accounts deleted in the change feed, return it."""
    base = run_dir(spark, "erase_deleted_accounts")
    table_path = f"{base}/events"
    (erasable_events(raw_events(spark, root)).transform(by_day_files).write.mode("overwrite")
     .partitionBy("event_date").parquet(table_path))
    updates = keep_first(read_table(spark, root, "account_updates"), ["change_id"],
                         [F.col("change_id")])
    return apply_erasure(spark, table_path, updates, f"{base}/erasure_log") \
        .select(*ERASED_COLUMNS)


ERASE_DELETED_ACCOUNTS_SQL = f"""
{DEDUP_SQL},
u AS (SELECT DISTINCT * FROM account_updates),
gone AS (SELECT account_id FROM u GROUP BY account_id HAVING arg_max(op, change_id) = 'd')
SELECT event_id, received_at, event_time, {NAME_SQL} AS event_name,
  CASE WHEN g.account_id IS NULL THEN ev.account_id END AS account_id,
  CASE WHEN g.account_id IS NULL THEN device_id ELSE 'erased' END AS device_id,
  CASE WHEN g.account_id IS NULL THEN page_url END AS page_url,
  CASE WHEN g.account_id IS NULL THEN search_term END AS search_term,
  CASE WHEN g.account_id IS NULL THEN geo.country END AS geo_country
FROM ev LEFT JOIN gone g ON ev.account_id = g.account_id
"""

# ------------------------------------------------------------- payload ---


def latency_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Daily client latency median, p95 and maximum per platform (from the payload)."""
    # the number is taken out of the payload before the log is shuffled
    ms = J.int_member(J.parse(F.col("payload")), "latency_ms")
    timed = raw_events(spark, root).select("event_id", "received_at", "platform", ms.alias("ms"))
    lat = first_deliveries(timed).where(F.col("ms").isNotNull()).select(
        utc_date(F.col("received_at")).alias("day"), "platform", "ms")
    q = exact_percentiles(lat, ["day", "platform"], "ms", {"median_ms": 0.5, "p95_ms": 0.95},
                          bucket_width=100.0, count_name="samples")
    mx = lat.groupBy("day", "platform").agg(F.max("ms").alias("max_ms"))
    from quarry.operators.joins import join_null_safe
    return join_null_safe(q, mx, ["day", "platform"]).select(
        "day", "platform", "samples", F.col("median_ms").cast("bigint"),
        F.col("p95_ms").cast("bigint"), F.col("max_ms").cast("bigint"))


LATENCY_BY_PLATFORM_SQL = f"""
{DEDUP_SQL},
l AS (SELECT {DAY_SQL} AS day, platform, CAST(payload AS JSON) ->> 'latency_ms' AS s,
             json_type(CAST(payload AS JSON), 'latency_ms') AS t
      FROM ev WHERE payload IS NOT NULL AND json_valid(payload)
        AND json_type(CAST(payload AS JSON)) = 'OBJECT'),
v AS (SELECT day, platform, CAST(s AS BIGINT) AS ms FROM l WHERE t IN ('BIGINT', 'UBIGINT')),
r AS (SELECT *, row_number() OVER (PARTITION BY day, platform ORDER BY ms) AS pos,
             COUNT(*) OVER (PARTITION BY day, platform) AS n FROM v)
SELECT day, platform, max(n) AS samples,
  max(ms) FILTER (WHERE pos = CAST(ceil(n * 0.5) AS BIGINT)) AS median_ms,
  max(ms) FILTER (WHERE pos = CAST(ceil(n * 0.95) AS BIGINT)) AS p95_ms,
  max(ms) AS max_ms
FROM r GROUP BY 1, 2
"""


def error_code() -> F.Column:
    v = J.parse(F.col("payload"))
    return (F.when(~J.is_object(v), "unparsable")
            .otherwise(F.coalesce(J.string_member(v, "code"), F.lit("none"))))


def error_codes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily error events by error code (from the JSON payload) and platform."""
    ev = deduped(spark, root, "event_name", "platform", "payload", "device_id",
                 where=event_name() == "error")
    return (ev.groupBy(utc_date(F.col("received_at")).alias("day"), error_code().alias("code"),
                     "platform")
            .agg(F.count(F.lit(1)).alias("errors"), F.count_distinct("device_id").alias("devices")))


ERROR_CODES_DAILY_SQL = f"""
{DEDUP_SQL},
e AS (SELECT *, CASE WHEN payload IS NULL OR NOT json_valid(payload)
                       OR json_type(CAST(payload AS JSON)) <> 'OBJECT' THEN 'unparsable'
                     WHEN json_type(CAST(payload AS JSON), 'code') = 'VARCHAR'
                       THEN CAST(payload AS JSON) ->> 'code'
                     ELSE 'none' END AS code
      FROM ev WHERE {NAME_SQL} = 'error')
SELECT {DAY_SQL} AS day, code, platform, COUNT(*) AS errors, COUNT(DISTINCT device_id) AS devices
FROM e GROUP BY 1, 2, 3
"""


def feature_flag_usage(spark: SparkSession, root: str) -> DataFrame:
    """Events, devices and accounts carrying each client feature flag."""
    ev = deduped(spark, root, "flags", "device_id", "account_id").where(
        F.col("flags").isNotNull())
    total = ev.agg(F.count(F.lit(1)).alias("total")).withColumn("__one", F.lit(1))
    per_flag = (ev.select("device_id", "account_id",
                          F.explode(F.array_distinct(F.filter("flags", lambda x: x.isNotNull())))
                          .alias("flag"))
                .groupBy("flag")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.count_distinct("device_id").alias("devices"),
                     F.count_distinct("account_id").alias("accounts"))
                .withColumn("__one", F.lit(1)))
    # the totals side is a single row
    return (per_flag.join(F.broadcast(total), "__one")
            .select("flag", "events", "devices", "accounts",
                    (F.col("events") / F.col("total")).alias("share")))


FEATURE_FLAG_USAGE_SQL = f"""
{DEDUP_SQL},
f AS (SELECT * FROM ev WHERE flags IS NOT NULL),
x AS (SELECT DISTINCT event_id, device_id, account_id, unnest(flags) AS flag FROM f)
SELECT flag, COUNT(*) AS events, COUNT(DISTINCT device_id) AS devices,
       COUNT(DISTINCT account_id) AS accounts,
       COUNT(*) / (SELECT COUNT(*) FROM f) AS share
FROM x WHERE flag IS NOT NULL GROUP BY flag
"""

def app_version_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Daily events and devices per app version and platform, with each
    version's share of the devices that reported any version on that
    platform and day (web events carry no version and are left out).

    Both distinct counts start from the same first deliveries; Spark
    de-duplicates (group, device) map-side before each shuffle, so a busy
    device costs one row per group, not one per event.
    """
    ev = deduped(spark, root, "platform", "app_version", "device_id")
    v = ev.where(F.col("app_version").isNotNull()).select(
        utc_date(F.col("received_at")).alias("day"), "platform", "app_version", "device_id")
    per_version = v.groupBy("day", "platform", "app_version").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("device_id").alias("devices"))
    per_platform = v.groupBy("day", "platform").agg(
        F.count_distinct("device_id").alias("platform_devices"))
    return (per_version.join(per_platform, ["day", "platform"])
            .select("day", "platform", "app_version", "events", "devices", "platform_devices",
                    (F.col("devices") / F.col("platform_devices")).alias("share")))


APP_VERSION_ADOPTION_SQL = f"""
{DEDUP_SQL},
v AS (SELECT {DAY_SQL} AS day, platform, app_version, device_id FROM ev
      WHERE app_version IS NOT NULL),
t AS (SELECT day, platform, COUNT(DISTINCT device_id) AS platform_devices FROM v GROUP BY 1, 2)
SELECT v.day, v.platform, app_version, COUNT(*) AS events,
       COUNT(DISTINCT device_id) AS devices, max(platform_devices) AS platform_devices,
       COUNT(DISTINCT device_id) / max(platform_devices) AS share
FROM v JOIN t ON v.day = t.day AND v.platform = t.platform
GROUP BY 1, 2, 3
"""

# ------------------------------------------------------------- activity ---


def activity_by_plan_country(spark: SparkSession, root: str) -> DataFrame:
    """Events, accounts and purchases per account plan and country.

    The log is first reduced to one row per account, so the join with the
    account table moves one row per account however skewed the log is.
    """
    ev = deduped(spark, root, "account_id", "event_name").where(F.col("account_id").isNotNull())
    per_account = (ev.groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("events"),
                        F.count_if(event_name() == "purchase").alias("purchases")))
    accounts = read_table(spark, root, "accounts").select(
        "account_id", F.lower(F.trim("plan")).alias("plan"),
        F.upper(F.trim("country")).alias("country")).dropDuplicates(["account_id"])
    return (per_account.join(accounts, "account_id", "left")
            .groupBy(F.coalesce("plan", F.lit("unknown")).alias("plan"),
                     F.coalesce("country", F.lit("unknown")).alias("country"))
            .agg(F.sum("events").cast("bigint").alias("events"),
                 F.count(F.lit(1)).alias("accounts"),
                 F.sum("purchases").cast("bigint").alias("purchases")))


ACTIVITY_BY_PLAN_COUNTRY_SQL = f"""
{DEDUP_SQL}
SELECT coalesce(lower(trim(a.plan)), 'unknown') AS plan,
       coalesce(upper(trim(a.country)), 'unknown') AS country,
       COUNT(*) AS events, COUNT(DISTINCT ev.account_id) AS accounts,
       COUNT(*) FILTER (WHERE {NAME_SQL} = 'purchase') AS purchases
FROM ev LEFT JOIN accounts a ON ev.account_id = a.account_id
WHERE ev.account_id IS NOT NULL GROUP BY 1, 2
"""


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: late events and events with bad client clocks."""
    ev = deduped(spark, root, "event_time")
    lag = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at"))
    ancient = F.col("event_time") < F.lit("2000-01-01 00:00:00").cast("timestamp")
    future = F.timestamp_diff("MICROSECOND", F.col("received_at"), F.col("event_time")) > 5 * MINUTE
    sane = F.col("event_time").isNotNull() & ~ancient & ~future
    return (ev.groupBy(utc_date(F.col("received_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("event_time").isNull()).alias("null_time"),
                 F.count_if(ancient).alias("ancient"),
                 F.count_if(future).alias("future"),
                 F.count_if(~ancient & (lag > HOUR)).alias("late_1h"),
                 F.count_if(~ancient & (lag > 24 * HOUR)).alias("late_1d"),
                 F.max(F.when(sane, floor_div(lag, 1_000_000))).alias("max_lag_s")))


LATE_ARRIVAL_REPORT_SQL = f"""
{DEDUP_SQL},
l AS (SELECT *, epoch_us(received_at) - epoch_us(event_time) AS lag,
             event_time < TIMESTAMPTZ '2000-01-01 00:00:00+00' AS ancient,
             epoch_us(event_time) - epoch_us(received_at) > 300000000 AS future FROM ev)
SELECT {DAY_SQL} AS day, COUNT(*) AS events,
  COUNT(*) FILTER (WHERE event_time IS NULL) AS null_time,
  COUNT(*) FILTER (WHERE ancient) AS ancient,
  COUNT(*) FILTER (WHERE future) AS future,
  COUNT(*) FILTER (WHERE NOT ancient AND lag > 3600000000) AS late_1h,
  COUNT(*) FILTER (WHERE NOT ancient AND lag > 86400000000) AS late_1d,
  CAST(max(floor(lag / 1000000)) FILTER (WHERE event_time IS NOT NULL AND NOT ancient
       AND NOT future) AS BIGINT) AS max_lag_s
FROM l GROUP BY 1
"""


def approx_distinct_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Daily distinct devices and accounts (HyperLogLog++, relative SD ``rsd``).

    events is exact. Every row counts; repeated rows cannot change a distinct count.
    Events are counted apart from the rest: an exact distinct count groups by event first,
    and each of these groups would carry the sketches of both estimates.
    """
    days = raw_events(spark, root).groupBy(utc_date(F.col("received_at")).alias("day"))
    estimates = days.agg(F.approx_count_distinct("device_id", rsd).alias("devices"),
                         F.approx_count_distinct("account_id", rsd).alias("accounts"))
    exact = days.agg(F.count_distinct("event_id").alias("events"))
    return (estimates.unionByName(exact, allowMissingColumns=True).groupBy("day")
            .agg(*(F.max(c).alias(c) for c in ("devices", "accounts", "events"))))


# --------------------------------------------------------------- paths ---


def page_views(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    ev = deduped(spark, root, "event_name", "page_url", *cols,
                 where=(event_name() == "page_view") & F.col("page_url").isNotNull())
    return ev.withColumn("path", url_path(F.col("page_url")))


def top_paths_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed page paths of each arrival day."""
    pv = page_views(spark, root, "device_id")
    per_path = (pv.groupBy(utc_date(F.col("received_at")).alias("day"), "path")
                .agg(F.count(F.lit(1)).alias("views"),
                     F.count_distinct("device_id").alias("devices")))
    return top_k_per_group(per_path, ["day"], [F.col("views").desc(), F.col("path").asc()], k) \
        .select("day", "rank", "path", "views", "devices")


PATH_SQL = """CASE WHEN p = '' THEN '/' WHEN length(p) > 1 AND p LIKE '%/'
                   THEN left(p, length(p) - 1) ELSE p END"""
RAW_PATH_SQL = r"regexp_extract(page_url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1)"

TOP_PATHS_DAILY_SQL = f"""
{DEDUP_SQL},
pv AS (SELECT {DAY_SQL} AS day, device_id, {RAW_PATH_SQL} AS p FROM ev
       WHERE {NAME_SQL} = 'page_view' AND page_url IS NOT NULL),
c AS (SELECT day, {PATH_SQL} AS path, COUNT(*) AS views, COUNT(DISTINCT device_id) AS devices
      FROM pv GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY views DESC, path) AS INTEGER)
             AS rank FROM c)
SELECT day, rank, path, views, devices FROM r WHERE rank <= 10
"""


def approx_top_paths(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Heavy-hitter paths of the month: every path with at least ``support`` of page views.

    Counts are exact (a distributed hash aggregation with map-side combine);
    only paths at or above the threshold are reported.
    """
    pv = page_views(spark, root)
    per_path = pv.groupBy("path").agg(F.count(F.lit(1)).alias("views_est"))
    total = pv.agg(F.count(F.lit(1)).alias("n")).withColumn("__one", F.lit(1))
    return (per_path.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
            .where(F.col("views_est") >= F.lit(support) * F.col("n"))
            .select("path", "views_est"))


APPROX_TOP_PATHS_SQL = f"""
{DEDUP_SQL},
pv AS (SELECT {RAW_PATH_SQL} AS p FROM ev WHERE {NAME_SQL} = 'page_view' AND page_url IS NOT NULL),
c AS (SELECT {PATH_SQL} AS path, COUNT(*) AS views_est FROM pv GROUP BY 1)
SELECT path, views_est FROM c WHERE views_est >= 0.01 * (SELECT COUNT(*) FROM pv)
"""

# ------------------------------------------------------------- sessions ---

SESSION_GAP = 30 * MINUTE


def sessionized(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """First deliveries with an event_time, numbered into per-device sessions."""
    ev = deduped(spark, root, "device_id", "event_time", *cols).where(
        F.col("event_time").isNotNull())
    ev = ev.withColumn("__day", day_bucket("event_time"))
    return gap_sessions(ev, ["device_id"], "event_time", "event_id", SESSION_GAP, "__day") \
        .drop("__day")


def sessionize_app_events(spark: SparkSession, root: str) -> DataFrame:
    """Assign every event to a device session (idle gap above 30 minutes splits)."""
    s = sessionized(spark, root)
    return s.select("event_id", "device_id", "session_index",
                    F.concat_ws("-", "device_id", F.col("session_index").cast("string"))
                    .alias("session_id"))


SESSIONS_SQL = f"""
{DEDUP_SQL},
t AS (SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER
             (PARTITION BY device_id ORDER BY event_time, event_id) AS gap
      FROM ev WHERE event_time IS NOT NULL),
s AS (SELECT *, CAST(SUM(CASE WHEN gap IS NULL OR gap > 1800000000 THEN 1 ELSE 0 END) OVER
             (PARTITION BY device_id ORDER BY event_time, event_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_index
      FROM t)
"""

SESSIONIZE_APP_EVENTS_SQL = SESSIONS_SQL + """
SELECT event_id, device_id, session_index, device_id || '-' || session_index AS session_id FROM s
"""


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per device session: span, counts, account and purchase flag."""
    s = sessionized(spark, root, "event_name", "account_id")
    name = event_name()
    return (s.groupBy("device_id", "session_index")
            .agg(F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(name == "page_view").alias("page_views"),
                 F.min("account_id").alias("account_id"),
                 F.coalesce(F.max(name == "purchase"), F.lit(False)).alias("purchased"))
            .select("device_id", "session_index", "started_at", "ended_at",
                    whole_seconds(F.col("started_at"), F.col("ended_at")).alias("duration_s"),
                    "events", "page_views", "account_id", "purchased"))


SESSION_SUMMARY_SQL = SESSIONS_SQL + f"""
SELECT device_id, session_index, min(event_time) AS started_at, max(event_time) AS ended_at,
  CAST(floor((epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1000000) AS BIGINT)
    AS duration_s,
  COUNT(*) AS events, COUNT(*) FILTER (WHERE {NAME_SQL} = 'page_view') AS page_views,
  min(account_id) AS account_id, coalesce(bool_or({NAME_SQL} = 'purchase'), false) AS purchased
FROM s GROUP BY 1, 2
"""


def search_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per day of session start: device sessions, sessions with a search, and
    search sessions with a purchase after their first search, with the rate.

    Sessions come from the hot-key-tolerant session numbering; each session
    is then reduced to its start and the positions (event_time, event_id) of
    its first search and last purchase, so the daily totals are a small
    aggregate over one row per session.
    """
    return daily_search_conversion(sessionized(spark, root, "event_name"))


def daily_search_conversion(s: DataFrame) -> DataFrame:
    """The daily totals of :func:`search_conversion` from session-numbered
    events (device_id, session_index, event_time, event_id, event_name)."""
    name, pos = event_name(), F.struct("event_time", "event_id")
    per = (s.groupBy("device_id", "session_index")
           .agg(F.min("event_time").alias("started_at"),
                F.min(F.when(name == "search", pos)).alias("first_search"),
                F.max(F.when(name == "purchase", pos)).alias("last_purchase")))
    searched = F.col("first_search").isNotNull()
    converted = searched & F.coalesce(F.col("last_purchase") > F.col("first_search"),
                                      F.lit(False))
    return (per.groupBy(utc_date(F.col("started_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(searched).alias("search_sessions"),
                 F.count_if(converted).alias("converted_sessions"))
            .withColumn("conversion_rate",
                        F.when(F.col("search_sessions") > 0,
                               F.col("converted_sessions") / F.col("search_sessions"))))


SEARCH_CONVERSION_SQL = SESSIONS_SQL + f""",
p AS (SELECT *, row_number() OVER (PARTITION BY device_id, session_index
                                   ORDER BY event_time, event_id) AS pos FROM s),
g AS (SELECT device_id, session_index, min(event_time) AS st,
             min(pos) FILTER (WHERE {NAME_SQL} = 'search') AS fs,
             max(pos) FILTER (WHERE {NAME_SQL} = 'purchase') AS lp
      FROM p GROUP BY 1, 2)
SELECT CAST(timezone('UTC', st) AS DATE) AS day, COUNT(*) AS sessions,
       COUNT(fs) AS search_sessions,
       COUNT(*) FILTER (WHERE lp > fs) AS converted_sessions,
       CASE WHEN COUNT(fs) > 0 THEN (COUNT(*) FILTER (WHERE lp > fs)) / COUNT(fs) END
         AS conversion_rate
FROM g GROUP BY 1
"""


def event_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often one event type directly follows another on a device within 30 minutes."""
    ev = (deduped(spark, root, "device_id", "event_time", "event_name")
          .where(F.col("event_time").isNotNull() & event_name().isin(EVENT_NAMES))
          .withColumn("name", event_name())
          .withColumn("__day", day_bucket("event_time")))
    pairs = with_previous(ev, ["device_id"], ["event_time", "event_id"], "__day",
                          ["event_time", "name"])
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_event_time"), F.col("event_time"))
    counts = (pairs.where(F.col("prev_name").isNotNull() & (gap <= SESSION_GAP))
              .groupBy(F.col("prev_name").alias("from_event"), F.col("name").alias("to_event"))
              .agg(F.count(F.lit(1)).alias("transitions")))
    # at most 11 x 11 rows remain, so the per-source total is a tiny window
    from pyspark.sql import Window
    return counts.withColumn(
        "share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_event")))


EVENT_TRANSITIONS_SQL = f"""
{DEDUP_SQL},
v AS (SELECT device_id, event_time, event_id, {NAME_SQL} AS name FROM ev
      WHERE event_time IS NOT NULL AND {NAME_SQL} IN ({EVENT_NAMES_SQL})),
p AS (SELECT name, lag(name) OVER w AS prev_name,
             epoch_us(event_time) - lag(epoch_us(event_time)) OVER w AS gap
      FROM v WINDOW w AS (PARTITION BY device_id ORDER BY event_time, event_id)),
c AS (SELECT prev_name AS from_event, name AS to_event, COUNT(*) AS transitions FROM p
      WHERE prev_name IS NOT NULL AND gap <= 1800000000 GROUP BY 1, 2)
SELECT *, transitions / SUM(transitions) OVER (PARTITION BY from_event) AS share FROM c
"""


def signup_activation(spark: SparkSession, root: str) -> DataFrame:
    """What each new account did in the 10 minutes after its first signup event."""
    ev = (deduped(spark, root, "account_id", "event_time", "event_name")
          .where(F.col("account_id").isNotNull() & F.col("event_time").isNotNull())
          .withColumn("name", event_name()))
    signups = (ev.where(F.col("name") == "signup").groupBy("account_id")
               .agg(F.min("event_time").alias("signup_at")))
    window = (ev.where(~F.col("name").eqNullSafe("signup")).join(signups, "account_id")
              .where((F.col("event_time") >= F.col("signup_at"))
                     & (F.col("event_time")
                        <= F.col("signup_at") + F.expr("INTERVAL 10 MINUTES"))))
    acts = (window.groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("events_10m"),
                 F.max(F.col("name") == "search").alias("searched"),
                 F.max(F.col("name") == "add_to_cart").alias("carted"),
                 F.min_by("name", F.struct("event_time", "event_id")).alias("first_event")))
    return (signups.join(acts, "account_id", "left")
            .select("account_id", "signup_at",
                    F.coalesce("events_10m", F.lit(0)).cast("bigint").alias("events_10m"),
                    F.coalesce("searched", F.lit(False)).alias("searched"),
                    F.coalesce("carted", F.lit(False)).alias("carted"), "first_event"))


SIGNUP_ACTIVATION_SQL = f"""
{DEDUP_SQL},
v AS (SELECT account_id, event_time, event_id, {NAME_SQL} AS name FROM ev
      WHERE account_id IS NOT NULL AND event_time IS NOT NULL),
s AS (SELECT account_id, min(event_time) AS signup_at FROM v WHERE name = 'signup' GROUP BY 1),
w AS (SELECT v.* , s.signup_at FROM v JOIN s USING (account_id)
      WHERE name IS DISTINCT FROM 'signup' AND event_time >= signup_at
        AND event_time <= signup_at + INTERVAL 10 MINUTE)
SELECT s.account_id, s.signup_at, COUNT(w.event_id) AS events_10m,
  coalesce(bool_or(w.name = 'search'), false) AS searched,
  coalesce(bool_or(w.name = 'add_to_cart'), false) AS carted,
  arg_min(w.name, (w.event_time, w.event_id)) AS first_event
FROM s LEFT JOIN w USING (account_id) GROUP BY 1, 2
"""
