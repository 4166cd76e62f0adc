"""Account store jobs: applying the change feed, type-2 history, identity and
referral graphs, shared e-mail addresses."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws
from quarry.operators.graph import bipartite_min_label, pointer_roots
from quarry.session import run_dir
from quarry.sources import read_table
from quarry.sources.versions import publish, read_published, table_home

VALUE_COLUMNS = ["email", "display_name", "plan", "country", "marketing_opt_in"]
MERGED_COLUMNS = ["account_id", "created_at", *VALUE_COLUMNS, "referred_by", "last_change_id",
                  "updated_at"]


def changes(spark: SparkSession, root: str) -> DataFrame:
    """The change feed with repeated deliveries (same change_id) removed."""
    return read_table(spark, root, "account_updates").dropDuplicates(["change_id"])


def merge_changes(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply a change feed to an account table (upserts and deletes).

    ``snapshot`` has the account columns, and optionally ``last_change_id``
    from an earlier merge: changes at or below it are already applied and are
    skipped, which makes re-applying a feed a no-op.
    """
    snap = snapshot
    if "last_change_id" not in snap.columns:
        snap = (snap.withColumn("last_change_id", F.lit(None).cast("bigint"))
                .withColumn("updated_at", F.lit(None).cast("timestamp")))
    snap = snap.select(*MERGED_COLUMNS).withColumn("__in_snapshot", F.lit(True))
    pending = (feed.join(snap.select("account_id", F.col("last_change_id").alias("__applied")),
                         "account_id", "left")
               .where(F.col("__applied").isNull() | (F.col("change_id") > F.col("__applied")))
               .drop("__applied"))
    is_upsert = F.col("op").isin("c", "u")
    summary = (pending.groupBy("account_id")
               .agg(F.max_by(F.struct("op", "change_id", "changed_at", *VALUE_COLUMNS),
                             "change_id").alias("last"),
                    F.max(F.when(F.col("op") == "d", F.col("change_id"))).alias("last_delete")))
    first_upsert = (pending.join(summary.select("account_id", "last_delete"), "account_id")
                    .where(is_upsert & (F.col("last_delete").isNull()
                                        | (F.col("change_id") > F.col("last_delete"))))
                    .groupBy("account_id")
                    .agg(F.min_by("changed_at", "change_id").alias("recreated_at")))
    summary = summary.join(first_upsert, "account_id", "left")
    j = snap.join(summary, "account_id", "full_outer")
    deleted = F.col("last_delete").isNotNull()
    has_change = F.col("last").isNotNull()
    kept_snapshot = F.col("__in_snapshot").isNotNull() & ~deleted
    merged = j.where(F.when(has_change, F.col("last.op") != "d")
                     .otherwise(F.col("__in_snapshot").isNotNull()))
    return merged.select(
        "account_id",
        F.when(kept_snapshot, F.col("created_at")).otherwise(F.col("recreated_at"))
        .alias("created_at"),
        *[F.when(has_change, F.col(f"last.{c}")).otherwise(F.col(c)).alias(c)
          for c in VALUE_COLUMNS],
        F.when(kept_snapshot, F.col("referred_by")).alias("referred_by"),
        F.when(has_change, F.col("last.change_id")).otherwise(F.col("last_change_id"))
        .alias("last_change_id"),
        F.when(has_change, F.col("last.changed_at")).otherwise(F.col("updated_at"))
        .alias("updated_at"))


def merge_account_updates(spark: SparkSession, root: str) -> DataFrame:
    """Apply the change feed to the account snapshot; publish and return the merged table."""
    merged = merge_changes(read_table(spark, root, "accounts"), changes(spark, root))
    table_dir = table_home(spark, "merge_account_updates", root)
    publish(merged, table_dir)
    return read_published(spark, table_dir).select(*MERGED_COLUMNS)


MERGE_ACCOUNT_UPDATES_SQL = """
WITH u AS (SELECT DISTINCT * FROM account_updates),
lastc AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY account_id
                                                       ORDER BY change_id DESC) = 1),
s AS (SELECT lastc.account_id, op AS last_op, change_id AS last_id, changed_at AS last_at,
             (SELECT max(change_id) FROM u d WHERE d.account_id = lastc.account_id
                AND d.op = 'd') AS last_d,
             email, display_name, plan, country, marketing_opt_in
      FROM lastc),
f AS (SELECT u.account_id, arg_min(changed_at, change_id) AS recreated_at FROM u JOIN s USING (account_id)
      WHERE op IN ('c', 'u') AND (last_d IS NULL OR change_id > last_d) GROUP BY 1)
SELECT coalesce(a.account_id, s.account_id) AS account_id,
  CASE WHEN a.account_id IS NOT NULL AND s.last_d IS NULL THEN a.created_at ELSE f.recreated_at END
    AS created_at,
  CASE WHEN s.account_id IS NULL THEN a.email ELSE s.email END AS email,
  CASE WHEN s.account_id IS NULL THEN a.display_name ELSE s.display_name END AS display_name,
  CASE WHEN s.account_id IS NULL THEN a.plan ELSE s.plan END AS plan,
  CASE WHEN s.account_id IS NULL THEN a.country ELSE s.country END AS country,
  CASE WHEN s.account_id IS NULL THEN a.marketing_opt_in ELSE s.marketing_opt_in END
    AS marketing_opt_in,
  CASE WHEN a.account_id IS NOT NULL AND s.last_d IS NULL THEN a.referred_by END AS referred_by,
  s.last_id AS last_change_id, s.last_at AS updated_at
FROM accounts a FULL OUTER JOIN s ON a.account_id = s.account_id
LEFT JOIN f ON f.account_id = coalesce(a.account_id, s.account_id)
WHERE (s.account_id IS NULL AND a.account_id IS NOT NULL) OR s.last_op <> 'd'
"""

HISTORY_COLUMNS = ["account_id", "version", "valid_from", "valid_to", "change_id",
                   *VALUE_COLUMNS, "is_current"]


def account_history(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Type-2 history: one row per account version with its validity interval."""
    snap = snapshot.select("account_id", F.col("created_at").alias("at"),
                           F.lit(None).cast("bigint").alias("change_id"),
                           F.lit("s").alias("op"), *VALUE_COLUMNS, F.lit(0).alias("__src"))
    chg = feed.select("account_id", F.col("changed_at").alias("at"), "change_id", "op",
                      *VALUE_COLUMNS, F.lit(1).alias("__src"))
    rows = snap.unionByName(chg)
    w = Window.partitionBy("account_id").orderBy("__src", "change_id")
    rows = rows.withColumn("valid_to", F.lead("at").over(w))
    versions = rows.where(F.col("op").isin("s", "c", "u"))
    wv = Window.partitionBy("account_id").orderBy("__src", "change_id")
    return versions.select(
        "account_id", F.row_number().over(wv).cast("int").alias("version"),
        F.col("at").alias("valid_from"), "valid_to", "change_id", *VALUE_COLUMNS,
        F.col("valid_to").isNull().alias("is_current"))


def account_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the type-2 account history; return the written table."""
    hist = account_history(read_table(spark, root, "accounts"), changes(spark, root))
    path = run_dir(spark, "account_history_scd2") + "/history"
    hist.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


ACCOUNT_HISTORY_SCD2_SQL = """
WITH u AS (SELECT DISTINCT * FROM account_updates),
r AS (SELECT account_id, created_at AS at_ts, CAST(NULL AS BIGINT) AS change_id, 's' AS op,
             email, display_name, plan, country, marketing_opt_in, 0 AS src FROM accounts
      UNION ALL
      SELECT account_id, changed_at, change_id, op, email, display_name, plan, country,
             marketing_opt_in, 1 FROM u),
l AS (SELECT *, lead(at_ts) OVER (PARTITION BY account_id ORDER BY src, change_id) AS valid_to FROM r)
SELECT account_id,
  CAST(row_number() OVER (PARTITION BY account_id ORDER BY src, change_id) AS INTEGER) AS version,
  at_ts AS valid_from, valid_to, change_id, email, display_name, plan, country, marketing_opt_in,
  valid_to IS NULL AS is_current
FROM l WHERE op IN ('s', 'c', 'u')
"""


def plan_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often accounts move from one plan to another between consecutive
    versions of their type-2 history (snapshot, then the change feed in
    commit order), with the number of distinct accounts making each move.

    Plans are trimmed and lower-cased; a missing plan counts as 'unknown'.
    The window runs per account over its versions, a handful of rows each.
    """
    hist = account_history(read_table(spark, root, "accounts"), changes(spark, root))
    plan = F.coalesce(F.lower(F.trim("plan")), F.lit("unknown"))
    w = Window.partitionBy("account_id").orderBy("version")
    moves = (hist.select("account_id", plan.alias("to_plan"),
                         F.lag(plan).over(w).alias("from_plan"))
             .where(F.col("from_plan").isNotNull() & (F.col("from_plan") != F.col("to_plan"))))
    return (moves.groupBy("from_plan", "to_plan")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("account_id").alias("accounts")))


PLAN_TRANSITIONS_SQL = f"""
WITH h AS ({ACCOUNT_HISTORY_SCD2_SQL}),
t AS (SELECT account_id, coalesce(lower(trim(plan)), 'unknown') AS to_plan,
             lag(coalesce(lower(trim(plan)), 'unknown'))
               OVER (PARTITION BY account_id ORDER BY version) AS from_plan
      FROM h)
SELECT from_plan, to_plan, COUNT(*) AS transitions, COUNT(DISTINCT account_id) AS accounts
FROM t WHERE from_plan IS NOT NULL AND from_plan <> to_plan GROUP BY 1, 2
"""


def shared_emails(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses (trimmed, lower-cased) held by more than one account."""
    acc = read_table(spark, root, "accounts").select(
        "account_id", "created_at", F.lower(strip_ws(F.col("email"))).alias("address"))
    return (acc.where(F.col("address").isNotNull() & (F.col("address") != ""))
            .groupBy("address")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.array_sort(F.collect_list("account_id")).alias("account_ids"),
                 F.min("created_at").alias("first_created_at"))
            .where(F.col("accounts") > 1))


SHARED_EMAILS_SQL = """
SELECT lower(trim(email)) AS address, COUNT(*) AS accounts,
       list_sort(list(account_id)) AS account_ids, min(created_at) AS first_created_at
FROM accounts WHERE email IS NOT NULL AND trim(email) <> ''
GROUP BY 1 HAVING COUNT(*) > 1
"""


def referral_depth(spark: SparkSession, root: str) -> DataFrame:
    """Referral chain depth, root referrer and direct referral count of every account."""
    acc = read_table(spark, root, "accounts").select("account_id", "referred_by")
    roots = pointer_roots(acc, "account_id", "referred_by")
    counts = (acc.where(F.col("referred_by").isNotNull()).groupBy("referred_by")
              .agg(F.count(F.lit(1)).alias("referred_count"))
              .withColumnRenamed("referred_by", "account_id"))
    return (roots.join(counts, "account_id", "left")
            .select("account_id", F.col("root").alias("root_account_id"), "depth",
                    F.coalesce("referred_count", F.lit(0)).cast("bigint").alias("referred_count")))


REFERRAL_DEPTH_SQL = """
WITH RECURSIVE ids AS (SELECT account_id FROM accounts),
e AS (SELECT a.account_id, CASE WHEN a.referred_by IN (SELECT account_id FROM ids)
                                THEN a.referred_by END AS p FROM accounts a),
walk(start, cur, d) AS (
  SELECT account_id, account_id, 0 FROM e
  UNION ALL
  SELECT w.start, e.p, w.d + 1 FROM walk w JOIN e ON e.account_id = w.cur
  WHERE e.p IS NOT NULL AND w.d < (SELECT COUNT(*) FROM ids)),
ends AS (SELECT w.start, w.cur, w.d FROM walk w JOIN e ON e.account_id = w.cur WHERE e.p IS NULL),
cnt AS (SELECT referred_by, COUNT(*) AS c FROM accounts WHERE referred_by IS NOT NULL GROUP BY 1)
SELECT a.account_id, ends.cur AS root_account_id, CAST(ends.d AS INTEGER) AS depth,
       coalesce(cnt.c, 0) AS referred_count
FROM accounts a LEFT JOIN ends ON ends.start = a.account_id
LEFT JOIN cnt ON cnt.referred_by = a.account_id
"""


def identity_graph(spark: SparkSession, root: str) -> DataFrame:
    """Identity clusters: connected components of the device-account graph."""
    links = (read_table(spark, root, "app_events").select("device_id", "account_id")
             .where(F.col("account_id").isNotNull() & F.col("device_id").isNotNull()))
    devices, accounts = bipartite_min_label(links, "device_id", "account_id")
    nodes = (devices.select(F.lit("device").alias("node_type"), F.col("node").cast("string"),
                            F.col("label").alias("cluster"))
             .unionByName(accounts.select(F.lit("account").alias("node_type"),
                                          F.col("node").cast("string"),
                                          F.col("label").alias("cluster"))))
    sizes = nodes.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return nodes.join(sizes, "cluster").select("node_type", "node", "cluster", "cluster_size")


IDENTITY_GRAPH_SQL = """
WITH RECURSIVE l AS (SELECT DISTINCT device_id, account_id FROM app_events
                     WHERE account_id IS NOT NULL AND device_id IS NOT NULL),
reach(a, b) AS (
  SELECT account_id, account_id FROM l
  UNION
  SELECT r.a, l2.account_id FROM reach r JOIN l l1 ON l1.account_id = r.b
  JOIN l l2 ON l2.device_id = l1.device_id),
lab AS (SELECT a AS account_id, min(b) AS cluster FROM reach GROUP BY 1),
nodes AS (SELECT DISTINCT 'account' AS node_type, CAST(account_id AS VARCHAR) AS node, cluster FROM lab
          UNION ALL
          SELECT 'device', device_id, min(cluster) FROM l JOIN lab USING (account_id) GROUP BY 2)
SELECT node_type, node, cluster, COUNT(*) OVER (PARTITION BY cluster) AS cluster_size FROM nodes
"""
