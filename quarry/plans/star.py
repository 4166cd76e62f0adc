"""Reporting jobs over the order/line-item star schema.

Line items are the fact table; orders, customers, suppliers and parts grow
with it, while nation and region are fixed-size dimensions (25 and 5 rows) and
are the only tables broadcast explicitly. Every other join is left to Spark:
with adaptive execution on, a side is broadcast only when its measured
runtime size is under ``spark.sql.autoBroadcastJoinThreshold``, otherwise the
join is a shuffle (sort-merge) join.

Revenue jobs first reduce line items to one row per order (partial
aggregation before the shuffle, then the join with orders reuses that hash
partitioning), then to one row per (customer, year) before the customer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.money import cents, revenue_e4
from quarry.functions.timecols import floor_div, micros_between
from quarry.operators.topk import top_k_per_group
from quarry.operators.quantiles import exact_percentiles
from quarry.sources import read_table

MICROS_PER_DAY = 86_400_000_000


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def kept_line_revenue(lineitem: DataFrame, *extra: str) -> DataFrame:
    """Non-returned lines (return flag neither 'R' nor null) with their revenue."""
    return (lineitem
            .where(F.col("l_returnflag").isNotNull() & (F.col("l_returnflag") != "R"))
            .select("l_orderkey", *extra,
                    revenue_e4("l_extendedprice", "l_discount").alias("rev")))


def customer_year_revenue(spark: SparkSession, root: str) -> DataFrame:
    """(o_custkey, order_year, line_count, revenue_e4) over non-returned lines."""
    per_order = (kept_line_revenue(_t(spark, root, "lineitem"))
                 .groupBy("l_orderkey")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("rev").alias("rev")))
    orders = _t(spark, root, "orders").select(
        "o_orderkey", "o_custkey", F.year("o_orderdate").alias("order_year"))
    return (per_order.join(orders, per_order.l_orderkey == orders.o_orderkey)
            .groupBy("o_custkey", "order_year")
            .agg(F.sum("n").alias("n"), F.sum("rev").alias("rev")))


def _with_geography(spark: SparkSession, root: str, facts: DataFrame,
                    with_region: bool = False) -> DataFrame:
    customer = _t(spark, root, "customer").select("c_custkey", "c_nationkey", "c_mktsegment")
    nation = F.broadcast(_t(spark, root, "nation").select("n_nationkey", "n_name", "n_regionkey"))
    df = (facts.join(customer, facts.o_custkey == customer.c_custkey)
          .join(nation, F.col("c_nationkey") == nation.n_nationkey))
    if with_region:
        region = F.broadcast(_t(spark, root, "region").select("r_regionkey", "r_name"))
        df = df.join(region, F.col("n_regionkey") == region.r_regionkey)
    return df


def revenue_by_nation_year(spark: SparkSession, root: str) -> DataFrame:
    """Discounted revenue of non-returned lines by customer nation and order year."""
    facts = _with_geography(spark, root, customer_year_revenue(spark, root))
    return (facts.groupBy(F.col("n_name").alias("nation"), F.col("order_year").cast("int"))
            .agg(F.sum("n").cast("bigint").alias("line_count"),
                 F.sum("rev").cast("bigint").alias("revenue_e4")))


REVENUE_BY_NATION_YEAR_SQL = """
SELECT n_name AS nation, CAST(year(o_orderdate) AS INTEGER) AS order_year,
       COUNT(*) AS line_count,
       CAST(SUM(CAST(round(l_extendedprice * 100) AS BIGINT)
                * (100 - CAST(round(l_discount * 100) AS BIGINT))) AS BIGINT) AS revenue_e4
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
WHERE l_returnflag <> 'R'
GROUP BY 1, 2
"""


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by (region, nation) with region subtotals and a grand total.

    level 0 = region and nation, 1 = region subtotal, 2 = grand total.
    """
    facts = _with_geography(spark, root, customer_year_revenue(spark, root), with_region=True)
    return (facts.rollup(F.col("r_name").alias("region"), F.col("n_name").alias("nation"))
            .agg(F.grouping_id().cast("int").alias("gid"),
                 F.sum("n").cast("bigint").alias("line_count"),
                 F.sum("rev").cast("bigint").alias("revenue_e4"))
            .select("region", "nation",
                    F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
                    .cast("int").alias("level"),
                    "line_count", "revenue_e4"))


REVENUE_ROLLUP_SQL = """
SELECT r_name AS region, n_name AS nation,
       CAST(GROUPING(r_name) + GROUPING(n_name) AS INTEGER) AS level,
       COUNT(*) AS line_count,
       CAST(SUM(CAST(round(l_extendedprice * 100) AS BIGINT)
                * (100 - CAST(round(l_discount * 100) AS BIGINT))) AS BIGINT) AS revenue_e4
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE l_returnflag <> 'R'
GROUP BY ROLLUP (r_name, n_name)
"""


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Revenue for every subset of (region, market segment, order year).

    grouping_id adds 4 when region is rolled up, 2 for segment, 1 for year.
    """
    facts = _with_geography(spark, root, customer_year_revenue(spark, root), with_region=True)
    return (facts.cube(F.col("r_name").alias("region"), F.col("c_mktsegment").alias("segment"),
                       F.col("order_year").cast("int").alias("order_year"))
            .agg(F.grouping_id().cast("int").alias("grouping_id"),
                 F.sum("n").cast("bigint").alias("line_count"),
                 F.sum("rev").cast("bigint").alias("revenue_e4"))
            .select("region", "segment", "order_year", "grouping_id", "line_count",
                    "revenue_e4"))


REVENUE_CUBE_SQL = """
SELECT r_name AS region, c_mktsegment AS segment, CAST(year(o_orderdate) AS INTEGER) AS order_year,
       CAST(GROUPING(r_name) * 4 + GROUPING(c_mktsegment) * 2 + GROUPING(year(o_orderdate))
            AS INTEGER) AS grouping_id,
       COUNT(*) AS line_count,
       CAST(SUM(CAST(round(l_extendedprice * 100) AS BIGINT)
                * (100 - CAST(round(l_discount * 100) AS BIGINT))) AS BIGINT) AS revenue_e4
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE l_returnflag <> 'R'
GROUP BY CUBE (r_name, c_mktsegment, year(o_orderdate))
"""


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose key appears in no line item (left anti join)."""
    orders = _t(spark, root, "orders").select("o_orderkey", "o_custkey", "o_orderdate",
                                              "o_orderstatus")
    line_keys = _t(spark, root, "lineitem").select("l_orderkey").where(
        F.col("l_orderkey").isNotNull())
    return orders.join(line_keys, orders.o_orderkey == line_keys.l_orderkey, "left_anti")


ORDERS_WITHOUT_LINES_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate, o_orderstatus FROM orders
WHERE NOT EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey)
"""


def top_parts_per_supplier(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` parts with most revenue per supplier (ties: smaller part key)."""
    per_pair = (_t(spark, root, "lineitem")
                .where(F.col("l_returnflag").isNotNull() & (F.col("l_returnflag") != "R")
                       & F.col("l_suppkey").isNotNull() & F.col("l_partkey").isNotNull())
                .groupBy(F.col("l_suppkey").alias("s_suppkey"),
                         F.col("l_partkey").alias("p_partkey"))
                .agg(F.sum(revenue_e4("l_extendedprice", "l_discount")).alias("revenue_e4"),
                     F.count(F.lit(1)).alias("line_count")))
    ranked = top_k_per_group(per_pair, ["s_suppkey"],
                             [F.col("revenue_e4").desc_nulls_last(), F.col("p_partkey").asc()], k)
    return ranked.select("s_suppkey", "rank", "p_partkey", "revenue_e4", "line_count")


TOP_PARTS_PER_SUPPLIER_SQL = """
WITH p AS (
  SELECT l_suppkey AS s_suppkey, l_partkey AS p_partkey,
         CAST(SUM(CAST(round(l_extendedprice * 100) AS BIGINT)
                  * (100 - CAST(round(l_discount * 100) AS BIGINT))) AS BIGINT) AS revenue_e4,
         COUNT(*) AS line_count
  FROM lineitem
  WHERE l_returnflag <> 'R' AND l_suppkey IS NOT NULL AND l_partkey IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY s_suppkey
              ORDER BY revenue_e4 DESC NULLS LAST, p_partkey) AS INTEGER) AS rank FROM p)
SELECT s_suppkey, rank, p_partkey, revenue_e4, line_count FROM r WHERE rank <= 3
"""


def running_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's cumulative spend, in cents, over orders in date order."""
    orders = (_t(spark, root, "orders").where(F.col("o_custkey").isNotNull())
              .select("o_custkey", "o_orderkey", "o_orderdate",
                      cents("o_totalprice").alias("spend_cents")))
    w = Window.partitionBy("o_custkey").orderBy(F.col("o_orderdate").asc_nulls_first(),
                                                F.col("o_orderkey").asc())
    return orders.select(
        "o_custkey", "o_orderkey", "o_orderdate", "spend_cents",
        F.coalesce(F.sum("spend_cents").over(w.rowsBetween(Window.unboundedPreceding, 0)),
                   F.lit(0)).cast("bigint").alias("running_cents"),
        F.row_number().over(w).cast("int").alias("order_index"))


RUNNING_CUSTOMER_SPEND_SQL = """
SELECT o_custkey, o_orderkey, o_orderdate,
       CAST(round(o_totalprice * 100) AS BIGINT) AS spend_cents,
       CAST(COALESCE(SUM(CAST(round(o_totalprice * 100) AS BIGINT)) OVER w, 0) AS BIGINT)
         AS running_cents,
       CAST(row_number() OVER w AS INTEGER) AS order_index
FROM orders WHERE o_custkey IS NOT NULL
WINDOW w AS (PARTITION BY o_custkey ORDER BY o_orderdate NULLS FIRST, o_orderkey
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RETENTION_STATUSES = ["kept", "lost", "gained"]


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers kept, lost and gained between consecutive order years."""
    active = (_t(spark, root, "orders")
              .where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
              .select("o_custkey", F.year("o_orderdate").alias("year")).distinct())
    prev = active.select("o_custkey", (F.col("year") + 1).alias("y"), F.lit(True).alias("was"))
    cur = active.select("o_custkey", F.col("year").alias("y"), F.lit(True).alias("is"))
    moves = (prev.join(cur, ["o_custkey", "y"], "full_outer")
             .select("y", F.when(F.col("was") & F.col("is"), "kept")
                     .when(F.col("was"), "lost").otherwise("gained").alias("status"))
             .groupBy("y", "status").agg(F.count(F.lit(1)).alias("customers")))
    span = active.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    grid = (span.where(F.col("lo") < F.col("hi")).select(F.explode(F.sequence(F.col("lo") + 1, F.col("hi"))).alias("y"))
            .where(F.col("y").isNotNull())
            .select("y", F.explode(F.array(*[F.lit(s) for s in RETENTION_STATUSES]))
                    .alias("status")))
    # The grid holds three rows per year in range: small at any data size.
    return (F.broadcast(grid).join(moves, ["y", "status"], "left")
            .select(F.col("y").cast("int").alias("year"), "status",
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers")))


CUSTOMER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT o_custkey AS c, CAST(year(o_orderdate) AS INTEGER) AS y FROM orders
           WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
yrs AS (SELECT range AS y FROM range((SELECT min(y) + 1 FROM a), (SELECT max(y) + 1 FROM a))),
s AS (SELECT unnest(['kept', 'lost', 'gained']) AS status)
SELECT CAST(yrs.y AS INTEGER) AS year, s.status,
  CAST(CASE s.status
    WHEN 'kept' THEN (SELECT count(*) FROM a p JOIN a q ON p.c = q.c AND q.y = yrs.y AND p.y = yrs.y - 1)
    WHEN 'lost' THEN (SELECT count(*) FROM a p WHERE p.y = yrs.y - 1
                      AND NOT EXISTS (SELECT 1 FROM a q WHERE q.c = p.c AND q.y = yrs.y))
    ELSE (SELECT count(*) FROM a q WHERE q.y = yrs.y
          AND NOT EXISTS (SELECT 1 FROM a p WHERE p.c = q.c AND p.y = yrs.y - 1)) END AS BIGINT)
    AS customers
FROM yrs, s
"""


def lines_before_order(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality report: lines shipped before their order date, per order year."""
    lines = _t(spark, root, "lineitem").select("l_orderkey", "l_shipdate").where(
        F.col("l_shipdate").isNotNull())
    orders = _t(spark, root, "orders").select("o_orderkey", "o_orderdate").where(
        F.col("o_orderdate").isNotNull())
    early = (lines.join(orders, lines.l_orderkey == orders.o_orderkey)
             .where(F.col("l_shipdate") < F.col("o_orderdate")))
    return (early.groupBy(F.year("o_orderdate").cast("int").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("early_lines"),
                 F.count_distinct("o_orderkey").alias("orders_affected"),
                 F.max(floor_div(micros_between(F.col("l_shipdate"), F.col("o_orderdate")),
                                 MICROS_PER_DAY)).alias("max_days_early")))


LINES_BEFORE_ORDER_SQL = """
SELECT CAST(year(o_orderdate) AS INTEGER) AS order_year, COUNT(*) AS early_lines,
       COUNT(DISTINCT o_orderkey) AS orders_affected,
       CAST(max(floor(epoch_us(o_orderdate - l_shipdate) / 86400000000.0)) AS BIGINT)
         AS max_days_early
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE l_shipdate < o_orderdate
GROUP BY 1
"""


def repeated_line_keys(spark: SparkSession, root: str) -> DataFrame:
    """Line keys (order, line number) held by more than one row."""
    lines = _t(spark, root, "lineitem").where(
        F.col("l_orderkey").isNotNull() & F.col("l_linenumber").isNotNull())
    distinct_rows = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("c"))
    return (distinct_rows.groupBy("l_orderkey", "l_linenumber")
            .agg(F.sum("c").cast("bigint").alias("copies"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("copies") > 1))


REPEATED_LINE_KEYS_SQL = """
WITH d AS (SELECT l_orderkey, l_linenumber, COUNT(*) AS c FROM lineitem
           WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
           GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT l_orderkey, l_linenumber, CAST(SUM(c) AS BIGINT) AS copies, COUNT(*) AS distinct_rows
FROM d GROUP BY 1, 2 HAVING SUM(c) > 1
""".replace("ALL_COLUMNS_PLACEHOLDER",
            "l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, "
            "l_discount, l_tax, l_returnflag, l_linestatus, l_shipdate")

# Order priority codes, in the order of their output columns.
ORDER_PRIORITIES = [("urgent", "1-URGENT"), ("high", "2-HIGH"), ("medium", "3-MEDIUM"),
                    ("not_specified", "4-NOT SPECIFIED"), ("low", "5-LOW")]


def order_priority_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Orders per year with one count column per priority (conditional aggregation)."""
    orders = _t(spark, root, "orders").where(F.col("o_orderdate").isNotNull())
    p = F.col("o_orderpriority")
    known = F.coalesce(p.isin([code for _, code in ORDER_PRIORITIES]), F.lit(False))
    return (orders.groupBy(F.year("o_orderdate").cast("int").alias("order_year"))
            .agg(*[F.count_if(p == code).alias(name) for name, code in ORDER_PRIORITIES],
                 F.count_if(~known).alias("other")))


ORDER_PRIORITY_PIVOT_SQL = """
SELECT CAST(year(o_orderdate) AS INTEGER) AS order_year,
  COUNT(*) FILTER (WHERE o_orderpriority = '1-URGENT') AS urgent,
  COUNT(*) FILTER (WHERE o_orderpriority = '2-HIGH') AS high,
  COUNT(*) FILTER (WHERE o_orderpriority = '3-MEDIUM') AS medium,
  COUNT(*) FILTER (WHERE o_orderpriority = '4-NOT SPECIFIED') AS not_specified,
  COUNT(*) FILTER (WHERE o_orderpriority = '5-LOW') AS low,
  COUNT(*) FILTER (WHERE o_orderpriority IS NULL OR o_orderpriority NOT IN
    ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW')) AS other
FROM orders WHERE o_orderdate IS NOT NULL GROUP BY 1
"""


def pricing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Billed, shipped and returned business per (return flag, line status).

    Quantities, base price, price after discount and charge (after discount,
    plus tax) summed over all lines, with average quantity, price and
    discount. Money is summed as exact integers (cents, ten-thousandths and
    millionths of a unit) in DECIMAL(38, 0), so totals neither depend on the
    order partitions are combined in nor overflow at warehouse scale. With a
    handful of groups, each task pre-aggregates its lines and the shuffle
    carries a few rows per task.
    """
    li = _t(spark, root, "lineitem")
    base = cents("l_extendedprice").cast("decimal(38,0)")
    after_disc = F.lit(100).cast("decimal(38,0)") - cents("l_discount")
    plus_tax = F.lit(100).cast("decimal(38,0)") + cents("l_tax")
    return (li.groupBy(F.col("l_returnflag").alias("return_flag"),
                       F.col("l_linestatus").alias("line_status"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum("l_quantity").alias("sum_qty"),
                 F.sum(base).alias("sum_base_cents"),
                 F.sum(base * after_disc).alias("sum_disc_price_e4"),
                 F.sum(base * after_disc * plus_tax).alias("sum_charge_e6"),
                 F.avg("l_quantity").alias("avg_qty"),
                 F.avg("l_extendedprice").alias("avg_price"),
                 F.avg("l_discount").alias("avg_disc")))


PRICING_SUMMARY_SQL = """
SELECT l_returnflag AS return_flag, l_linestatus AS line_status,
       COUNT(*) AS line_count, SUM(l_quantity) AS sum_qty,
       CAST(SUM(CAST(round(l_extendedprice * 100) AS HUGEINT)) AS DECIMAL(38, 0))
         AS sum_base_cents,
       CAST(SUM(CAST(round(l_extendedprice * 100) AS HUGEINT)
                * (100 - CAST(round(l_discount * 100) AS HUGEINT))) AS DECIMAL(38, 0))
         AS sum_disc_price_e4,
       CAST(SUM(CAST(round(l_extendedprice * 100) AS HUGEINT)
                * (100 - CAST(round(l_discount * 100) AS HUGEINT))
                * (100 + CAST(round(l_tax * 100) AS HUGEINT))) AS DECIMAL(38, 0))
         AS sum_charge_e6,
       AVG(l_quantity) AS avg_qty, AVG(l_extendedprice) AS avg_price,
       AVG(l_discount) AS avg_disc
FROM lineitem GROUP BY 1, 2
"""


def median_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile of order value per market segment."""
    orders = _t(spark, root, "orders").where(F.col("o_totalprice").isNotNull()) \
        .select("o_custkey", "o_totalprice")
    customer = _t(spark, root, "customer").select("c_custkey", "c_mktsegment")
    joined = orders.join(customer, orders.o_custkey == customer.c_custkey) \
        .select(F.col("c_mktsegment").alias("segment"), F.col("o_totalprice"))
    return exact_percentiles(joined, ["segment"], "o_totalprice",
                             {"median_price": 0.5, "p90_price": 0.9},
                             bucket_width=100.0, count_name="orders")


MEDIAN_ORDER_VALUE_SQL = """
WITH j AS (SELECT c_mktsegment AS segment, o_totalprice AS v FROM orders
           JOIN customer ON o_custkey = c_custkey WHERE o_totalprice IS NOT NULL),
r AS (SELECT segment, v, row_number() OVER (PARTITION BY segment ORDER BY v) AS pos,
             COUNT(*) OVER (PARTITION BY segment) AS n FROM j)
SELECT segment, max(n) AS orders,
       max(v) FILTER (WHERE pos = CAST(ceil(n * 0.5) AS BIGINT)) AS median_price,
       max(v) FILTER (WHERE pos = CAST(ceil(n * 0.9) AS BIGINT)) AS p90_price
FROM r GROUP BY segment
"""


def top_customers_per_nation(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` customers with highest total order value in each nation."""
    spend = (_t(spark, root, "orders")
             .groupBy("o_custkey")
             .agg(F.sum(cents("o_totalprice")).alias("spend_cents"),
                  F.count(F.lit(1)).alias("orders")))
    customer = _t(spark, root, "customer").select("c_custkey", "c_name", "c_nationkey")
    nation = F.broadcast(_t(spark, root, "nation").select("n_nationkey", "n_name"))
    per_customer = (spend.join(customer, spend.o_custkey == customer.c_custkey)
                    .join(nation, F.col("c_nationkey") == nation.n_nationkey)
                    .select(F.col("n_name").alias("nation"), "c_custkey", "c_name",
                            "spend_cents", "orders"))
    ranked = top_k_per_group(per_customer, ["nation"],
                             [F.col("spend_cents").desc_nulls_last(), F.col("c_custkey").asc()], k)
    return ranked.select("nation", "rank", "c_custkey", "c_name", "spend_cents", "orders")


TOP_CUSTOMERS_PER_NATION_SQL = """
WITH s AS (SELECT n_name AS nation, c_custkey, c_name,
                  CAST(SUM(CAST(round(o_totalprice * 100) AS BIGINT)) AS BIGINT) AS spend_cents,
                  COUNT(*) AS orders
           FROM orders JOIN customer ON o_custkey = c_custkey
           JOIN nation ON c_nationkey = n_nationkey GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY nation
              ORDER BY spend_cents DESC NULLS LAST, c_custkey) AS INTEGER) AS rank FROM s)
SELECT nation, rank, c_custkey, c_name, spend_cents, orders FROM r WHERE rank <= 3
"""


def same_nation_supply(spark: SparkSession, root: str) -> DataFrame:
    """Per customer nation, the share of revenue supplied from the same nation."""
    per_order_supp = (kept_line_revenue(_t(spark, root, "lineitem"), "l_suppkey")
                      .groupBy("l_orderkey", "l_suppkey").agg(F.sum("rev").alias("rev")))
    orders = _t(spark, root, "orders").select("o_orderkey", "o_custkey")
    customer = _t(spark, root, "customer").select("c_custkey", "c_nationkey")
    per_cust_nation_supp = (per_order_supp.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
                            .join(customer, F.col("o_custkey") == F.col("c_custkey"))
                            .groupBy("c_nationkey", "l_suppkey")
                            .agg(F.sum("rev").alias("rev")))
    supplier = _t(spark, root, "supplier").select("s_suppkey", "s_nationkey")
    nation = F.broadcast(_t(spark, root, "nation").select("n_nationkey", "n_name"))
    joined = (per_cust_nation_supp.join(supplier, F.col("l_suppkey") == F.col("s_suppkey"))
              .join(nation, F.col("c_nationkey") == F.col("n_nationkey")))
    local = F.when(F.col("s_nationkey") == F.col("c_nationkey"), F.col("rev"))
    return (joined.groupBy(F.col("n_name").alias("nation"))
            .agg(F.sum("rev").cast("bigint").alias("revenue_e4"),
                 F.coalesce(F.sum(local), F.lit(0)).cast("bigint").alias("local_e4"))
            .withColumn("local_share",
                        F.when(F.col("revenue_e4") != 0,
                               F.col("local_e4") / F.col("revenue_e4"))))


SAME_NATION_SUPPLY_SQL = """
WITH j AS (SELECT n_name, s_nationkey, c_nationkey,
           CAST(round(l_extendedprice * 100) AS BIGINT)
             * (100 - CAST(round(l_discount * 100) AS BIGINT)) AS rev
           FROM lineitem JOIN orders ON l_orderkey = o_orderkey
           JOIN customer ON o_custkey = c_custkey JOIN supplier ON l_suppkey = s_suppkey
           JOIN nation ON c_nationkey = n_nationkey WHERE l_returnflag <> 'R')
SELECT n_name AS nation, CAST(SUM(rev) AS BIGINT) AS revenue_e4,
       CAST(COALESCE(SUM(rev) FILTER (WHERE s_nationkey = c_nationkey), 0) AS BIGINT) AS local_e4,
       CASE WHEN SUM(rev) <> 0 THEN
         CAST(COALESCE(SUM(rev) FILTER (WHERE s_nationkey = c_nationkey), 0) AS DOUBLE)
         / CAST(SUM(rev) AS DOUBLE) END AS local_share
FROM j GROUP BY 1
"""

# Foreign-key relations of the star schema: (table, column, target table, target key).
STAR_RELATIONS = [
    ("nation", "n_regionkey", "region", "r_regionkey"),
    ("customer", "c_nationkey", "nation", "n_nationkey"),
    ("supplier", "s_nationkey", "nation", "n_nationkey"),
    ("orders", "o_custkey", "customer", "c_custkey"),
    ("lineitem", "l_orderkey", "orders", "o_orderkey"),
    ("lineitem", "l_partkey", "part", "p_partkey"),
    ("lineitem", "l_suppkey", "supplier", "s_suppkey"),
    ("labels", "doc_id", "documents", "doc_id"),
]


class OrphanKeysError(AssertionError):
    """Raised when a foreign key of the star schema points at no row."""


def star_key_checks(spark: SparkSession, root: str) -> DataFrame:
    """Row, null and orphan counts for every foreign key of the star schema.

    Each referencing column is first reduced to (value, rows) so the anti
    join with the target keys shuffles distinct values, not every row.
    """
    parts = []
    for table, column, target, key in STAR_RELATIONS:
        child = _t(spark, root, table).select(F.col(column).alias("v"))
        per_value = child.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
        keys = (_t(spark, root, target).select(F.col(key).alias("k"))
                .where(F.col("k").isNotNull()).distinct()
                .withColumn("hit", F.lit(True)))
        matched = per_value.join(keys, F.col("v") == F.col("k"), "left")
        parts.append(matched.agg(
            F.lit(f"{table}.{column}->{target}").alias("check"),
            F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("c"))), F.lit(0))
            .cast("bigint").alias("nulls"),
            F.coalesce(F.sum(F.when(F.col("v").isNotNull() & F.col("hit").isNull(), F.col("c"))),
                       F.lit(0)).cast("bigint").alias("orphans")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_star_keys(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`star_key_checks` and fail when any relation has orphans."""
    report = star_key_checks(spark, root).checkpoint()
    bad = report.where(F.col("orphans") > 0).collect()
    if bad:
        raise OrphanKeysError("orphan foreign keys: " + ", ".join(
            f"{r['check']}={r['orphans']}" for r in bad))
    return report


STAR_KEY_CHECKS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}.{c}->{tt}' AS "check", COUNT(*) AS rows,
        COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls,
        COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN
            (SELECT {k} FROM {tt} WHERE {k} IS NOT NULL)) AS orphans FROM {t}"""
    for t, c, tt, k in STAR_RELATIONS)
