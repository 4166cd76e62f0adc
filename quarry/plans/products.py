"""Products that the same accounts view: lists of related ones, and recommendations from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.topk import top_k_per_group
from quarry.plans.app_events import event_name, raw_events
from quarry.session import run_dir

# The part of a product page's path that names the product.
PRODUCT_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/p/([^/?#]+)"
# Products of one account that a task pairs at once.
BLOCK = 200


def product_views(spark: SparkSession, root: str) -> DataFrame:
    """Each (account_id, product) once for accounts that viewed the product's page."""
    views = raw_events(spark, root).where((event_name() == "page_view") & F.col("account_id").isNotNull())
    return (views.select("account_id", F.regexp_extract("page_url", PRODUCT_PATTERN, 1).alias("product"))
            .where("product <> ''").distinct())


def shared_viewers(views: DataFrame, block: int = BLOCK) -> DataFrame:
    """(a, b, shared_accounts) of products a < b with common viewers.

    The products of an account are dealt to blocks of about ``block``, and each pair of
    blocks is a group of its own. So an account that views everything is spread
    over tasks, which count its pairs before they shuffle them.
    """
    blocks = (views.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
              .select("account_id", F.ceil(F.col("n") / block).cast("int").alias("blocks")))
    dealt = views.join(blocks, "account_id").withColumn("own", F.pmod(F.xxhash64("product"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("account_id", F.col("own").alias("i"), other.alias("j"), F.col("product").alias("a"))
    right = dealt.select("account_id", F.col("own").alias("j"), other.alias("i"), F.col("product").alias("b"))
    return (left.join(right, ["account_id", "i", "j"]).where("a < b")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_accounts")))


def related(views: DataFrame, k: int = 10, least_shared: int = 2) -> DataFrame:
    """The ``k`` products most similar to each: common viewers as a share of the viewers of either."""
    viewers = views.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    pairs = (shared_viewers(views).where(F.col("shared_accounts") >= least_shared)
             .join(viewers.select(F.col("product").alias("a"), F.col("n").alias("n_a")), "a")
             .join(viewers.select(F.col("product").alias("b"), F.col("n").alias("n_b")), "b"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("product"), F.col("b").alias("related")),
                             F.struct(F.col("b").alias("product"), F.col("a").alias("related"))))
    rows = pairs.select(ways.alias("way"), "shared_accounts", (F.col("shared_accounts") / (
        F.col("n_a") + F.col("n_b") - F.col("shared_accounts"))).alias("similarity"))
    return top_k_per_group(rows.select("way.*", "shared_accounts", "similarity"), ["product"],
                           [F.desc("similarity"), F.asc("related")], k).select(
        "product", "rank", "related", "shared_accounts", "similarity")


def related_products(spark: SparkSession, root: str) -> DataFrame:
    """For every product, the ten that are most often viewed by the same accounts."""
    return related(product_views(spark, root))


VIEWS_SQL = f"""
WITH v AS (SELECT DISTINCT account_id, regexp_extract(page_url, '{PRODUCT_PATTERN}', 1) AS product
           FROM app_events WHERE lower(trim(event_name)) = 'page_view' AND account_id IS NOT NULL),
views AS (SELECT * FROM v WHERE product <> ''),
n AS (SELECT product, COUNT(*) AS n FROM views GROUP BY 1),
pairs AS (SELECT x.product, y.product AS related, COUNT(*) AS shared_accounts
          FROM views x JOIN views y ON x.account_id = y.account_id AND x.product <> y.product
          GROUP BY 1, 2 HAVING COUNT(*) >= 2),
scored AS (SELECT pairs.*, shared_accounts / (a.n + b.n - shared_accounts) AS similarity
           FROM pairs JOIN n a ON a.product = pairs.product JOIN n b ON b.product = related),
related AS (SELECT product, CAST(row_number() OVER (PARTITION BY product ORDER BY similarity DESC, related)
                                 AS INTEGER) AS rank, related, shared_accounts, similarity
            FROM scored QUALIFY rank <= 10)
"""

RELATED_PRODUCTS_SQL = VIEWS_SQL + "SELECT * FROM related"


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """For every account, the ten products it hasn't viewed that are most related to those it has.

    The lists of related products are written first, as they are far smaller than
    what they are computed from.
    """
    views = product_views(spark, root)
    folder = run_dir(spark, "related_products")
    related(views).write.parquet(folder)
    lists = spark.read.parquet(folder).select("product", "related", "similarity")
    scores = (views.join(lists, "product").groupBy("account_id", F.col("related").alias("product"))
              .agg(F.sum("similarity").alias("score")))
    new = scores.join(views, ["account_id", "product"], "left_anti")
    return top_k_per_group(new, ["account_id"], [F.round("score", 9).desc(), F.asc("product")], 10).select(
        "account_id", "rank", "product", "score")


PRODUCT_RECOMMENDATIONS_SQL = VIEWS_SQL + """,
s AS (SELECT account_id, related AS product, sum(similarity) AS score
      FROM views JOIN related USING (product) GROUP BY 1, 2)
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY round(score, 9) DESC, product)
                        AS INTEGER) AS rank, product, score
FROM s ANTI JOIN views USING (account_id, product) QUALIFY rank <= 10
"""
