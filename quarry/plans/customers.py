"""Customer segments and sales forecasts from the orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.money import cents
from quarry.operators.quantiles import exact_percentiles
from quarry.sources import read_table

# Bucket widths for the search of cut values: a day, one order, and 1,000 currency units.
MEASURES = {"recency": 86_400_000_000, "frequency": 1, "monetary": 100_000}


def fifth_scores(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Add ``<measure>_score``: 1 + floor(5 * share of rows with a strictly smaller value).

    A row scores above k exactly if its value is greater than the one at position
    ceil(k * rows / 5) in ascending order. These four values are found from histograms,
    so that nothing sorts the whole table.
    """
    for measure, width in widths.items():
        # a little less than k / 5, as a double can be a little more
        cuts = exact_percentiles(df.select(F.lit(measure).alias("measure"), F.col(measure).alias("value")),
                                 ["measure"], "value", {f"cut{k}": k / 5 - 1e-13 for k in range(1, 5)}, width).first()
        above = [F.when(F.col(measure) > F.lit(cuts[f"cut{k}"]), 1).otherwise(0) for k in range(1, 5)] if cuts else []
        df = df.withColumn(f"{measure}_score", sum(above, F.lit(1)).cast("int"))
    return df


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and spend of every customer with orders, each scored from 1 to 5."""
    customers = (read_table(spark, root, "orders").where("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL")
                 .groupBy("o_custkey").agg(F.max("o_orderdate").alias("last_order_at"),
                                           F.count(F.lit(1)).alias("orders"),
                                           F.coalesce(F.sum(cents("o_totalprice")), F.lit(0)).alias("spend_cents"))
                 .withColumns({"recency": F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"),
                                                           F.col("last_order_at")),
                               "frequency": F.col("orders"), "monetary": F.col("spend_cents")}).checkpoint())
    return fifth_scores(customers, MEASURES).drop(*MEASURES)


CUSTOMER_RFM_SCORES_SQL = """
WITH c AS (SELECT o_custkey, max(o_orderdate) AS last_order_at, COUNT(*) AS orders,
             CAST(coalesce(sum(CAST(round(o_totalprice * 100) AS BIGINT)), 0) AS BIGINT) AS spend_cents
           FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM c
"""

# Months by which the weight of a month's sales halves, and months of sales by which a season counts half.
HALF_LIFE = 36
SEASON_PRIOR = 60


def monthly_forecast(sales: DataFrame, before: date, first: date, months: int) -> DataFrame:
    """Forecast ``months`` months from ``first`` on for each nation, from its sales before the month ``before``.

    ``sales`` has nation, month (its first day) and cents. A forecast is the nation's
    level, a mean in which older months weigh less, times the season: how far this
    calendar month differs from the mean over all nations, drawn towards no difference.
    Months without orders since a nation's first count as zero.
    """
    known = sales.where(F.col("month") < F.lit(before))
    last = F.add_months(F.lit(before), -1)
    full = (known.groupBy("nation").agg(F.min("month").alias("since"))
            .select("nation", F.explode(F.sequence("since", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
            .join(known, ["nation", "month"], "left").fillna(0, ["cents"]))
    weight = F.pow(F.lit(0.5), F.months_between(last, "month") / HALF_LIFE)
    levels = full.groupBy("nation").agg((F.sum(weight * F.col("cents")) / F.sum(weight)).alias("level"))
    mean = F.avg("cents")
    overall = full.agg(mean.alias("overall"))
    seasons = (full.groupBy(F.month("month").alias("calendar")).agg(mean.alias("mean"), F.count(F.lit(1)).alias("n"))
               .join(F.broadcast(overall))  # one row
               .select("calendar", F.coalesce((F.col("n") * F.col("mean") / F.nullif("overall", F.lit(0.0)) + SEASON_PRIOR)
                                              / (F.col("n") + SEASON_PRIOR), F.lit(1.0)).alias("season")))
    ahead = F.explode(F.sequence(F.lit(first), F.add_months(F.lit(first), months - 1), F.expr("INTERVAL 1 MONTH")))
    return (sales.select("nation").distinct().withColumn("month", ahead).withColumn("calendar", F.month("month"))
            .join(levels, "nation", "left").join(seasons, "calendar", "left")
            .select("nation", "month", _whole(F.col("level") * F.coalesce("season", F.lit(1.0))).alias("forecast_cents")))


def _whole(amount: Column) -> Column:
    return F.greatest(F.round(F.coalesce(amount, F.lit(0.0))).cast("bigint"), F.lit(0).cast("bigint"))


def sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Sales of each nation for six months ahead, and for the last six full months from what came before them."""
    nations = (read_table(spark, root, "customer").join(read_table(spark, root, "nation"),
                                                        F.col("c_nationkey") == F.col("n_nationkey"))
               .select(F.col("c_custkey").alias("o_custkey"), F.col("n_name").alias("nation")))
    orders = read_table(spark, root, "orders").where("o_orderdate IS NOT NULL").select(
        "o_custkey", F.trunc("o_orderdate", "month").alias("month"), cents("o_totalprice").alias("cents"))
    # a few rows per nation and year, written so that both forecasts read them
    sales = (orders.join(nations, "o_custkey").groupBy("nation", "month")
             .agg(F.coalesce(F.sum("cents"), F.lit(0)).alias("cents")).checkpoint())
    row = sales.agg(F.max("month").alias("now"), F.add_months(F.max("month"), -6).alias("test")).first()
    if row["now"] is None:
        return spark.createDataFrame([], "nation STRING, month DATE, sales_cents BIGINT, forecast_cents BIGINT")
    tested = (monthly_forecast(sales, row["test"], row["test"], 6).join(sales, ["nation", "month"], "left")
              .withColumn("sales_cents", F.coalesce("cents", F.lit(0))))
    coming = (monthly_forecast(sales, row["now"], row["now"], 6)
              .withColumn("sales_cents", F.lit(None).cast("bigint")))
    columns = ["nation", "month", "sales_cents", "forecast_cents"]
    return tested.select(*columns).unionByName(coming.select(*columns))
