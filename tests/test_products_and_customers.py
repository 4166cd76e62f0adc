import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import customers, payment_facts, products
from quarry.plans.accounts import account_history
from tests.conftest import data_root
from tests.oracle import assert_matches_sql, duck

ODD = os.path.join(os.path.dirname(data_root("sf0.01")), "odd")
CASES = [
    (products.related_products, products.RELATED_PRODUCTS_SQL),
    (products.product_recommendations, products.PRODUCT_RECOMMENDATIONS_SQL),
    (payment_facts.payment_facts, payment_facts.PAYMENT_FACTS_SQL),
    (customers.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    path = ODD if folder == "odd" else data_root(folder)
    assert_matches_sql(job(spark, path), sql, path)


def test_blocks_do_not_change_shared_viewers(spark):
    views = spark.createDataFrame([(a, f"p{p}") for a in range(6) for p in range(40) if a == 0 or (a * p) % 7 == 1],
                                  "account_id BIGINT, product STRING")
    whole, parts = (sorted(map(tuple, products.shared_viewers(views, n).collect())) for n in (1000, 3))
    assert whole == parts and len(whole) == 40 * 39 // 2


def test_busy_account_is_spread_over_groups(spark):
    views = spark.createDataFrame([(1, f"p{p}") for p in range(400)], "account_id BIGINT, product STRING")
    tiles = (views.withColumn("i", F.pmod(F.xxhash64("product"), F.lit(4))).groupBy("i").count().agg(F.max("count")))
    assert tiles.first()[0] < 200 and products.shared_viewers(views, 100).count() == 400 * 399 // 2


def test_later_changes_leave_payments_alone(spark):
    # a made-up account: created, changed, deleted, created again
    at = [dt.datetime(2026, 3, d) for d in range(1, 9)]
    snapshot = spark.createDataFrame([(1, at[1], "e", "n", " Free", "de ", True)], "account_id BIGINT, created_at TIMESTAMP, "
                                     "email STRING, display_name STRING, plan STRING, country STRING, marketing_opt_in BOOLEAN")
    feed = spark.createDataFrame(
        [(1, 1, "u", at[3], None, None, "PRO", None, None), (2, 1, "d", at[4], *[None] * 5),
         (3, 1, "c", at[6], None, None, "team", "fr", None)],
        "change_id BIGINT, account_id BIGINT, op STRING, changed_at TIMESTAMP, email STRING, display_name STRING, "
        "plan STRING, country STRING, marketing_opt_in BOOLEAN")
    payments = spark.createDataFrame([(i, 1, t) for i, t in enumerate(at)] + [(9, 2, at[0])],
                                     "payment_id BIGINT, account_id BIGINT, created_at TIMESTAMP")
    want = [(None,) * 3, (1, "free", "DE"), (1, "free", "DE"), (2, "pro", None), (None,) * 3, (None,) * 3,
            (3, "team", "FR"), (3, "team", "FR"), (None,) * 3]
    for known, wanted in ((feed, want), (feed.where("change_id < 3"), want[:6])):
        got = payment_facts.with_version_in_force(payments, account_history(snapshot, known)).orderBy("payment_id")
        assert [tuple(r)[3:] for r in got.collect()][:len(wanted)] == wanted


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_last_year(spark, folder):
    path = data_root(folder)
    rows = customers.sales_forecast(spark, path).collect()
    actual = {(n, m): c for n, m, c in duck(path).execute("""
        SELECT n_name, CAST(date_trunc('month', o_orderdate) AS DATE), CAST(sum(round(o_totalprice * 100)) AS BIGINT)
        FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
        GROUP BY 1, 2""").fetchall()}
    now = max(m for _, m in actual)
    nations = {n for n, _ in actual}
    assert len(rows) == 12 * len(nations) and all(r["forecast_cents"] >= 0 for r in rows)
    error = naive = 0
    for r in rows:
        if r["month"] >= now:
            assert r["sales_cents"] is None
            continue
        sales = actual.get((r["nation"], r["month"]), 0)
        assert r["sales_cents"] == sales
        error += abs(r["forecast_cents"] - sales)
        naive += abs(actual.get((r["nation"], r["month"].replace(year=r["month"].year - 1)), 0) - sales)
    assert error <= 0.95 * naive


def test_forecast_of_the_test_months_uses_no_later_orders(spark):
    sales = spark.createDataFrame([("N", dt.date(2020 + m // 12, m % 12 + 1, 1), 100 + m) for m in range(30)],
                                  "nation STRING, month DATE, cents BIGINT")
    cut = dt.date(2022, 1, 1)
    both = [customers.monthly_forecast(s, cut, cut, 6).orderBy("month").collect()
            for s in (sales, sales.where(F.col("month") < F.lit(cut)))]
    assert both[0] == both[1]
