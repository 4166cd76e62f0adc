import pytest

from quarry.plans import star
from tests.oracle import assert_matches_sql

CASES = [
    (star.revenue_by_nation_year, star.REVENUE_BY_NATION_YEAR_SQL),
    (star.revenue_rollup, star.REVENUE_ROLLUP_SQL),
    (star.revenue_cube, star.REVENUE_CUBE_SQL),
    (star.orders_without_lines, star.ORDERS_WITHOUT_LINES_SQL),
    (star.top_parts_per_supplier, star.TOP_PARTS_PER_SUPPLIER_SQL),
    (star.running_customer_spend, star.RUNNING_CUSTOMER_SPEND_SQL),
    (star.customer_retention, star.CUSTOMER_RETENTION_SQL),
    (star.lines_before_order, star.LINES_BEFORE_ORDER_SQL),
    (star.repeated_line_keys, star.REPEATED_LINE_KEYS_SQL),
    (star.order_priority_pivot, star.ORDER_PRIORITY_PIVOT_SQL),
    (star.median_order_value, star.MEDIAN_ORDER_VALUE_SQL),
    (star.top_customers_per_nation, star.TOP_CUSTOMERS_PER_NATION_SQL),
    (star.same_nation_supply, star.SAME_NATION_SUPPLY_SQL),
    (star.star_key_checks, star.STAR_KEY_CHECKS_SQL),
    (star.pricing_summary, star.PRICING_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_star_job_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_star_job_on_odd_rows(spark, job, sql):
    from tests.conftest import data_root
    import os
    odd = os.path.join(os.path.dirname(data_root("sf0.01")), "odd")
    assert_matches_sql(job(spark, odd), sql, odd)


def test_rollup_levels_add_up(spark, root):
    df = star.revenue_rollup(spark, root).toPandas()
    by_level = df.groupby("level")["revenue_e4"].sum()
    assert by_level[0] == by_level[1] == by_level[2]


def test_key_check_passes_without_orphans(spark, root):
    report = star.assert_star_keys(spark, root)
    assert report.count() == len(star.STAR_RELATIONS)
