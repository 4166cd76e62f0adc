import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import accounts as acc
from tests.conftest import data_root
from tests.oracle import assert_matches_sql, rows_of

CASES = [
    (acc.merge_account_updates, acc.MERGE_ACCOUNT_UPDATES_SQL),
    (acc.account_history_scd2, acc.ACCOUNT_HISTORY_SCD2_SQL),
    (acc.shared_emails, acc.SHARED_EMAILS_SQL),
    (acc.referral_depth, acc.REFERRAL_DEPTH_SQL),
    (acc.identity_graph, acc.IDENTITY_GRAPH_SQL),
    (acc.plan_transitions, acc.PLAN_TRANSITIONS_SQL),
]
IDS = [c[0].__name__ for c in CASES]
ODD = os.path.join(os.path.dirname(data_root("sf0.01")), "odd")


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_account_job_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_account_job_on_odd_rows(spark, job, sql):
    assert_matches_sql(job(spark, ODD), sql, ODD)


def test_merge_is_idempotent(spark, root):
    feed = acc.changes(spark, root)
    once = acc.merge_changes(acc.read_table(spark, root, "accounts"), feed)
    twice = acc.merge_changes(once, feed)
    assert rows_of(once.collect()) == rows_of(twice.collect())


def test_referral_cycle_gets_null_root(spark):
    # made-up accounts: 1 <- 2 <- 3 is a chain, 4 <-> 5 is a cycle, 6 points outside
    df = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 99)],
                               "account_id BIGINT, referred_by BIGINT")
    out = {r[0]: (r[1], r[2]) for r in
           acc.pointer_roots(df, "account_id", "referred_by").collect()}
    assert out == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (None, None), 5: (None, None),
                   6: (6, 0)}
