import os

import pytest

from quarry.plans import events as ev
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

CASES = [
    (ev.events_hourly, ev.EVENTS_HOURLY_SQL),
    (ev.sessionize, ev.SESSIONIZE_SQL),
    (ev.asof_attribution, ev.ASOF_ATTRIBUTION_SQL),
]
IDS = [c[0].__name__ for c in CASES]
ODD = os.path.join(os.path.dirname(data_root("sf0.01")), "odd")


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_events_job_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_events_job_on_odd_rows(spark, job, sql):
    assert_matches_sql(job(spark, ODD), sql, ODD)


def test_sessions_split_only_above_gap(spark):
    # made-up events: gaps of exactly 30 minutes continue a session, 30m+1s splits
    rows = [(1, "2024-01-01 00:00:00", 7), (2, "2024-01-01 00:30:00", 7),
            (3, "2024-01-01 01:00:01", 7), (4, "2024-01-02 00:00:00", 7),
            (5, "2024-01-01 23:59:59", 8)]
    df = spark.createDataFrame(rows, "event_id BIGINT, ts STRING, user_id BIGINT") \
        .selectExpr("event_id", "CAST(ts AS TIMESTAMP_NTZ) AS ts", "user_id",
                    "unix_date(to_date(CAST(ts AS TIMESTAMP_NTZ))) AS __day")
    out = {r["event_id"]: r["session_index"] for r in
           ev.gap_sessions(df, ["user_id"], "ts", "event_id", ev.SESSION_GAP, "__day").collect()}
    assert out == {1: 1, 2: 1, 3: 2, 4: 3, 5: 1}
