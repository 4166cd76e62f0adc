import os

import pytest

from quarry.plans import app_events as ae
from tests.conftest import data_root
from tests.oracle import assert_matches_sql, duck

CASES = [
    (ae.ingest_app_events, ae.INGEST_APP_EVENTS_SQL),
    (ae.event_rejects, ae.EVENT_REJECTS_SQL),
    (ae.erase_deleted_accounts, ae.ERASE_DELETED_ACCOUNTS_SQL),
    (ae.latency_by_platform, ae.LATENCY_BY_PLATFORM_SQL),
    (ae.error_codes_daily, ae.ERROR_CODES_DAILY_SQL),
    (ae.feature_flag_usage, ae.FEATURE_FLAG_USAGE_SQL),
    (ae.app_version_adoption, ae.APP_VERSION_ADOPTION_SQL),
    (ae.search_conversion, ae.SEARCH_CONVERSION_SQL),
    (ae.activity_by_plan_country, ae.ACTIVITY_BY_PLAN_COUNTRY_SQL),
    (ae.late_arrival_report, ae.LATE_ARRIVAL_REPORT_SQL),
    (ae.top_paths_daily, ae.TOP_PATHS_DAILY_SQL),
    (ae.approx_top_paths, ae.APPROX_TOP_PATHS_SQL),
    (ae.sessionize_app_events, ae.SESSIONIZE_APP_EVENTS_SQL),
    (ae.session_summary, ae.SESSION_SUMMARY_SQL),
    (ae.event_transitions, ae.EVENT_TRANSITIONS_SQL),
    (ae.signup_activation, ae.SIGNUP_ACTIVATION_SQL),
]
IDS = [c[0].__name__ for c in CASES]
ODD = os.path.join(os.path.dirname(data_root("sf0.01")), "odd")


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_event_job_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_event_job_on_odd_rows(spark, job, sql):
    assert_matches_sql(job(spark, ODD), sql, ODD)


def test_search_conversion_orders_search_before_purchase(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 2, 10, 0, 0)
    m = dt.timedelta(minutes=1)
    # made-up sessions: (device, session, minutes after t0, event_id, name)
    rows = [
        ("d1", 1, 0, 1, "search"), ("d1", 1, 5, 2, "purchase"),        # converted
        ("d2", 1, 0, 3, "purchase"), ("d2", 1, 5, 4, " Search "),      # purchase first
        ("d3", 1, 0, 7, "search"), ("d3", 1, 0, 6, "PURCHASE"),        # same time, lower id
        ("d4", 1, 0, 9, "purchase"), ("d4", 1, 0, 8, "search"),        # same time, higher id
        ("d5", 1, 0, 10, "search"),                                    # search only
        ("d6", 1, 0, 11, "page_view"), ("d6", 2, 90, 12, None),        # no search
    ]
    df = spark.createDataFrame(
        [(d, si, t0 + mins * m, eid, name) for d, si, mins, eid, name in rows],
        "device_id STRING, session_index INT, event_time TIMESTAMP, event_id BIGINT, "
        "event_name STRING")
    got = [tuple(r) for r in ae.daily_search_conversion(df).collect()]
    # d1 and d4 convert (d4's purchase has the higher event_id); d2 and d3 do not
    assert got == [(dt.date(2026, 3, 2), 7, 5, 2, 0.4)]
