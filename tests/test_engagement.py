import os
import unicodedata

import pytest

from quarry.plans import app_events as ae
from quarry.plans import engagement as eg
from tests.conftest import data_root
from tests.oracle import assert_matches_sql, duck

CASES = [
    (eg.campaign_attribution, eg.CAMPAIGN_ATTRIBUTION_SQL),
    (eg.daily_active_accounts, eg.DAILY_ACTIVE_ACCOUNTS_SQL),
    (eg.funnel_conversion, eg.FUNNEL_CONVERSION_SQL),
    (eg.retention_cohorts, eg.RETENTION_COHORTS_SQL),
]
IDS = [c[0].__name__ for c in CASES]
ODD = os.path.join(os.path.dirname(data_root("sf0.01")), "odd")


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_engagement_job_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_engagement_job_on_odd_rows(spark, job, sql):
    assert_matches_sql(job(spark, ODD), sql, ODD)


def brute_force_terms(folder):
    rows = duck(folder).execute(ae.DEDUP_SQL + f"""
        SELECT search_term, device_id FROM ev
        WHERE {ae.NAME_SQL} = 'search' AND search_term IS NOT NULL""").fetchall()
    counts, devices = {}, {}
    for term, device in rows:
        t = " ".join(unicodedata.normalize("NFC", term).lower().split())
        if t:
            counts[t] = counts.get(t, 0) + 1
            devices.setdefault(t, set()).add(device)
    top = sorted(counts, key=lambda t: (-counts[t], t))[:20]
    return [(i + 1, t, counts[t], len(devices[t])) for i, t in enumerate(top)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_search_terms_brute_force(spark, folder):
    path = ODD if folder == "odd" else data_root(folder)
    got = [tuple(r) for r in eg.top_search_terms(spark, path).collect()]
    assert got == brute_force_terms(path)


def test_approx_distinct_daily_within_five_percent(spark, root):
    got = {r["day"]: r for r in ae.approx_distinct_daily(spark, root).collect()}
    exact = duck(root).execute(f"""
        SELECT {ae.DAY_SQL} AS day, COUNT(DISTINCT device_id), COUNT(DISTINCT account_id),
               COUNT(DISTINCT event_id) FROM app_events GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for day, devices, accounts, events in exact:
        r = got[day]
        assert abs(r["devices"] - devices) <= 0.05 * devices
        assert abs(r["accounts"] - accounts) <= 0.05 * accounts
        assert r["events"] == events


def test_approx_distinct_daily_keeps_no_sketch_per_event(spark, tmp_path, capsys):
    spark.sql("""SELECT id DIV 2 AS event_id, IF(id < 4, NULL, TIMESTAMP'2026-03-01 12:00:00Z') AS received_at,
                 CAST(id % 3 AS STRING) AS device_id, CAST(NULL AS BIGINT) AS account_id FROM range(20)""") \
        .write.parquet(f"{tmp_path}/app_events.parquet")
    daily = ae.approx_distinct_daily(spark, str(tmp_path))
    assert sorted((str(r["day"]), r["devices"], r["accounts"], r["events"]) for r in daily.collect()) \
        == [("2026-03-01", 3, 0, 8), ("None", 3, 0, 2)]
    daily.explain()
    by_event = [line for line in capsys.readouterr().out.splitlines() if "keys=" in line
                and "event_id" in line.split("functions=")[0]]
    assert by_event and not any("approx_count_distinct" in line for line in by_event)


def test_daily_active_law(spark, root):
    for r in eg.daily_active_accounts(spark, root).collect():
        assert r["dau"] <= r["wau"] <= r["mau"]
