import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.functions.timecols import utc_date
from quarry.plans import account_days as ad
from quarry.plans.app_events import raw_events
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

ODD = os.path.join(os.path.dirname(data_root("sf0.01")), "odd")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_day_by_day_equals_one_build(spark, folder):
    path = ODD if folder == "odd" else data_root(folder)
    assert_matches_sql(ad.account_days_incremental(spark, path), ad.ACCOUNT_DAYS_SQL, path)


def test_repeated_loads_change_nothing_and_leave_other_days_alone(spark, small_root):
    base = tempfile.mkdtemp(prefix="quarry-days-")
    events = raw_events(spark, small_root)
    days = [r[0] for r in events.select(utc_date(F.col("received_at"))).distinct().orderBy(1).limit(4).collect()]
    for day in days:
        ad.load_arrival_day(events, day, base)

    def files():
        return {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(f"{base}/account_days")
                for f in names if f.endswith(".parquet")}

    rows, before = sorted(map(tuple, ad.read_account_days(spark, base).collect())), files()
    ad.load_arrival_day(events, days[1], base)
    assert sorted(map(tuple, ad.read_account_days(spark, base).collect())) == rows
    assert before.keys() & files().keys()


def test_a_load_reads_the_events_of_its_own_day_only(spark, tmp_path, monkeypatch):
    duckdb.sql(f"""COPY (SELECT id // 2 AS event_id, TIMESTAMPTZ '2026-03-01 12:00:00Z' + to_days(CAST(id % 3 AS INT))
        AS received_at, TIMESTAMPTZ '2026-03-01 11:00:00Z' AS event_time, 'a' AS device_id, id % 2 AS account_id,
        'purchase' AS event_name FROM range(30) t(id)) TO '{tmp_path}/app_events.parquet' (FORMAT parquet)""")
    files = []

    def load(events, day, base, real=ad.load_arrival_day):
        own = events.where(utc_date(F.col("received_at")) == F.lit(day)).select(F.input_file_name()).distinct()
        files.extend(r[0] for r in own.collect())
        real(events, day, base)

    monkeypatch.setattr(ad, "load_arrival_day", load)
    assert_matches_sql(ad.account_days_incremental(spark, str(tmp_path)), ad.ACCOUNT_DAYS_SQL, str(tmp_path))
    assert len(files) >= 3 and len(set(files)) == len(files)
