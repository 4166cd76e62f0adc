"""Cases that the given tables don't hold, on small tables built here."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.operators.ordered import gap_sessions
from quarry.plans import accounts, app_events, events, star
from quarry.sources.versions import table_home
from quarry.sources.tables import SCHEMAS


def table(spark, root, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")


def test_json_text_must_be_one_value(spark):
    texts = {'{"a":1}': True, ' {"a":1} ': True, '{"a":1,"a":2}': True, "{}": True,
             '{"a":1} x': False, '{"a":1}}': False, '{"a":1}]': False, '{"a":1},{"b":2}': False,
             '{"a":1},"b":2': False, "[1]": False, "1": False, "": False, '{"a":': False}
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = rows.select("t", J.is_json_object_text(F.col("t"))).collect()
    assert {r[0]: r[1] for r in got} == texts


def test_repeated_rows_stay_in_one_session(spark):
    start = dt.datetime(2026, 3, 1)
    rows = [(1, i, start + dt.timedelta(minutes=40 * i)) for i in range(200) for _ in range(3)]
    df = spark.createDataFrame(rows, "user INT, id INT, ts TIMESTAMP").withColumn(
        "day", F.unix_date(F.to_date("ts"))).repartition(8)
    got = gap_sessions(df, ["user"], "ts", "id", 30 * 60_000_000, "day", "n").collect()
    assert len(got) == 600 and all(r["n"] == r["id"] + 1 for r in got)


def test_hours_have_no_time_zone(spark, root):
    assert dict(events.events_hourly(spark, root).dtypes)["hour"] == "timestamp_ntz"


def test_no_retention_within_one_year(spark, tmp_path):
    day = dt.datetime(1995, 5, 1)
    table(spark, tmp_path, "orders", [(1, 1, "O", 1.0, day, "1"), (2, 2, "O", 1.0, day, "1")])
    assert star.customer_retention(spark, str(tmp_path)).count() == 0


def test_orphan_fails_the_key_check(spark, small_root, tmp_path):
    shutil.copytree(small_root, tmp_path / "t")
    (tmp_path / "t" / "nation.parquet").chmod(0o644)
    (tmp_path / "t").chmod(0o755)
    nations = spark.read.parquet(f"{small_root}/nation.parquet").withColumn("n_regionkey", F.lit(99))
    nations.toPandas().to_parquet(tmp_path / "t" / "nation.parquet")
    with pytest.raises(star.OrphanKeysError, match="n_regionkey"):
        star.assert_star_keys(spark, str(tmp_path / "t"))


@pytest.mark.parametrize("job", [app_events.ingest_app_events, accounts.merge_account_updates])
def test_rerun_replaces_the_live_table(spark, small_root, job):
    first = job(spark, small_root)
    second = job(spark, small_root)
    home = "/".join(table_home(spark, job.__name__, small_root).split("/")[-2:])
    assert all(home in f for f in first.inputFiles() + second.inputFiles())
    assert first.count() == second.count()
    assert not set(first.inputFiles()) & set(second.inputFiles())
