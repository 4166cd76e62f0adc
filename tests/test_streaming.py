import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.plans import app_events as ae
from quarry.streaming import dedup as sd
from tests.conftest import data_root
from tests.oracle import assert_matches_sql, duck, duck_rows, rows_of, spark_rows

ODD = os.path.join(os.path.dirname(data_root("sf0.01")), "odd")
FOLDERS = ["sf0.01", "odd"]

def path_of(folder):
    return ODD if folder == "odd" else data_root(folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_app_dedup_keeps_first_arrivals(spark, folder):
    assert_matches_sql(sd.stream_app_dedup(spark, path_of(folder)), sd.STREAM_APP_DEDUP_SQL, path_of(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_ingest_matches_batch_ingest(spark, folder):
    assert_matches_sql(sd.stream_ingest_app_events(spark, path_of(folder)),
                       ae.INGEST_APP_EVENTS_SQL, path_of(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_dedup_keeps_first_in_table_order(spark, folder):
    path = os.path.join(path_of(folder), "events.parquet")
    sql = f"""SELECT event_id, ts, user_id, event_type, value, props
              FROM read_parquet('{path}', file_row_number = true)
              QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_row_number) = 1"""
    assert_matches_sql(sd.stream_dedup(spark, path_of(folder)), sql, path_of(folder))


def stage_arrivals(spark, root, table, time_col, pieces, target):
    """Split a table into ``pieces`` files in arrival order (input built for the test)."""
    df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    bounds = df.select(F.percentile_approx(F.unix_micros(F.col(time_col).cast("timestamp")),
                                           [i / pieces for i in range(1, pieces)], 1000)).first()[0]
    edges = [None, *bounds, None]
    paths = []
    for i in range(pieces):
        t = F.unix_micros(F.col(time_col).cast("timestamp"))
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (t >= edges[i])
        if edges[i + 1] is not None:
            cond = cond & (t < edges[i + 1])
        p = os.path.join(target, f"piece-{i:03d}")
        df.where(cond).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_stream_ingest_survives_restart(spark, root):
    work = tempfile.mkdtemp(prefix="quarry-restart-")
    staged = stage_arrivals(spark, root, "app_events", "received_at", 6, os.path.join(work, "staged"))
    source = os.path.join(work, "source")
    os.makedirs(source)
    base = os.path.join(work, "out")
    for i, piece in enumerate(staged):
        for f in os.listdir(piece):
            if f.endswith(".parquet"):
                os.link(os.path.join(piece, f), os.path.join(source, f"arrival-{i:03d}.parquet"))
        if i in (1, 3, 5):
            # the stream stops after consuming what has arrived and is started again later
            sd.run_ingest(spark, source, base, max_files_per_trigger=1)
    got = spark.read.parquet(os.path.join(base, "events")).select(*ae.CLEAN_COLUMNS)
    assert_matches_sql(got, ae.INGEST_APP_EVENTS_SQL, root)


def test_stream_dedup_remembers_events_without_a_time(spark):
    # made-up deliveries in two files: copies of an event that lack the time, first or later
    source, base = tempfile.mkdtemp(prefix="quarry-untimed-"), tempfile.mkdtemp(prefix="quarry-untimed-out-")
    early, late = "2024-01-01 10:00:00", "2024-01-03 10:00:00"
    for batch in ([(1, None), (2, early), (3, early)], [(1, None), (1, late), (2, None), (3, early), (4, late)]):
        rows = [(i, t, 1, "view", 0.5, None) for i, t in batch]
        (spark.createDataFrame(rows, "event_id BIGINT, ts STRING, user_id BIGINT, event_type STRING, value DOUBLE, "
                               "props STRING").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
         .coalesce(1).write.mode("append").parquet(source))
        sd.run_events_dedup(spark, source, base)
    got = spark.read.parquet(f"{base}/events").select("event_id", F.col("ts").isNull()).collect()
    assert sorted(map(tuple, got)) == [(1, True), (2, False), (3, False), (4, False)]


def test_stream_ingest_partitions_by_event_date(spark, small_root):
    base = tempfile.mkdtemp(prefix="quarry-ingest-")
    sd.run_ingest(spark, f"{small_root}/app_events.parquet", base)
    assert all(d.startswith(("event_date=", "_", ".")) for d in os.listdir(f"{base}/events"))
