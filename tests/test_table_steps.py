import os
import tempfile

from pyspark.sql import functions as F

from quarry.plans import accounts as acc
from quarry.plans import app_events as ae
from quarry.sources import read_table
from tests.oracle import rows_of


def files_by_partition(path):
    out = {}
    for d in sorted(os.listdir(path)):
        if d.startswith("event_date="):
            out[d] = sorted(f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet"))
    return out


def test_ingest_rerun_replaces_output(spark, root):
    base = tempfile.mkdtemp(prefix="quarry-ingest-")
    raw = ae.raw_events(spark, root)
    events, quarantine = ae.write_ingest(raw, base)
    first = rows_of(ae.read_clean(spark, events).collect())
    first_q = spark.read.parquet(quarantine).count()
    ae.write_ingest(raw, base)
    assert rows_of(ae.read_clean(spark, events).collect()) == first
    assert spark.read.parquet(quarantine).count() == first_q
    reasons = {r[0] for r in spark.read.parquet(quarantine).select("reason").distinct().collect()}
    assert reasons <= {"bad_name", "bad_payload"}


def test_erasure_rewrites_only_affected_partitions(spark, root):
    base = tempfile.mkdtemp(prefix="quarry-erase-")
    table = os.path.join(base, "events")
    (ae.erasable_events(ae.raw_events(spark, root)).repartition("event_date").write
     .partitionBy("event_date").parquet(table))
    before = files_by_partition(table)
    updates = read_table(spark, root, "account_updates").dropDuplicates(["change_id"])
    erased_ids = {r[0] for r in ae.erased_accounts(updates).collect()}
    affected = {f"event_date={r[0]}" for r in spark.read.parquet(table)
                .where(F.col("account_id").isin(list(erased_ids))).select("event_date")
                .distinct().collect()}
    out = ae.apply_erasure(spark, table, updates, os.path.join(base, "log"))
    after = files_by_partition(table)
    assert set(before) == set(after)
    for part in before:
        assert (before[part] == after[part]) == (part not in affected)
    assert out.where(F.col("account_id").isin(list(erased_ids))).count() == 0
    logged = {r[0] for r in spark.read.parquet(os.path.join(base, "log")).collect()}
    assert logged == erased_ids


def test_publish_switches_versions_atomically(spark):
    base = tempfile.mkdtemp(prefix="quarry-publish-")
    table = os.path.join(base, "t")
    acc.publish(spark.range(3), table)
    assert acc.read_published(spark, table).count() == 3
    acc.publish(spark.range(5), table)
    assert acc.read_published(spark, table).count() == 5
