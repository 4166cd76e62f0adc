import os
import tempfile
from datetime import timedelta

import pytest

from quarry.sources import read_table
from quarry.streaming import reminders as rm
from tests.oracle import assert_matches_sql
from tests.test_streaming import path_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reminders_match_sql(spark, folder):
    # the log arrives in received_at order: stage the table that way
    work = tempfile.mkdtemp(prefix="quarry-arrivals-")
    for table in ("app_events", "accounts"):
        df = read_table(spark, path_of(folder), table)
        (df.orderBy("received_at") if table == "app_events" else df).coalesce(1).write.parquet(f"{work}/{table}.parquet")
    assert_matches_sql(rm.stream_checkout_reminders(spark, work), rm.STREAM_CHECKOUT_REMINDERS_SQL, path_of(folder))
