"""Reminders of abandoned checkouts.

An account that starts a checkout and takes no further step within an hour is
reminded, if it agreed to marketing. The last checkout of every account waits in the
stream's state with a timer, so each reminder is issued once, when its hour has passed
on the stream's clock, also if the job stopped in between.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from quarry.functions.text import norm_name, strip_ws
from quarry.plans.app_events import DEDUP_SQL, NAME_SQL
from quarry.session import run_dir
from quarry.sources import read_table
from quarry.streaming.first_arrivals import first_arrivals, keyed_state
from quarry.streaming.sources import table_stream, tick, with_clock
from quarry.streaming.windows import start_append

WAIT = pd.Timedelta("60 minutes")
ABANDONED = "event_id BIGINT, account_id BIGINT, abandoned_at TIMESTAMP"
REMINDERS = f"{ABANDONED}, remind_at TIMESTAMP, email STRING"
REMINDER_COLUMNS = ["event_id", "account_id", "abandoned_at", "remind_at", "email"]


class _OpenCheckouts(StatefulProcessor):
    """Per account: the checkout that no step has followed yet."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", "event_id BIGINT, received_at TIMESTAMP")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        steps = [(at, event, checkout) for part in rows for at, event, checkout in
                 zip(part["received_at"], part["event_id"], part["is_checkout"])]
        if self.open.exists():
            event, at = self.open.get()
            self.handle.deleteTimer(self._end(at))
            self.open.clear()
            steps.append((pd.Timestamp(at), event, True))
        steps.sort()
        yield self._abandoned(key, [a for a, b in zip(steps, steps[1:]) if a[2] and b[0] - a[0] > WAIT])
        at, event, checkout = steps[-1]
        if checkout:
            self.open.update((int(event), at.to_pydatetime()))
            self.handle.registerTimer(self._end(at))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        event, at = self.open.get()
        self.open.clear()
        yield self._abandoned(key, [(at, event, True)])

    def close(self) -> None:
        pass

    @staticmethod
    def _end(at) -> int:
        """The first whole millisecond after the wait."""
        return int((pd.Timestamp(at) + WAIT - pd.Timestamp(0)) // pd.Timedelta("1ms")) + 1

    @staticmethod
    def _abandoned(key, steps: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame({"event_id": pd.Series([e for _, e, _ in steps], dtype="int64"),
                             "account_id": pd.Series([key[0]] * len(steps), dtype="int64"),
                             "abandoned_at": pd.Series([t for t, _, _ in steps], dtype="datetime64[us]")})


def abandoned_checkouts(events: DataFrame) -> DataFrame:
    """Checkouts of a stream of app events that no step of the account follows within the wait."""
    name = norm_name(F.col("event_name"))
    rows = events.select("event_id", "received_at", F.when(name.isin("checkout_start", "purchase"), F.col("account_id"))
                         .alias("account_id"), (name == "checkout_start").alias("is_checkout"))
    steps = first_arrivals(rows).where("account_id IS NOT NULL")
    return steps.groupBy("account_id").transformWithStateInPandas(_OpenCheckouts(), ABANDONED, "Append", "EventTime")


def run_reminders(spark: SparkSession, source: str, accounts: DataFrame, base: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Run (or resume) the stream over what has arrived; reminders are added to ``base``/reminders."""
    agreed = accounts.where(F.col("marketing_opt_in") & (strip_ws(F.col("email")) != "")).select(
        "account_id", strip_ws(F.col("email")).alias("email"))
    events = with_clock(table_stream(spark, source, "app_events", max_files_per_trigger), f"{base}/clock", "received_at")
    reminders = abandoned_checkouts(events).join(agreed, "account_id").select(
        "event_id", "account_id", "abandoned_at",
        (F.col("abandoned_at") + F.expr("INTERVAL 60 MINUTES")).alias("remind_at"), "email")
    with keyed_state(spark):
        query = start_append(reminders, f"{base}/reminders", f"{base}/checkpoint")
    query.awaitTermination()


def stream_checkout_reminders(spark: SparkSession, root: str) -> DataFrame:
    """All reminders that the event log below ``root`` leads to, once every wait has ended."""
    base, source = run_dir(spark, "stream_checkout_reminders"), f"{root}/app_events.parquet"
    accounts = read_table(spark, root, "accounts")
    run_reminders(spark, source, accounts, base)
    last = read_table(spark, root, "app_events").agg(F.max("received_at")).first()[0]
    if last is not None:
        tick(spark, f"{base}/clock", last + timedelta(hours=2))
        run_reminders(spark, source, accounts, base)
    return spark.read.schema(REMINDERS).parquet(f"{base}/reminders").select(*REMINDER_COLUMNS)


STREAM_CHECKOUT_REMINDERS_SQL = DEDUP_SQL + f""",
step AS (SELECT event_id, account_id, received_at, {NAME_SQL} AS name,
           lead(received_at) OVER (PARTITION BY account_id ORDER BY received_at, event_id) AS next_at
         FROM ev WHERE account_id IS NOT NULL AND {NAME_SQL} IN ('checkout_start', 'purchase'))
SELECT event_id, account_id, received_at AS abandoned_at, received_at + INTERVAL 60 MINUTE AS remind_at,
  trim(email) AS email
FROM step JOIN accounts USING (account_id)
WHERE name = 'checkout_start' AND (next_at IS NULL OR next_at > received_at + INTERVAL 60 MINUTE)
  AND marketing_opt_in AND trim(email) <> ''
"""
