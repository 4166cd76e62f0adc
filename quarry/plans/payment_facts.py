"""Payments with the account version that was in force when each was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws
from quarry.operators.ordered import carry_last
from quarry.plans.accounts import ACCOUNT_HISTORY_SCD2_SQL, account_history, changes
from quarry.plans.app_events import day_bucket
from quarry.plans.payments import PAYMENTS_LEDGER_SQL, ledger
from quarry.session import run_dir
from quarry.sources import read_table

COPIED = ["payment_id", "order_ref", "account_id", "created_at", "kind", "status", "amount_usd"]
FACT_COLUMNS = [*COPIED, "account_version", "plan", "country"]


def version_marks(history: DataFrame) -> DataFrame:
    """(account_id, at, place, state): from when on which version of an account is in force.

    A version's end, where no other follows, is a state with null values. Times of
    one account rise with ``place``: a version that a later one precedes in time
    never shows after it, and is left out for that span.
    """
    real = history.where("valid_to IS NULL OR valid_to > valid_from")
    values = F.struct("version", F.lower(strip_ws(F.col("plan"))).alias("plan"),
                      F.upper(strip_ws(F.col("country"))).alias("country"))
    begins = real.select("account_id", F.col("valid_from").alias("at"), (2 * F.col("version")).alias("place"),
                         values.alias("state"))
    kind = begins.schema["state"].dataType.simpleString()
    ends = real.where("valid_to IS NOT NULL").select(
        "account_id", F.col("valid_to").alias("at"), (2 * F.col("version") + 1).alias("place"),
        F.struct(*(F.lit(None).alias(c) for c in ("version", "plan", "country"))).cast(kind).alias("state"))
    later = Window.partitionBy("account_id").orderBy("place").rowsBetween(1, Window.unboundedFollowing)
    return (begins.unionByName(ends).withColumn("later", F.min("at").over(later))
            .where("later IS NULL OR at < later").drop("later"))


def with_version_in_force(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Add account_version, plan and country as of created_at; null when no version was in force.

    Versions and payments of an account are put in one order of time, and each payment
    takes the last state before it. So no payment meets all versions of its
    account, and an account with very many payments is split by days.
    """
    marks = version_marks(history).select("account_id", "at", "place", "state")
    kind = marks.schema["state"].dataType
    rows = payments.withColumns({"at": F.col("created_at"), "place": F.lit(2 ** 31 - 1),
                                 "state": F.lit(None).cast(kind)})
    both = rows.unionByName(marks, allowMissingColumns=True).withColumn("day", day_bucket("at"))
    found = carry_last(both, ["account_id"], ["at", "place", "payment_id"], "day", "state", "in_force")
    return found.where("payment_id IS NOT NULL").select(
        *payments.columns, F.col("in_force.version").alias("account_version"), "in_force.plan", "in_force.country")


def payment_facts(spark: SparkSession, root: str) -> DataFrame:
    """Write the payment fact table and return it."""
    history = account_history(read_table(spark, root, "accounts"), changes(spark, root))
    facts = with_version_in_force(ledger(spark, root).select(*COPIED), history)
    folder = run_dir(spark, "payment_facts")
    facts.select(*FACT_COLUMNS).write.parquet(folder)
    return spark.read.parquet(folder)


PAYMENT_FACTS_SQL = f"""
WITH ledger AS ({PAYMENTS_LEDGER_SQL}), history AS ({ACCOUNT_HISTORY_SCD2_SQL})
SELECT payment_id, order_ref, l.account_id, created_at, kind, status, amount_usd, version AS account_version,
  lower(trim(plan)) AS plan, upper(trim(country)) AS country
FROM ledger l LEFT JOIN history h
  ON h.account_id = l.account_id AND valid_from <= created_at AND (valid_to IS NULL OR valid_to > created_at)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY version DESC NULLS LAST) = 1
"""
