"""Churn classifier: account attributes and March activity -> churn score.

Features are per-account aggregates (events, active days, purchases, errors,
last activity, successful/failed charges, refunds, spend) joined to the
account's attributes; the event log and payments are reduced to one row per
account before the join. A Spark ML pipeline (one-hot encoded categories +
gradient-boosted trees) is trained on the accounts outside the held-out set
(account_id mod 5 = 0), saved, reloaded and used to score every account.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.timecols import utc_date
from quarry.plans.app_events import deduped, event_name
from quarry.plans.payments import payments
from quarry.session import run_dir
from quarry.sources import read_table

CATEGORIES = ["plan", "country", "opt_in"]
NUMERIC = ["age_days", "referred", "events", "active_days", "purchases", "errors", "searches",
           "carts", "days_since_last", "charges", "failed_charges", "refunds", "spend_minor"]


def churn_features(spark: SparkSession, root: str, as_of: str = "2026-03-31") -> DataFrame:
    """One feature row per account (label ``churned`` included, never used as a feature)."""
    ref = F.to_date(F.lit(as_of))
    acc = read_table(spark, root, "accounts").select(
        "account_id", "churned",
        F.coalesce(F.lower(F.trim("plan")), F.lit("unknown")).alias("plan"),
        F.coalesce(F.upper(F.trim("country")), F.lit("unknown")).alias("country"),
        F.coalesce(F.col("marketing_opt_in").cast("string"), F.lit("unknown")).alias("opt_in"),
        F.datediff(ref, utc_date(F.col("created_at"))).cast("double").alias("age_days"),
        F.col("referred_by").isNotNull().cast("double").alias("referred"))
    name = event_name()
    ev = (deduped(spark, root, "account_id", "event_name")
          .where(F.col("account_id").isNotNull())
          .groupBy("account_id")
          .agg(F.count(F.lit(1)).alias("events"),
               F.count_distinct(utc_date(F.col("received_at"))).alias("active_days"),
               F.count_if(name == "purchase").alias("purchases"),
               F.count_if(name == "error").alias("errors"),
               F.count_if(name == "search").alias("searches"),
               F.count_if(name == "add_to_cart").alias("carts"),
               F.datediff(ref, F.max(utc_date(F.col("received_at")))).alias("days_since_last")))
    pay = (payments(spark, root).groupBy("account_id")
           .agg(F.count_if((F.col("kind") == "charge") & (F.col("status") == "succeeded"))
                .alias("charges"),
                F.count_if((F.col("kind") == "charge") & (F.col("status") == "failed"))
                .alias("failed_charges"),
                F.count_if((F.col("kind") == "refund") & (F.col("status") == "succeeded"))
                .alias("refunds"),
                F.sum(F.when((F.col("kind") == "charge") & (F.col("status") == "succeeded"),
                             F.col("amount_minor"))).alias("spend_minor")))
    feats = acc.join(ev, "account_id", "left").join(pay, "account_id", "left")
    filled = {c: 0 for c in NUMERIC if c != "days_since_last"}
    filled["days_since_last"] = 60
    feats = feats.fillna(filled)
    return feats.select("account_id", "churned", *CATEGORIES,
                        *[F.col(c).cast("double").alias(c) for c in NUMERIC])


def churn_pipeline(seed: int = 11) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORIES],
                            outputCols=[f"{c}_oh" for c in CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORIES] + NUMERIC,
                                outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4,
                        stepSize=0.1, seed=seed)
    return Pipeline(stages=[*indexers, encoder, assembler, gbt])


def in_test_set() -> F.Column:
    return F.pmod(F.col("account_id"), F.lit(5)) == 0


def train_and_score(features: DataFrame, model_dir: str) -> DataFrame:
    """Fit on the training accounts, save the model, reload it and score all accounts."""
    train = (features.where(~in_test_set())
             .withColumn("label", F.col("churned").cast("double")))
    churn_pipeline().fit(train).write().overwrite().save(model_dir)
    return score(features, PipelineModel.load(model_dir))


def score(features: DataFrame, model: PipelineModel) -> DataFrame:
    """churn_score = predicted probability of churning, for every feature row."""
    return model.transform(features).select(
        "account_id", vector_to_array("probability")[1].alias("churn_score"),
        in_test_set().alias("in_test"))


def churn_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the churn classifier, keep it, and score every account."""
    model_dir = run_dir(spark, "churn_model") + "/model"
    return train_and_score(churn_features(spark, root), model_dir)
