"""Explicit schemas for every input table, and readers that apply them.

Tables are stored one Parquet dataset per table below a root folder
(``<root>/<name>.parquet``). Reading with a declared schema skips schema
inference and footer merging, keeps column types stable across files, and
lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark DDL schema of every table the jobs read.
SCHEMAS: dict[str, str] = {
    # star schema
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, "
                "c_mktsegment STRING",
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
    "part": "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, "
            "p_retailprice DOUBLE",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
              "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
                "l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, "
                "l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ",
    # generic event stream
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, "
              "value DOUBLE, props STRING",
    # text, web and vector tables
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    # shop app: client event log, account store, payments, FX, experiments
    "app_events": "event_id BIGINT, received_at TIMESTAMP, event_time TIMESTAMP, "
                  "device_id STRING, account_id BIGINT, event_name STRING, platform STRING, "
                  "app_version STRING, page_url STRING, referrer STRING, search_term STRING, "
                  "order_ref STRING, amount_minor BIGINT, currency STRING, payload STRING, "
                  "geo STRUCT<country: STRING, region: STRING, city: STRING>, "
                  "flags ARRAY<STRING>",
    "accounts": "account_id BIGINT, created_at TIMESTAMP, email STRING, display_name STRING, "
                "plan STRING, country STRING, referred_by BIGINT, marketing_opt_in BOOLEAN, "
                "churned BOOLEAN",
    "account_updates": "change_id BIGINT, account_id BIGINT, op STRING, changed_at TIMESTAMP, "
                       "email STRING, display_name STRING, plan STRING, country STRING, "
                       "marketing_opt_in BOOLEAN",
    "payments": "payment_id BIGINT, order_ref STRING, account_id BIGINT, created_at TIMESTAMP, "
                "kind STRING, status STRING, amount_minor BIGINT, currency STRING, "
                "method STRING, failure_code STRING, refund_of BIGINT",
    "fx_rates": "currency STRING, rate_date DATE, usd_per_unit DOUBLE",
    "experiments": "experiment_key STRING, title STRING, starts_at TIMESTAMP, ends_at TIMESTAMP, "
                   "variants ARRAY<STRING>, owner_team STRING",
    "assignments": "account_id BIGINT, experiment_key STRING, variant STRING, "
                   "assigned_at TIMESTAMP, surface STRING",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream with ``name``'s schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
