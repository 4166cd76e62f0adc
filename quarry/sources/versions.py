"""Versioned tables in the shared folder.

Each version of a table is written to a folder of its own. Only when it is complete is
a commit marker added; readers take the version that the newest marker names, so
they see either the previous or the new table, never a partly written one.
Replaced versions stay until someone removes them.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import shared_dir


def table_home(spark: SparkSession, job: str, root: str) -> str:
    """The folder of the table that ``job`` maintains for the inputs below ``root``."""
    source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/{job}/{source}"


def new_version() -> str:
    """Name of a version that nothing has been written to yet."""
    return f"v-{uuid.uuid4().hex}"


def commit_version(spark: SparkSession, table_dir: str, version: str) -> None:
    """Make a completely written ``version`` the live one."""
    marker = spark.createDataFrame([(f"{time.time_ns():020d} {version}",)], "value STRING")
    marker.coalesce(1).write.mode("append").text(f"{table_dir}/_commits")


def live_version(spark: SparkSession, table_dir: str) -> str:
    """The folder of the live version."""
    newest = spark.read.text(f"{table_dir}/_commits").agg(F.max("value")).first()[0]
    return f"{table_dir}/{newest.split(' ', 1)[1]}"


def publish(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new version of the table at ``table_dir`` and make it live."""
    version = new_version()
    df.write.mode("errorifexists").parquet(f"{table_dir}/{version}")
    commit_version(df.sparkSession, table_dir, version)
    return f"{table_dir}/{version}"


def read_published(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the live version of a table written with :func:`publish`."""
    return spark.read.parquet(live_version(spark, table_dir))
