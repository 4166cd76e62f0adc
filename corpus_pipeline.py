"""Prepare a text corpus for training: from raw documents to token ids.

Each stage takes what the one before kept and is written to the shared folder.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, leaks, near_dedup, passages, quality
from quarry.llm.jobs import quality_labels
from quarry.llm.storage import stored
from quarry.sources.tables import read_table


DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """``stage`` with further columns of the documents set apart while it runs, so that
    they come back unchanged even where the stage computes columns of the same names."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        apart = {c: f"__own_{c}" for c in docs.columns if c not in DOCUMENT_COLUMNS}
        kept = stage(spark, docs.withColumnsRenamed(apart), sf_dir)
        return kept.withColumnsRenamed({own: c for c, own in apart.items()})
    return run_stage


@keeping_columns
def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that are probably of low quality or toxic."""
    judged = quality.judge_documents(docs, quality_labels(spark, sf_dir), F.col("source"), F.col("lang"))
    return judged.where(~F.col("rejected")).select(*docs.columns)


@keeping_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


@keeping_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that earlier documents have; those with nothing left go."""
    cut = passages.remove_repeated_passages(docs).where("n_removed = 0 OR n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return (cut.withColumn("text", text)
            .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
                        .otherwise(F.col("n_chars"))).select(*docs.columns))


@keeping_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that contain a benchmark item."""
    found = leaks.with_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
