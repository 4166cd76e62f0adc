"""Corpus preparation jobs: each reads its tables below ``root`` and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, language_id, leaks, near_dedup, passages, quality, secret_scan
from quarry.llm import token_counts as pieces
from quarry.llm import url_filter, vector_index, warc
from quarry.session import run_dir
from quarry.sources.tables import read_table

# Whole sites that are blocked or allowed, and exceptions below them.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, and which of each group to keep."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    path = _vocabulary("word_bpe_49k.json")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    tokens = bpe.decode(bpe.encode(docs, path), path)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by the rules for its host and path."""
    rules = spark.createDataFrame(URL_RULES, "host STRING, path STRING, verdict STRING")
    return url_filter.judge_urls(read_table(spark, root, "pages"), rules)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of them is held out from learning."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    profiles = language_id.learn_profiles(docs.where(~held_out))
    return (language_id.identify_language(docs, profiles)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return pieces.token_counts(read_table(spark, root, "documents"),
                               _vocabulary("byte_bpe_50k.tiktoken"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages with equal payloads stored once, and list the records read back."""
    folder = run_dir(spark, "page-archive")
    warc.write_archives(read_table(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth."""
    vectors = read_table(spark, root, "embeddings")
    return vector_index.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that a smaller document's passages cover, and what is left."""
    cut = passages.remove_repeated_passages(
        read_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed",
                      F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they hold."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = leaks.with_leaks(docs, read_table(spark, root, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def quality_labels(spark: SparkSession, root: str) -> DataFrame:
    """The given labels as faults: (doc_id, low_quality, toxic)."""
    return read_table(spark, root, "labels").select(
        "doc_id", (F.col("quality") == 0).alias("low_quality"), (F.col("toxic") == 1).alias("toxic"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of low quality or toxic, and whether to keep it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source", "lang")
    judged = quality.judge_documents(docs, quality_labels(spark, root), F.col("source"), F.col("lang"))
    return judged.select("doc_id", "source", "p_low_quality", "p_toxic", (~F.col("rejected")).alias("kept"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: how many each pattern finds, and the places of all."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.learn_model(docs))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    kinds = [kind for kind, *_ in secret_scan.PATTERNS]
    return found.select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(places(of(*kinds)).cast("binary"), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
