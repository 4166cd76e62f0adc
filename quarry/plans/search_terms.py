"""Search terms that a single edit turns into each other, to find misspellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.app_events import deduped, event_name

_SPACES = regex.compile(r"\p{White_Space}+")


def normalised(terms: pd.Series) -> pd.Series:
    """Unicode NFC, lower case, one space for each run of white space and none at the ends."""
    return terms.map(lambda t: None if t is None else
                     _SPACES.sub(" ", unicodedata.normalize("NFC", t).lower()).strip(" "))


def one_edit_apart(terms: DataFrame) -> DataFrame:
    """(term_a, term_b, searches_a, searches_b) of distinct terms that one insertion, removal or replacement separates.

    Each term is listed without each of its characters in turn. Terms that agree when both
    lack the character at the same place differ there alone; a term that equals another
    without a character is one shorter. So all pairs meet on equal keys, and only
    those pairs do. Keys are hashes, which keeps long terms short in the shuffle; the
    edit distance confirms each pair.
    """
    at = F.explode(F.sequence(F.lit(1), F.char_length("term")))
    lacking = terms.where("term <> ''").select("term", "searches", at.alias("at")).select(
        "term", "searches", "at", F.xxhash64(F.concat(
            F.expr("substring(term, 1, at - 1)"), F.expr("substring(term, at + 1)"))).alias("rest"))
    size = F.char_length("term")
    a = lacking.select("rest", "at", size.alias("size"), F.col("term").alias("term_a"), F.col("searches").alias("searches_a"))
    b = lacking.select("rest", "at", size.alias("size"), F.col("term").alias("term_b"), F.col("searches").alias("searches_b"))
    replaced = a.join(b, ["rest", "at", "size"]).where("term_a < term_b")
    whole = terms.select(F.xxhash64("term").alias("rest"), F.col("term").alias("short"), F.col("searches").alias("n"))
    inserted = (lacking.select("rest", "term", "searches").distinct().join(whole, "rest").select(
        F.least("term", "short").alias("term_a"), F.greatest("term", "short").alias("term_b"),
        F.when(F.col("term") < F.col("short"), F.col("searches")).otherwise(F.col("n")).alias("searches_a"),
        F.when(F.col("term") < F.col("short"), F.col("n")).otherwise(F.col("searches")).alias("searches_b")))
    columns = ["term_a", "term_b", "searches_a", "searches_b"]
    return (replaced.select(*columns).unionByName(inserted.select(*columns))
            .where(F.levenshtein("term_a", "term_b", 1) == 1))


def search_term_variants(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of search terms one edit apart, with how often each was searched."""
    searches = deduped(spark, root, "event_name", "search_term",
                       where=(event_name() == "search") & F.col("search_term").isNotNull())
    terms = (searches.select(F.pandas_udf(normalised, "string")("search_term").alias("term")).where("term <> ''")
             .groupBy("term").agg(F.count(F.lit(1)).alias("searches")))
    return one_edit_apart(terms)
