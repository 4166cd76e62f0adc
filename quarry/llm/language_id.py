"""Language of a document by rank-order profiles of character n-grams.

Each language's profile is the list of its most frequent n-grams, of one to
three characters, in order. A document's own list is compared with each profile:
an n-gram counts as many places as it is out of order, or the length of the
profile if it isn't in it. The language with the smallest sum wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import slices

PROFILE_SIZE = 400
# Labelled documents per language that a profile is learned from, on average if there are more.
SAMPLE_PER_LANGUAGE = 2000
UNKNOWN = "und"


def gram_code(gram: str) -> int:
    """Up to three characters as one number; numbers sort as the n-grams do."""
    return sum(ord(c) << shift for c, shift in zip(gram, (42, 21, 0)))


def gram_text(code: int) -> str:
    """The n-gram of a code."""
    return "".join(chr(c) for shift in (42, 21, 0) if (c := code >> shift & 0x1FFFFF))


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For each code point, 1 for a letter, 2 for white space and 0 for all others."""
    return np.array([c.isalpha() + 2 * c.isspace() for c in map(chr, range(0x110000))], np.int8)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the n-grams of the whole text in order, and how often each occurs.

    Only letters count, in lower case, with a space for the start and the end of a word.
    """
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _kinds()[points]
    points = np.where(kinds == 2, 32, points)[kinds > 0].astype(np.int64)
    points = points[np.append(True, (points[1:] != 32) | (points[:-1] != 32))]
    if len(points) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    single = points << 42
    double = single[:-1] | points[1:] << 21
    triple = (double[:-1] | points[2:])[points[1:-1] != 32]
    return np.unique(np.concatenate([single[points != 32], double, triple]), return_counts=True)


def most_frequent(codes: np.ndarray, counts: np.ndarray, n: int = PROFILE_SIZE) -> np.ndarray:
    """The ``n`` most frequent n-grams, equally frequent ones in their own order."""
    if len(codes) > n:
        enough = counts >= np.partition(counts, -n)[-n]
        codes, counts = codes[enough], counts[enough]
    return codes[np.lexsort((codes, -counts))[:n]]


def learn_profiles(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE,
                   id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang") -> dict[str, list[str]]:
    """Profiles by language, from all documents of each or about ``sample_per_language``.

    Rows without an id, a text or a language aren't used. The profiles are as
    long as PROFILE_SIZE, so they fit the driver whatever the corpus.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                           F.col(text_col).alias("text")).dropna()
    # a language's documents are chosen where they lie, by a bound on the hashes of their ids
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()
    if not sizes:
        return {}
    bounds = labelled.sparkSession.createDataFrame(
        [(r["lang"], int(min(1.0, sample_per_language / r["n"]) * (1 << 30))) for r in sizes], "lang STRING, bound BIGINT")
    # one row per language, as many as there are profiles
    chosen = rows.join(F.broadcast(bounds), "lang").where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.col("bound"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, Counter] = {}
        for batch in slices(batches):
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                codes, counts = gram_counts(text.as_py())
                total = totals.setdefault(lang, Counter())
                for code, n in zip(codes.tolist(), counts.tolist()):
                    total[code] += n
        for lang, counts in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.int64()),
                 pa.array(list(counts.values()), pa.int64())], names=["lang", "gram", "n"])

    counted = (chosen.select("lang", "text")
               .mapInArrow(run, "lang STRING, gram BIGINT, n BIGINT")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PROFILE_SIZE)
    profiles: dict[str, list[str]] = {}
    for row in top.orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(gram_text(row["gram"]))
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, list[str]], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs``.

    ``score`` is 1 when the order of n-grams is that of the profile and 0 when
    they have none in common. A null text, one without a letter, or an empty set
    of profiles gives ``und`` with score 0. Equal distances go to the language
    that comes first in the alphabet.
    """
    langs = sorted(profiles)
    known = np.array(sorted({gram_code(g) for grams in profiles.values() for g in grams}), np.int64)
    places = np.full((len(known) + 1, len(langs)), -1)  # the last row is for all other n-grams
    for k, lang in enumerate(langs):
        places[np.searchsorted(known, [gram_code(g) for g in profiles[lang]]), k] = range(len(profiles[lang]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, scores = [], []
            for text in batch.column(1):
                own = most_frequent(*gram_counts(text.as_py()))
                if not len(own) or not len(known):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                at = np.searchsorted(known, own)
                theirs = places[np.where(np.append(known, -1)[at] == own, at, len(known))]
                out = np.minimum(np.abs(theirs - np.arange(len(own))[:, None]), PROFILE_SIZE)
                distance = np.where(theirs < 0, PROFILE_SIZE, out).sum(axis=0)
                best = int(distance.argmin())
                names.append(langs[best])
                scores.append(1.0 - float(distance[best]) / (PROFILE_SIZE * len(own)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col)).mapInArrow(
        run, docs.select(F.col(id_col).alias("doc_id")).schema
        .add("lang_pred", "string").add("score", "double"))
