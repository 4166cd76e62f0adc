"""Low-quality and toxic documents, by their words and by where they come from.

A logistic classifier turns a document's words and their shapes into evidence for
or against each fault. What share of a site's documents has the fault is
estimated over the whole corpus, at two levels: a host's share is drawn towards
that of all documents, and the share of a path on the host towards the host's,
the more so the fewer documents there are. By how much the path's share differs
from the overall one is added to the document's own evidence.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.llm.batches import Memo, slices
from quarry.llm.storage import stored

# Labelled documents to learn from, and features to keep, at most.
SAMPLE_DOCS = 20_000
MAX_FEATURES = 50_000
FAULTS = ("low_quality", "toxic")
# A site's share weighs as much as so many of its own documents.
PRIOR_DOCS = 50.0
# Standard errors by which a feature's frequency must differ between the classes.
_LEAST_Z = 4.0


def word_features(word: str) -> tuple[str, tuple[int, ...]]:
    """A word's letters in lower case, and which of four shapes it has."""
    letters = "".join(filter(str.isalpha, word))
    marks = len(word) - len(letters)
    return letters.lower(), (len(letters) > 1 and letters.isupper(), not letters, marks > 1,
                             any(map(str.isdigit, word)))


def text_features(text: str | None, known: Memo) -> set[str]:
    """Distinct words of a text, and in tenths the share of its words of each shape, of lines
    that repeat others, and of words that repeat the one before;
    a share of three tenths also has the features of one and two."""
    tokens = (text or "").split()
    counts, total = Counter(tokens), len(tokens)
    found, shapes = set(), [0, 0, 0, 0]
    for word, n in counts.items():
        letters, shape = known[word]
        found.add(letters)
        for i, has in enumerate(shape):
            shapes[i] += n * has
    found.discard("")
    lines = [line for line in (text or "").split("\n") if line.strip()]
    shares = [*(n / total for n in shapes), 1 - len(set(lines)) / len(lines),
              sum(map(eq, tokens, tokens[1:])) / total] if total and lines else []
    return found | {f"{i}:{n}" for i, share in enumerate(shares) for n in range(1, math.ceil(10 * share) + 1)}


def fit_logistic(rows: list[list[int]], labels: np.ndarray, size: int,
                 penalty: float = 0.1, rounds: int = 400) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression on rows of present features."""
    of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    at = np.fromiter(chain.from_iterable(rows), np.int64, len(of))
    weights, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for n in range(1, rounds + 1):
        scores = weights[size] + np.bincount(of, weights[at], len(rows))
        gap = 1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels
        slope = np.append(np.bincount(at, gap[of], size) + penalty * weights[:size], gap.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights = weights - 0.1 * (mean / (1 - 0.9 ** n)) / (np.sqrt(square / (1 - 0.999 ** n)) + 1e-8)
    return float(weights[size]), weights[:size]


def learn_evidence(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sample_docs: int = SAMPLE_DOCS) -> dict[str, tuple[float, ...]]:
    """Weight of each telling feature for each fault; that of the empty one is the intercept.

    ``labels`` has an id and a boolean or null for each of FAULTS. At most
    ``sample_docs`` labels are used, those with the smallest hashes of their ids.
    Features are telling if they are much more or less frequent with a fault.
    """
    known = labels.dropna().dropDuplicates([id_col])
    sample = F.broadcast(known.orderBy(F.xxhash64(id_col), id_col).limit(sample_docs))
    rows = (docs.select(id_col, F.col(text_col).alias("text")).join(sample, id_col)
            .select("text", *(F.col(f).cast("int").alias(f) for f in FAULTS)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Memo(word_features)
        for batch in slices(batches):
            found = [sorted(text_features(t.as_py(), known)) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), *batch.columns[1:]],
                                             names=["features", *FAULTS])

    seen = stored(rows.mapInArrow(features, "features ARRAY<STRING>, low_quality INT, toxic INT"),
                  "quality-sample")
    total = seen.agg(F.count(F.lit(1)).alias("n"), *(F.sum(f).alias(f) for f in FAULTS)).first()
    if not total["n"]:
        return {}

    def z_score(fault: str) -> Column:
        share = F.lit(total[fault] / total["n"])
        return F.abs(F.col(fault) - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 0.25)

    strength = F.greatest(*(z_score(f) for f in FAULTS))
    counts = (seen.select(F.explode("features").alias("feature"), *FAULTS).groupBy("feature")
              .agg(F.count(F.lit(1)).alias("n"), *(F.sum(f).alias(f) for f in FAULTS)))
    telling = [row["feature"] for row in counts.withColumn("strength", strength)
               .where(F.col("strength") >= _LEAST_Z).orderBy(F.desc("strength"), "feature")
               .limit(MAX_FEATURES).select("feature").collect()]
    number = {f: i for i, f in enumerate(telling)}
    kept = seen.select(F.array_intersect("features", F.lit(telling or [""])).alias("features"), *FAULTS)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((sorted(map(number.get, features)), *faults) for batch in batches
                      for features, *faults in zip(*(c.to_pylist() for c in batch.columns)))
        fits = [fit_logistic([r[0] for r in rows], np.array([r[i] for r in rows]), len(telling))
                for i in range(1, len(FAULTS) + 1)]
        yield pa.RecordBatch.from_pydict({"base": [b for b, _ in fits], "weights": [w for _, w in fits]})

    # the bounded sample is fitted in one task; only the weights reach the driver
    fits = kept.repartition(1).mapInArrow(fit, "base DOUBLE, weights ARRAY<DOUBLE>").collect()
    return {f: tuple(w["weights"][i] for w in fits) for f, i in number.items()} | {"": tuple(w["base"] for w in fits)}


def with_evidence(docs: DataFrame, evidence: dict[str, tuple[float, ...]],
                  text_col: str = "text") -> DataFrame:
    """``docs`` with the summed weights for each fault, ``__evidence_<fault>``."""
    names = [f"__evidence_{f}" for f in FAULTS]
    schema = StructType([*docs.schema, *(StructField(n, DoubleType()) for n in names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Memo(word_features)
        for batch in slices(batches):
            sums = np.zeros((batch.num_rows, len(FAULTS)))
            for i, text in enumerate(batch.column(batch.schema.get_field_index(text_col))):
                features = text_features(text.as_py(), known) & evidence.keys()
                if features:
                    sums[i] = np.sum([evidence[f] for f in features], axis=0)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, sums.T)],
                                             names=[*batch.schema.names, *names])
    return docs.mapInArrow(run, schema)


def judge_documents(docs: DataFrame, labels: DataFrame, host: Column, path: Column,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``p_low_quality``, ``p_toxic`` and ``rejected`` (either is 0.5 or more).

    ``host`` and ``path`` say where a document comes from; null is a site like any
    other. Texts without words have no evidence and are judged by their site alone.
    Without labels nothing is rejected. Columns of ``docs`` with the names of these
    results are replaced.
    """
    docs = docs.drop(*(f"p_{f}" for f in FAULTS), "rejected")
    columns = docs.columns
    evidence = learn_evidence(docs, labels, id_col, text_col)
    base = evidence.pop("", None)
    if base is None:
        return docs.select("*", *(F.lit(0.0).alias(f"p_{f}") for f in FAULTS),
                           F.lit(False).alias("rejected"))

    def probability(i: int, prior: Column) -> Column:
        return 1 / (1 + F.exp(-(F.col(f"__evidence_{FAULTS[i]}") + base[i] + prior)))

    sited = docs.withColumns({"__host": F.coalesce(host, F.lit("")), "__path": F.coalesce(path, F.lit(""))})
    # both the sites' shares and the documents' own verdicts need it
    scored = stored(with_evidence(sited, evidence, text_col), "quality-evidence")
    paths = (scored.groupBy("__host", "__path")
             .agg(F.count(F.lit(1)).alias("n"),
                  *(F.sum(probability(i, F.lit(0.0))).alias(f) for i, f in enumerate(FAULTS)))
             .checkpoint())
    hosts = paths.groupBy("__host").agg(*(F.sum(c).alias(f"host_{c}") for c in ("n", *FAULTS)))
    total = paths.agg(*(F.sum(c).alias(c) for c in ("n", *FAULTS))).first()

    def drawn(part: str, n: str, towards: Column) -> Column:
        return (F.col(part) + PRIOR_DOCS * towards) / (F.col(n) + PRIOR_DOCS)

    priors = paths.join(hosts, "__host").select("__host", "__path", *(
        drawn(f, "n", drawn(f"host_{f}", "host_n", F.lit((total[f] or 0.0) / (total["n"] or 1))))
        .alias(f"prior_{f}") for f in FAULTS))
    judged = scored.join(priors, ["__host", "__path"])
    for i, f in enumerate(FAULTS):
        odds = F.col(f"prior_{f}") / (1 - F.col(f"prior_{f}"))
        overall = (total[f] or 0.0) / (total["n"] or 1)
        judged = judged.withColumn(f"p_{f}", probability(i, F.log(odds * (1 - overall) / overall)))
    return judged.select(*columns, *(f"p_{f}" for f in FAULTS)).withColumn(
        "rejected", F.greatest(*(f"p_{f}" for f in FAULTS)) >= 0.5)
