"""Near-duplicate documents by b-bit MinHash.

A document's set holds its distinct runs of five consecutive words (a shorter
text: its whole word sequence as one run; a text without words: nothing).
Two documents are linked when their sets have a Jaccard similarity of 0.75 or
more, and linked documents form groups.

1. One pass over the texts gives each document the key of its set and 128
   minima. Bands of four whole minima become bucket keys; of each minimum only
   the low four bits are kept, packed into eight longs.
2. Documents with equal sets are one node from here on, however many they are.
3. Nodes that share a bucket are candidates. Their similarity is estimated
   from the packed signatures by counting equal groups of bits and correcting
   for those that agree by chance. Only plausible candidates are compared on their
   full sets.
4. Within a bucket nodes are first compared with its most typical member, the
   one whose other buckets are fullest, which joins most of a large group
   without pairing its members. Nodes that share a bucket but are still in
   different groups then find each other by the rarest shingles of their sets,
   so no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.hashing import mix, run_hashes, word_hashes, words

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
BANDS = 32
BAND_ROWS = 4
KEPT_BITS = 4

_HASHES = BANDS * BAND_ROWS
_PACKED = _HASHES * KEPT_BITS // 64
_FACTORS = mix(np.arange(1, _HASHES + 1, dtype=np.uint64)) | np.uint64(1)
# The estimate has a standard error of about 0.04; six of them below the
# threshold a linked pair is not turned away.
_LEAST_ESTIMATE = 0.5


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words of ``text``, A-Z lower-cased."""
    hashes = word_hashes(words(text, lower=True))
    return np.unique(run_hashes(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def set_key(shingles: np.ndarray) -> bytes:
    """A 128-bit key that only equal sets share."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each of the hash functions over a set that isn't empty."""
    least = np.full(_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[i:i + 1024, None] * _FACTORS).min(axis=0), out=least)
    return least


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One bucket key per band of whole minima."""
    return mix(run_hashes_of_rows(minima.reshape(BANDS, BAND_ROWS))
               + mix(np.arange(BANDS, dtype=np.uint64)))


def run_hashes_of_rows(rows: np.ndarray) -> np.ndarray:
    """One hash per row, dependent on the order of its values."""
    out = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        out = mix(out + column)
    return out


def packed_bits(minima: np.ndarray) -> np.ndarray:
    """The low bits of the upper half of each minimum, 16 to a long."""
    low = (minima >> np.uint64(32)) & np.uint64((1 << KEPT_BITS) - 1)
    shifts = np.arange(0, 64, KEPT_BITS, dtype=np.uint64)
    return np.bitwise_or.reduce(low.reshape(_PACKED, -1) << shifts, axis=1)


def estimated_similarity(left: Column, right: Column) -> Column:
    """Similarity of two packed signatures, corrected for values equal by chance."""
    ones = int("1" * 16, 16)
    differing = None
    for i in range(_PACKED):
        x = left[i].bitwiseXOR(right[i])
        folded = (x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseOR(F.shiftrightunsigned(x, 2))
                  .bitwiseOR(F.shiftrightunsigned(x, 3)).bitwiseAND(F.lit(ones)))
        differing = F.bit_count(folded) if differing is None else differing + F.bit_count(folded)
    chance = 2.0 ** -KEPT_BITS
    return ((1 - differing / F.lit(float(_HASHES))) - chance) / (1 - chance)


def _sketches():
    schema = pa.schema([("doc_id", pa.int64()), ("h", pa.int64()), ("n_shingles", pa.int64()),
                        ("set_key", pa.binary()), ("packed", pa.list_(pa.int64())),
                        ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, h, text in zip(*(batch.column(i) for i in range(3))):
                shingles = shingle_set(text.as_py())
                if len(shingles):
                    minima = signature(shingles)
                    rows.append((doc.as_py(), h.as_py(), len(shingles), set_key(shingles),
                                 packed_bits(minima).view(np.int64),
                                 band_keys(minima).view(np.int64)))
                else:
                    rows.append((doc.as_py(), h.as_py(), 0, None, None, None))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, shingles) of the texts that really have the node's set."""
    for batch in batches:
        out = []
        for node, key, text in zip(*(batch.column(i) for i in range(3))):
            shingles = shingle_set(text.as_py())
            if set_key(shingles) == key.as_py():
                out.append((node.as_py(), shingles.view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in out], pa.int64()),
             pa.array([r[1] for r in out], pa.list_(pa.int64()))], names=["node", "shingles"])


def _linked(left: pd.Series, right: pd.Series) -> pd.Series:
    def one(a: np.ndarray, b: np.ndarray) -> bool:
        both = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * both >= THRESHOLD_PERCENT * (len(a) + len(b) - both)
    return pd.Series([one(a, b) for a, b in zip(left, right)], dtype=bool)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets are similar enough."""
    linked = F.pandas_udf(_linked, "boolean")
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b")
            .where(linked("sa", "sb")).select("a", "b"))


def _across_groups(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``nodes`` (node, n, group, packed) in different groups that may be linked.

    The shingles of a set are ordered from the rarest to the most common. For
    two sets of sizes x and y to be linked they need i = t (x + y) / (1 + t)
    shingles in common, so their first common shingle comes before fewer than i
    are left in either. Members of a family of loosely similar texts differ in
    rare shingles, which come first, so they seldom meet. On a shingle that
    many sets have, those of its largest group are only looked up, not paired
    with each other.
    """
    t = F.lit(THRESHOLD_PERCENT / (100 + THRESHOLD_PERCENT) - 1e-9)
    shingles = sets.join(nodes.select("node"), "node").select("node", F.explode("shingles").alias("s"))
    ordered = (shingles.join(shingles.groupBy("s").agg(F.count(F.lit(1)).alias("df")), "s")
               .groupBy("node").agg(F.sort_array(F.collect_list(F.struct("df", "s"))).alias("o")))
    # no partner can be smaller than the threshold's share of the set
    first = (ordered.join(nodes, "node")
             .select("node", "n", "group", "packed", F.posexplode(F.slice(
                 "o", 1, F.floor(F.col("n") * (1 - THRESHOLD_PERCENT / 100) + 1e-9).cast("int") + 1)))
             .where("col.df > 1")
             .select(F.col("col.s").alias("s"), (F.col("n") - F.col("pos")).alias("left"),
                     "node", "n", "group", "packed").checkpoint())
    largest = (first.groupBy("s", "group").agg(F.count(F.lit(1)).alias("c"), F.min("n").alias("n"))
               .groupBy("s").agg(F.max(F.struct("c", "group")).alias("top"), F.min("n").alias("least"),
                                 F.count(F.lit(1)).alias("groups"))
               .where("groups > 1").select("s", F.col("top.group").alias("top"), "least"))
    lone = (first.join(largest, "s").where((F.col("group") != F.col("top"))
                                           & (F.col("left") >= t * (F.col("n") + F.col("least"))))
            .drop("top", "least"))
    other = first.select("s", *(F.col(c).alias(f"{c}_b") for c in first.columns if c != "s"))
    needed = t * (F.col("n") + F.col("n_b"))
    return (lone.join(other, "s")
            .where((F.col("group") != F.col("group_b")) & (F.col("left") >= needed)
                   & (F.col("left_b") >= needed)
                   & (estimated_similarity(F.col("packed"), F.col("packed_b")) >= _LEAST_ESTIMATE))
            .select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b"))
            .distinct())


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, h, n_shingles, group, component_id) of every row of ``docs``.

    ``h`` is the hash of the text. ``group`` differs between groups even where a
    repeated id gives them the same ``component_id``; without words it is null.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("h"),
                        F.col(text_col).alias("text"))
    sketches = texts.mapInArrow(
        _sketches(), "doc_id BIGINT, h BIGINT, n_shingles BIGINT, set_key BINARY, "
        "packed ARRAY<BIGINT>, bands ARRAY<BIGINT>").checkpoint()
    # equal sets have equal signatures, so any document's will do
    nodes = (sketches.where("n_shingles > 0").groupBy("set_key")
             .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                  F.min(F.struct(F.isnull("doc_id"), "doc_id", "h")).alias("row"),
                  F.first("packed").alias("packed"),
                  F.first("bands").alias("bands"))
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())

    in_bucket = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = (in_bucket.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    members = in_bucket.join(shared, "bucket").checkpoint()
    fullness = members.groupBy("node").agg(F.sum("size").alias("fullness")).checkpoint()
    wanted = fullness.select("node").join(nodes, "node").select(
        "node", "set_key", F.coalesce("row.doc_id", F.lit(0)).alias("known"), F.col("row.h").alias("h"))
    # an id points to few texts, but very many rows without one can have the same text
    one_each = texts.where("doc_id IS NOT NULL").unionByName(
        texts.where("doc_id IS NULL").dropDuplicates(["text"]))
    sets = (one_each.withColumn("known", F.coalesce("doc_id", F.lit(0))).join(wanted, ["known", "h"])
            .select("node", "set_key", "text")
            .mapInArrow(_sets, "node BIGINT, shingles ARRAY<BIGINT>").dropDuplicates(["node"])
            .checkpoint())
    members = members.select("bucket", "node").join(
        fullness.join(nodes.select("node", "packed"), "node"), "node").checkpoint()

    typical = (members.groupBy("bucket").agg(F.max(F.struct("fullness", "node", "packed")).alias("t"))
               .select("bucket", F.col("t.node").alias("b"), F.col("t.packed").alias("packed_b")))
    first = (members.withColumnRenamed("node", "a").join(typical, "bucket")
             .where((F.col("a") != F.col("b"))
                    & (estimated_similarity(F.col("packed"), F.col("packed_b")) >= _LEAST_ESTIMATE))
             .select("a", "b").distinct())
    links = _confirmed(first, sets).checkpoint()
    groups = connected_components(links)

    grouped = (members.join(groups, "node", "left")
               .withColumn("group", F.coalesce("component", "node")))
    mixed = (grouped.groupBy("bucket").agg(F.min("group").alias("g0"), F.max("group").alias("g1"))
             .where("g0 <> g1").select("bucket"))
    apart = (grouped.join(mixed, "bucket").select("node", "group").distinct()
             .join(nodes.select("node", F.col("n_shingles").alias("n"), "packed"), "node").checkpoint())
    groups = connected_components(links.unionByName(_confirmed(_across_groups(apart, sets), sets)))

    labels = (nodes.select("node", "set_key", "doc_id").join(groups, "node", "left")
              .withColumn("group", F.coalesce("component", "node")))
    least = labels.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    labels = labels.join(least, "group").select("set_key", "group", "component_id")
    return (sketches.select("doc_id", "h", "n_shingles", "set_key").join(labels, "set_key", "left")
            .select("doc_id", "h", "n_shingles", "group",
                    F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group of every document of ``docs``: (doc_id, n_shingles, component_id, kept).

    ``component_id`` is the smallest id among the documents that links lead
    to, the document itself included; ``kept`` marks the document that bears
    it. Texts that are null or without words have no shingles and are groups of
    their own. A repeated id gives a row each time. A document without an id
    can be in a group, but isn't kept if the group has a document with one.
    """
    return (_grouped(docs, id_col, text_col).select("doc_id", "n_shingles", "component_id")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, whether or not ids are repeated.

    The row with the smallest id stays, one without an id only if no other has one;
    among equal ids hashes decide, so the choice doesn't depend on the order of rows.
    Of texts without words one stays for each id, and all that have no id.
    """
    # no id counts as 0: rows that this confuses have equal texts, so only one of them stays anyway
    known = F.coalesce("doc_id", F.lit(0)).alias("__id")
    chosen = (_grouped(docs, id_col, text_col).where("n_shingles > 0 OR doc_id IS NOT NULL")
              .groupBy(F.col("n_shingles") > 0, F.coalesce("group", "doc_id"))
              .agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "h")).alias("row"))
              .select("row.doc_id", F.col("row.h").alias("__h")).select(known, "__h"))
    number = F.col(id_col).cast("long")
    blank = number.isNull() & F.coalesce(F.btrim(text_col, F.lit(" \t\n\v\f\r")) == "", F.lit(True))
    same = Window.partitionBy("__id", "__h").orderBy(number.isNull(), F.xxhash64(*docs.columns))
    single = (docs.where(~blank)
              .withColumns({"__id": F.coalesce(number, F.lit(0)), "__h": F.xxhash64(text_col)})
              .withColumn("__n", F.row_number().over(same)).where("__n = 1"))
    return (single.join(chosen, ["__id", "__h"], "left_semi").select(*docs.columns)
            .unionByName(docs.where(blank)))
