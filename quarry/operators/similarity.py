"""Set and vector similarity operators.

``minhash_pairs`` finds candidate near-duplicate pairs with MinHash
signatures and banding (locality-sensitive hashing) and then checks each
candidate exactly, so only truly similar pairs are returned.
``cosine_top_k`` computes exact nearest neighbours by tiling the vectors into
blocks: every unordered pair of blocks is one pandas task that does one
matrix product and keeps each vector's best candidates in both directions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.topk import top_k_per_group


def hashed_set(values: Column) -> Column:
    """Distinct 64-bit hashes of an array of strings."""
    return F.array_distinct(F.transform(values, lambda s: F.xxhash64(s)))


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: a fast, well-mixing 64-bit permutation."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _signatures(sets: pd.Series, num_hashes: int) -> pd.Series:
    seeds = _mix(np.arange(1, num_hashes + 1, dtype=np.uint64))
    out = []
    with np.errstate(over="ignore"):
        for s in sets:
            if s is None or len(s) == 0:
                out.append(None)
                continue
            h = np.asarray(s, dtype=np.int64).view(np.uint64)
            out.append(_mix(h[:, None] ^ seeds[None, :]).min(axis=0).view(np.int64))
    return pd.Series(out)


def minhash_signature(hashes: Column, num_hashes: int) -> Column:
    """Array of ``num_hashes`` minima, one per seeded re-hash of the set's elements.

    A pandas UDF: for a set of n hashes this is one (n x num_hashes) numpy
    operation per row. Null for an empty or null set.
    """
    def run(sets: pd.Series) -> pd.Series:
        return _signatures(sets, num_hashes)

    return F.pandas_udf(run, "array<bigint>")(hashes)


def minhash_pairs(docs: DataFrame, id_col: str, set_col: str, threshold: float,
                  bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs (a < b) whose sets (arrays of distinct BIGINT) have Jaccard >= threshold.

    A pair becomes a candidate when its signatures agree on all ``rows``
    values of at least one of ``bands`` bands; with 20 x 5 a pair at Jaccard
    0.8 is a candidate with probability above 0.999. Candidates are
    deduplicated, then their exact Jaccard is computed from the sets.
    Returns (a, b, jaccard).
    """
    sig = (docs.select(F.col(id_col).alias("id"),
                       minhash_signature(F.col(set_col), bands * rows).alias("sig"))
           .where(F.col("sig").isNotNull()))
    band_keys = sig.select(
        "id", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                       lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows))))
        .alias("band", "bucket"))
    left = band_keys.select(F.col("id").alias("a"), "band", "bucket")
    right = band_keys.select(F.col("id").alias("b"), "band", "bucket")
    cands = (left.join(right, ["band", "bucket"]).where(F.col("a") < F.col("b"))
             .select("a", "b").distinct())
    sets = docs.select(F.col(id_col).alias("id"), F.col(set_col).alias("s"))
    j = (cands.join(sets.withColumnRenamed("id", "a").withColumnRenamed("s", "sa"), "a")
         .join(sets.withColumnRenamed("id", "b").withColumnRenamed("s", "sb"), "b"))
    inter = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - inter
    return (j.select("a", "b", (inter / union).alias("jaccard"))
            .where(F.col("jaccard") >= threshold))


def _best(sims: np.ndarray, qid: np.ndarray, tid: np.ndarray, k: int, margin: float):
    """(query, target, cosine) of each query row's candidates: every target
    within ``margin`` of the row's k-th best, so rounding cannot change the
    top k."""
    kk = min(k, sims.shape[1])
    if kk == 0 or sims.shape[0] == 0:
        return qid[:0], tid[:0], np.zeros(0)
    cut = np.partition(sims, -kk, axis=1)[:, -kk]
    r, c = np.nonzero((sims >= (cut - margin)[:, None]) & np.isfinite(sims))
    return qid[r], tid[c], sims[r, c]


def _tile_top_k(k: int, margin: float):
    def unit(vs: pd.Series) -> np.ndarray:
        m = np.vstack(vs.to_numpy()).astype(np.float64)
        return m / np.linalg.norm(m, axis=1, keepdims=True)

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        left, right = tile[tile["side"] == 0], tile[tile["side"] == 1]
        lid = left["id"].to_numpy()
        parts = []
        if len(left):
            lv = unit(left["v"])
            if tile["ti"].iat[0] == tile["tj"].iat[0]:
                # a block against itself: one product, no pair with itself
                sims = lv @ lv.T
                sims[lid[:, None] == lid[None, :]] = -np.inf
                parts.append(_best(sims, lid, lid, k, margin))
            elif len(right):
                rid = right["id"].to_numpy()
                sims = lv @ unit(right["v"]).T
                # the one product serves both directions of the block pair
                parts.append(_best(sims, lid, rid, k, margin))
                parts.append(_best(sims.T, rid, lid, k, margin))
        if not parts:
            return pd.DataFrame({"vec_id": np.zeros(0, np.int64),
                                 "neighbor_id": np.zeros(0, np.int64),
                                 "cosine": np.zeros(0)})
        return pd.DataFrame({"vec_id": np.concatenate([p[0] for p in parts]).astype(np.int64),
                             "neighbor_id": np.concatenate([p[1] for p in parts]).astype(np.int64),
                             "cosine": np.concatenate([p[2] for p in parts]).astype(np.float64)})
    return run


def cosine_top_k(vectors: DataFrame, id_col: str, vec_col: str, k: int,
                 block_rows: int = 4096, decimals: int = 6) -> DataFrame:
    """Exact top-``k`` most cosine-similar other vectors of every vector.

    Neighbours are ranked by cosine rounded to ``decimals`` places (descending),
    then by id. Vectors are split into blocks of about ``block_rows``; each
    unordered pair of blocks is scored in one task with one matrix product
    that serves both directions, keeping only each vector's best candidates,
    so no row per pair is ever produced.
    Returns (vec_id, rank, neighbor_id, cosine).
    """
    v = vectors.select(F.col(id_col).alias("id"), F.col(vec_col).alias("v"))
    n = v.count()
    blocks = max(1, -(-n // block_rows))
    v = v.withColumn("blk", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    # tile (i, j) with i <= j holds block i as side 0 and, when j > i, block j
    # as side 1: each vector is copied once per block, and each unordered
    # block pair is scored in one task
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("o")
    copies = v.select("id", "v", "blk", other)
    tiles = copies.select(
        "id", "v", F.least("blk", "o").alias("ti"), F.greatest("blk", "o").alias("tj"),
        F.when(F.col("blk") <= F.col("o"), 0).otherwise(1).alias("side"))
    margin = 2 * 10.0 ** (-decimals)
    cands = (tiles.groupBy("ti", "tj")
             .applyInPandas(_tile_top_k(k, margin),
                            "vec_id BIGINT, neighbor_id BIGINT, cosine DOUBLE"))
    ranked = top_k_per_group(cands, ["vec_id"],
                             [F.round("cosine", decimals).desc(), F.col("neighbor_id").asc()], k)
    return ranked.select("vec_id", "rank", "neighbor_id", "cosine")
