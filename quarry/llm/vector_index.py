"""Approximate nearest neighbours by navigable small-world graphs.

Vectors are dealt over shards of a few thousand. Each shard becomes a graph of
several levels, stored as flat arrays: its vectors, and for each level the nodes
and a fixed number of neighbour positions for each. A search descends from the
sparse top level to the full bottom one. Every query asks every shard, and the
shards' answers are merged on exact distances.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 4096
QUERY_ROWS = 1024
LINKS = 16  # chosen by each node on a level; up to twice as many are kept
BREADTH = 96  # candidates held while searching the bottom level

_INDEX = ("dim INT, shard INT, ids ARRAY<BIGINT>, points ARRAY<BIGINT>, vectors ARRAY<FLOAT>, "
          "level_sizes ARRAY<INT>, nodes ARRAY<INT>, neighbours ARRAY<INT>")


def _distances(vectors: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", vectors, vectors)
    out = squares[:, None] + squares - 2 * (vectors @ vectors.T)
    return np.maximum(out, 0, out=out)


def _spread_out(near: np.ndarray, distances: np.ndarray, node: int, most: int) -> list[int]:
    """Of candidates in order of distance, those closer to ``node`` than to any chosen
    before, filled up with the nearest others."""
    chosen: list[int] = []
    own, rows = distances[node, near], distances[np.ix_(near, near)]
    closest = np.full(len(near), np.inf, rows.dtype)
    for i in range(len(near)):
        if own[i] < closest[i]:
            chosen.append(i)
            if len(chosen) == most:
                break
            np.minimum(closest, rows[i], out=closest)
    taken = set(chosen)
    chosen += [i for i in range(len(near)) if i not in taken][:most - len(chosen)]
    return near[chosen].tolist()


def link_level(distances: np.ndarray) -> np.ndarray:
    """Neighbour positions of each node of a level, padded with -1.

    Nodes link to some of the nearest that came before them, so early nodes have
    links across the whole level. Links hold both ways.
    """
    n = len(distances)
    links: list[set[int]] = [set() for _ in range(n)]
    for node in range(1, n):
        before = distances[node, :node]
        near = np.argpartition(before, 3 * LINKS)[:3 * LINKS] if node > 3 * LINKS else np.arange(node)
        near = near[np.argsort(before[near], kind="stable")]
        for other in _spread_out(near, distances, node, LINKS):
            links[node].add(other)
            links[other].add(node)
    out = np.full((n, 2 * LINKS), -1, np.int32)
    for node, own in enumerate(links):
        near = np.fromiter(own, np.int64, len(own))
        if len(near) > 2 * LINKS:
            near = near[np.argsort(distances[node, near], kind="stable")]
            near = np.array(_spread_out(near, distances, node, 2 * LINKS))
        out[node, :len(near)] = near
    return out


def build_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """The flat arrays of one shard's graph, bottom level first."""
    shard = shard.sort_values("vec_id", kind="stable")
    vectors = np.vstack(shard["v"].to_numpy()).astype(np.float32)
    rng = np.random.default_rng(len(vectors))
    heights = (-np.log(1 - rng.random(len(vectors))) / math.log(LINKS)).astype(int)
    distances = _distances(vectors)
    sizes, nodes, neighbours = [], [], []
    for level in range(heights.max() + 1):
        own = np.flatnonzero(heights >= level)
        sizes.append(len(own))
        nodes.append(own)
        neighbours.append(link_level(distances[np.ix_(own, own)] if level else distances).ravel())
    return pd.DataFrame({
        "dim": [shard["dim"].iat[0]], "shard": [shard["shard"].iat[0]],
        "ids": [shard["vec_id"].to_numpy()], "points": [shard["point"].to_numpy()],
        "vectors": [vectors.ravel()], "level_sizes": [sizes],
        "nodes": [np.concatenate(nodes).astype(np.int32)], "neighbours": [np.concatenate(neighbours)]})


def _search_level(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray,
                  breadth: int) -> np.ndarray:
    """The nearest ``breadth`` positions found from ``start`` for each query, all queries at once."""
    n, rows = len(vectors), np.arange(len(queries))[:, None]
    breadth = min(breadth, n)

    def measure(at: np.ndarray) -> np.ndarray:
        gap = vectors[at] - queries[:, None, :]
        return np.einsum("qnd,qnd->qn", gap, gap)

    seen = np.zeros((len(queries), n + 1), bool)
    beam = np.full((len(queries), breadth), n)
    far = np.full(beam.shape, np.inf, np.float32)
    done = np.ones(beam.shape, bool)
    beam[:, 0], far[:, :1], done[:, 0] = start, measure(start[:, None]), False
    seen[rows[:, 0], start] = True
    while not done.all():
        pick = np.where(done, np.inf, far).argmin(axis=1)
        active = ~done[rows[:, 0], pick]
        done[rows[:, 0], pick] = True
        reached = links[np.where(active, beam[rows[:, 0], pick], 0)]
        reached = np.where((reached >= 0) & active[:, None], reached, n)
        new = ~seen[rows, reached] & (reached < n)
        seen[rows, reached] = True
        gaps = np.where(new, measure(np.where(new, reached, 0)), np.inf).astype(np.float32)
        far, beam = np.hstack([far, gaps]), np.hstack([beam, np.where(new, reached, n)])
        done = np.hstack([done, ~new])
        keep = np.argpartition(far, breadth - 1, axis=1)[:, :breadth]
        far, beam, done = far[rows, keep], beam[rows, keep], done[rows, keep]
    order = np.argsort(far, axis=1, kind="stable")
    return beam[rows, order]


def search_shard(index: pd.Series, queries: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` nearest vectors found for each query; the number of vectors where
    there are no more."""
    vectors = np.asarray(index["vectors"], np.float32).reshape(len(index["ids"]), -1)
    nodes, links = np.asarray(index["nodes"]), np.asarray(index["neighbours"]).reshape(-1, 2 * LINKS)
    sizes = list(index["level_sizes"])
    start = np.zeros(len(queries), int)
    for level in range(len(sizes) - 1, -1, -1):
        first = sum(sizes[:level])
        own = nodes[first:first + sizes[level]]
        found = _search_level(vectors[own], links[first:first + sizes[level]],
                              queries.astype(np.float32), start, max(BREADTH, 2 * k) if level == 0 else 4)
        if level:
            below = nodes[sum(sizes[:level - 1]):first]
            start = np.searchsorted(below, own[found[:, 0]])
    return found[:, :k]


def usable(v: Column) -> Column:
    """Whether a vector has components, all finite, and not all zero."""
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> tuple[DataFrame, int]:
    """The graphs of ``vectors`` (vec_id, point, v), one row per shard, and the number of shards."""
    shards = max(1, -(-vectors.count() // shard_rows))
    dealt = vectors.select(
        "vec_id", "point", "v", F.size("v").alias("dim"),
        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
    return dealt.groupBy("dim", "shard").applyInPandas(build_shard, _INDEX).checkpoint(), shards


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
            vec_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): up to ``k`` near vectors for each row of ``queries``.

    ``score`` is the Euclidean distance in double precision; equally near vectors
    go by id. A query never finds its own id. Vectors that are null, zero, of
    another length or with components that are null or not finite take no part, nor
    do rows without an id. Equal vectors are indexed once and all found. Where an
    id is repeated, the smallest of its vectors asks, and each row can be found.
    """
    def clean(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vec_col).alias("v"))
                .where(F.col("vec_id").isNotNull() & usable(F.col("v"))))

    # equal vectors are one point; beyond k + 1 copies, those with larger ids can't be among the nearest
    copies = (clean(vectors)
              .withColumn("n", F.row_number().over(Window.partitionBy("v").orderBy("vec_id")))
              .where(F.col("n") <= k + 1)
              .withColumn("point", F.monotonically_increasing_id())
              .withColumn("point", F.min("point").over(Window.partitionBy("v"))).checkpoint())
    index, shards = build_index(copies.where("n = 1").select("vec_id", "point", "v"))

    # a query passes over all points of its own id
    own = copies.groupBy("vec_id").agg(F.count_distinct("point").alias("own")).where("own > 1")
    asked = (clean(queries).groupBy("vec_id").agg(F.min("v").alias("v")).join(own, "vec_id", "left")
             .withColumn("most", k + F.coalesce("own", F.lit(1))))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    asked = asked.select(
        F.col("vec_id").alias("query_id"), "v", "most", F.size("v").alias("dim"),
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    copied = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(graph: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if graph.empty or block.empty:
            return pd.DataFrame({"query_id": [], "most": [], "first": [], "point": [], "score": []})
        own = graph.iloc[0]
        ids = np.asarray(own["ids"])
        points = np.vstack(block["v"].to_numpy()).astype(np.float64)
        found = search_shard(own, points, int(block["most"].max()))
        query, place = np.nonzero(found < len(ids))
        at = found[query, place]
        stored = np.asarray(own["vectors"], np.float64).reshape(len(ids), -1)
        return pd.DataFrame({"query_id": block["query_id"].to_numpy()[query],
                             "most": block["most"].to_numpy()[query], "first": ids[at],
                             "point": np.asarray(own["points"])[at],
                             "score": np.sqrt(((stored[at] - points[query]) ** 2).sum(axis=1))})

    keys = ("dim", "shard", "block")
    found = copied.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        search, "query_id BIGINT, most BIGINT, first BIGINT, point BIGINT, score DOUBLE")
    order = Window.partitionBy("query_id").orderBy("score", "first")
    found = found.withColumn("n", F.row_number().over(order)).where("n <= most")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.join(copies.select("point", "vec_id"), "point").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
