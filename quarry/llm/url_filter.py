"""Allow and block URLs by a list of hosts and path prefixes.

A rule covers its host and all subdomains, for paths that start with its own.
Each URL could be listed under any of its parent hosts and path prefixes. These
candidates are first tested against a blocked Bloom filter of the list, where
one 256-bit block answers for a key. The few that pass are joined with the list
itself, which removes false hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import slices

#: Bits for each listed rule, and the most blocks: 32 MB, whatever the list.
BITS_PER_RULE = 24
MAX_BLOCKS = 1 << 20
_WORDS = 8  # of 32 bits to a block; a key sets one bit in each
_SALTS = np.array([0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D,
                   0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31], np.uint32)


def _masks(keys: np.ndarray) -> np.ndarray:
    """The bit that each key has in each word of its block."""
    return np.uint32(1) << ((keys.astype(np.uint32)[:, None] * _SALTS) >> np.uint32(27))


def _blocks(keys: np.ndarray, n: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def build_filter(rules: DataFrame) -> np.ndarray:
    """Blocked Bloom filter of the ``host`` and ``path`` of ``rules``.

    Every task sets the bits of its own rows; blocks are combined by position, so
    the driver gets each block once.
    """
    n = min(MAX_BLOCKS, max(1, rules.count() * BITS_PER_RULE // (32 * _WORDS)))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in frames:
            keys = np.array([rule_key(h, p) for h, p in zip(df["host"], df["path"])], np.uint64)
            masks = _masks(keys).view(np.int32)
            yield pd.DataFrame({"block": _blocks(keys, n)} | {f"w{i}": masks[:, i] for i in range(_WORDS)})

    bits = (rules.select("host", "path")
            .mapInPandas(run, "block BIGINT, " + ", ".join(f"w{i} INT" for i in range(_WORDS)))
            .groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(_WORDS))).toPandas())
    table = np.zeros((n, _WORDS), np.uint32)
    table[bits["block"].to_numpy(np.int64)] = bits.drop(columns="block").to_numpy(np.int32).view(np.uint32)
    return table


def rule_key(host: str, path: str) -> int:
    """Hash of a canonical host and path."""
    return xxhash.xxh64_intdigest(f"{host}\0{path}".encode("utf-8", "surrogatepass"))


def candidates(host: str, path: str, lengths: list[int]) -> list[tuple[str, str]]:
    """Every listed form that could cover the URL, given the lengths of listed paths."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    return [(h, path[:n]) for h in hosts for n in lengths if n <= len(path)]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit("")))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id",
               url_col: str = "url", default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. The rule that is longest in
    all decides, of equally long ones that with the longer host; of repeated ones
    the verdict that comes last in the alphabet. URLs that no rule covers get
    ``default`` and a null rule, and so do null URLs.
    """
    listed = (rules.where("host IS NOT NULL").select("host", F.coalesce("path", F.lit("")).alias("path"), "verdict")
              .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    lengths = sorted(r[0] for r in listed.select(F.length("path")).distinct().collect())
    table = pages.sparkSession.sparkContext.broadcast(build_filter(listed))

    host, path = host_and_path(F.col("url"))
    parted = (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
              .select("page_id", host.alias("host"), path.alias("path")))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = table.value
        for batch in slices(batches, 4096):
            found = [(h, p, *c) for h, p in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                     for c in candidates(h, p, lengths)]
            keys = np.array([rule_key(h, p) for _, _, h, p in found], np.uint64)
            masks = _masks(keys)
            hit = ((bits[_blocks(keys, len(bits))] & masks) == masks).all(axis=1)
            kept = [row for row, ok in zip(found, hit) if ok]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in kept], pa.string()) for i in range(4)],
                names=["host", "path", "listed_host", "listed_path"])

    hits = parted.select("host", "path").where("host <> ''").distinct().mapInArrow(
        possible, "host STRING, path STRING, listed_host STRING, listed_path STRING")
    exact = hits.join(listed.select(F.col("host").alias("listed_host"),
                                    F.col("path").alias("listed_path"), "verdict"),
                      ["listed_host", "listed_path"])
    rule = F.concat("listed_host", "listed_path")
    best = exact.groupBy("host", "path").agg(F.max(F.struct(
        F.length(rule).alias("size"), F.length("listed_host").alias("host_size"),
        rule.alias("rule"), "verdict")).alias("best"))
    return parted.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
