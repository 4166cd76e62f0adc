"""Prefix tree of conversations: which of them start alike, and what sharing that saves.

A node is a distinct sequence of first turns; the root has none. Conversations are
dealt to shards. A shard keeps one bitset of its conversations for each (place,
turn), and one for those that end at a place. Starting from all conversations, the
bitset of a node and those of the turns at the next place intersect to the node's
children, depth first. Nodes that several shards found are then added up by a hash
of their turns.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import slices
from quarry.llm.runs import in_runs
from quarry.llm.storage import stored

# A shard ends with the conversation that brings it to so many conversations or turns.
SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 50_000

_ROOT = bytes(16)
_END = b""
_NODES = [("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("chars", pa.int64()),
          ("members", pa.int64()), ("first", pa.int64()), ("ends", pa.list_(pa.int64()))]


def set_bits(bits: int) -> Iterator[int]:
    """Places of the ones in ``bits``, ascending."""
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def shard_nodes(conversations: list[tuple[int, list[tuple[bytes, int]]]]) -> Iterator[tuple]:
    """The nodes of some conversations, given as (id, [(turn's hash, its length)]) by ascending id:
    (node, parent, depth, length of the last turn, members, smallest member, members that end here)."""
    postings: dict[tuple[int, bytes], int] = {}
    for at, (_, turns) in enumerate(conversations):
        for place, (turn, _) in enumerate([*turns, (_END, 0)]):
            postings[place, turn] = postings.get((place, turn), 0) | 1 << at
    open_nodes = [(_ROOT, None, 0, 0, (1 << len(conversations)) - 1)]
    while open_nodes:
        node, parent, depth, chars, members = open_nodes.pop()
        ends = members & postings.get((depth, _END), 0)
        rest = members ^ ends
        while rest:
            turn, size = conversations[(rest & -rest).bit_length() - 1][1][depth]
            child = rest & postings[depth, turn]
            open_nodes.append((xxhash.xxh3_128_digest(node + turn), node, depth + 1, size, child))
            rest ^= child
        first = conversations[(members & -members).bit_length() - 1][0]
        yield node, parent, depth, chars, members.bit_count(), first, [conversations[i][0] for i in set_bits(ends)]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def nodes() -> Iterator[pa.RecordBatch]:
        found = list(zip(*shard_nodes(shard)))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(found, _NODES)],
                                         names=[n for n, _ in _NODES])

    shard: list[tuple[int, list]] = []
    size = 0
    for batch in slices(batches, 4096):
        for conv, turn, chars in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "digest", "chars"))):
            if not shard or shard[-1][0] != conv:
                if len(shard) >= SHARD_CONVERSATIONS or size >= SHARD_TURNS:
                    yield from nodes()
                    shard, size = [], 0
                shard.append((conv, []))
            if turn is not None:
                shard[-1][1].append((turn, chars))
                size += 1
    if shard:
        yield from nodes()


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """(node, leaves, saved) summed over each node and all nodes below it.

    ``up`` is a node's parent. Each round adds what lies as far below again as
    the sums reach already, so that the rounds grow with the logarithm of the depth.
    """
    state = nodes.select("node", F.col("parent").alias("up"), "leaves", "saved").checkpoint()
    while state.where("up IS NOT NULL").take(1):
        below = state.groupBy(F.col("up").alias("node")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")).where("node IS NOT NULL")
        above = state.select(F.col("node").alias("up"), F.col("up").alias("next"))
        state = state.join(below, "node", "left").join(above, "up", "left").select(
            "node", F.col("next").alias("up"),
            (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")).checkpoint()
    return state.drop("up")


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tree's nodes, and which conversations end where.

    ``turns`` has conv_id, turn (the order), role and text; ``conversations`` has the
    conv_id of all, also of those without turns, which end at the root. Null roles and
    texts count as empty; of turns with equal numbers, the order is arbitrary but
    fixed. Null ids are left out, repeated ones count once, and other columns don't matter.

    Nodes: (node, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens). conv_id is the smallest member, and saved_tokens adds up, over the
    subtree, the characters of each node's last turn for all members but one.
    Ends: (node, conv_id), those of a node next to each other by ascending id.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", F.unhex(F.md5(F.concat(
        F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("digest"),
        F.char_length(text).cast("bigint").alias("chars"))
    names = conversations.select("conv_id", *(F.lit(None).cast(rows.schema[c].dataType).alias(c)
                                              for c in ("turn", "digest", "chars")))
    schema = ("node BINARY, parent BINARY, depth BIGINT, chars BIGINT, members BIGINT, first BIGINT, "
              "ends ARRAY<BIGINT>")
    found = stored(in_runs(rows.unionByName(names).where("conv_id IS NOT NULL"), "conv_id", "turn", "digest")
                   .mapInArrow(_shards, schema), "prefix-shards")
    nodes = stored(found.groupBy("node", "parent", "depth", "chars").agg(
        F.sum("members").alias("n_convs"), F.min("first").alias("conv_id")), "prefix-nodes")
    # a node of one conversation has one leaf below it and saves nothing, so only shared ones are summed
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    known = nodes.join(children, "node", "left").fillna(0, ["n_children", "single"])
    sums = _subtree_sums(known.where("n_convs > 1").select(
        "node", "parent", (F.col("single") + (F.col("n_children") == 0).cast("bigint")).alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = known.join(sums, "node", "left").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.coalesce("leaves", F.lit(1)).cast("bigint").alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).cast("bigint").alias("saved_tokens"))
    ends = found.select("node", F.explode("ends").alias("conv_id"))
    return tree, in_runs(ends, "node", "conv_id")
