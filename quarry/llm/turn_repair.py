"""Faults in the structure of conversations, and their cheapest repair.

A sound conversation has an optional system turn and then pairs of a user's and an
assistant's turn. Blank turns, turns seen before in the conversation, cut-off
turns and roles out of place are faults. A repair gives every turn one of four
edits: K keeps it, R gives it the role that the order asks for, D deletes it, and
I inserts an empty turn before it. The repair with the lowest cost is taken, and of
equal ones that whose letters come first in ASCII order.

One integer holds both criteria: its high digits are the cost, and below them each
octal digit is one edit's letter, from the first edit on, with zeros after the last.
So the smaller integer is the better repair, and a shortest path over (turn, role
before it) finds it.

The edits of a conversation need one byte for each of its turns. Texts are read
as a stream, so that a task never holds all texts of a conversation. For n turns the
time grows with n * n / 64: 100,000 turns take some ten seconds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import WHITESPACE
from quarry.llm.batches import Memo, slices
from quarry.llm.runs import in_runs
from quarry.llm.storage import stored

KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST = 0, 1, 2, 5
# What a cut-off turn costs in addition if it stays.
CUT_COST = 5
# Octal digit of each edit, in ASCII order; 0 follows the last edit.
EDITS = "DIKR"
_D, _I, _K, _R = range(1, 5)

# The role before a turn: none yet, system, user, assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_LEGAL = {"su", "ua", "au"}

PLAN_SCHEMA = ("conv_id BIGINT, gaps BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, "
               "illegal BIGINT, cost BIGINT, audit STRING")


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the best repair. Each turn is the initial of its role (``s``, ``u``,
    ``a`` or another byte), as a capital if cut off, or ``-`` if it has to go."""
    # the best repair costs no more than deleting all, which bounds the inserted turns
    width = 3 * (len(turns) + DELETE_COST * len(turns) // INSERT_COST + 4)
    low = (1 << width) - 1
    never = (DELETE_COST * len(turns) + 4 * INSERT_COST + 1) << (width + 1)

    def before(edit: int, cost: int, rest: int) -> int:
        return (((rest >> width) + cost) << width) | (edit << (width - 3)) | ((rest & low) >> 3)

    def with_inserts(best: list[int]) -> list[int]:
        for _ in range(2):  # a third inserted turn in a row never pays
            best = [min(best[s], before(_I, INSERT_COST, best[_NEXT[s]])) for s in range(4)]
        return best

    best = with_inserts([0, never, never, 0])
    for turn in reversed(turns):
        cut = CUT_COST if 65 <= turn <= 90 else 0
        own = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}.get(chr(turn).lower())
        options = [[before(_D, DELETE_COST, rest)] for rest in best]
        if turn != ord("-"):
            for state, ways in enumerate(options):
                ways.append(before(_R, REROLE_COST + cut, best[_NEXT[state]]))
                if own == _NEXT[state] or (own, state) == (_SYSTEM, _START):
                    ways.append(before(_K, KEEP_COST + cut, best[own]))
        best = with_inserts([min(ways) for ways in options])
    digits = format(best[_START] & low, "o").zfill(width // 3).rstrip("0")
    return best[_START] >> width, digits.translate(str.maketrans("1234", EDITS))


def _in_order(turns: DataFrame, *more: Column) -> DataFrame:
    """Columns that order a conversation's turns, without their whole texts, and ``more``."""
    return turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.substring("text", 1, 64).alias("head"), F.xxhash64("text").alias("mark"), *more)


ORDER = ["turn", "role", "head", "mark"]


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and best repair of each conversation of ``turns`` (conv_id, turn, role, text).

    Turns are taken by ``turn``, null first; equal ones by role and text. Every turn
    counts for its first fault only: ``blank``, ``duplicate`` (role and text seen
    before) or ``truncated`` (no end mark). ``gaps`` counts missing turn numbers and
    ``illegal`` neighbours whose roles don't follow each other. ``cost`` and
    ``audit`` are those of the repair. Null roles and texts count as empty, other
    columns don't matter, and turns without a conv_id are left out.
    """
    text = F.coalesce("text", F.lit(""))
    end = F.right(F.rtrim(text, F.lit(WHITESPACE)), F.lit(1))
    rows = _in_order(turns, (end == "").alias("empty"), end.isin(".", "!", "?").alias("ended"),
                     F.unhex(F.md5(text.cast("binary"))).alias("digest"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Memo(cheapest_edits, 10_000)
        now = plan = None
        for batch in slices(batches, 4096):
            done = []
            names = ["conv_id", "turn", "role", "empty", "ended", "digest"]
            for conv, *turn in zip(*(batch.column(n).to_pylist() for n in names)):
                if plan is None or conv != now:
                    if plan is not None:
                        done.append((now, *plan.result(best)))
                    now, plan = conv, _Faults()
                plan.add(*turn)
            yield _plans(done)
        if plan is not None:
            yield _plans([(now, *plan.result(best))])

    return in_runs(rows, "conv_id", *ORDER).mapInArrow(run, PLAN_SCHEMA)


class _Faults:
    """Faults of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.turns, self.seen, self.counts = bytearray(), set(), [0, 0, 0, 0]
        self.first = self.last = None
        self.numbers, self.role = 0, None

    def add(self, turn: int | None, role: str, empty: bool, ended: bool, digest: bytes) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        initial = role[:1]
        if self.role is not None and self.role + initial not in _LEGAL:
            self.counts[3] += 1
        self.role = initial
        code = initial if initial in ("s", "u", "a") else "x"
        if empty:
            self.counts[0] += 1
            code = "-"
        elif (role, digest) in self.seen:
            self.counts[1] += 1
            code = "-"
        elif not ended:
            self.counts[2] += 1
            code = code.upper()
        self.seen.add((role, digest))
        self.turns += code.encode()

    def result(self, best: Memo) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        turns = bytes(self.turns)
        return gaps, *self.counts, *(best[turns] if len(turns) <= 64 else cheapest_edits(turns))


def _plans(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in PLAN_SCHEMA.split(", ")]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.string() if n == "audit" else pa.int64()) for n, c in zip(names, columns)], names=names)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The plans of ``plan_repairs``, and the repaired turns: (conv_id, place, edit, role, text).

    A conversation's repaired turns stand next to each other, in order. ``place``
    counts them from 1, and ``edit`` is K, R or I.
    """
    plans = stored(plan_repairs(turns), "conversation-repairs")
    rows = _in_order(turns, F.lit(1).alias("kind"), F.coalesce("text", F.lit("")).alias("text"))
    first = plans.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                         F.lit("").alias("role"), F.lit(None).cast("string").alias("head"),
                         F.lit(0).cast("bigint").alias("mark"), F.lit(0).alias("kind"), F.col("audit").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, edits, at, place, role = None, "", 0, 0, ""
        out: list[tuple] = []

        def expected() -> str:
            return "assistant" if role[:1] == "u" else "user"

        def inserted() -> None:
            nonlocal at, place, role
            while at < len(edits) and edits[at] == "I":
                at, place, role = at + 1, place + 1, expected()
                out.append((conv, place, "I", role, ""))

        for batch in slices(batches):
            names = ["conv_id", "kind", "role", "text"]
            for name, kind, own, text in zip(*(batch.column(n).to_pylist() for n in names)):
                if kind == 0:
                    inserted()
                    conv, edits, at, place, role = name, text, 0, 0, ""
                    continue
                inserted()
                edit, at = edits[at], at + 1
                if edit != "D":
                    place, role = place + 1, own if edit == "K" else expected()
                    out.append((conv, place, edit, role, text))
            yield _turns(out)
            out.clear()
        inserted()
        yield _turns(out)

    both = in_runs(first.unionByName(rows), "conv_id", "kind", *ORDER)
    return plans, both.mapInArrow(run, "conv_id BIGINT, place BIGINT, edit STRING, role STRING, text STRING")


def _turns(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["conv_id", "place", "edit", "role", "text"])
