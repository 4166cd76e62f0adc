"""Test items that leaked into training documents.

Items are the documents of a BM25 index, and every passage of every training
document is a query against it. A score is taken as a share of what the item
scores for itself, so one threshold fits items of all lengths. Postings have the
greatest score of each block, which lets a search skip items that can't reach the
threshold. Sums of the greatest scores in small groups of items show for most
passages that nothing can reach it, and these are never searched. What is
found counts as a leak if enough word pairs of the item's question and of its
answer stand there. Long items are searched in parts, but judged as a whole.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import Memo, slices
from quarry.llm.hashing import words
from quarry.llm.storage import stored

# Passages overlap by half, so each stretch of half their length is within one.
PASSAGE_WORDS = 128
LEAST_SCORE = 0.6
LEAST_OVERLAP = 0.5
ITEMS_PER_INDEX = 20_000  # a long item counts as several
LEAKS = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"

_LEAK = ["item_id", "score", "question_overlap", "answer_overlap"]
_FOUND = "h BIGINT, g BIGINT, item_id BIGINT, part BIGINT, enough DOUBLE, " + ", ".join(f"{c} DOUBLE" for c in _LEAK[1:])
_K1, _B, _BLOCK = 1.2, 0.75, 64
_GROUP_SCORES = 1 << 24  # 64 MB


def term(word: bytes) -> str:
    """A word's letters and digits in lower case; empty if it has none."""
    return "".join(filter(str.isalnum, word.decode("utf-8", "replace").lower()))


def question_and_answer(terms: list[str], answer_at: int) -> tuple[set, set]:
    """Word pairs that start before the place ``answer_at``, less one, and the others."""
    pairs = list(zip(terms, terms[1:])) or [(t,) for t in terms]
    cut = max(0, answer_at - 1)
    return set(pairs[:cut]), set(pairs[cut:])


def cut_item(terms: list[str]) -> list[tuple[list[str], int, int, int]]:
    """An item's terms in as few parts of at most half a passage as will do, about equally long.

    A short rest would be found in every document that has its few words. Each part
    comes with the place where the answer, the item's last third, starts as seen from it,
    and with the numbers of question and answer pairs in all parts.
    """
    parts = -(-len(terms) // (PASSAGE_WORDS // 2))
    # an item of one or two words is both
    answer_at = max(2, len(terms) - max(1, len(terms) // 3))
    cuts = [len(terms) * i // parts for i in range(parts + 1)] if parts else []
    rows = [(terms[a:b], answer_at - a) for a, b in zip(cuts, cuts[1:])]
    sides = [question_and_answer(*row) for row in rows]
    return [(*row, sum(len(q) for q, _ in sides), sum(len(a) for _, a in sides)) for row in rows]


class Postings:
    """Items with a term in order, their scores, and the last item and greatest score of each block."""

    def __init__(self, items: list[int], scores: list[float]):
        self.items, self.scores, self.top = items, scores, max(scores)
        starts = range(0, len(items), _BLOCK)
        self.block_ends = [items[min(i + _BLOCK, len(items)) - 1] for i in starts]
        self.block_tops = [max(scores[i:i + _BLOCK]) for i in starts]


class ItemIndex:
    """BM25 index of some of the items' parts (item_id, part, terms, answer_at, questions, answers).

    ``df`` has the number of parts with each term, of all ``total`` parts, and
    ``mean`` is their mean length, so scores don't depend on how parts are shared out.
    """

    def __init__(self, parts: list[tuple], df: dict[str, int], total: int, mean: float):
        self.parts = [(item_id, part, *zip(question_and_answer(terms, answer_at), sizes))
                      for item_id, part, terms, answer_at, *sizes in parts]
        counts = [Counter(row[2]) for row in parts]
        postings = defaultdict(lambda: ([], []))
        for n, c in enumerate(counts):
            length = _K1 * (1 - _B + _B * sum(c.values()) / mean)
            own = {t: np.log1p((total - df[t] + 0.5) / (df[t] + 0.5)) * f * (_K1 + 1) / (f + length)
                   for t, f in c.items()}
            whole = sum(own.values())
            for t, score in own.items():
                postings[t][0].append(n)
                postings[t][1].append(float(score / whole))
        self.ids = {t: i for i, t in enumerate(postings)}
        self.postings = [Postings(*p) for p in postings.values()]
        # the greatest score of each term in each group of a few parts; the last row is for others
        groups = max(1, min(len(counts) // 2, _GROUP_SCORES // (len(self.ids) + 1)))
        self.group_tops = np.zeros((len(self.ids) + 1, groups), np.float32)
        for t, p in enumerate(self.postings):
            np.maximum.at(self.group_tops[t], np.array(p.items) * groups // len(counts), p.scores)

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """Parts that score ``least`` or more for a set of terms, by block-max WAND."""
        lists = [self.postings[t] for t in terms]
        at = [[p.items[0], i, 0] for i, p in enumerate(lists)]  # current item, list, position
        found = []

        def move(cursor: list[int], item: int) -> None:
            items = lists[cursor[1]].items
            cursor[2] = bisect_left(items, item, cursor[2])
            cursor[0] = items[cursor[2]] if cursor[2] < len(items) else -1

        while True:
            at = sorted(c for c in at if c[0] >= 0)
            reach, pivot = 0.0, -1
            for i, cursor in enumerate(at):
                reach += lists[cursor[1]].top
                if reach >= least:
                    pivot = i
                    break
            if pivot < 0:
                return found
            item = at[pivot][0]
            while pivot + 1 < len(at) and at[pivot + 1][0] == item:
                pivot += 1
            reach, skip = 0.0, at[pivot + 1][0] if pivot + 1 < len(at) else len(self.parts)
            for _, i, _ in at[:pivot + 1]:
                block = bisect_left(lists[i].block_ends, item)
                if block < len(lists[i].block_ends):
                    reach += lists[i].block_tops[block]
                    skip = min(skip, lists[i].block_ends[block] + 1)
            if reach < least:
                for cursor in at[:pivot + 1]:
                    move(cursor, max(skip, item + 1))
                continue
            score = 0.0
            for cursor in at[:pivot + 1]:
                move(cursor, item)
                if cursor[0] == item:
                    score += lists[cursor[1]].scores[cursor[2]]
                    move(cursor, item + 1)
            if score >= least:
                found.append((item, score))

    def leaks(self, tokens: list[bytes], known: Memo) -> list[tuple]:
        """Parts of items in a text: (item, part, 1 if its own pairs are there, score, and what it adds to
        the overlap with the item's question and answer), each in the passage that has most of it."""
        ids = np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))
        tokens = [tokens[i] for i in np.flatnonzero(ids >= -1)] if (ids < -1).any() else tokens
        ids = ids[ids >= -1]
        best: dict[tuple[int, int], tuple[float, ...]] = {}
        step = PASSAGE_WORDS // 2
        for start in range(0, max(1, len(ids) - step), step):
            own = np.unique(ids[start:start + PASSAGE_WORDS])
            if self.group_tops[own].sum(axis=0).max() < LEAST_SCORE - 1e-4:
                continue
            terms = None
            for part, score in self.search([int(t) for t in own if t >= 0], LEAST_SCORE - 1e-9):
                if terms is None:
                    terms = [term(w) for w in tokens[start:start + PASSAGE_WORDS]]
                    pairs = {*zip(terms, terms[1:]), *((t,) for t in terms)}
                item, number, *sides = self.parts[part]
                shared = [len(side & pairs) for side, _ in sides]
                enough = all(n >= LEAST_OVERLAP * len(side) for n, (side, _) in zip(shared, sides))
                overlaps = [n / size if size else 1.0 for n, (_, size) in zip(shared, sides)]
                # sums differ in their last digits with the order of terms
                row = (float(enough), round(score, 9), *overlaps)
                best[item, number] = max(best.get((item, number), row), row)
        return [(*at, *scores) for at, scores in sorted(best.items())]


_PARTS = "item_id BIGINT, part INT, terms ARRAY<STRING>, answer_at INT, questions INT, answers INT"


def _part_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int32(), pa.list_(pa.string()), *[pa.int32()] * 3]
    for batch in slices(batches):
        rows = [(item_id, number, *part) for item_id, text in zip(*(c.to_pylist() for c in batch.columns))
                for number, part in enumerate(cut_item([t for t in map(term, words(text)) if t]))]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                         names=[c.split()[0] for c in _PARTS.split(", ")])


def build_indexes(items: DataFrame) -> tuple[DataFrame, int]:
    """Pickled indexes (share, index) of ``items`` (id, text) in the shared folder, and their number."""
    parts = stored(items.mapInArrow(_part_rows, _PARTS), "leak-items")
    total, mean = parts.agg(F.count(F.lit(1)), F.avg(F.size("terms"))).first()
    shares = -(-total // ITEMS_PER_INDEX)
    dealt = parts.withColumn("share", F.pmod(F.xxhash64("item_id", "terms"), F.lit(max(1, shares))).cast("int"))
    terms = dealt.select("share", F.explode(F.array_distinct("terms")).alias("term"))
    df = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))

    def build(key: tuple, own: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        rows = sorted((i, n, list(t), *rest) for i, n, t, *rest in zip(*(own[c].tolist() for c in (
            "item_id", "part", "terms", "answer_at", "questions", "answers"))))
        index = ItemIndex(rows, dict(zip(known["term"], known["df"].tolist())), total, mean)
        return pd.DataFrame({"share": [key[0]], "index": [pickle.dumps(index)]})

    known = terms.distinct().join(df, "term").select(F.col("share").alias("of"), "term", "df")
    indexes = dealt.groupBy("share").cogroup(known.groupBy("of")).applyInPandas(build, "share INT, index BINARY")
    return stored(indexes, "leak-indexes"), shares


def _search(index: Broadcast):
    """Rows of the parts of items in texts (h, g, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pickle.loads(index.value)

        def number(word: bytes) -> int:  # -1: not in any item, -2: not a word
            return found.ids.get(t, -1) if (t := term(word)) else -2

        known = Memo(number)
        for batch in slices(batches):
            rows = [(h.as_py(), g.as_py(), *leak) for h, g, text in zip(*batch.columns)
                    for leak in found.leaks(words(text.as_py()), known)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64() if i < 4 else pa.float64()) for i, c in enumerate(zip(*rows))],
                    names=[c.split()[0] for c in _FOUND.split(", ")])
    return run


def with_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", out: str = "leaks",
               id_col: str = "item_id", item_col: str = "text") -> DataFrame:
    """``docs`` with a column ``out``: the items that each row's whole text contains.

    Null and empty texts contain nothing, and so do null items and items without a
    word. An item can be found once in a row, at its best score; that of an item in parts is
    the mean score of those found. Items are indexed in
    shares of about 20,000. Each share is searched by a job of its own, which stores
    what it finds, so only one index at a time is in memory. A column of ``docs`` that
    is named ``out`` is replaced.
    """
    docs = docs.drop(out)
    indexes, shares = build_indexes(
        items.select(F.col(id_col).cast("long").alias("id"), F.col(item_col).alias("text")).dropna().distinct())
    # equal texts have equal leaks, so two hashes of the text say where they belong
    hashes = {"h": F.xxhash64(text_col), "g": F.xxhash64(F.lit(1), text_col)}
    texts = docs.select(*(c.alias(n) for n, c in hashes.items()), F.col(text_col).alias("text"))
    found = None
    for share in range(shares):
        for row in indexes.where(F.col("share") == share).collect():
            index = docs.sparkSession.sparkContext.broadcast(bytes(row["index"]))
            own = stored(texts.mapInArrow(_search(index), _FOUND), "leaks")
            index.destroy()
            found = own if found is None else found.unionByName(own)
    if found is None:
        return docs.withColumn(out, F.array().cast(LEAKS))
    # repeated items of one id can differ; a part of any of them counts once
    parts = found.groupBy("h", "g", "item_id", "part").agg(F.max(F.struct("enough", *_LEAK[1:])).alias("best"))
    whole = parts.groupBy("h", "g", "item_id").agg(F.round(F.avg("best.score"), 9).alias("score"), *(
        F.round(F.sum(f"best.{c}"), 9).alias(c) for c in _LEAK[2:]))
    best = (whole.where(F.least(*_LEAK[2:]) >= LEAST_OVERLAP)
            .groupBy(F.col("h").alias("__h"), F.col("g").alias("__g"))
            .agg(F.sort_array(F.collect_list(F.struct(*_LEAK))).alias("__leaks")))
    return (docs.withColumns({f"__{n}": c for n, c in hashes.items()}).join(best, ["__h", "__g"], "left")
            .select(*docs.columns, F.coalesce("__leaks", F.array()).cast(LEAKS).alias(out)))
