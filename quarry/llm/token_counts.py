"""Number of word pieces of each document, by a linear longest-match automaton.

Pieces are taken greedily, the longest known one first. A trie of the
vocabulary gets failure links: where no child fits the next byte, the link of a
node leads to what remains once its longest pieces are taken off, and the node
knows how many those are. So a word costs one step a byte, and no piece is built.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import Memo, slices
from quarry.llm.hashing import words

_ROOT, _NONE = 0, -1


class PieceCounter:
    """Greedy longest-match piece counts of byte strings over ``vocabulary``."""

    def __init__(self, vocabulary: list[bytes]):
        self.child: dict[int, int] = {}  # node * 256 + byte
        final, order = [False], []
        for piece in sorted(set(vocabulary) - {b""}, key=len):
            node = _ROOT
            for byte in piece:
                key = node << 8 | byte
                if key not in self.child:
                    self.child[key] = len(final)
                    final.append(False)
                node = self.child[key]
            final[node] = True
        self.link, self.popped = [_NONE] * len(final), [0] * len(final)
        level = [_ROOT]
        children: dict[int, list[tuple[int, int]]] = {}
        for key, node in self.child.items():
            children.setdefault(key >> 8, []).append((key & 255, node))
        while level:  # a link leads to a shorter string, so parents come first
            order = [(node, byte, to) for node in level for byte, to in children.get(node, ())]
            for node, byte, to in order:
                if final[to]:
                    self.link[to], self.popped[to] = _ROOT, 1
                    continue
                at, count = self.link[node], self.popped[node]
                while at != _NONE and (at << 8 | byte) not in self.child:
                    count += self.popped[at]
                    at = self.link[at]
                if at != _NONE:
                    self.link[to], self.popped[to] = self.child[at << 8 | byte], count
            level = [to for _, _, to in order]

    def count(self, word: bytes) -> int:
        """Pieces of ``word``; 1, the unknown piece, if the vocabulary can't spell it."""
        child, link, popped = self.child, self.link, self.popped
        at, total = _ROOT, 0
        for byte in word:
            while (to := child.get(at << 8 | byte)) is None:
                total += popped[at]
                at = link[at]
                if at == _NONE:
                    return 1
            at = to
        while at != _ROOT:
            total += popped[at]
            at = link[at]
            if at == _NONE:
                return 1
        return total


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file: a base64 piece and its rank on each line."""
    with open(path, "rb") as f:
        return [base64.b64decode(line.split()[0]) for line in f if line.strip()]


@lru_cache(maxsize=2)
def _counts(name: str) -> Memo:
    counter = PieceCounter(read_ranks(SparkFiles.get(name)))
    return Memo(lambda word: counter.count(b" " + word))


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_tokens) of every row of ``docs``.

    Words are separated by ASCII white space and begin with the space before
    them, as in the vocabulary. Null and empty texts count 0.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(name)
        for batch in slices(batches):
            tokens = [words(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in tokens], pa.int64()),
                 pa.array([sum(map(counts.__getitem__, t)) for t in tokens], pa.int64())],
                names=["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)).mapInArrow(
        run, "doc_id BIGINT, n_words BIGINT, n_tokens BIGINT")
