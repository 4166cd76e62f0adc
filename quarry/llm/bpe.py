"""Byte-pair encoding and decoding with a given vocabulary of word-final pieces.

The vocabulary is a JSON file in the format of the ``tokenizers`` library: NFC
normal form, lower case, words split by a pattern, bytes written as printable
characters and ``</w>`` at the end of a word. Ids equal those of the library,
whose Unicode tables decide what a letter is and how it is lower-cased: they are
of another version than Python's.

A short word is encoded on contiguous arrays that hold where its parts begin and
the merge rank of each part with the next: the least rank is found by a scan, the
boundary between its parts deleted, and the ranks beside it looked up again. All
new words of some documents take these steps together. Stretches of text repeat,
so each task keeps the ids of those it has seen.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Regex, normalizers, pre_tokenizers

from quarry.llm.batches import slices

# Longer words are merged through a heap, as scans take quadratic time.
SHORT_WORD = 200
# New words that are merged together, and stretches of text that a task remembers.
WORDS_AT_ONCE = 10_000
KNOWN_STRETCHES = 500_000
_NEVER = np.iinfo(np.int64).max


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself where it is
    printable and not a space, else the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PairRanks:
    """Ranks of all pairs of token ids that can be merged, and what they give."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray, n_tokens: int):
        keys = pairs[:, 0] * n_tokens + pairs[:, 1]
        self.n_tokens, self.merged = n_tokens, merged
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or _NEVER; no part at all is -1."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.n_tokens + right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], _NEVER)


def merge_by_scan(parts: np.ndarray, ranks: PairRanks) -> np.ndarray:
    """Merge neighbouring parts in order of rank, the leftmost of equal ones first.

    Each row holds the token ids of one word, then -1. A merged part stays where its
    first one began; where a boundary was deleted, the result has -1.
    """
    n, width = parts.shape
    # two more columns: the ends after the last part and before the first one
    part = np.pad(parts, ((0, 0), (0, 2)), constant_values=-1)
    after = np.tile(np.arange(1, width + 3), (n, 1))
    before = np.tile(np.arange(-1, width + 1), (n, 1))
    rank = ranks.of(part[:, :width], part[:, 1:width + 1])
    rows = np.arange(n)
    while len(rows):
        i = rank[rows].argmin(1)
        least = rank[rows, i]
        going = least != _NEVER
        rows, i, least = rows[going], i[going], least[going]
        gone = after[rows, i]
        following, leading = after[rows, gone], before[rows, i]
        part[rows, i], part[rows, gone] = ranks.merged[least], -1
        after[rows, i], before[rows, following] = following, i
        rank[rows, gone] = _NEVER
        rank[rows, i] = ranks.of(part[rows, i], part[rows, following])
        inner = leading >= 0
        rows_in, leading = rows[inner], leading[inner]
        rank[rows_in, leading] = ranks.of(part[rows_in, leading], part[rows_in, i[inner]])
    return part[:, :width]


def merge_by_heap(parts: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """The same result for a long word, in little more than linear time."""
    parts, n = list(parts), len(parts)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1)
            if (r := ranks.get((parts[i], parts[i + 1]))) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if parts[i] != left or j >= n or parts[j] != right:
            continue
        parts[i], parts[j], after[i] = left + right, None, after[j]
        if after[j] < n:
            before[after[j]] = i
        for k in (before[i], i):
            if k >= 0 and after[k] < n:
                pair = parts[k], parts[after[k]]
                if (r := ranks.get(pair)) is not None:
                    heapq.heappush(heap, (r, k, *pair))
    return [p for p in parts if p is not None]


class IdLists:
    """Lists of token ids, one after the other in a single array."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray):
        self.ids, self.sizes = ids, sizes
        self.starts = np.cumsum(sizes) - sizes

    def take(self, chosen: np.ndarray) -> IdLists:
        """The ``chosen`` lists, in that order."""
        sizes = self.sizes[chosen]
        shift = np.repeat(self.starts[chosen] - (np.cumsum(sizes) - sizes), sizes)
        return IdLists(self.ids[shift + np.arange(len(shift))], sizes)

    def summed(self, groups: np.ndarray) -> IdLists:
        """Neighbouring lists as one, given how many lists go to each."""
        ends = np.cumsum(groups)
        total = np.r_[0, np.cumsum(self.sizes)]
        return IdLists(self.ids, total[ends] - total[ends - groups])

    def __add__(self, other: IdLists) -> IdLists:
        return IdLists(np.r_[self.ids, other.ids], np.r_[self.sizes, other.sizes])


NO_LISTS = IdLists(np.zeros(0, np.int32), np.zeros(0, np.int64))


class WordBpe:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ids = dict(model["vocab"])
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.pair_ranks = PairRanks(
            np.array([[self.ids[a], self.ids[b]] for a, b in merges]),
            np.array([self.ids[a + b] for a, b in merges]), max(self.ids.values()) + 1)
        self.end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        # line breaks part the stretches of text that are split together
        words = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                     if p["type"] == "Split") + r"|\n"
        self.ascii_words = regex.compile(words, regex.ASCII).findall
        self.normalized = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str
        self.split_words = pre_tokenizers.Split(Regex(words), "removed", invert=True).pre_tokenize_str
        self.special_pattern = re.compile(
            "(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.alphabet = byte_alphabet()
        self.byte_ids = np.array([self.ids[c] for c in self.alphabet])
        self.last_ids = np.array([self.ids[c + self.end] for c in self.alphabet])
        self.known: dict[str, int] = {}
        self.known_ids = NO_LISTS

    def _long_word(self, word: bytes) -> list[int]:
        parts = [self.alphabet[b] for b in word]
        parts[-1] += self.end
        return [self.ids[p] for p in merge_by_heap(parts, self.ranks)]

    def _encode_words(self, words: pa.StringArray) -> IdLists:
        """Ids of each word; words of about the same length are merged together."""
        data = words.cast(pa.large_binary())
        starts = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
        letters = np.frombuffer(data.buffers()[2] or b"", np.uint8)
        sizes, low, order, found = np.diff(starts), 0, [], NO_LISTS
        for width in (4, 6, 8, 10, 12, 16, 24, 48, 96, SHORT_WORD):
            chosen = np.flatnonzero((sizes > low) & (sizes <= width))
            low = width
            for start in range(0, len(chosen), WORDS_AT_ONCE):
                some = chosen[start:start + WORDS_AT_ONCE]
                at = np.arange(width)
                filled = at < sizes[some, None]
                parts = np.full(filled.shape, -1)
                parts[filled] = self.byte_ids[letters[(starts[some, None] + at)[filled]]]
                parts[np.arange(len(some)), sizes[some] - 1] = self.last_ids[letters[starts[some + 1] - 1]]
                merged = merge_by_scan(parts, self.pair_ranks)
                kept = merged >= 0
                order.append(some)
                found += IdLists(merged[kept].astype(np.int32), kept.sum(1))
        for i in np.flatnonzero(sizes > SHORT_WORD):
            ids = self._long_word(data[i].as_py())
            order.append([i])
            found += IdLists(np.array(ids, np.int32), np.array([len(ids)]))
        return found.take(np.argsort(np.concatenate(order))) if order else found

    def _encode_plain(self, stretches: list[str]) -> IdLists:
        """Ids of each stretch; none has a special token, and all are ASCII or none is."""
        if not stretches:
            return NO_LISTS
        text = "\n".join(stretches) + "\n"
        # ASCII is the same in all versions of Unicode, and quicker to split here
        words = (self.ascii_words(text.lower()) if text.isascii()
                 else [word for word, _ in self.split_words(self.normalized(text))])
        coded = pa.array(words, pa.string()).dictionary_encode()
        of = coded.indices.to_numpy()
        ends = np.flatnonzero(of == coded.dictionary.index("\n").as_py())
        encoded = self._encode_words(coded.dictionary).take(np.delete(of, ends))
        # the line breaks before each end aren't in the lists
        return encoded.summed(np.diff(ends, prepend=-1) - 1)

    def _with_special(self, stretch: str) -> IdLists:
        found = NO_LISTS
        for part in filter(None, self.special_pattern.split(stretch)):
            found += (IdLists(np.array([self.special[part]], np.int32), np.array([1]))
                      if part in self.special else self._encode_plain([part]))
        return found.summed(np.array([len(found.sizes)]))

    def _learn(self, stretches: list[str]) -> None:
        """Remember the ids of stretches of text without ASCII white space."""
        special = []
        if self.special_pattern and self.special_pattern.search("\n".join(stretches)):
            special = [s for s in stretches if self.special_pattern.search(s)]
            stretches = [s for s in stretches if not self.special_pattern.search(s)]
        ascii_only = [s for s in stretches if s.isascii()]
        others = [s for s in stretches if not s.isascii()]
        found = self._encode_plain(ascii_only) + self._encode_plain(others)
        for stretch in special:
            found += self._with_special(stretch)
        self.known.update(zip(chain(ascii_only, others, special), count(len(self.known))))
        self.known_ids += found

    def encode_all(self, texts: pa.StringArray) -> pa.ListArray:
        """Ids of each whole text; special tokens only where their strings stand in it."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        stretches = split.flatten().dictionary_encode()
        distinct = stretches.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [s for s in distinct if s not in self.known]
        if len(self.known) + len(new) > KNOWN_STRETCHES:
            self.known, self.known_ids, new = {}, NO_LISTS, distinct
        self._learn(new)
        numbers = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        found = (self.known_ids.take(numbers[stretches.indices.to_numpy()])
                 .summed(pc.list_value_length(split).to_numpy()))
        ends = np.r_[0, np.cumsum(found.sizes)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ids, pa.int32()))

    def encode(self, text: str | None) -> list[int]:
        """Ids of one text."""
        return self.encode_all(pa.array([text], pa.string()))[0].as_py()

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's tokens, joined by one space."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _loaded(name: str) -> WordBpe:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return WordBpe(f.read())


def _shipped(df: DataFrame, path: str) -> str:
    """Send the vocabulary file to every executor; its name there."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text", out: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text_col`` in ``out`` instead of the text.

    A null or empty text has no tokens.
    """
    name = _shipped(docs, vocabulary)
    kept = [c for c in docs.columns if c not in (text_col, out)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(name)
        for batch in slices(batches):
            lists = bpe.encode_all(batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names=[*kept, out])

    fields = StructType([*docs.select(*kept).schema, StructField(out, ArrayType(IntegerType()))])
    return docs.select(*kept, F.col(text_col).alias("__text")).mapInArrow(run, fields)


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "ids",
           out: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its token ids stand for in ``out``."""
    name = _shipped(encoded, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(name)
        for batch in slices(batches):
            ids = batch.column(batch.schema.get_field_index(ids_col))
            texts = pa.array([bpe.decode(x.values.to_numpy().tolist()) if x.is_valid else None
                              for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts],
                                             names=[*batch.schema.names, out])

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField(out, StringType())]))
