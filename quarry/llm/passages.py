"""Remove passages of 13 words and more that an earlier document has too.

1. Every run of 13 words has an anchor, the least of the hashes of its runs of
   four words. Equal passages have equal anchors, so only about one hash in five
   is shuffled to find the anchors that several documents have. Later copies of
   a whole text aren't needed for that: all their words go.
2. Excerpts around these anchors are brought together by anchor. The runs of 13
   words that several documents have are the passages that really recur.
3. The passages of some thousand excerpts at a time are compiled into an
   Aho-Corasick automaton, with a character for each word, and the excerpts are
   streamed through it. An anchor that very many documents have is dealt out to
   several tasks, each of which gets all of its passages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.llm.batches import slices
from quarry.llm.hashing import run_hashes, word_hashes
from quarry.llm.storage import packed, stored, unpacked

PASSAGE_WORDS = 13
ANCHOR_WORDS = 4
# Excerpts that an automaton serves, and documents with an anchor that one task takes.
EXCERPTS_PER_AUTOMATON = 5_000
DOCS_PER_PART = 20_000


def anchors(hashes: np.ndarray) -> np.ndarray:
    """The anchor of each run of PASSAGE_WORDS words."""
    if len(hashes) < PASSAGE_WORDS:
        return np.zeros(0, np.uint64)
    least, width = run_hashes(hashes, ANCHOR_WORDS), 1
    while width < (total := PASSAGE_WORDS - ANCHOR_WORDS + 1):  # minima of ever wider views
        step = min(width, total - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [np.unique(anchors(word_hashes(unpacked(t.as_py()).split()))) for t in batch.column(1)]
        of = np.repeat(np.arange(len(found)), [len(f) for f in found])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(of)), pa.array(np.concatenate(found).view(np.int64))],
            names=["doc_id", "anchor"])


def _excerpt_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words around each shared anchor: all runs of words that it is the anchor of."""
    for batch in slices(batches):
        out = []
        for doc, h, text, shared in zip(*(batch.column(i) for i in range(4))):
            parts = dict(zip(*(shared.values.field(i).to_pylist() for i in range(2))))
            tokens = unpacked(text.as_py()).split()
            anchor = anchors(word_hashes(tokens)).view(np.int64)
            start = np.flatnonzero(np.isin(anchor, np.fromiter(parts, np.int64, len(parts))))
            if not len(start):
                continue
            first = np.flatnonzero(np.r_[True, (np.diff(start) > 1) | (anchor[start[1:]] != anchor[start[:-1]])])
            for i, j in zip(start[first].tolist(), start[np.r_[first[1:], len(start)] - 1].tolist()):
                key = int(anchor[i])
                out.append((key, parts[key], doc.as_py(), h.as_py(), i, b" ".join(tokens[i:j + PASSAGE_WORDS])))
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(),
                                                            pa.int32(), pa.binary()))],
                names=["anchor", "parts", "doc_id", "h", "start", "words"])


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 4096):
        runs, of = [], []
        for i, excerpt in enumerate(batch.column(3).to_pylist()):
            tokens = excerpt.split(b" ")
            for j in range(len(tokens) - PASSAGE_WORDS + 1):
                runs.append(b" ".join(tokens[j:j + PASSAGE_WORDS]))
                of.append(i)
        of = pa.array(of, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i).take(of) for i in range(3)), pa.array(runs, pa.binary())],
            names=["anchor", "parts", "doc_id", "words"])


def _letter(n: int) -> str:
    """The n-th character, leaving out surrogates."""
    return chr(n if n < 0xD800 else n + 0x800)


def repeated_spans(excerpts: list[tuple[int, bytes]]) -> list[list[tuple[int, int]]]:
    """For each (doc_id, words), the spans of words in passages that a smaller ``doc_id`` has."""
    letters: defaultdict[bytes, str] = defaultdict(lambda: _letter(len(letters) + 1))
    coded = ["".join(map(letters.__getitem__, text.split(b" "))) for _, text in excerpts]
    first: dict[str, int] = {}
    recurring = set()
    for (doc, _), text in zip(excerpts, coded):
        for i in range(len(text) - PASSAGE_WORDS + 1):
            run = text[i:i + PASSAGE_WORDS]
            if (known := first.setdefault(run, doc)) != doc:
                recurring.add(run)
                first[run] = min(known, doc)
    if not recurring:
        return [[] for _ in excerpts]
    automaton = ahocorasick.Automaton()
    for run in recurring:
        automaton.add_word(run, first[run])
    automaton.make_automaton()
    found = []
    for (doc, _), text in zip(excerpts, coded):
        spans: list[tuple[int, int]] = []
        for last, first_doc in automaton.iter(text):
            if first_doc < doc:
                start, end = last + 1 - PASSAGE_WORDS, last + 1
                if spans and start <= spans[-1][1]:
                    spans[-1] = spans[-1][0], end
                else:
                    spans.append((start, end))
        found.append(spans)
    return found


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans found in excerpts that come in order of anchor; passages have no start."""
    def search(rows: list[tuple]) -> pa.RecordBatch:
        out = [(doc, h, start + a, start + b)
               for (_, doc, h, start, _), spans in zip(rows, repeated_spans([(r[1], r[4]) for r in rows]))
               if start is not None for a, b in spans]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in out], t) for i, t in enumerate(
                (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], names=["doc_id", "h", "start", "end"])

    rows: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if len(rows) >= EXCERPTS_PER_AUTOMATON and row[0] != rows[-1][0]:
                yield search(rows)
                rows = []
            rows.append(row)
    if rows:
        yield search(rows)


def _cut(columns: list[str], text_col: str):
    """Cut the spans in the last column out of the packed texts; all of a text if it is a copy."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = columns.index(text_col)
        for batch in slices(batches):
            texts, rows = [], []
            for text, copy, spans in zip(batch.column(at), *batch.columns[-2:]):
                data = unpacked(text.as_py())
                texts.append(data.decode("utf-8", "replace") if text.is_valid else None)
                tokens = data.split()
                keep = np.ones(len(tokens), bool)
                if copy.as_py() and len(tokens) >= PASSAGE_WORDS:
                    keep[:] = False
                for span in spans.as_py() or ():
                    keep[span["start"]:span["end"]] = False
                kept = tokens if keep.all() else [tokens[i] for i in np.flatnonzero(keep)]
                rows.append((len(tokens), len(tokens) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
            own = batch.columns[:-2]
            own[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*own, *(pa.array([r[i] for r in rows], t) for i, t in enumerate(
                    (pa.int64(), pa.int64(), pa.string())))],
                names=[*columns, "n_words", "n_removed", "kept_text"])
    return run


def locate(excerpts: DataFrame) -> DataFrame:
    """Spans (doc_id, h, start, end) of ``excerpts`` that a smaller document has as well.

    Where an anchor has several ``parts``, each takes some of its excerpts and all
    of the passages that recur in them.
    """
    columns = ["anchor", "part", "doc_id", "h", "start", "words"]
    searched = excerpts.withColumn("part", F.pmod(F.xxhash64("doc_id", "h", "start"), "parts").cast("int"))
    passages = (excerpts.where("parts > 1").select("anchor", "parts", "doc_id", "words")
                .mapInArrow(_run_rows, "anchor BIGINT, parts INT, doc_id BIGINT, words BINARY")
                .groupBy("anchor", "parts", "words").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
                .where("doc_id < last")
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                .withColumns({"h": F.lit(None).cast("long"), "start": F.lit(None).cast("int")}))
    return (searched.select(*columns).unionByName(passages.select(*columns))
            .repartition("anchor", "part").sortWithinPartitions("anchor", "part")
            .select("anchor", "doc_id", "h", "start", "words")
            .mapInArrow(_located, "doc_id BIGINT, h BIGINT, start INT, end INT"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if it lies in 13 consecutive words that also stand in a document
    with a smaller id; what is removed elsewhere plays no part. ``kept_text``
    joins the other words by one space. Null texts have no words. Documents
    without an id are left whole and take nothing from others; rows that repeat
    an id take nothing from each other. Columns of ``docs`` with the names of these
    results are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    keyed = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
             .where("doc_id IS NOT NULL").withColumn("h", F.xxhash64("text")))

    same = ["h", "crc", "size"]
    ids = keyed.select("doc_id", "h", F.crc32(F.col("text").cast("binary")).alias("crc"),
                       F.length("text").alias("size")).where("size > 0")
    copies = (ids.join(ids.groupBy(*same).agg(F.min("doc_id").alias("first")), same)
              .where("doc_id > first").select("doc_id", "h", F.lit(True).alias("copy")).distinct()
              .checkpoint())

    texts = packed(keyed, "text")
    anchored = stored(texts.join(copies, ["doc_id", "h"], "left_anti").select("doc_id", "text")
                      .mapInArrow(_anchor_rows, "doc_id BIGINT, anchor BIGINT"), "anchors")
    shared = (anchored.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("anchor", F.ceil(F.col("n") / DOCS_PER_PART).cast("int").alias("parts")))
    marked = (anchored.join(shared, "anchor").groupBy("doc_id")
              .agg(F.collect_set(F.struct("anchor", "parts")).alias("anchors")))
    excerpts = stored(
        texts.join(marked, "doc_id").select("doc_id", "h", "text", "anchors").mapInArrow(
            _excerpt_rows, "anchor BIGINT, parts INT, doc_id BIGINT, h BIGINT, start INT, words BINARY"),
        "excerpts")

    spans = (locate(excerpts).groupBy("doc_id", "h")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    changes = spans.join(copies, ["doc_id", "h"], "full").select(
        F.col("doc_id").alias("__id"), F.col("h").alias("__h"), F.col("copy").alias("__copy"),
        F.col("spans").alias("__spans"))
    schema = StructType([*docs.schema, StructField("n_words", LongType()),
                         StructField("n_removed", LongType()), StructField("kept_text", StringType())])
    named = docs.withColumns({"__id": F.col(id_col).cast("long"), "__h": F.xxhash64(text_col)})
    return (packed(named, text_col).join(changes, ["__id", "__h"], "left")
            .select(*docs.columns, "__copy", "__spans").mapInArrow(_cut(docs.columns, text_col), schema))
