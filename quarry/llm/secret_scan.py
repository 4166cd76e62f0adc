"""Secrets in texts: by fixed patterns, and by a model that tags words in context.

The patterns find assignments, access keys and hexadecimal strings. The model is a
linear-chain conditional random field. It tags every token of a line as the begin of
a secret, inside one, or outside, from the token's shape, the words around it and the
kind of file, and is decoded by Viterbi. It learns from what the patterns find in a
bounded sample: each example is also shown without its words, so that it learns
the shape of secrets too and finds those that no pattern names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quarry.llm.batches import Memo, slices

# Kind, pattern, the group whose length counts, and its least length. A-Z and a-z are alike in the
# names of an assignment only.
PATTERNS = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),  # shorter runs would fail anyway
]
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
TAGGED = "tagged"

# Documents to learn from, on average, and the part of them that also gives a clean stretch.
SAMPLE_DOCS = 20_000
CLEAN_PART = 8
# Tokens on each side of an example, and of a token whose words count for its tag.
_AROUND = 12
_REACH = 2
_OUTSIDE, _BEGIN, _INSIDE = range(3)

SPAN = "STRUCT<kind: STRING, start: INT, stop: INT>"
# A word or one other character, each with the white space after it, so that lengths add up to places.
_TOKEN = re.compile(r"\w+\s*|[^\w\s]\s*|\s+")
# What a token has that is neither a plain word nor a mark.
_TELLING = re.compile(r"\d|\w{12}|_")


def pattern_matches(text: str) -> Iterator[tuple[str, re.Match, int]]:
    """Kind and match of all that the patterns find, with the number of the group that is the secret."""
    folded = text.encode("utf-8", "surrogatepass").lower()
    for kind, pattern, group, least in PATTERNS:
        if kind != "assign" or any(name in folded for name in _NAMES):
            yield from ((kind, m, group) for m in pattern.finditer(text) if len(m[group]) >= least)


def shape(token: str) -> tuple[str, ...]:
    """What a token looks like: a plain word, a mark, or else which characters it has, its length
    in steps, and how often letters and digits take turns."""
    word = token.rstrip()
    if word.isalpha() and len(word) < 12:
        return ("token",)
    if len(word) < 2 and not word.isalnum() and word != "_":
        return "token", f"mark {word}"
    runs, letters = len(re.findall("[0-9]+", word)), word.upper() != word.lower()
    return ("token", *(f"length {n}" for n in (8, 12, 16, 24, 32) if len(word) >= n),
            *(f"runs {n}" for n in (1, 2, 3, 4) if runs >= n), *(["letters"] if letters else []),
            *(["mixed"] if letters and runs else []))


def file_shape(text: str) -> tuple[float, float]:
    """Whether a text is code or settings rather than prose, and whether it is short."""
    marks = sum(map(text.count, "=:{};<>"))
    return float(100 * marks > 2 * len(text)), float(len(text) < 500)


@dataclass
class Model:
    """Weights for begin and inside, as compared with outside."""

    words: frozenset[str] = frozenset()
    # by feature: a pair for each place from _REACH tokens before the tagged one to _REACH after it
    weights: dict[str, list[float]] = field(default_factory=dict)
    steps: list[list[float]] = field(default_factory=lambda: [[0.0] * 3] * 3)
    file: list[list[float]] = field(default_factory=lambda: [[0.0] * 2] * 2)


def token_features(token: str, words: frozenset[str]) -> tuple[str, ...]:
    word = token.rstrip().lower()
    return (*shape(token), f"word {word}") if word in words else shape(token)


def _places(codes: np.ndarray, offset: int, blank: int) -> np.ndarray:
    """``codes`` of the tokens ``offset`` further on, along the last axis; ``blank`` beyond the ends."""
    out = np.full_like(codes, blank)
    if offset < 0:
        out[..., -offset:] = codes[..., :offset]
    elif offset:
        out[..., :-offset] = codes[..., offset:]
    else:
        out = codes
    return out


def fit_chain(examples: list[tuple[list[str], list[int], list[float]]], rounds: int = 150,
              penalty: float = 0.3) -> Model:
    """Fit the field to (tokens, tags, file shape) by gradient ascent on the likelihood of the tags."""
    if not any(any(tags) for _, tags, _ in examples):
        return Model()
    near = Counter(word for tokens, tags, _ in examples for i, tag in enumerate(tags) if tag == _BEGIN
                   for word in {t.rstrip().lower() for t in tokens[max(0, i - 4):i]} if word.isidentifier())
    words = frozenset(word for word, n in sorted(near.items(), key=lambda x: (-x[1], x[0]))[:200] if n >= 3)
    examples = [(tokens, tags, kind, known) for tokens, tags, kind in examples for known in (words, frozenset())]
    size, length = len(examples), max(len(e[0]) for e in examples)
    number: dict[tuple[str, ...], int] = {(): 0}
    codes, gold = np.zeros((size, length), np.int64), np.zeros((size, length), np.int64)
    for i, (tokens, tags, _, known) in enumerate(examples):
        codes[i, :len(tokens)] = [number.setdefault(token_features(t, known), len(number)) for t in tokens]
        gold[i, :len(tags)] = tags
    names = sorted({f for features in number for f in features})
    at = {f: i for i, f in enumerate(names)}
    has = np.zeros((len(number), len(names)))
    for features, code in number.items():
        has[code, [at[f] for f in features]] = 1
    kinds = np.array([e[2] for e in examples])
    # of the tokens around, only marks and known words count
    counts = np.array([[d == 0 or f.startswith(("mark", "word")) for f in names]
                       for d in range(-_REACH, _REACH + 1)])[..., None]
    places = [_places(codes, d, 0) for d in range(-_REACH, _REACH + 1)]
    real = (codes > 0)[..., None]
    wanted = np.eye(3)[gold]
    pairs = np.einsum("nti,ntj->ij", wanted[:, :-1], wanted[:, 1:])

    parts = [np.zeros((len(places), len(names), 3)), np.zeros((2, 3)), np.zeros((3, 3))]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for n in range(1, rounds + 1):
        scores = sum((has @ w)[c] for w, c in zip(parts[0], places)) + (kinds @ parts[1])[:, None] * real
        odds = np.exp(scores - scores.max(2, keepdims=True))
        step = np.exp(parts[2])
        ahead, behind = np.empty_like(odds), np.ones_like(odds)
        ahead[:, 0] = odds[:, 0] / odds[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            now = (ahead[:, t - 1] @ step) * odds[:, t]
            ahead[:, t] = now / now.sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            now = (behind[:, t + 1] * odds[:, t + 1]) @ step.T
            behind[:, t] = now / now.sum(1, keepdims=True)
        share = ahead * behind
        gap = (wanted - share / share.sum(2, keepdims=True)) * real
        both = ahead[:, :-1, :, None] * step * (odds * behind)[:, 1:, None]
        slopes = [np.stack([has.T @ np.stack([np.bincount(c.ravel(), gap[..., k].ravel(), len(number))
                                              for k in range(3)], 1) for c in places]) * counts,
                  kinds.T @ gap.sum(1), pairs - (both / both.sum((2, 3), keepdims=True)).sum((0, 1))]
        for part, slope, mean, square in zip(parts, slopes, means, squares):
            slope = slope - penalty * part
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            part += 0.1 * (mean / (1 - 0.9 ** n)) / (np.sqrt(square / (1 - 0.99 ** n)) + 1e-8)
    against = parts[0][..., 1:] - parts[0][..., :1]
    return Model(words, {f: against[:, i].ravel().tolist() for f, i in at.items()},
                 (parts[2] - parts[2][0, 0]).tolist(), (parts[1][:, 1:] - parts[1][:, :1]).tolist())


def best_tags(scores: list[list[float]], steps: list[list[float]]) -> list[int]:
    """The likeliest tags of a line (Viterbi); outside scores 0, and what lies around the line is outside."""
    best, back = [0.0, float("-inf"), float("-inf")], []
    for own in ([0.0, *s] for s in scores):
        came = [max(range(3), key=lambda p, k=k: best[p] + steps[p][k]) for k in range(3)]
        best = [best[p] + steps[p][k] + own[k] for k, p in enumerate(came)]
        back.append(came)
    tag = max(range(3), key=lambda p: best[p] + steps[p][_OUTSIDE])
    tags = []
    for came in reversed(back):
        tags.append(tag)
        tag = came[tag]
    return tags[::-1]


class Tagger:
    """Applies a model to texts, line by line."""

    def __init__(self, model: Model):
        self.model = model
        self.numbers: dict[tuple[str, ...], int] = {}
        self.codes = Memo(self._code)
        # code 0 stands for what lies beyond the ends: no features
        self.table = np.zeros((1, 2 * _REACH + 1, 2))
        # n tokens of a secret gain their scores and at most n times ``within``, and once ``more``
        # for its begin and end; so one of them has to score more than this
        steps = np.array(model.steps)
        within = steps[1:, 1:].max()
        more = steps[0, 1:].max() + steps[1:, 0].max() - within
        self.least = -within - max(0.0, more)
        # if no plain token can, with the best neighbours and file there are, lines of such tokens are skipped
        plain = np.array([[0.0] * (4 * _REACH + 2)] + [
            w for f, w in model.weights.items() if f.startswith(("mark", "word"))]).reshape(-1, 2 * _REACH + 1, 2)
        most = plain.max((0, 2)).sum() + np.array(model.file).clip(0).max(1).sum()
        own = max(model.weights.get("token", [0.0] * (4 * _REACH + 2))[2 * _REACH:2 * _REACH + 2])
        self.telling = _TELLING if own + most <= self.least else re.compile(r"[^\n]")

    def _code(self, token: str) -> int:
        key = token_features(token, self.model.words)
        if key not in self.numbers:
            self.numbers[key] = len(self.table)
            row = sum((np.array(self.model.weights[f]) for f in key if f in self.model.weights),
                      np.zeros(4 * _REACH + 2))
            self.table = np.concatenate([self.table, row.reshape(1, -1, 2)])
        return self.numbers[key]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Start and end of every secret that the model sees in ``text``."""
        found: list[tuple[int, int]] = []
        if self.model.weights:
            file = None
            for start, line in telling_lines(text, self.telling):
                file = np.array(file_shape(text)) @ np.array(self.model.file) if file is None else file
                found += [(start + a, start + b) for a, b in self._in_line(line, file)]
        return found

    def _in_line(self, line: str, file: np.ndarray) -> list[tuple[int, int]]:
        tokens = _TOKEN.findall(line)
        around = [0] * _REACH
        codes = np.array([*around, *map(self.codes.__getitem__, tokens), *around])
        scores = file + sum(self.table[codes[d:d + len(tokens)], d] for d in range(2 * _REACH + 1))
        if scores.max() <= self.least:
            return []
        found, at, before = [], 0, _OUTSIDE
        for token, tag in zip(tokens, best_tags(scores.tolist(), self.model.steps)):
            if tag != _OUTSIDE:
                start = found.pop()[0] if tag == _INSIDE and before else at
                found.append((start, at + len(token.rstrip())))
            at, before = at + len(token), tag
        return found


def telling_lines(text: str, telling: re.Pattern) -> Iterator[tuple[int, str]]:
    """Start and text of the lines in which ``telling`` is found."""
    at = 0
    while found := telling.search(text, at):
        start = text.rfind("\n", at, found.start()) + 1 or at
        at = text.find("\n", found.start())
        at = len(text) if at < 0 else at
        yield start, text[start:at]


def examples_of(text: str, clean: bool) -> Iterator[tuple[list[str], list[int], list[float]]]:
    """Parts of a text's lines around the secrets that patterns find; if ``clean``, also of the first line
    without secrets and the first such line that is telling."""
    secrets = sorted({m.span(group) for kind, m, group in pattern_matches(text)
                      if kind != "hex" or not m[0].isdigit()})
    wanted = [_TELLING, re.compile(r"[^\n]")] if clean else []
    if not (secrets or wanted):
        return
    kind = list(file_shape(text))
    for start, line in telling_lines(text, re.compile(r"[^\n]") if clean else _TELLING):
        own = [(a - start, b - start) for a, b in secrets if a < start + len(line) and b > start]
        if not own and not any(p.search(line) for p in wanted):
            continue
        tokens, tags, at = _TOKEN.findall(line), [], 0
        for token in tokens:
            inside = next((a for a, b in own if a < at + len(token) and at < b), None)
            tags.append(_OUTSIDE if inside is None else _INSIDE if tags and tags[-1] and inside < at else _BEGIN)
            at += len(token)
        for i in [i for i, tag in enumerate(tags) if tag == _BEGIN][:4]:
            part = slice(max(0, i - _AROUND), i + _AROUND)
            yield tokens[part], tags[part], kind
        if not own:
            wanted = [p for p in wanted if not p.search(line)]
            telling = next((i for i, t in enumerate(tokens) if _TELLING.search(t)), 0)
            part = slice(max(0, telling - _AROUND), telling + _AROUND)
            yield tokens[part], tags[part], kind


def learn_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                sample_docs: int = SAMPLE_DOCS) -> Model:
    """Learn from about ``sample_docs`` documents, chosen by a hash of id and text, in one task."""
    total = max(1, docs.count())
    chosen = F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 30)) < min(1.0, sample_docs / total) * (1 << 30)
    schema = "tokens ARRAY<STRING>, tags ARRAY<INT>, file ARRAY<DOUBLE>"

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [e for text, clean in zip(*(c.to_pylist() for c in batch.columns))
                     for e in examples_of(text, clean)]
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.list_(t)) for c, t in zip(
                columns, (pa.string(), pa.int32(), pa.float64()))], names=["tokens", "tags", "file"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)) if row[0])
        model = fit_chain(rows)
        yield pa.RecordBatch.from_pydict({
            "words": [sorted(model.words)], "names": [list(model.weights)], "weights": [list(model.weights.values())],
            "steps": [model.steps], "file": [model.file]}, schema=pa.schema([
                ("words", pa.list_(pa.string())), ("names", pa.list_(pa.string())),
                *((n, pa.list_(pa.list_(pa.float64()))) for n in ("weights", "steps", "file"))]))

    clean = F.pmod(F.xxhash64(text_col, id_col), F.lit(CLEAN_PART)) == 0
    sample = docs.where(chosen & F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"), clean.alias("clean"))
    row = (sample.mapInArrow(examples, schema).repartition(1).mapInArrow(
        fit, "words ARRAY<STRING>, names ARRAY<STRING>, weights ARRAY<ARRAY<DOUBLE>>, "
             "steps ARRAY<ARRAY<DOUBLE>>, file ARRAY<ARRAY<DOUBLE>>").first())
    return Model(frozenset(row["words"]), dict(zip(row["names"], row["weights"])), row["steps"], row["file"])


def find_secrets(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, a column of that name replaced: an array of (kind, start, stop).

    Places count characters, and ``stop`` lies behind the secret. Spans are sorted by
    start, then by kind: those of PATTERNS, then ``tagged`` for what only the model found.
    The patterns' spans are whole matches. A null or empty text has no secrets.
    """
    docs = docs.drop("secrets")
    order = [kind for kind, *_ in PATTERNS] + [TAGGED]
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(model)
        for batch in slices(batches):
            found = []
            for text in batch.column(batch.schema.get_field_index(text_col)):
                text = text.as_py() or ""
                spans = [(*m.span(), order.index(kind)) for kind, m, _ in pattern_matches(text)]
                known = sorted(spans)
                spans += [(a, b, len(PATTERNS)) for a, b in tagger.spans(text)
                          if not any(a < stop and start < b for start, stop, _ in known)]
                found.append([{"kind": order[k], "start": a, "stop": b}
                              for a, b, k in sorted(spans, key=lambda s: (s[0], s[2]))])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kinds)],
                                             names=[*batch.schema.names, "secrets"])

    added = docs.sparkSession.createDataFrame([], f"secrets ARRAY<{SPAN}>").schema[0]
    return docs.mapInArrow(run, StructType([*docs.schema, StructField("secrets", added.dataType)]))
