"""Secrets found by patterns and by the learned tagger. All credentials here are made up."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from quarry.llm import secret_scan as scan
from quarry.llm.jobs import document_secrets
from quarry.sources.tables import read_table

DOCS = "doc_id BIGINT, text STRING, secrets STRING"


def made_up(rng, n, letters="0123456789abcdef"):
    return "".join(rng.choice(letters) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng, rows = random.Random(2), []
    for i in range(400):
        words = [rng.choice(["over", "the", "hill", "call 555-1234", "on 2024-01-02", "order 123456789012", "Rain,"])
                 for _ in range(rng.randrange(3, 60))]
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), f'token = "{made_up(rng, rng.choice([20, 32, 40]))}"')
        rows.append((i, " ".join(words) + rng.choice(["", "\nnext line"])))
    return rows


@pytest.fixture(scope="module")
def model(spark, texts):
    return scan.learn_model(spark.createDataFrame([(*r, "s") for r in texts], DOCS))


def test_patterns_on_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "PassWord:  'abcdefghijkl' and token=short"), (4, "AKIA" + "B" * 14 + " AKIAB"),
            (5, "é😀 api_key=0123456789abcdef0"), (5, "é😀 api_key=0123456789abcdef0"),
            (6, "token: password: abcdefghijklmnop"), (7, "f" * 1_000_000), (8, "ſecret=abcdefghijklmnop")]
    got = scan.find_secrets(spark.createDataFrame([(*r, "s") for r in rows], DOCS), scan.Model()).collect()
    assert sorted((r["doc_id"], [tuple(s) for s in r["secrets"]]) for r in got) == [
        (1, []), (2, []), (3, [("assign", 0, 24)]), (4, [("access", 0, 18)]),
        *[(5, [("assign", 3, 28), ("hex", 11, 28)])] * 2, (6, []), (7, [("hex", 0, 1_000_000)]), (8, [])]


def test_model_finds_held_out_secrets_and_leaves_clean_texts(model):
    rng, tagger = random.Random(9), scan.Tagger(model)
    for _ in range(100):
        secret = made_up(rng, 40)
        text = f'Rain, over the hill\nthe credential "{secret}" call 555-1234'
        assert [text[a:b] for a, b in tagger.spans(text)] == [secret]
        assert not tagger.spans("over the hill, order 123456789012 on 2024-01-02\n" + "plain words " * 50)


def test_skipping_lines_changes_nothing(model, texts):
    quick, slow = scan.Tagger(model), scan.Tagger(model)
    slow.telling, slow.least = re.compile(r"[^\n]"), -1e9
    assert [quick.spans(t) for _, t in texts] == [slow.spans(t) for _, t in texts]


def test_viterbi_finds_the_best_of_all_taggings():
    rng = np.random.default_rng(1)
    for _ in range(30):
        scores, steps = rng.normal(size=(5, 2)).tolist(), rng.normal(size=(3, 3)).tolist()

        def total(tags):
            path = [0, *tags, 0]
            return (sum(steps[a][b] for a, b in zip(path, path[1:]))
                    + sum([0.0, *s][t] for s, t in zip(scores, tags)))

        assert tuple(scan.best_tags(scores, steps)) == max(product(range(3), repeat=5), key=total)


def test_nothing_to_learn_from(spark):
    for rows in ([], [(1, None, "s"), (2, "no secret here", "s")]):
        docs = spark.createDataFrame(rows, DOCS)
        found = scan.find_secrets(docs, scan.learn_model(docs)).collect()
        assert [r["secrets"] for r in found] == [[] for _ in rows]


def test_digests_of_all_documents(spark, root):
    texts = {r["doc_id"]: r["text"] or "" for r in read_table(spark, root, "documents").collect()}
    rows = document_secrets(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text, base = texts[r["doc_id"]], []
        for kind, pattern, group, least in [
                ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", 2, 12),
                ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16)]:
            base.append([(m.start(), f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text)
                         if len(m[group]) >= least])
        lines = ",".join(span for _, span in sorted(sum(base, []), key=lambda s: s[0]))
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == tuple(map(len, base))
        assert r["base_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert set(lines.split(",")) - {""} <= set(r["spans"].split(","))
