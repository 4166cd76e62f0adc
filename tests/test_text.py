import os
import re
from urllib.parse import  urlsplit

import numpy as np
import pytest
import regex

from quarry.plans import text as tx
from tests.conftest import data_root
from tests.oracle import assert_matches_sql, duck

CASES = [
    (tx.dedup_exact, tx.DEDUP_EXACT_SQL),
    (tx.quality_by_label, tx.QUALITY_BY_LABEL_SQL),
    (tx.assemble_conversations, tx.ASSEMBLE_CONVERSATIONS_SQL),
]
IDS = [c[0].__name__ for c in CASES]
ODD = os.path.join(os.path.dirname(data_root("sf0.01")), "odd")
FOLDERS = ["sf0.01", "odd"]


def path_of(folder):
    return ODD if folder == "odd" else data_root(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
@pytest.mark.parametrize("folder", FOLDERS)
def test_text_job_matches_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, path_of(folder)), sql, path_of(folder))


def word_list(text):
    return [w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", text)]


def grams(text, n):
    w = word_list(text)
    return {" ".join(w[i:i + n]) for i in range(len(w) - n + 1)}


def table(folder, name):
    return duck(path_of(folder)).execute(f"SELECT * FROM {name}").fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_redact_text_brute_force(spark, folder):
    patterns = [("[A-Za-z0-9]{32,}", "[SECRET]"), (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", "[EMAIL]"),
                (r"(?<![0-9.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![0-9.])", "[IP]"),
                (r"\(\d{3}\) \d{3}-\d{4}|\d{3}-\d{3}-\d{4}", "[PHONE]"), (r"(?<!\d)\d{13,19}(?!\d)", "[NUMBER]")]
    got = {r["doc_id"]: tuple(r) for r in tx.redact_text(spark, path_of(folder)).collect()}
    for doc_id, text, *_ in table(folder, "documents"):
        counts = []
        for pattern, mask in patterns:
            if text is None:
                counts.append(0)
                continue
            # POSIX flag: leftmost-longest matching
            text, c = regex.subn("(?p)" + pattern, mask, text)
            counts.append(c)
        assert got[doc_id] == (doc_id, text, *counts)


def test_redaction_of_long_runs_and_adjacent_addresses(spark):
    # made-up texts; a run of a million characters has to take seconds, not hours
    texts = ["a-" * 500_000, "a@b.com-c@d.org", "x.y@z.co1@q.net", "@a.bc", "a@b", "a@" + "b." * 100_000]
    got = tx.redact_columns(spark.createDataFrame(list(enumerate(texts)), "i INT, text STRING")).orderBy("i").collect()
    want = [regex.subn(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", "[EMAIL]", t) for t in texts[1:5]]
    assert [(r["text"], r["emails"]) for r in got] == [(texts[0], 0), *want, (texts[5], 0)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_benchmark_overlap_brute_force(spark, folder):
    got = {(r["doc_id"], r["item_id"]): (r["shared"], r["item_grams"])
           for r in tx.benchmark_overlap(spark, path_of(folder)).collect()}
    items = {i: grams(t, 8) for i, t in table(folder, "benchmark") if t is not None}
    want = {}
    for doc_id, text, *_ in table(folder, "documents"):
        if text is None:
            continue
        g = grams(text, 8)
        for item_id, ig in items.items():
            shared = len(g & ig)
            if shared:
                want[(doc_id, item_id)] = (shared, len(ig))
    assert got == want


def test_dedup_near_recall_and_precision(spark):
    folder = "sf0.01"
    got = {(r["doc_a"], r["doc_b"]): r["jaccard"] for r in
           tx.dedup_near(spark, path_of(folder)).collect()}
    docs = [(d, t) for d, t, *_ in table(folder, "documents") if t is not None]
    lowest = {}
    for d, t in docs:
        lowest[t] = min(d, lowest.get(t, d))
    sets = sorted(((d, grams(t, 5)) for t, d in lowest.items()), key=lambda x: len(x[1]))
    sets = [(d, s) for d, s in sets if s]
    truth = {}
    for i, (a, sa) in enumerate(sets):
        for b, sb in sets[i + 1:]:
            if len(sa) < 0.8 * len(sb):
                break
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.8:
                truth[(min(a, b), max(a, b))] = j
    for pair, j in got.items():
        assert pair in truth and abs(truth[pair] - j) < 1e-12
    assert len(truth) > 0 and len(set(got) & set(truth)) >= 0.95 * len(truth)


@pytest.mark.parametrize("folder", FOLDERS)
def test_pages_by_host_brute_force(spark, folder):
    got = {r["host"]: tuple(r)[1:] for r in tx.pages_by_host(spark, path_of(folder)).collect()}
    want = {}
    for _, url, html in table(folder, "pages"):
        host = urlsplit(url).hostname if url else None
        size = len(html.encode()) if html is not None else 0
        p, total, mx = want.get(host, (0, 0, 0))
        want[host] = (p + 1, total + size, max(mx, size))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_benchmark_overlap_matches_sql(spark, folder):
    assert_matches_sql(tx.benchmark_overlap(spark, path_of(folder)), tx.BENCHMARK_OVERLAP_SQL,
                       path_of(folder))
