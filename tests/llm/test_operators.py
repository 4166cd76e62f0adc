"""Corpus operators against brute-force versions, on small rows built here."""

import base64
import hashlib
import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import (bpe, language_id, leaks, near_dedup, passages, quality, token_counts,
                        url_filter, vector_index, warc)
from quarry.llm.components import connected_components

DOCS = "doc_id BIGINT, text STRING, id INT, words STRING, node STRING"
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def docs_of(spark, rows):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, 1, "w", "n") for i, t in rows], DOCS)


def invented(rng, n):
    return " ".join(rng.choice("abcdefgh") + rng.choice("xyz") + str(rng.randrange(9)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    rows = [(i, invented(rng, rng.randrange(1, 120))) for i in range(60)]
    for i in range(60, 120):
        words = rows[rng.randrange(40)][1].split(" ")
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words) + rng.choice(["", " " + invented(rng, 20)])))
    shared = invented(rng, 15)
    rows += [(i, f"{invented(rng, 9)} {shared}\n{invented(rng, 9)}") for i in range(120, 130)]
    return rows + [(130, None), (131, ""), (132, " \t\n"), (133, "A b"), (134, "a B"), (135, "tie " * 3000),
                   (136, "tie " * 3000), (136, "tie " * 3000), (None, "no id " * 20), (137, "x" * 50_000)]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(10, 200)]
    star = [(300, i) for i in range(301, 350)]
    got = dict(connected_components(spark.createDataFrame(chain + star + [(5, 5)], "a BIGINT, b BIGINT"))
               .collect())
    assert got == {i: 10 for i in range(10, 201)} | {i: 300 for i in range(300, 350)}


def test_near_duplicates_match_brute_force(spark, texts):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    want = []
    for k, (i, _) in enumerate(texts):
        ids = [j for (j, _), g in zip(texts, group) if g == group[k] and j is not None]
        first = min(ids, default=None)
        want.append((i, len(sets[k]), first, i == first))
    got = [tuple(r) for r in near_dedup.near_duplicates(docs_of(spark, texts)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_documents_without_ids_link_others(spark):
    rng = random.Random(8)
    words = invented(rng, 100).split()
    ends = invented(rng, 60).split()
    chain = [" ".join(words + ends[i:i + 40]) for i in (0, 10, 20)]  # only neighbours are similar enough
    lone = invented(rng, 50)
    rows = [(7, chain[0]), (None, chain[1]), (None, chain[1]), (9, chain[2]), (None, lone), (3, lone + " more")]
    got = {(r["doc_id"], r["component_id"]) for r in near_dedup.near_duplicates(docs_of(spark, rows)).collect()}
    assert got == {(7, 7), (None, 7), (9, 7), (None, 3), (3, 3)}


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(6)
    a, b, c, d = (invented(rng, 60) for _ in range(4))
    rows = [(1, a), (1, a), (1, b), (2, b + " more"), (2, c), (3, a + " more"), (4, d), (4, d + " more"),
            (None, d), (5, ""), (5, ""), (5, c + " more"), (0, "zero"), (None, "zero"), (None, ""), (None, "")]
    left = corpus_pipeline.drop_near_duplicates(spark, docs_of(spark, rows), "")
    assert left.columns == ["doc_id", "text", "id", "words", "node"]
    got = sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=str)
    fours = [row for row in got if row[0] == 4]
    assert len(fours) == 1 and fours[0] in rows
    want = [(1, a), (1, b), (2, c), *fours, (5, ""), (0, "zero"), (None, ""), (None, "")]
    assert got == sorted(want, key=str)


def test_stages_keep_columns_named_like_their_own(spark, tmp_path):
    rng = random.Random(8)
    item, shared = invented(rng, 20), invented(rng, 15)
    made_up = [(i, f"{invented(rng, 30)} {shared}", "en", "web", 9, "mine", i, "own") for i in range(12)]
    made_up.append((12, f"{invented(rng, 9)} {item}", "en", "web", 9, "mine", 12, "own"))
    docs = spark.createDataFrame(made_up, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, "
                                          "p_toxic STRING, n_removed INT, leaks STRING")
    spark.createDataFrame([(i, i % 2, 0) for i in range(6)], "doc_id BIGINT, quality INT, toxic INT").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        left[name] = {r["doc_id"]: r["text"] for r in kept.collect()
                      if (r["p_toxic"], r["n_removed"], r["leaks"]) == ("mine", r["doc_id"], "own")}
        assert len(left[name]) == kept.count(), name
    assert set(left["near duplicates"]) == set(range(13))
    assert [i for i, text in left["repeated passages"].items() if shared in text] == [0]
    assert set(left["benchmark leaks"]) == set(range(12))


@pytest.mark.parametrize("docs_per_part", [3, passages.DOCS_PER_PART])
def test_repeated_passages_match_brute_force(spark, texts, monkeypatch, docs_per_part):
    monkeypatch.setattr(passages, "DOCS_PER_PART", docs_per_part)
    first = {}
    for i, text in texts:
        words = (text or "").split()
        for k in range(len(words) - 12) if i is not None else ():
            run = tuple(words[k:k + 13])
            first[run] = min(i, first.get(run, i))
    want = []
    for i, text in texts:
        words = (text or "").split()
        gone = {k + j for k in range(len(words) - 12) for j in range(13)
                if i is not None and first[tuple(words[k:k + 13])] < i}
        want.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    cut = passages.remove_repeated_passages(docs_of(spark, texts))
    assert cut.columns[:5] == ["doc_id", "text", "id", "words", "node"]
    got = [tuple(r) for r in cut.select("doc_id", "n_words", "n_removed", "kept_text").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_word_bpe_classes_every_character_as_the_library_does():
    library = Tokenizer.from_file(WORD_BPE)
    with open(WORD_BPE, encoding="utf-8") as f:
        ours = bpe.WordBpe(f.read())
    planes = [*range(0xD800), *range(0xE000, 0x32000), *range(0xE0000, 0xE0200)]
    for i in range(0, len(planes), 4096):
        text = " ".join(f"a{chr(c)}b" for c in planes[i:i + 4096])
        assert list(ours.encode(text)) == library.encode(text, add_special_tokens=False).ids, hex(planes[i])


def test_word_bpe_equals_the_tokenizers_library(spark, texts):
    library = Tokenizer.from_file(WORD_BPE)
    odd = [(200, "DON'T Σς É é <|endoftext|>x 한국어 🙂 ½ 12"), (201, "hello" * 500)]
    tokens = bpe.decode(bpe.encode(docs_of(spark, texts + odd), WORD_BPE), WORD_BPE)
    got = sorted((str(r["doc_id"]), r["ids"], r["decoded"]) for r in tokens.collect())
    want = []
    for i, text in texts + odd:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((str(i), ids, library.decode(ids, skip_special_tokens=False)))
    assert got == sorted(want)


def test_piece_counts_match_greedy_search():
    rng = random.Random(3)
    for _ in range(500):
        pieces = ["".join(rng.choices("abc", k=rng.randrange(1, 5))).encode() for _ in range(8)]
        word, at, want = "".join(rng.choices("abc", k=12)).encode(), 0, 0
        while at < len(word):
            size = max((len(p) for p in pieces if word.startswith(p, at)), default=0)
            if not size:
                want = 1
                break
            at, want = at + size, want + 1
        assert token_counts.PieceCounter(pieces).count(word) == want


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow")],
                                  "host STRING, path STRING, verdict STRING")
    urls = {"http://A.net/en/x?y": "a.net/en/", "http://b.a.net/en/": "a.net/en/", "http://a.net/de": "net/",
            "http://net/#f": "net/", "http://xa.net": None, "http://planet/": None, "a.net/": None, None: None}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id INT, url STRING, host STRING")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    verdict = {"net/": "block", "a.net/en/": "allow", None: "allow"}
    assert got == {i: (rule, verdict[rule]) for i, rule in enumerate(urls.values())}


def test_vector_search_recall_and_copies(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:400] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    got = vector_index.nearest(df, df.where("vec_id % 100 = 0"), 10).toPandas()
    hits = 0
    for q in range(0, 3000, 100):
        far = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(axis=1))
        far[q] = np.inf
        want = np.lexsort((np.arange(3000), far))[:10]
        own = got[got["query_id"] == q].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own["score"], far[own["vec_id"]], atol=1e-12)
        hits += len({*own["vec_id"]} & {*want})
    assert hits >= 0.95 * 300
    assert got[got["query_id"] == 0].sort_values("rank")["vec_id"].tolist() == list(range(100, 110))


def test_vector_search_with_repeated_ids(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    ids = np.r_[np.arange(290), [0, 0, 0, 5, 5, 6, 7, 8, 9, 9]]
    vectors[290:293] = vectors[0] + np.float32(0.01) * vectors[290:293]
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)],
                               "vec_id BIGINT, embedding ARRAY<FLOAT>")
    got = vector_index.nearest(df, df.where("vec_id < 20"), 10).toPandas()
    for q in range(20):
        asks = min(v.tolist() for i, v in zip(ids, vectors) if i == q)
        far = np.sqrt(((vectors.astype(float) - np.array(asks)) ** 2).sum(axis=1))
        want = [n for n in np.lexsort((ids, far)) if ids[n] != q][:10]
        own = got[got["query_id"] == q].sort_values("rank")
        assert own["vec_id"].tolist() == ids[want].tolist()
        assert np.allclose(own["score"], far[want], atol=1e-12)


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://a/ b", "same\r\n\r\nWARC/1.1"), (1, None, "same\r\n\r\nWARC/1.1"), (2, "u", None),
             (4, "u", ""), (5, "u", "é" * 40_000)]
    df = spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING")
    warc.write_archives(df, str(tmp_path / "w"))
    got = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: None}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[i]["payload_bytes"] == len(payload)
        assert bytes(got[i]["content"]) == (payload if got[i]["record_type"] == "response" else b"")


def test_leaks_are_found_whole_texts_only(spark, texts):
    rng = random.Random(9)
    items = [(i, invented(rng, rng.randrange(12, 60))) for i in range(40)] + [(90, None), (91, "..")]
    rows = texts + [(300 + i, f"{invented(rng, 300)} {items[i][1].upper()} {invented(rng, 50)}") for i in range(10)]
    found = leaks.with_leaks(docs_of(spark, rows), spark.createDataFrame(items, "item_id BIGINT, text STRING"))
    got = {(r["doc_id"], leak["item_id"]) for r in found.collect() for leak in r["leaks"]}
    assert got == {(300 + i, i) for i in range(10)}


def test_ends_of_long_items_are_no_leaks(spark):
    rng = random.Random(4)
    items = [(n, " ".join(f"item{n}word{i}" for i in range(n))) for n in (64, 65, 66, 128, 129, 130)]
    rows = [(n, f"{invented(rng, 90)} {text} {invented(rng, 90)}") for n, text in items]
    rows += [(1000 + n, f"{invented(rng, 90)} {' '.join(text.split()[-2:])} {invented(rng, 90)}") for n, text in items]
    found = leaks.with_leaks(docs_of(spark, rows), spark.createDataFrame(items, "item_id BIGINT, text STRING"))
    got = {(r["doc_id"], leak["item_id"]) for r in found.collect() for leak in r["leaks"]}
    assert got == {(n, n) for n, _ in items}


def test_long_items_are_judged_as_a_whole(spark):
    rng = random.Random(6)
    item = [f"word{i}" for i in range(130)]
    spread = " ".join(f"{' '.join(item[i:i + 44])} {invented(rng, 200)}" for i in range(0, 130, 44))
    rows = [(1, f"{invented(rng, 90)} {' '.join(item[:43])}"), (2, " ".join(item[87:])), (3, spread),
            (4, " ".join(item)), (5, " ".join(item[:87]))]
    found = leaks.with_leaks(docs_of(spark, rows), spark.createDataFrame([(7, " ".join(item))], "item_id BIGINT, text STRING"))
    assert {r["doc_id"] for r in found.collect() if r["leaks"]} == {3, 4}


def test_leak_scores_do_not_depend_on_shares(spark, monkeypatch):
    rng = random.Random(12)
    items = [(i, invented(rng, rng.randrange(20, 200))) for i in range(30)]
    rows = [(i, f"{invented(rng, 100)} {' '.join(text.split()[:-4])} {invented(rng, 50)}") for i, text in items]
    rows += [(100, " ".join(text for _, text in items[:5])), (101, None)]

    def search():
        found = leaks.with_leaks(docs_of(spark, rows), spark.createDataFrame(items, "item_id BIGINT, text STRING"))
        return {r["doc_id"]: [(k["item_id"], *(round(x, 9) for x in k[1:])) for k in r["leaks"]]
                for r in found.collect()}

    whole = search()
    assert {i for i, *_ in whole[100]} == set(range(5)) and whole[101] == []
    monkeypatch.setattr(leaks, "ITEMS_PER_INDEX", 20)
    assert search() == whole


def test_languages_and_quality_on_held_out_rows(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    profiles = language_id.learn_profiles(docs.where(~third))
    found = language_id.identify_language(docs.where(third), profiles).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    nothing = spark.createDataFrame([(1, None), (2, "12 ."), (3, "")], "doc_id BIGINT, text STRING")
    assert {tuple(r)[1:] for r in language_id.identify_language(nothing, profiles).collect()} == {("und", 0.0)}

    labels = spark.read.parquet(f"{root}/labels.parquet").select(
        "doc_id", (F.col("quality") == 0).alias("low_quality"), (F.col("toxic") == 1).alias("toxic"))
    judged = quality.judge_documents(docs, labels.where(~third), F.col("source"), F.col("lang"))
    right = judged.join(labels.where(third), "doc_id").agg(F.avg(
        (F.col("rejected") == (F.col("low_quality") | F.col("toxic"))).cast("int"))).first()[0]
    assert right > 0.9


def test_empty_tables(spark):
    none = docs_of(spark, [(1, "a")]).where("doc_id = 0")
    labels = spark.createDataFrame([], "doc_id BIGINT, low_quality BOOLEAN, toxic BOOLEAN")
    items = spark.createDataFrame([], "item_id BIGINT, text STRING")
    for result in (near_dedup.near_duplicates(none), passages.remove_repeated_passages(none),
                   bpe.encode(none, WORD_BPE), leaks.with_leaks(none, items),
                   quality.judge_documents(none, labels, F.lit("h"), F.lit("p")),
                   language_id.identify_language(none, language_id.learn_profiles(none.withColumn("lang", F.lit("x"))))):
        assert result.count() == 0
