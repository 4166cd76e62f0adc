import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.functions.text import collapse_spaces, norm_name, word_ngrams, words
from quarry.functions.timecols import iso_week_monday, utc_date, whole_seconds
from quarry.functions.urls import query_param, url_host, url_path
from quarry.operators.dedup import keep_first
from quarry.operators.joins import join_null_safe
from quarry.operators.ordered import carry_last, gap_sessions, running_sum, with_previous
from quarry.operators.quantiles import exact_percentiles
from quarry.operators.topk import top_k_per_group


def test_exact_percentiles_match_sorted_positions(spark):
    rnd = random.Random(5)
    rows = [(g, float(rnd.randint(0, 50)) if rnd.random() > 0.05 else None)
            for g in ("a", "b", None) for _ in range(rnd.randint(1, 60))]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    got = {r["g"]: r for r in
           exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}, bucket_width=7.0).collect()}
    for g in ("a", "b", None):
        vals = sorted(v for k, v in rows if k == g and v is not None)
        if not vals:
            continue
        n = len(vals)
        assert got[g]["n"] == n
        assert got[g]["p50"] == vals[math.ceil(0.5 * n) - 1]
        assert got[g]["p90"] == vals[math.ceil(0.9 * n) - 1]


def test_keep_first_takes_earliest_copy(spark):
    # made-up redeliveries: id 1 arrives three times, id 2 once
    df = spark.createDataFrame([(1, 30, "c"), (1, 10, "a"), (1, 20, "b"), (2, 5, "x")],
                               "id INT, t INT, v STRING")
    got = sorted(tuple(r) for r in keep_first(df, ["id"], [F.col("t")]).collect())
    assert got == [(1, 10, "a"), (2, 5, "x")]


def test_top_k_per_group_ties_and_small_groups(spark):
    df = spark.createDataFrame([("a", 5, 1), ("a", 5, 2), ("a", 4, 3), ("a", 1, 4), ("b", 2, 9)],
                               "g STRING, score INT, id INT")
    got = sorted(tuple(r) for r in top_k_per_group(
        df, ["g"], [F.col("score").desc(), F.col("id").asc()], 3).collect())
    assert got == [("a", 4, 3, 3), ("a", 5, 1, 1), ("a", 5, 2, 2), ("b", 2, 9, 1)]


def test_join_null_safe_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("x", 2)], "k STRING, a INT")
    right = spark.createDataFrame([(None, 10), ("y", 20)], "k STRING, b INT")
    got = sorted((r["k"] or "", r["a"], r["b"]) for r in
                 join_null_safe(left, right, ["k"], "left").collect())
    assert got == [("", 1, 10), ("x", 2, None)]


def hot_key_rows(n_days=5, per_day=40):
    # one busy device spread over several days plus a quiet one (made-up events)
    rows, eid = [], 0
    rnd = random.Random(3)
    for dev, count in (("hot", per_day), ("cold", 2)):
        for day in range(n_days):
            for _ in range(count):
                eid += 1
                rows.append((dev, day * 86400 + rnd.randint(0, 86399), eid,
                             rnd.choice([None, "a", "b"])))
    return rows


def brute_sessions(rows, gap):
    out = {}
    for dev in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == dev), key=lambda r: (r[1], r[2]))
        idx, prev = 0, None
        for r in seq:
            if prev is None or r[1] - prev > gap:
                idx += 1
            out[r[2]] = idx
            prev = r[1]
    return out


def to_df(spark, rows):
    return (spark.createDataFrame(rows, "dev STRING, sec BIGINT, eid BIGINT, tag STRING")
            .withColumn("t", F.timestamp_seconds("sec"))
            .withColumn("day", F.floor(F.col("sec") / 86400)))


# None keeps the default bound (no group is split at this size); small bounds
# split the hot device's days into many time slices
SPLITS = [None, 7, 1]


@pytest.mark.parametrize("max_rows", SPLITS)
def test_gap_sessions_across_day_buckets(spark, max_rows):
    rows = hot_key_rows()
    got = {r["eid"]: r["session_index"] for r in
           gap_sessions(to_df(spark, rows), ["dev"], "t", "eid", 1800 * 1_000_000, "day",
                        max_group_rows=max_rows).collect()}
    assert got == brute_sessions(rows, 1800)


@pytest.mark.parametrize("max_rows", SPLITS)
def test_with_previous_and_running_sum(spark, max_rows):
    rows = hot_key_rows(3, 10)
    # repeated timestamps inside one slice
    rows += [("hot", rows[0][1], 10_000 + i, "a") for i in range(5)]
    df = to_df(spark, rows).withColumn("one", F.lit(1))
    prev = {r["eid"]: r["prev_eid"] for r in
            with_previous(df, ["dev"], ["t", "eid"], "day", ["eid"],
                          max_group_rows=max_rows).collect()}
    run = {r["eid"]: r["n"] for r in running_sum(df, ["dev"], ["t", "eid"], "day", "one", "n",
                                                  max_group_rows=max_rows).collect()}
    for dev in ("hot", "cold"):
        seq = sorted((r for r in rows if r[0] == dev), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(seq):
            assert prev[r[2]] == (seq[i - 1][2] if i else None)
            assert run[r[2]] == i + 1


@pytest.mark.parametrize("max_rows", SPLITS)
def test_carry_last_skips_nulls_and_empty_buckets(spark, max_rows):
    rows = hot_key_rows(4, 6)
    rows = [r if r[1] // 86400 != 2 else (r[0], r[1], r[2], None) for r in rows]
    df = to_df(spark, rows)
    got = {r["eid"]: r["last_tag"] for r in
           carry_last(df, ["dev"], ["t", "eid"], "day", "tag", "last_tag",
                      max_group_rows=max_rows).collect()}
    for dev in ("hot", "cold"):
        last = None
        for r in sorted((r for r in rows if r[0] == dev), key=lambda r: (r[1], r[2])):
            last = r[3] if r[3] is not None else last
            assert got[r[2]] == last


def test_column_functions(spark):
    # made-up URLs, payloads and names covering odd inputs
    rows = [("https://Shop.Example.com:8443/a/b/?q=1#x", '{"code": "E1", "latency_ms": 12}',
             "  Page_View ", "Hello,  wörld\tfoo  bar baz qux"),
            ("https://user@host.example.org", '{"code": 5, "latency_ms": 1.5}', None, ""),
            ("http://h/?utm_source=&utm_source=mail", "[1, 2]", "SEARCH", None),
            (None, "not json", "", "a b c d e")]
    df = spark.createDataFrame(rows, "url STRING, payload STRING, name STRING, text STRING")
    v = J.parse(F.col("payload"))
    got = df.select(url_path(F.col("url")).alias("path"), url_host(F.col("url")).alias("host"),
                    query_param(F.col("url"), "utm_source").alias("src"),
                    J.string_member(v, "code").alias("code"),
                    J.int_member(v, "latency_ms").alias("ms"),
                    J.is_object(v).alias("obj"), norm_name(F.col("name")).alias("name"),
                    F.size(word_ngrams(words(F.col("text")), 5)).alias("grams"),
                    collapse_spaces(F.col("text")).alias("collapsed")).collect()
    assert [tuple(r) for r in got] == [
        ("/a/b", "shop.example.com", None, "E1", 12, True, "page_view", 2,
         "Hello, wörld foo bar baz qux"),
        ("/", "host.example.org", None, None, None, True, None, 0, ""),
        ("/", "h", "mail", None, None, False, "search", None, None),
        (None, None, None, None, None, False, "", 1, "a b c d e"),
    ]


def test_time_helpers(spark):
    df = spark.createDataFrame([("2026-03-01 23:59:59.5", "2026-03-02 00:00:01")],
                               "a STRING, b STRING").select(
        F.to_timestamp("a").alias("a"), F.to_timestamp("b").alias("b"))
    r = df.select(utc_date(F.col("a")).alias("d"), iso_week_monday(utc_date(F.col("a"))).alias("w"),
                  whole_seconds(F.col("a"), F.col("b")).alias("s"),
                  whole_seconds(F.col("b"), F.col("a")).alias("neg")).first()
    assert (str(r["d"]), str(r["w"]), r["s"], r["neg"]) == ("2026-03-01", "2026-02-23", 1, -2)
