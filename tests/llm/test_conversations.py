"""Conversation repair and prefix trees against brute-force versions. All turns are made up."""

import hashlib
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from quarry.llm import prefix_tree, turn_repair
from quarry.llm.runs import in_runs, run_digests

TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, place INT, cost STRING"


def turns_of(spark, rows):
    """Turns with extra columns whose names the operators also use."""
    return spark.createDataFrame([(*r, 0, "c") for r in rows], TURNS)


def every_repair(turns):
    """(cost, letters) of all repairs with at most one inserted turn before each and after the last."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}
    ways = [("", "", 0)]
    for turn in [*turns, None]:
        ways += [(after[role], letters + "I", cost + 5) for role, letters, cost in ways]
        if turn is None:
            break
        new = []
        for role, letters, cost in ways:
            new.append((role, letters + "D", cost + 2))
            cut = 5 if turn.isupper() else 0
            if turn != "-":
                new.append((after[role], letters + "R", cost + 1 + cut))
            if turn.lower() == after[role] or (role == "" and turn.lower() == "s"):
                new.append((turn.lower(), letters + "K", cost + cut))
        ways = new
    return min((cost, letters) for role, letters, cost in ways if role in ("", "a"))


@pytest.mark.parametrize("n", range(5))
def test_edits_are_the_best_of_all(n):
    for turns in product("suaxUA-", repeat=n):
        assert turn_repair.cheapest_edits("".join(turns).encode()) == every_repair(turns), turns


def test_long_conversations_are_repaired():
    cost, edits = turn_repair.cheapest_edits(b"s" + b"ua" * 2000 + b"a")
    assert (cost, edits) == (2, "K" * 4000 + "DK")  # of two equal turns the first goes, as D comes before K


@pytest.fixture(scope="module")
def turns(spark):
    rng, rows = random.Random(3), []
    for conv in range(40):
        for turn in range(rng.randrange(1, 9)):
            rows.append((conv, turn + rng.randrange(2) * 10, rng.choice(["system", "user", "assistant"]),
                         rng.choice(["Yes.", "No!", "cut", " ", "", "Why? \n"]) + rng.choice(["", "."])))
    rows += [(50, None, "user", "Hello."), (50, None, None, None), (51, 5, "user", "x " * 50_000 + "."),
             (52, 1, "", "Text."), (None, 1, "user", "no id."), (53, 1, "user", "Same."), (53, 1, "user", "Same.")]
    return rows


def test_faults_and_repaired_turns(spark, turns):
    plans, repaired = turn_repair.repair_conversations(turns_of(spark, turns).repartition(5))
    plans = {r["conv_id"]: r for r in plans.collect()}
    assert set(plans) == {r[0] for r in turns} - {None}
    assert tuple(plans[50])[1:] == (0, 1, 0, 0, 1, 4, "DD")
    assert tuple(plans[53])[1:] == (0, 0, 1, 0, 1, 4, "DD")
    got = {}
    for r in repaired.collect():
        got.setdefault(r["conv_id"], []).append((r["place"], r["edit"], r["role"], r["text"]))
    for conv, plan in plans.items():
        new = sorted(got.get(conv, []))
        assert [p for p, *_ in new] == list(range(1, len(new) + 1))
        assert "".join(e for _, e, *_ in new) == plan["audit"].replace("D", "")
        roles = "".join(role[0] for _, _, role, _ in new).removeprefix("s")
        assert roles == "ua" * (len(roles) // 2)


def test_no_turns(spark):
    plans, repaired = turn_repair.repair_conversations(turns_of(spark, []))
    assert not plans.collect() and not repaired.collect()
    nodes, ends = prefix_tree.prefix_tree(turns_of(spark, []), turns_of(spark, []))
    assert not nodes.collect() and not ends.collect()


def test_digests_of_runs(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(20_000)], "k INT, v INT")
    got = dict(run_digests(in_runs(df, "k", "v"), "k", F.col("v").cast("string"), ",").collect())
    assert got == {k: hashlib.sha256(",".join(map(str, range(k, 20_000, 3))).encode()).hexdigest() for k in range(3)}


@pytest.mark.parametrize("shard", [3, 4096])
def test_prefix_tree_matches_brute_force(spark, monkeypatch, shard):
    found = []
    monkeypatch.setattr(prefix_tree, "SHARD_CONVERSATIONS", shard)
    rng = random.Random(4)
    starts = [[("user", rng.choice("abc") * rng.randrange(1, 5)) for _ in range(9)] for _ in range(4)]
    convs = {i: rng.choice(starts)[:rng.randrange(9)] + [("assistant", rng.choice("xyz"))] * rng.randrange(3)
             for i in range(90)} | {90: [(None, None), ("", "")], 91: [], 92: []}
    rows = [(i, n, *turn) for i, turns in convs.items() for n, turn in enumerate(turns)]
    nodes, ends = prefix_tree.prefix_tree(
        turns_of(spark, rows), spark.createDataFrame([(i,) for i in [*convs, 92, None]], "conv_id BIGINT"))
    members = {}
    for i, turns in convs.items():
        turns = tuple((role or "", text or "") for role, text in turns)
        for n in range(len(turns) + 1):
            members.setdefault(turns[:n], []).append((i, len(turns) == n))
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        found.append((
            min(own)[0], len(node), min(members[node[:-1]])[0] if node else None, len(own),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:len(n)] == n and m != n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            [i for i, last in sorted(own) if last]))
    last = {}
    for r in ends.collect():
        last.setdefault(bytes(r["node"]), []).append(r["conv_id"])
    got = [(*r[1:], last.get(bytes(r[0]), [])) for r in nodes.collect()]
    assert sorted(got) == sorted(found)
