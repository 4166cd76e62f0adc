import os
import random
import unicodedata
from collections import Counter
from itertools import combinations

import pytest
import regex

from quarry.plans import search_terms
from quarry.plans.app_events import DEDUP_SQL, NAME_SQL
from tests.conftest import data_root
from tests.oracle import duck

ODD = os.path.join(os.path.dirname(data_root("sf0.01")), "odd")


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(counts):
    return sorted((a, b, counts[a], counts[b]) for a, b in combinations(sorted(counts), 2) if one_edit(a, b))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_variants_match_brute_force(spark, folder):
    path = ODD if folder == "odd" else data_root(folder)
    rows = duck(path).execute(f"{DEDUP_SQL} SELECT search_term FROM ev WHERE {NAME_SQL} = 'search'").fetchall()
    terms = Counter(regex.sub(r"\p{White_Space}+", " ", unicodedata.normalize("NFC", t).lower()).strip(" ")
                    for t, in rows if t is not None)
    del terms[""]
    assert sorted(map(tuple, search_terms.search_term_variants(spark, path).collect())) == brute_force(terms)


def test_made_up_terms(spark):
    rng = random.Random(1)
    terms = {"".join(rng.choice("ab é😀") for _ in range(rng.randrange(1, 6))): i for i in range(400)}
    terms |= {"x" * 3000: 1, "x" * 3001: 2, "x" * 2999 + "y": 3}
    got = search_terms.one_edit_apart(spark.createDataFrame(list(terms.items()), "term STRING, searches BIGINT"))
    assert sorted(map(tuple, got.collect())) == brute_force(terms)
