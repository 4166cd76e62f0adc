import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import churn
from tests.conftest import data_root
from tests.oracle import duck


def auc(pairs):
    """Area under the ROC curve from (score, label) pairs (ties count half)."""
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_churn_model_held_out_auc(spark, folder):
    root = data_root(folder)
    scored = churn.churn_model(spark, root)
    labels = dict(duck(root).execute("SELECT account_id, churned FROM accounts").fetchall())
    rows = scored.collect()
    assert len(rows) == len(labels)
    assert all(0.0 <= r["churn_score"] <= 1.0 for r in rows)
    assert all(r["in_test"] == (r["account_id"] % 5 == 0) for r in rows)
    test = [(r["churn_score"], labels[r["account_id"]]) for r in rows if r["in_test"]]
    assert auc(test) >= 0.70
