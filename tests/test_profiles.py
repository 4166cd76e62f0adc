import os

import pytest

from quarry.plans import profiles
from quarry.sources.tables import SCHEMAS
from tests.conftest import data_root
from tests.oracle import _norm, assert_matches_sql, duck

ODD = os.path.join(os.path.dirname(data_root("sf0.01")), "odd")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_account_profiles_match_sql(spark, folder):
    path = ODD if folder == "odd" else data_root(folder)
    assert_matches_sql(profiles.account_profiles(spark, path), profiles.ACCOUNT_PROFILES_SQL, path)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_profiles(spark, folder):
    path = ODD if folder == "odd" else data_root(folder)
    con, seen = duck(path), set()
    for r in profiles.table_profiles(spark, path).collect():
        table, c = r["table_name"], r["column_name"]
        seen.add((table, c))
        kind = con.execute(f"SELECT typeof({c}) FROM {table} LIMIT 1").fetchone()[0]
        text, time = kind == "VARCHAR", kind.startswith(("TIMESTAMP", "DATE"))
        number = kind in ("INTEGER", "BIGINT", "DOUBLE")
        low, high = f"min({c})", f"max({c})"
        rows, nulls, distinct, *extremes = con.execute(f"""
            SELECT count(*), count(*) - count({c}), count(DISTINCT {c}), {low if number else 'NULL'},
              {high if number else 'NULL'}, {f'CAST({low} AS TIMESTAMPTZ)' if time else 'NULL'},
              {f'CAST({high} AS TIMESTAMPTZ)' if time else 'NULL'}, {f'max(length({c}))' if text else 'NULL'}
            FROM {table}""").fetchone()
        assert (r["rows"], r["nulls"]) == (rows, nulls)
        assert abs(r["distinct_values"] - distinct) <= max(1, 0.05 * distinct), (table, c)
        assert list(map(_norm, r[5:])) == [_norm(float(x) if i < 2 and x is not None else x)
                                           for i, x in enumerate(extremes)], (table, c)
    assert len(seen) == sum(len(spark.createDataFrame([], s).columns) for s in SCHEMAS.values())
