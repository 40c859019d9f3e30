"""Every query with a DuckDB statement returns exactly the statement's rows.

Runs on the sf0.01 tables and on the small dirty copy (NULLs, repeats, NaN).
"""

from __future__ import annotations

import duckdb
import pytest

from compare import assert_same_rows
from paysift.plans import queries
from paysift.plans.oracle import oracle_statements

TABLES = ["txn_raw", "txn_typed", "scored_txns", "account_rollups"]
STATEMENTS = oracle_statements()


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    con.close()
    return cols, rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, data_dirs, name, folder):
    data_dir = data_dirs[folder]
    df = getattr(queries, name)(spark, data_dir)
    cols, expected = duck_rows(data_dir, STATEMENTS[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows(df.collect(), expected)
