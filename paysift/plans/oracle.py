"""DuckDB statements that state exactly what a query returns.

Each ``sql/<query>.sql`` file reads the Parquet tables registered as views
under their own names (``txn_raw``, ``txn_typed``, ``scored_txns``,
``account_rollups``).  Tests run the Spark query and the statement over the
same data and compare rows; the library itself never runs them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_statements() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query with an exact statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
