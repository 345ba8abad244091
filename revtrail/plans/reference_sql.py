"""DuckDB statements stating what the named queries return.

Each query with a statement has its own ``sql/<query>.sql`` file beside the
query code; the statements read the input tables as views named after them.
Tests compare the Spark answers with them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


REFERENCE_SQL = load_reference_sql()
