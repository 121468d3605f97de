"""DuckDB SQL stating what each job returns, for testing the Spark plans.

Each ``sql/<job>.sql`` file is one statement over the tables registered as
views under their own names (``f_order``, ``d_product``, ...). Money is
summed exactly, and rounding is done in whole cents where DuckDB's decimal
average would go through a double.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
