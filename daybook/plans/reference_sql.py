"""Reference SQL (DuckDB) stating what some jobs return, used to test them.

Each ``<name>.sql`` in ``sql/`` is the final SELECT of one job; it reads the views
wallet_txns, cdi_rates and posted_payouts and may use the shared CTEs of
``typed_inputs.sql`` (typed ledger and rates, calendar, dense balance panel,
eligibility and interest), which are prefixed to it here.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = "typed_inputs"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED)


def reference_sql(name: str) -> str:
    shared = (SQL_DIR / f"{SHARED}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"WITH {shared}\n{body}"


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in names()}
