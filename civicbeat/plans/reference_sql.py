"""Reference SQL for the warehouse's reports, as independent checks.

Each statement is written in plain SQL (DuckDB dialect) over the landed feeds
registered as views under their feed names.  It states what a report returns
in a second, independent form; the test suite runs both and compares.  A
statement is the shared warehouse chain (``sql/warehouse_model.sql``) as
common table expressions followed by the report's own ``sql/<name>.sql``.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
CHAIN = "warehouse_model"


@lru_cache(maxsize=None)
def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != CHAIN)


def reference_sql(name: str) -> str:
    """The complete statement for report ``name``."""
    chain = "\n".join(line for line in _read(CHAIN).splitlines() if not line.startswith("--"))
    return f"WITH {chain}\n{_read(name)}"
