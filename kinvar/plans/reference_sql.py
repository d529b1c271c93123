"""DuckDB statements stating what each query returns, used to test the Spark plans.

``sql/cohort_tables.sql`` defines the cohort tables as common table expressions
over the landed line tables; ``sql/<query>.sql`` is the final SELECT of one
query.  They are written independently of the Spark plans (window ranks, IN
subqueries, OR joins) so that a comparison checks the rewrites.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_BASE = "cohort_tables.sql"


def reference_queries() -> list[str]:
    """Names of queries with a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != _BASE)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for one query."""
    return (SQL_DIR / _BASE).read_text() + (SQL_DIR / f"{name}.sql").read_text()
