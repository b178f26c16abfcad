"""Reference SQL, for DuckDB, stating what many queries return.

Each ``sql/<query>.sql`` file reads the raw tables as views named after them (for example
``product_listings``) and computes the same result as the query of that name, independently
of Spark: regular expressions in RE2 syntax, exact ``quantile_cont`` medians, window fills.
They serve as an executable specification in the test suite.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
