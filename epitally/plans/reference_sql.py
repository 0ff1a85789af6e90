"""Reference SQL for the queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file is DuckDB SQL over the raw tables, registered as
views under their table names.  The tests run it next to the Spark query and
compare the rows; it is a statement of the expected result, not a code path.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
