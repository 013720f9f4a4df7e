"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named for the query it states and reads the raw tables as views named
`multi_event`, `multi_event_late` and `likes`. The tests compare the Spark queries
with these statements.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
