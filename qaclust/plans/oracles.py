"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``.sql`` file beside this module is named after what it computes and
runs over the dump tables registered as views under their names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    """``{query name: SQL}`` for every reference SQL file."""
    if not _HERE.exists():
        return {}
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
