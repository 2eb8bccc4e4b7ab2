"""DuckDB reference SQL for the jobs, one file per job, used to test them.

Each file computes what the job of the same name returns, over the tables
registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """``{job name: SQL}`` for every job that has reference SQL."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
