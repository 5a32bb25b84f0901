"""Reference SQL for jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes the same rows as the job of that name,
written for DuckDB over the input tables registered as views of their names.
The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    folder = resources.files("raretrace.plans").joinpath("sql")
    return {item.name[:-4]: item.read_text() for item in folder.iterdir() if item.name.endswith(".sql")}
