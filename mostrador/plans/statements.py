"""Look up the SQL query equivalent to a job."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def get_equivalent_sql(job: Callable) -> str | None:
    """Return the DuckDB query stored next to ``job`` that reproduces its result with default parameters, if any."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
