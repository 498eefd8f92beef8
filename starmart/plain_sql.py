"""Reference SQL for validating query results against another engine.

The SQL is stored in ``sql/<query name>.sql`` next to the query's module. It uses the DuckDB dialect
and references the tables in a data directory by name.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def plain_sql(query: Callable) -> str | None:
    """Return a query function's reference SQL, or None if it has no exact SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
