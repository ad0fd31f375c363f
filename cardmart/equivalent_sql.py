"""Reference SQL queries for validating job results against a second engine.

A job's query is stored in `sql/<job>.sql` next to its module. It uses the DuckDB dialect, references the raw
tables by name, and may use the views in `model/sql/views.sql`. Jobs never execute these queries.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

VIEWS_SQL_PATH = Path(__file__).parent / "model" / "sql" / "views.sql"


def get_equivalent_sql(job: Callable[..., object]) -> str | None:
    """Return the job's reference query prefixed with the shared views, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not sql_path.exists():
        return None
    return f"{VIEWS_SQL_PATH.read_text()}SELECT * FROM (\n{sql_path.read_text()})"
