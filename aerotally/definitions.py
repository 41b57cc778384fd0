"""Reference SQL definitions of the queries.

Each definition is stored in its package's ``sql`` directory and named after the query function.
It is written for DuckDB and favors clarity over scalability, so it serves both as an exact
specification and as an independent test of the Spark implementation.
"""

import inspect
from collections.abc import Callable
from importlib import resources


def get_sql_definition(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has none."""
    package = inspect.getmodule(query).__package__
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
