"""Reference DuckDB queries for each job's expected output, over views named after the four tables.

Only the tests use these queries, to verify job results. Each query is a file in the ``sql`` folder
next to its job. A ``${name}`` placeholder expands to another query, inlined as a subquery.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

from orderloom.jobs import JOB_PACKAGES


def has_sql(name: str) -> bool:
    """Return whether a query called ``name`` exists."""
    return _find_sql_file(name) is not None


def load_sql(name: str) -> str:
    """Load the query called ``name``, recursively expanding its placeholders."""
    sql_file = _find_sql_file(name)
    if sql_file is None:
        raise FileNotFoundError(f"there is no SQL statement called {name}")
    template = sql_file.read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", template)


def _find_sql_file(name: str) -> Traversable | None:
    candidates = (
        files("orderloom") / package / "sql" / f"{name}.sql" for package in JOB_PACKAGES
    )
    return next((path for path in candidates if path.is_file()), None)
