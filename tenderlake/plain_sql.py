"""Load the reference SQL that defines each query's expected result.

Each statement is stored in the ``sql`` folder of the query's package and named after the query.
It runs on DuckDB over the dataset's tables and is not optimized for scale; tests compare its
result with the query's. A ``{{package/name}}`` placeholder inlines another statement as a subquery.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the statement named ``package/name``, recursively expanding its placeholders."""
    package, _, stem = name.partition("/")
    sql = (
        files(__package__)
        .joinpath(package, "sql", f"{stem}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )


def of(query: Callable) -> str | None:
    """Return a query function's reference SQL, or None if it has no SQL equivalent."""
    package = query.__module__.split(".")[-2]
    if (
        not files(__package__)
        .joinpath(package, "sql", f"{query.__name__}.sql")
        .is_file()
    ):
        return None
    return load_statement(f"{package}/{query.__name__}")
