"""Independent reference implementations of the queries in DuckDB SQL.

A query's reference SQL is stored in ``sql/<function name>.sql`` next to its module. It reads tables
through views of the same name, and can reference any other SQL file as a view named after the file.
The tests compare each query's output with that of its reference SQL.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path


def get_crosscheck_sql(query: Callable) -> str | None:
    """Return standalone reference SQL for ``query`` with default parameters, or None if absent."""
    name = query.__name__
    return (
        prepend_view_definitions(f"SELECT * FROM {name}")
        if name in _read_sql_files()
        else None
    )


def prepend_view_definitions(sql: str) -> str:
    """Prepend a CTE for each view that the ``SELECT`` statement depends on."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql_files()[name]})"
        for name in _resolve_view_dependencies(sql)
    )
    return f"WITH {ctes}\n{sql}" if ctes else sql


@cache
def _read_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_view_dependencies(sql: str) -> list[str]:
    """Return the direct and transitive view dependencies of ``sql`` in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql)
        if name in _read_sql_files()
    ]
    ordered_deps = (
        dep
        for name in direct_deps
        for dep in [*_resolve_view_dependencies(_read_sql_files()[name]), name]
    )
    return list(dict.fromkeys(ordered_deps))
