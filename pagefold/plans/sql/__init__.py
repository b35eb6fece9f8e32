"""Reference implementations of the jobs in plain DuckDB SQL, not intended to scale.

The tests compare each job's output with its reference query. Each ``.sql`` file contains one query over the
archive's tables and may reference other files in this folder by name, as if they were tables.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


def build_statement(name: str) -> str:
    """Build the complete SQL statement for ``<name>.sql``, including its dependencies."""
    return compose_query(f"SELECT * FROM {name}")


def compose_query(query: str) -> str:
    """Prepend a CTE for each of the query's direct and transitive dependencies."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_load_queries()[name]})"
        for name in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\nSELECT * FROM ({query})"


def _resolve_dependencies(query: str) -> list[str]:
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query)
        if name in _load_queries()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_load_queries()[name]), name)
        )
    )


@cache
def _load_queries() -> dict[str, str]:
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }
