"""Reference SQL definitions of the queries, run in DuckDB against the input tables.

Each package has a ``sql`` directory with one file per result. The definitions favor clarity over
scalability, and the tests compare the Spark jobs' output against them. A definition can select
from another by name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


def has_definition(name: str) -> bool:
    return name in _load_sql_files()


def build_definition_sql(name: str) -> str:
    """Build a single SQL statement for ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
    dependencies = [
        dep
        for source in sources
        if source in _load_sql_files()
        for dep in _resolve_dependencies(source)
    ]
    return list(dict.fromkeys([*dependencies, name]))


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = (package / "sql" for package in files(__package__).iterdir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
