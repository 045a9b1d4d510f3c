"""Reference SQL definitions of the job outputs, in DuckDB's dialect.

Each package stores them in its ``sql`` folder. They favour readability over scalability, and the
tests compare the Spark jobs against them. A ``-- uses: a, b`` line declares the other definitions
that a statement depends on.
"""

from functools import cache
from pathlib import Path

DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("**/sql/*.sql")
    }


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_statements())


def _resolve_dependencies(name: str) -> list[str]:
    lines = (
        line
        for line in _load_statements()[name].splitlines()
        if line.startswith(DEPENDENCY_PREFIX)
    )
    dependencies = (
        dep.strip()
        for line in lines
        for dep in line.removeprefix(DEPENDENCY_PREFIX).split(",")
    )
    return list(
        dict.fromkeys(
            [*(n for dep in dependencies for n in _resolve_dependencies(dep)), name]
        )
    )


def build_sql_definition(name: str) -> str:
    """Build the named definition as one query over the raw tables, with dependencies as CTEs."""
    ctes = (
        f"{n} AS MATERIALIZED (\n{_load_statements()[n]})"
        for n in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
