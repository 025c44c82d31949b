"""Reference SQL definitions stored alongside the queries, written for DuckDB with the default parameters.

They favour clarity over scalability, and the tests validate the Spark plans against them. A definition
declares its dependencies on other definitions in a ``-- uses:`` line.
"""

from functools import cache
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    package_dir = Path(__file__).parent.parent
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(package_dir.rglob("*.sql"))
    }


def list_definition_names() -> list[str]:
    """Return the names of all SQL definitions."""
    return list(_load_sql_files())


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement for ``name`` that reads from views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_steps(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _steps(name: str) -> list[str]:
    dependency_lines = [
        line.removeprefix(USES_DIRECTIVE)
        for line in _load_sql_files()[name].splitlines()
        if line.startswith(USES_DIRECTIVE)
    ]
    return [
        cte_name
        for line in dependency_lines
        for dependency in line.split(",")
        for cte_name in _steps(dependency.strip())
    ] + [name]
