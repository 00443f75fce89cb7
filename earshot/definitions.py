"""Reference SQL definitions of job outputs, used to validate results against a second engine.

Each definition lives in the `sql` directory next to the code it describes. The queries target
DuckDB, read from views named after the input tables, and favour clarity over performance. A
`-- with: a, b` line declares the other definitions that a query depends on.
"""

import re
from importlib import resources
from importlib.resources.abc import Traversable

_PACKAGES = ("plans", "streaming", "operators", "sources")
_DEPENDENCY_PATTERN = re.compile(r"^-- with: (.+)$", re.MULTILINE)


def has_sql_definition(name: str) -> bool:
    """Return whether a job has a SQL definition. Sampling and model jobs do not."""
    return any(_sql_path(package, name).is_file() for package in _PACKAGES)


def sql_definition(name: str) -> str:
    """Build a self-contained query for `name`, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_text(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    match = _DEPENDENCY_PATTERN.search(_text(name))
    dependencies = match[1].split(", ") if match else []
    resolved = [
        cte_name
        for dependency in dependencies
        for cte_name in _resolve_dependencies(dependency)
    ]
    return list(dict.fromkeys([*resolved, name]))


def _text(name: str) -> str:
    for package in _PACKAGES:
        if _sql_path(package, name).is_file():
            return _sql_path(package, name).read_text(encoding="utf-8")
    raise KeyError(f"no SQL definition is named {name}")


def _sql_path(package: str, name: str) -> Traversable:
    return resources.files("earshot") / package / "sql" / f"{name}.sql"
