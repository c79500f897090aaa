"""Reference SQL implementations of the Spark jobs.

Each ``sql`` directory contains DuckDB queries over the raw tables, named after their results. They favour
clarity over scalability, and the tests compare Spark output against them. A ``-- uses: a, b`` line declares
dependencies on other SQL files, whose results can then be referenced by name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_definition_names() -> set[str]:
    return set(_SQL_FILES)


def build_sql_definition(name: str) -> str:
    """Build a self-contained statement for the named query, with dependencies as topologically sorted CTEs."""
    deps, pending = {}, [name]
    while pending:
        current = pending.pop()
        lines = re.findall(r"^-- uses: (.+)$", _read_sql(current), re.MULTILINE)
        deps[current] = [dep for line in lines for dep in line.split(", ")]
        pending.extend(dep for dep in deps[current] if dep not in deps)
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql(cte)})"
        for cte in TopologicalSorter(deps).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
