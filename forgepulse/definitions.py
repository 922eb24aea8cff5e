"""Load the reference SQL definitions (DuckDB dialect) that the queries are tested against.

Each definition is a `.sql` file stored alongside its query's code. A `-- uses: a, b` directive
declares definitions `a` and `b` as dependencies and makes them available as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_definition(name: str) -> str:
    """Load the named definition as a single SQL statement over the dataset's tables."""
    return prepend_dependencies(_read_sql(name))


def prepend_dependencies(statement: str) -> str:
    """Prepend the direct and transitive dependencies of `statement` as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})" for name in _resolve_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_dependencies(statement: str) -> list[str]:
    dependencies = []
    for directive in _USES_PATTERN.findall(statement):
        for name in directive.split(", "):
            dependencies += [*_resolve_dependencies(_read_sql(name)), name]
    return list(dict.fromkeys(dependencies))


def _read_sql(name: str) -> str:
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"no SQL definition is called {name!r}")
