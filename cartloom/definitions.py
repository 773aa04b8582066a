"""Reference SQL definitions of the queries, stored in each package's ``sql`` folder.

The definitions target DuckDB and favour clarity over scalability. Tests validate the Spark queries against
them. A definition can declare dependencies on others with a ``-- uses: a, b`` line. Rounding is written as
``round(10 * a / b) / 10`` because scaling before dividing avoids floating-point error on exact ties.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> set[str]:
    return set(_load_definitions())


def build_sql_statement(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_definitions()[cte]}\n)"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_definitions() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_definitions()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
