"""Reference SQL definitions of the queries, for validating them with DuckDB on small datasets.

Each file in ``sql`` defines a result as simply as possible, without regard for scalability. It reads the input
tables as views, along with the other definitions listed in its ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_DISTANCE_CALL_PATTERN = re.compile(
    r"great_circle_km\(([\w.]+), ([\w.]+), ([\w.]+), ([\w.]+)\)"
)
_DISTANCE_FORMULA = (
    r"(2 * 6371 * asin(sqrt(least(pow(sin(radians(\3 - \1) / 2), 2)"
    r" + cos(radians(\1)) * cos(radians(\3)) * pow(sin(radians(\4 - \2) / 2), 2),"
    r" CASE WHEN \1 IS NOT NULL AND \3 IS NOT NULL THEN 1 END))))"
)


def is_defined(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_read_sql(name))
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in [*_resolve_dependencies(dep), dep]
        )
    )


def build_query_sql(name: str) -> str:
    """Build a self-contained DuckDB statement for the named query."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in [*_resolve_dependencies(name), name]
    )
    return _DISTANCE_CALL_PATTERN.sub(
        _DISTANCE_FORMULA, f"WITH {ctes}\nSELECT * FROM {name}"
    )
