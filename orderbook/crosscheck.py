"""Independent DuckDB reference queries for validating job results on small extracts.

Each query lives in a ``sql`` folder next to its job and assumes the parameters in ``trials``. The
queries favour readability and use self-joins and recursion that would not scale. A ``-- uses: a, b``
directive includes other SQL files as CTEs of the same name.
"""

import re
from functools import cache
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files in the package, keyed by query name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_sql(name: str) -> str:
    """Build a self-contained query over views named after the billing tables."""
    ctes = [
        f"{dependency} AS (\n{_read_sql(dependency)})"
        for dependency in _resolve_dependencies(name)
    ]
    if not ctes:
        return _read_sql(name)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{_read_sql(name)})"


def _read_sql(name: str) -> str:
    return sql_files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    direct_deps = [
        dep.strip()
        for line in _USES.findall(_read_sql(name))
        for dep in line.split(",")
    ]
    return list(
        dict.fromkeys(
            dep
            for direct in direct_deps
            for dep in (*_resolve_dependencies(direct), direct)
        )
    )
