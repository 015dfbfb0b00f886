"""Independent DuckDB SQL implementations of the jobs, used to cross-check results on small data.

Each statement is stored in ``sql/<name>.sql`` next to its job and reads the raw tables by name. A
``-- uses: a, b`` line declares dependencies on other statements, which are included as CTEs.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text() for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    lines = re.findall(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    direct_deps = [dep for line in lines for dep in line.split(", ")]
    return list(
        dict.fromkeys(
            cte_name
            for dep in direct_deps
            for cte_name in (*_resolve_dependencies(dep), dep)
        )
    )


def statement_names() -> list[str]:
    """Return all statement names, including intermediate ones with no corresponding job."""
    return sorted(_load_statements())


def duckdb_sql(name: str) -> str:
    """Build a self-contained query for the statement ``name``, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in (*_resolve_dependencies(name), name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
