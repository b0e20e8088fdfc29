"""Load the reference SQL definitions stored alongside the jobs.

The definitions are DuckDB queries over the input tables, written for clarity rather than speed.
The tests compare each job with its definition. A file's first line lists its dependencies::

    -- uses: current_values, economic_dashboard with earlier_loads as raw_observations

The second form runs a definition with one of its input tables substituted.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses: "


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions, covering jobs and their shared steps."""
    return set(_texts())


def build_definition_sql(name: str) -> str:
    """Return a self-contained query with all dependencies inlined as CTEs."""
    return _build_cte_query(name, _resolve_ctes(name))


def _resolve_ctes(name: str) -> dict[str, str]:
    sql, ctes = _texts()[name], {}
    header = sql.partition("\n")[0]
    for dependency in (
        header.removeprefix(_USES_PREFIX).split(", ")
        if header.startswith(_USES_PREFIX)
        else ()
    ):
        if " with " in dependency:
            step, _, source, _, table = dependency.split()
            ctes |= _resolve_ctes(source)
            sql = _build_cte_query(
                f"(\n{sql})", {table: f"SELECT * FROM {source}\n"} | _resolve_ctes(step)
            )
        else:
            ctes |= _resolve_ctes(dependency)
    return ctes | {name: sql}


def _build_cte_query(source: str, steps: Mapping[str, str]) -> str:
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in steps.items())
    return f"WITH {cte_sql}\nSELECT * FROM {source}"


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
