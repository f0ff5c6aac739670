"""DuckDB reference SQL for each exact query, used by the tests to verify the Spark results.

Each statement lives in the ``sql`` folder of its query's package. The statements favor clarity over speed,
share no code with the Spark jobs, and reference each other by name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

# These statements read parsed landing file records instead of the raw tables.
LANDING_FILE_STATEMENTS = ("ingestion_job", "operating_cycle_job", "landing_file_audit")
_PARSED_RAW_TABLES = {
    f"raw_{entity}s": f"SELECT * EXCLUDE (is_rescued, load_date) FROM {entity}_file_records\n"
    for entity in ("transaction", "merchant", "user")
}


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_load_sql_files())


def statement(name: str, use_landing_files: bool = False) -> str:
    """Build the named query over the input tables, with its dependencies as CTEs in topological order."""
    sql_by_name = _load_sql_files() | (
        _PARSED_RAW_TABLES
        if use_landing_files or name in LANDING_FILE_STATEMENTS
        else {}
    )
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            sql_by_name.keys()
            & re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[current])
        )
        pending.extend(
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        )
    ctes = [
        f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
