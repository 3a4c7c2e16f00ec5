"""Independent reference queries in DuckDB SQL, used by the tests to verify job results.

Each query is stored in the `sql` directory next to its job and is named after its result. A query can
reference source tables and other queries by name.
"""

import re
from collections.abc import Collection
from pathlib import Path

STATEMENT_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def build_statement(name: str, given: Collection[str] = ()) -> str:
    """Build a standalone query with its dependencies as CTEs, except those in `given`, which exist as tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_dependencies(name, given).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, given: Collection[str]) -> dict[str, str]:
    sql = STATEMENT_FILES[name].read_text()
    dependencies = {}
    for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if source in STATEMENT_FILES and source not in given:
            dependencies |= _collect_dependencies(source, given)
    return dependencies | {name: sql}
