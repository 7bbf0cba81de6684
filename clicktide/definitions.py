"""Reference SQL definitions of the queries that return exact results.

Each is stored in the `sql` directory next to its query's code. They are written for DuckDB and
favor simplicity over scalability. The tests validate the Spark jobs against them.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent

# Shared CTEs in `sources/sql` that statements may reference. Each may depend on earlier entries.
SHARED_INPUTS = (
    "inspected_messages",
    "used_lines",
    "numbered_master",
    "saved_offsets",
    "new_lines",
    "file_lines",
    "session_records",
)


def _read_sql(name: str) -> str:
    (path,) = PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def has_sql_definition(name: str) -> bool:
    """Return whether `name` has a SQL definition. Approximate queries and models have none."""
    return any(PACKAGE_DIR.glob(f"*/sql/{name}.sql"))


def load_sql_definition(name: str) -> str:
    """Load the SQL definition of `name`, prepending the shared CTEs it depends on."""
    statement = f"SELECT * FROM (\n{_read_sql(name)})"
    ctes = []
    for cte_name in reversed(SHARED_INPUTS):
        if re.search(rf"\b{cte_name}\b", "\n".join([*ctes, statement])):
            ctes.insert(0, f"{cte_name} AS (\n{_read_sql(cte_name)})")
    return f"WITH {', '.join(ctes)}\n{statement}" if ctes else _read_sql(name)
