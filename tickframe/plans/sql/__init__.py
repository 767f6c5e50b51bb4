"""DuckDB reference implementations of the queries, used by the tests to verify results.

Each ``.sql`` file contains one SELECT over the dataset's tables. It may also reference other files
by name.
"""

import re
from pathlib import Path


def build_statement(name: str) -> str:
    """Build a single statement from ``<name>.sql``, including its dependencies as CTEs."""
    sql_files = {path.stem: path for path in Path(__file__).parent.glob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        sql = sql_files[table].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[table] = f"{table} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
