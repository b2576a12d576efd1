"""Reference SQL for validating job results with DuckDB.

Each package has one file per result in its `sql` directory. A statement references input tables
and other statements by name, and is written for clarity rather than scalability.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def list_statement_names() -> set[str]:
    """Return the names of all statements. A job's statement is named after the job."""
    return set(_load_statements())


def with_dependencies(statement: str) -> str:
    """Prepend the statement's direct and transitive dependencies as CTEs."""
    statements, ctes = _load_statements(), {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in statements and name not in ctes:
                collect_dependencies(statements[name])
                ctes[name] = f"{name} AS (\n{statements[name]})"

    collect_dependencies(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement}\n)"


def build_sql(name: str) -> str:
    """Build a self-contained SQL query for the named result."""
    return with_dependencies(_load_statements()[name])
