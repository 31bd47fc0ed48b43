"""Reference DuckDB SQL for each query, stored in the `sql/` directory next to its Spark implementation.

The statements favour clarity over performance, and the tests compare the Spark results against them. Within a
statement, `$name` references the result of another statement.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_FILES = {
    file.stem: file for file in Path(__file__).parent.glob("plans/*/sql/*.sql")
}


def list_definition_names() -> set[str]:
    return set(_SQL_FILES)


def load_sql_definition(name: str) -> str:
    """Load a SQL statement and expand its references. It expects views named after the warehouse tables."""
    return expand_sql_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_references(statement: str) -> str:
    template = Template(statement)
    return template.safe_substitute(
        {
            name: f"(\n{load_sql_definition(name)})"
            for name in template.get_identifiers()
        }
    )
