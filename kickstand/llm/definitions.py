"""Reference DuckDB SQL for the corpus queries that need no model, vocabulary or special hash function."""

from __future__ import annotations

from pathlib import Path

# SQL statements keyed by function name in `queries`. Each reads from views named after the corpus tables.
SQL = {
    file.stem: file.read_text(encoding="utf-8")
    for file in sorted(Path(__file__).parent.glob("sql/*.sql"))
}
