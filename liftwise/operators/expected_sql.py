"""DuckDB SQL that states independently what several datasets return.

Each `sql/<name>.sql` file holds the body of one query over the `ps` common table
expression defined in `sql/prepared_sets.sql` (the prepared set table written in
DuckDB's dialect). A body either starts with `SELECT` or with `, name AS (...)` to add
further common table expressions. Files that start with `-- standalone` are complete
queries over the landed tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "prepared_sets")


def query(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    if body.startswith("-- standalone"):
        return body
    return (SQL_DIR / "prepared_sets.sql").read_text() + "\n" + body


def all_queries() -> dict[str, str]:
    return {n: query(n) for n in names()}
