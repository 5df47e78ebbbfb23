"""Reference implementations of the queries in DuckDB SQL, used to validate the Spark results.

Each file in ``sql/`` is one ``SELECT`` over views named after the tables. A line ``-- uses: a, b``
declares ``a.sql`` and ``b.sql`` as dependencies, available as CTEs with those names. An entry
``a = c`` substitutes ``c.sql`` for ``a`` in the file and in all of its dependencies.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def names(*extra_folders: Path) -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(
        p.stem for folder in (SQL_FOLDER, *extra_folders) for p in folder.glob("*.sql")
    )


def build_statement(name: str, *extra_folders: Path) -> str:
    """Build the SQL statement for a query, including its dependencies as CTEs."""
    paths = {
        p.stem: p
        for folder in (SQL_FOLDER, *extra_folders)
        for p in folder.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(alias: str, file_stem: str) -> None:
        sql = paths[file_stem].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)", sql, re.MULTILINE):
            for dependency, _, override in (
                entry.partition(" = ") for entry in line.split(", ")
            ):
                if dependency not in ctes:
                    add_cte(dependency, override or dependency)
        ctes[alias] = sql

    add_cte("result", name)
    cte_sql = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM result"
