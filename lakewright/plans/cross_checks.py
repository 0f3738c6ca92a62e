"""Reference SQL for cross-checking query results against a second engine (DuckDB).

Each package stores its SQL files in an ``sql`` directory. A file whose first line is ``-- uses: a, b``
depends on ``a.sql`` and ``b.sql`` and can reference them as CTEs named ``a`` and ``b``.
"""

import re
from pathlib import Path

_SQL_FOLDERS = sorted(Path(__file__).parent.glob("*/sql"))


def find_cross_check_files(*extra_dirs: Path) -> dict[str, Path]:
    """Map SQL file stems to paths. A query's reference SQL file is named after the query function."""
    return {
        path.stem: path
        for sql_dir in (*_SQL_FOLDERS, *extra_dirs)
        for path in sql_dir.glob("*.sql")
    }


def load_cross_check_sql(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained SQL statement over the source tables, with dependencies included as CTEs."""
    files = find_cross_check_files(*extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = files[cte_name].read_text(encoding="utf-8")
            uses_match = re.match(r"-- uses: (.*)", sql)
            for dependency in uses_match.group(1).split(", ") if uses_match else []:
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
