"""Independent DuckDB SQL reference implementations that the tests compare query results against.

`sql/NAME.sql` computes one expected result from the source tables. Its `-- uses: ...` line lists the other SQL files
that it references as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def has_result_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_result_sql(name: str) -> str:
    """Return a self-contained SQL statement with its dependencies included as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text()
        for dependency in " ".join(
            re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE)
        ).split():
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
