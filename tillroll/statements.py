"""DuckDB SQL reference implementations of the jobs, used to verify their results independently.

Each ``.sql`` file is named after the result it computes and references the input tables by name. A
``-- uses: a, b`` line declares dependencies on other files, whose results become available as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for the given job or step."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Build a self-contained query for the given job or step, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
