"""DuckDB SQL reference implementations of the queries, used for expected results in tests."""

from __future__ import annotations

import re
from importlib import resources

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_statement(name: str) -> bool:
    """Return whether `<name>.sql` exists."""
    return (resources.files(__name__) / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the query in `<name>.sql`, prepending the SQL files it depends on as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (resources.files(__name__) / f"{cte_name}.sql").read_text(
            encoding="utf-8"
        )
        for table_name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if table_name not in ctes and has_statement(table_name):
                add_cte(table_name)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
