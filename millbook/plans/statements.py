"""Reference SQL (DuckDB dialect) for each query, used as an independent check of the Spark plans.

Each statement is stored in the `sql` folder of its query's package. Its header may declare dependencies,
as in `-- uses: unit_costs, periods`; these are prepended as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    package_dir = Path(__file__).resolve().parents[1]
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in package_dir.glob("*/sql/*.sql")
    }


def has_plain_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Models and estimates cannot be expressed in SQL."""
    return name in _load_statements()


def get_plain_sql(name: str) -> str:
    """Return the named statement with its dependencies, ready to run on views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _load_statements()[cte_name]
        for header in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
            for dependency in header.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
