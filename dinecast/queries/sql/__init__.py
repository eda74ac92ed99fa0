"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to verify results.

The statements favor clarity and are independent of the Spark algorithms: they use all-pairs joins and
sort whole groups. Each file can select from the input tables and reference any other file by name.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__name__)


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for `name`."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a statement that depends only on the input tables by inlining each referenced SQL file as a CTE."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency not in ctes and has_statement(dependency):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
