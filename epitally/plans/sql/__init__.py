"""Reference implementations of the queries in DuckDB SQL, over the same input tables.

The statements favour clarity over performance, and the tests compare the Spark results against
them. CTEs used by several statements are defined once, in ``shared/``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        file.name[:-4] for file in _SQL_DIR.iterdir() if file.name.endswith(".sql")
    )


def load_query_sql(name: str) -> str:
    """Load the reference SQL for a query, including the shared CTEs it depends on."""
    return prepend_shared_ctes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs that ``sql`` uses directly or transitively, in dependency order."""
    shared_ctes = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in (_SQL_DIR / "shared").iterdir()
    }
    required_ctes: dict[str, str] = {}

    def resolve_dependencies(statement: str) -> None:
        for token in re.findall(r"\w+", statement):
            if token in shared_ctes and token not in required_ctes:
                resolve_dependencies(shared_ctes[token])
                required_ctes[token] = f"{token} AS (\n{shared_ctes[token]})"

    resolve_dependencies(sql)
    return (
        f"WITH {', '.join(required_ctes.values())}\nSELECT * FROM (\n{sql})"
        if required_ctes
        else sql
    )
