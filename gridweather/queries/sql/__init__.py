"""Independent DuckDB SQL reference implementations of the queries, over the snapshot tables.

``NAME.sql`` implements the query of the same name; ``shared/`` contains common subqueries.
A ``${NAME}`` placeholder expands to the named statement as a subquery.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def exists(query_name: str) -> bool:
    """Return whether the query has reference SQL. Approximations and fitted models have none."""
    return (_SQL_DIR / f"{query_name}.sql").is_file()


def statement(name: str) -> str:
    """Return a query's SQL as one self-contained statement, with all placeholders expanded."""
    folder = _SQL_DIR if exists(name) else _SQL_DIR / "shared"
    template = (folder / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{statement(match[1])})", template)
