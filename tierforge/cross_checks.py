"""Independent reference SQL for testing queries against DuckDB.

A query's reference SQL is in a .sql file named after the query, next to its module. In the SQL,
a ``${name}`` placeholder expands to the subquery in the package's name.sql file.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def get_reference_sql(query: Callable) -> str | None:
    """Return a query function's expanded reference SQL, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _expand_sql_template(path) if path.exists() else None


def _expand_sql_template(path: Path) -> str:
    def expand_placeholder(match: re.Match) -> str:
        (subquery_path,) = Path(__file__).parent.rglob(f"{match[1]}.sql")
        return f"(\n{_expand_sql_template(subquery_path)})"

    return re.sub(r"\$\{(\w+)\}", expand_placeholder, path.read_text(encoding="utf-8"))
