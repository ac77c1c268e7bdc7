"""Independent reference implementations of the named queries in plain DuckDB SQL.

Each ``<name>.sql`` reads the input tables by name. ``${other}`` includes ``other.sql`` as a
subquery. The statements favour clarity over speed, and the tests check Spark results against them.
"""

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def has_statement(name: str) -> bool:
    """Return whether a reference SQL file exists for the query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the SQL for ``name``, expanding includes recursively."""
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
