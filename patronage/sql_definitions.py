"""Reference DuckDB SQL that defines each deterministic job's expected output from the input tables.

The statements live in the ``sql`` directories next to the jobs and use the jobs' default parameters. They use
the naive approach (row-level joins, unpartitioned windows) that the Spark code avoids, which makes them an
independent check of it. A ``{{name}}`` placeholder expands to the statement of that name.
"""

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("patronage.plans", "patronage.streaming")


@cache
def _load_statements() -> dict[str, str]:
    paths = (
        path for package in _PACKAGES for path in (files(package) / "sql").iterdir()
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def has_sql_definition(name: str) -> bool:
    return name in _load_statements()


def sql_definition(name: str) -> str:
    """Return the named SQL statement with its placeholders recursively expanded into subqueries."""
    return re.sub(
        r"\{\{(\w+)}}",
        lambda match: f"(\n{sql_definition(match[1])})",
        _load_statements()[name],
    )
