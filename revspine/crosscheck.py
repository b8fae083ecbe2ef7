"""DuckDB reference queries for independently validating the jobs on small datasets.

The queries are in each package's ``sql`` directory. A query named after a job defines that job's
exact expected output; the others provide ground truth for evaluating estimates and predictions.
They favor clarity over speed, read the input tables by name and use the default dates.
"""

import re
from importlib.resources import files

# A query can include another by name, e.g. ``${mart_checks}``.
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def _prepend_shared_ctes(query: str) -> str:
    """Wrap the query in a SELECT and prepend the shared CTE definitions."""
    shared_ctes = (
        files("revspine")
        .joinpath("crosscheck_definitions.sql")
        .read_text(encoding="utf-8")
    )
    return f"{shared_ctes}SELECT * FROM (\n{query})"


def get_statements() -> dict[str, str]:
    """Return all SQL statements keyed by name, with includes expanded and shared CTEs prepended."""
    sql_dirs = (package.joinpath("sql") for package in files("revspine").iterdir())
    paths = {
        path.name: path
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for path in sql_dir.iterdir()
    }
    queries = {
        name.removesuffix(".sql"): paths[name].read_text(encoding="utf-8")
        for name in sorted(paths)
    }
    return {
        name: _prepend_shared_ctes(
            _INCLUDE_PATTERN.sub(lambda match: queries[match[1]], query)
        )
        for name, query in queries.items()
    }
