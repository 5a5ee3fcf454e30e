"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each lives in an ``sql`` directory next to the code it describes. They are written for clarity, not scale,
and the tests check the Spark results against them. ``{{name}}`` inlines another SQL file as a subquery.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether ``name`` has reference SQL. Estimates and models do not."""
    return name in _FILES


def build_duckdb_sql(name: str) -> str:
    """Build a self-contained SQL statement that reads from views named after the input tables."""
    template = _FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{build_duckdb_sql(match[1])})", template
    )
