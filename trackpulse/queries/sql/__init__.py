"""Reference DuckDB SQL for each exact query, written against views named after the input tables.

The statements are written for clarity, not for scale, and the tests compare the Spark queries against them.
A ``{{name}}`` placeholder expands to ``name.sql`` as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources


def list_statement_names() -> set[str]:
    files = resources.files(__name__).iterdir()
    return {
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    }


def load_equivalent_sql(name: str) -> str:
    """Load the statement in ``name.sql``, recursively expanding its placeholders into subqueries."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_equivalent_sql(match[1])})", template
    )
