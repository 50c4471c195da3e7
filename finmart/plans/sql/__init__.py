"""Independent DuckDB SQL reference implementations of the jobs, run against the source tables.

Tests compare each job's output with its reference query. The queries favour readability over
speed and can use the CTEs for cleaned sheets and current rows defined in ``_definitions.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)

# Macros such as ``$label(column)`` are expanded here because a single statement cannot define them.
_TRIM_TEMPLATE = r"regexp_replace({0}, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')"
_MACROS = {
    "trim": _TRIM_TEMPLATE,
    "label": f"lower({_TRIM_TEMPLATE})",
    "time": "(SELECT month_first FROM date_texts WHERE raw_text = {0})",
    "month": "date_trunc('month', {0})::DATE",
    "total": "coalesce(sum({0}), 0)::DECIMAL(28, 2)",
}
_MACRO_PATTERN = re.compile(r"\$(\w+)\(([^()]*)\)")


def statement_names() -> list[str]:
    """Return the sorted query names accepted by :func:`statement`."""
    filenames = [
        entry.name for entry in _SQL_FOLDER.iterdir() if not entry.name.startswith("_")
    ]
    return sorted(filename.removesuffix(".sql") for filename in filenames)


def statement(name: str) -> str:
    """Build a self-contained query that expects each source table registered under its own name."""
    definitions, body = (
        _SQL_FOLDER.joinpath(f"{stem}.sql").read_text("utf-8")
        for stem in ("_definitions", name)
    )
    query = f"{definitions}SELECT * FROM (\n{body})"
    return _MACRO_PATTERN.sub(lambda match: _MACROS[match[1]].format(match[2]), query)
