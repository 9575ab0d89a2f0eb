"""Unoptimized reference implementations of each query in DuckDB SQL.

The statements live in a ``sql`` folder next to their queries and read an export's tables by name. They
share no code with the Spark jobs, and the tests compare the two. ``${name}`` expands to the contents of
another file, and ``${name: x}`` also substitutes ``x`` for ``$value`` in those contents.
"""

import re
from functools import cache
from pathlib import Path

_PLACEHOLDER = re.compile(r"\$\{(\w+)(?:: ([^}]+))?\}")


def render_sql(name: str) -> str:
    """Return the SQL statement ``name`` with its placeholders expanded recursively."""
    template = _files()[name].read_text(encoding="utf-8")
    return _PLACEHOLDER.sub(
        lambda match: render_sql(match[1]).replace("$value", match[2] or "$value"),
        template,
    )


def list_sql_names() -> set[str]:
    return set(_files())


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
