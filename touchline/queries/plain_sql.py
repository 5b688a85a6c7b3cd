"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements in ``sql/`` are written for clarity, not for scale, and the tests validate the Spark
queries against them. ``{name}`` expands to the statement ``name.sql``, falling back to the input
table of that name. ``{name with part as other}`` also substitutes ``other`` for ``part``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)(?: with ([a-z_ ,]+))?\}")


def has_statement(name: str) -> bool:
    """Return whether the statement ``name.sql`` exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def render_statement(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Render ``name.sql``, expanding its placeholders recursively."""
    overrides = overrides or {}

    def expand_placeholder(match: re.Match) -> str:
        placeholder, override_spec = match.groups()
        if placeholder in overrides:
            return f"({render_statement(overrides[placeholder])})"
        if not has_statement(placeholder):
            return placeholder
        inline_overrides = (
            dict(pair.split(" as ") for pair in override_spec.split(", "))
            if override_spec
            else {}
        )
        return f"({render_statement(placeholder, {**overrides, **inline_overrides})})"

    return _PLACEHOLDER_PATTERN.sub(
        expand_placeholder, (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    )
