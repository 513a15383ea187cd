"""Loader for the SQL files packaged alongside the queries."""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?::([^}]+))?\}")


def read_sql(name: str, relation: str = "") -> str:
    """Load the SQL statement named ``<area>/<query>`` and recursively expand its includes.

    ``${part}`` expands to the subquery in ``shared_sql/part.sql``; ``${part:rows}`` also passes ``rows`` as the
    ``relation`` substituted for ``$input`` in that subquery.
    """
    sql = (
        resources.files(__package__)
        .joinpath(f"{name}.sql")
        .read_text(encoding="utf-8")
        .replace("$input", relation)
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: "(\n" + read_sql(f"shared_sql/{match[1]}", match[2] or "") + ")",
        sql,
    )
