"""Quoting and escaping for SQL identifiers and literals."""

from __future__ import annotations


def quote_identifier(*parts: str) -> str:
    """Quote a database, table or column name for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(text: str) -> str:
    """Quote a string literal for SQL clauses that don't support bind parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
