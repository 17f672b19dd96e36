"""Helpers for embedding values in generated SQL."""


def quote_literal(value: object) -> str:
    """Return `str(value)` as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
