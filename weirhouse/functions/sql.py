"""Escaping of SQL identifiers and literals where Spark does not support query parameters."""


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal for use in DDL clauses."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
