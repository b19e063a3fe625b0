"""Catalog operations: databases, external tables, safe replacement, parameterised SQL."""

from wharf.catalog.layout import Layout, default_layout
from wharf.catalog.tables import (
    ensure_database,
    register_external_table,
    replace_table_as,
    table_description,
    table_scan,
)
from wharf.catalog.sql import sql_transform

__all__ = [
    "Layout",
    "default_layout",
    "ensure_database",
    "register_external_table",
    "replace_table_as",
    "sql_transform",
    "table_description",
    "table_scan",
]
