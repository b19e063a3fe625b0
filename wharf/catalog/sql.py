"""Stored SQL transformations whose table names are parameters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wharf.catalog.tables import replace_table_as


def sql_transform(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, str],
    target: str | None = None,
    description: str | None = None,
    data_root: str | None = None,
) -> DataFrame:
    """Run ``query`` with its ``IDENTIFIER(:name)`` markers bound to ``tables``.

    With a ``target`` the result is stored through :func:`replace_table_as` and the
    stored table is returned; otherwise the lazy result is returned.
    """
    result = spark.sql(query, args=dict(tables))
    if target is None:
        return result
    if data_root is None or description is None:
        raise ValueError("storing a SQL result needs a description and a data folder")
    return replace_table_as(spark, result, target, description, data_root)
