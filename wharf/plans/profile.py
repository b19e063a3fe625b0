"""A profile of every column of the raw tables: missing, distinct, smallest and largest values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from wharf.tables import AIRPORT_ADDITIONS, RAW_TABLES, REENTRIES, read_table


def _profile(table: DataFrame, field: StructField) -> DataFrame:
    """The row of one column; its values are counted first, which combines within each task."""
    counted = table.groupBy(F.col(f"`{field.name}`").alias("value")).agg(F.count("*").alias("n"))
    value, numeric = F.col("value"), isinstance(field.dataType, NumericType)
    number = value.cast("double") if numeric else F.lit(None).cast("double")
    text = F.lit(None).cast("string") if numeric else value.cast("string")
    return counted.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
        F.min(text).alias("min_text"),
        F.max(text).alias("max_text"),
    ).select(F.lit(field.name).alias("column_name"), "*")


def profile_columns(table: DataFrame) -> DataFrame:
    """One row per column of ``table``; see :func:`profile_raw_tables`.

    Each column is read and counted alone, so that a task never holds the distinct values of
    several columns; frequent values cost no more than rare ones.
    """
    return reduce(DataFrame.unionByName, [_profile(table, field) for field in table.schema.fields])


def profile_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, exact distinct values and range of every column of the raw tables.

    Numbers have their range in ``min_number`` and ``max_number``; text, by code point, and
    dates have theirs in ``min_text`` and ``max_text``.
    """
    return reduce(DataFrame.unionByName, [
        profile_columns(read_table(spark, source_dir, name)).select(F.lit(name).alias("table_name"), "*")
        for name in (*RAW_TABLES, AIRPORT_ADDITIONS, REENTRIES)])
