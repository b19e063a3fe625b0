"""External tables and safe table replacement.

Warehouse tables are unmanaged Parquet tables whose data lives in versioned folders.
``replace_table_as`` writes the new result into a folder no reader knows about, and only after
the write has committed points the table at it.  A failed or interrupted query therefore leaves
the previous table, its rows and its description readable, and a half-written folder is never
part of a table.

A table whose columns stay the same is pointed elsewhere in one step.  If they change, the new
definition is first stored in full beside the old one, under a name of its own, and then the two
change names.  That stored definition is the record of the swap: whatever uses the table next,
after a stop in between, completes it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wharf.catalog.versions import Part, new_folder
from wharf.sources.parquet import MAX_RECORDS_PER_FILE

NEXT, PREVIOUS = "__next", "__previous"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _properties(properties: Mapping[str, str]) -> str:
    return ", ".join(f"{_literal(k)} = {_literal(v)}" for k, v in properties.items())


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    """Create database ``name`` at ``location`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {_literal(location)}")


def complete_swap(spark: SparkSession, table: str) -> None:
    """Finish or undo a change of definition that was stopped half-way."""
    if not spark.catalog.tableExists(table) and spark.catalog.tableExists(table + NEXT):
        spark.sql(f"ALTER TABLE {_quoted(table + NEXT)} RENAME TO {_quoted(table)}")
    for other in (table + NEXT, table + PREVIOUS):
        spark.sql(f"DROP TABLE IF EXISTS {_quoted(other)}")


def drop_table(spark: SparkSession, table: str) -> None:
    """Remove a table's definition; its files stay."""
    complete_swap(spark, table)
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(table)}")


def _is_partitioned(spark: SparkSession, table: str) -> bool:
    return spark.sql(f"DESCRIBE TABLE {_quoted(table)}").where("col_name = '# Partition Information'").count() > 0


def point_table(
    spark: SparkSession,
    table: str,
    path: str,
    description: str | None = None,
    fmt: str = "parquet",
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Make ``table`` read the files at ``path``, whatever it was before; returns the table."""
    complete_swap(spark, table)
    q = _quoted(table)
    properties = dict(properties or {})
    exists = spark.catalog.tableExists(table)
    same = exists and spark.table(table).schema == spark.read.format(fmt).load(path).schema
    if same and not _is_partitioned(spark, table):
        spark.sql(f"ALTER TABLE {q} SET LOCATION {_literal(path)}")
        if description:
            properties["comment"] = description
        if properties:
            spark.sql(f"ALTER TABLE {q} SET TBLPROPERTIES ({_properties(properties)})")
        spark.sql(f"REFRESH TABLE {q}")
        return spark.table(table)
    created = _quoted(table + NEXT)
    comment = f" COMMENT {_literal(description)}" if description else ""
    kept = f" TBLPROPERTIES ({_properties(properties)})" if properties else ""
    spark.sql(f"CREATE TABLE {created} USING {fmt} LOCATION {_literal(path)}{comment}{kept}")
    if _is_partitioned(spark, table + NEXT):
        spark.sql(f"ALTER TABLE {created} RECOVER PARTITIONS")
    if exists:
        spark.sql(f"ALTER TABLE {q} RENAME TO {_quoted(table + PREVIOUS)}")
    spark.sql(f"ALTER TABLE {created} RENAME TO {q}")
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(table + PREVIOUS)}")
    return spark.table(table)


def register_external_table(
    spark: SparkSession,
    table: str,
    path: str,
    description: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """(Re)define ``table`` over the files at ``path`` without copying them.

    A changed schema or new files show, and a partitioned layout exposes all its partitions.
    """
    return point_table(spark, table, path, description, fmt)


def _partition(part: str) -> str:
    """``year=2016/month=4`` as a partition of SQL statements."""
    values = (item.partition("=") for item in part.split("/"))
    return f"PARTITION ({', '.join(f'`{name}` = {_literal(value)}' for name, _, value in values)})"


def register_parts(spark: SparkSession, table: str, parts: Sequence[Part]) -> DataFrame:
    """(Re)define ``table`` over the folders that make up a dataset, without copying them."""
    folder = max(p.folder for p in parts)
    point_table(spark, table, folder)
    if all(p.folder == folder and not p.part for p in parts):
        return spark.table(table)
    q = _quoted(table)
    current = {p.part for p in parts}
    for row in spark.sql(f"SHOW PARTITIONS {q}").collect():
        if row["partition"] not in current:
            spark.sql(f"ALTER TABLE {q} DROP IF EXISTS {_partition(row['partition'])}")
    for p in parts:
        if p.folder != folder:
            spark.sql(f"ALTER TABLE {q} ADD IF NOT EXISTS {_partition(p.part)} LOCATION {_literal(p.path)}")
    spark.sql(f"REFRESH TABLE {q}")
    return spark.table(table)


def table_scan(spark: SparkSession, table: str) -> DataFrame:
    """Scan a staged or warehouse table by its qualified name."""
    if not spark.catalog.tableExists(table):
        complete_swap(spark, table)
    return spark.table(table)


def table_description(spark: SparkSession, table: str) -> str | None:
    """The table's stored description (comment), or None."""
    return _described(spark, table, "Comment")


def table_location(spark: SparkSession, table: str) -> str | None:
    """Where the table's data lies."""
    return _described(spark, table, "Location")


def table_property(spark: SparkSession, table: str, name: str) -> str | None:
    """A property stored with the table, or None if it lacks it or does not exist."""
    if not spark.catalog.tableExists(table):
        return None
    rows = spark.sql(f"SHOW TBLPROPERTIES {_quoted(table)}").collect()
    return {r["key"]: r["value"] for r in rows}.get(name)


def _described(spark: SparkSession, table: str, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(table)}").where(f"col_name = '{name}'").collect()
    return rows[-1]["data_type"] if rows else None


def replace_table_as(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    description: str,
    data_root: str,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Store ``df`` as ``table`` with ``description``; the old table stays until this succeeds.

    ``data_root`` is the folder under which the table's versions are written.  ``properties``
    are stored with the table.  Returns the stored table.
    """
    version = new_folder(data_root, table.split(".")[-1])
    df.write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(version)
    return point_table(spark, table, version, description, properties=properties)
