"""Every version of the arrival records, with the time for which it was the known one.

Monthly files re-send records.  The history keeps the version of each file; the next file that
holds the same record closes it.  The fact as it was known after the file of a month is read
with one condition on ``valid_from`` and ``valid_to``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.catalog.keyed import merge_by_key, read_keyed, read_stored
from wharf.catalog.layout import Layout, default_layout
from wharf.catalog.versions import current_parts
from wharf.plans.monthly import FILE_MONTH
from wharf.plans.warehouse import F_IMMIGRATION_DATA_SQL, build_fact
from wharf.tables import IMMIGRATION, read_table
from wharf.workspace import fresh_workspace

HISTORY_DATASET = "arrival_fact_history"


def file_versions(records: DataFrame) -> DataFrame:
    """The fact rows of one file, each record in the version added to the file last.

    ``dtadfile`` decides, compared as text with NULL lowest.  Tied rows all stay if they differ.
    """
    last = Window.partitionBy("cicid").orderBy(F.col("dtadfile").desc_nulls_last())
    return build_fact(records.withColumn("_place", F.rank().over(last)).where("_place = 1")).distinct()


def with_validity(versions: DataFrame) -> DataFrame:
    """``versions`` with ``valid_to``, the next ``valid_from`` of the same record."""
    later = Window.partitionBy("cicid").orderBy(F.unix_date("valid_from")).rangeBetween(1, Window.unboundedFollowing)
    return versions.withColumn("valid_to", F.min("valid_from").over(later))


def load_file(records: DataFrame, month: dt.date, root: str, dataset: str = HISTORY_DATASET) -> None:
    """Add the file of ``month`` (its first day) to the history, or replace it there.

    Loading a file again changes nothing, and files may come in any order.
    """
    spark = records.sparkSession
    versions = file_versions(records).withColumns({"valid_from": F.lit(month), "valid_to": F.lit(None).cast("date")})

    def combine(stored: DataFrame, delivery: DataFrame) -> DataFrame:
        others = stored.where(F.col("valid_from") != F.lit(month))
        return with_validity(others.unionByName(delivery).drop("valid_to"))

    known = bool(current_parts(spark, root).get(dataset))
    again = known and not read_stored(spark, root, dataset).where(F.col("valid_from") == F.lit(month)).isEmpty()
    merge_by_key(versions, root, dataset, "cicid", combine, everywhere=again)


def known_at(history: DataFrame, day: dt.date) -> DataFrame:
    """The fact as it was known once the file of ``day``'s month was loaded."""
    day = F.lit(day)
    valid = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
    return history.where(valid).drop("valid_from", "valid_to")


def arrival_fact_history(spark: SparkSession, source_dir: str, layout: Layout | None = None) -> DataFrame:
    """Load the arrival records file by file into a new history and return it."""
    root = fresh_workspace(spark, "history") if layout is None else layout.warehouse_dir
    records = read_table(spark, source_dir, IMMIGRATION)
    for file in records.select(*FILE_MONTH).distinct().orderBy(*FILE_MONTH).collect():
        rows = records.where((F.col("i94yr") == file.i94yr) & (F.col("i94mon") == file.i94mon))
        load_file(rows, dt.date(int(file.i94yr), int(file.i94mon), 1), root)
    return read_keyed(spark, root, HISTORY_DATASET)


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

ARRIVAL_FACT_HISTORY_SQL = f"""
WITH ranked AS (
  SELECT *, make_date(CAST(i94yr AS INTEGER), CAST(i94mon AS INTEGER), 1) AS valid_from,
         rank() OVER (PARTITION BY i94yr, i94mon, cicid ORDER BY dtadfile DESC NULLS LAST) AS place
  FROM immigration_records),
files AS (SELECT DISTINCT cicid, valid_from FROM ranked),
closed AS (SELECT cicid, valid_from, lead(valid_from) OVER (PARTITION BY cicid ORDER BY valid_from) AS valid_to FROM files),
versions AS (SELECT * FROM ranked JOIN closed USING (cicid, valid_from) WHERE place = 1)
SELECT DISTINCT * FROM (
{F_IMMIGRATION_DATA_SQL.replace("visatype AS visa_type", "visatype AS visa_type, valid_from, valid_to").replace(
    "FROM immigration_records", "FROM versions")})
"""
