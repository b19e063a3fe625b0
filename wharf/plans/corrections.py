"""Keeping one current version of every arrival record as deliveries arrive.

Each monthly file is a delivery.  A record id re-sent in a later file replaces the
earlier version; within one file the version with the greatest ``dtadfile`` wins
(NULL lowest).  Precedence is a struct compared field by field, and the winner per
id is its maximum: an aggregation that combines partially on the map side, so even a
heavily repeated id is never gathered as raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.catalog.keyed import merge_by_key, read_keyed
from wharf.catalog.layout import Layout
from wharf.plans.monthly import FILE_MONTH
from wharf.tables import IMMIGRATION, IMMIGRATION_COLUMNS, read_table
from wharf.workspace import fresh_workspace

KEY = "cicid"
CURRENT_DATASET = "current_arrival_records"
# Precedence of versions of one record: later file, then later date added to file.
PRECEDENCE = ["i94yr", "i94mon", "dtadfile"]


def _version(columns: list[str]) -> Column:
    rest = [c for c in columns if c != KEY and c not in PRECEDENCE]
    return F.struct(*[F.col(c) for c in PRECEDENCE + rest])


def current_records(rows: DataFrame) -> DataFrame:
    """One row per record id: its version of highest precedence, columns unchanged.

    Exact repeats collapse; if two versions tie on precedence, the larger remaining
    columns decide, so the result is deterministic.
    """
    columns = rows.columns
    latest = rows.groupBy(KEY).agg(F.max(_version(columns)).alias("_v"))
    return latest.select(*[F.col(KEY) if c == KEY else F.col(f"_v.{c}").alias(c) for c in columns])


def merge_delivery(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert ``delivery`` into ``current`` by record id.

    Merging the same delivery again changes nothing, and merging deliveries in any
    order ends with the same table as merging them in file order.
    """
    return current_records(current.unionByName(delivery))


def merge_arrival_corrections(spark: SparkSession, source_dir: str, layout: Layout | None = None) -> DataFrame:
    """Merge every monthly delivery, in file order, into a stored table of current records; returns it.

    A delivery adds its records to the table and replaces only those that it holds again; the other
    stored records are not written anew.
    """
    root = fresh_workspace(spark, "corrections") if layout is None else layout.warehouse_dir
    records = read_table(spark, source_dir, IMMIGRATION).select(*IMMIGRATION_COLUMNS)
    for file in records.select(*FILE_MONTH).distinct().orderBy(*FILE_MONTH).collect():
        delivery = records.where((F.col("i94yr") == file.i94yr) & (F.col("i94mon") == file.i94mon))
        merge_by_key(delivery, root, CURRENT_DATASET, KEY, merge_delivery)
    return read_keyed(spark, root, CURRENT_DATASET).select(*IMMIGRATION_COLUMNS)


MERGE_ARRIVAL_CORRECTIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY cicid
    ORDER BY i94yr DESC NULLS LAST, i94mon DESC NULLS LAST, dtadfile DESC NULLS LAST,
             i94cit DESC NULLS LAST, i94res DESC NULLS LAST, i94port DESC NULLS LAST,
             arrdate DESC NULLS LAST, i94mode DESC NULLS LAST, i94addr DESC NULLS LAST,
             depdate DESC NULLS LAST, i94bir DESC NULLS LAST, i94visa DESC NULLS LAST,
             count DESC NULLS LAST, visapost DESC NULLS LAST, occup DESC NULLS LAST,
             biryear DESC NULLS LAST, dtaddto DESC NULLS LAST, gender DESC NULLS LAST,
             airline DESC NULLS LAST, admnum DESC NULLS LAST, fltno DESC NULLS LAST,
             visatype DESC NULLS LAST) AS rn
  FROM immigration_records)
WHERE rn = 1
"""
