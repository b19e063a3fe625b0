"""Joining codes to lookup names without multiplying rows.

Lookups may repeat a code with different names.  Each lookup is first reduced to one
row per code holding the smallest name (by code point), so a join never multiplies
fact rows.  Spark broadcasts the reduced lookup if its size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_names(lookup: DataFrame, code: str, name: str, code_alias: str, name_alias: str) -> DataFrame:
    """One row per code of ``lookup`` with its smallest name; NULL codes dropped."""
    return (
        lookup.where(F.col(code).isNotNull())
        .groupBy(F.col(code).alias(code_alias))
        .agg(F.min(name).alias(name_alias))
    )
