"""Column renames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns of ``mapping`` that ``df`` has; leave every other column alone."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df
