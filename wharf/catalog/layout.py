"""Folders and database names of one warehouse installation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from wharf.workspace import workspace


@dataclass(frozen=True)
class Layout:
    """Where staged datasets and warehouse tables live, and their database names.

    ``staging_dir`` holds the versions of one Parquet dataset per raw file, and the ledger of
    those in use; ``warehouse_dir`` holds the versioned data folders behind warehouse tables.
    """

    staging_dir: str
    warehouse_dir: str
    staging_db: str = "arrivals_staging"
    warehouse_db: str = "arrivals_dwh"

    def staged_table(self, dataset: str) -> str:
        return f"{self.staging_db}.{dataset}"

    def warehouse_table(self, name: str) -> str:
        return f"{self.warehouse_db}.{name}"


def default_layout(spark: SparkSession, name: str = "default") -> Layout:
    """A layout under the session's checkpoint folder."""
    base = workspace(spark, "installations", name)
    return Layout(staging_dir=f"{base}/staging", warehouse_dir=f"{base}/warehouse")
