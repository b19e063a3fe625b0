"""Parquet writers: full replacement, partitioned replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Upper bound on rows per written file, so a large partition becomes several files.
MAX_RECORDS_PER_FILE = 5_000_000


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, replacing whatever was there."""
    df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)


def write_parquet_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """One folder per partition value; the whole dataset is replaced, old partitions too.

    No shuffle is added: each task writes the partitions it holds, sorted locally, so a
    partition value holding much of the data is still written by many tasks.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*partition_by)
        .parquet(path)
    )
