"""Readers and writers at the edges of the warehouse."""
from wharf.sources.parquet import write_parquet, write_parquet_partitioned

__all__ = [
    "write_parquet",
    "write_parquet_partitioned",
]
