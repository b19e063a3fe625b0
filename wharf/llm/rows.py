"""Helpers shared by the text operators."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def unused_name(df: DataFrame, stem: str) -> str:
    """``stem``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def with_fields(df: DataFrame, struct: Column, fields: Iterable[str]) -> DataFrame:
    """``df`` followed by ``fields`` of a struct; they replace columns of the same names."""
    fields = list(fields)
    taken = {f.lower() for f in fields}
    held = unused_name(df, "result")
    kept = [column(c) for c in df.columns if c.lower() not in taken]
    return df.withColumn(held, struct).select(*kept, *(column(held)[f].alias(f) for f in fields))


def utf8(texts: pa.Array) -> list[bytes | None]:
    """The texts of a string array as UTF-8 bytes, NULL as None."""
    return texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()).to_pylist()


SLICE = 1000
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library


def release_memory() -> None:
    """Give memory that is free again back to the system, as Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def utf8_slices(texts: pa.Array) -> Iterator[list[bytes | None]]:
    """As :func:`utf8`, a thousand texts at a time, so that a task holds little besides its batch."""
    for at in range(0, max(1, len(texts)), SLICE):
        yield utf8(texts.slice(at, SLICE))
        release_memory()
