"""Stored datasets split by a hash of their key, for merging deliveries into them.

A merge writes the rows of the delivery's keys as a new layer over the stored ones.  Keys that
were stored before are listed as replaced, and readers leave out their rows of earlier layers.  Of the
stored rows, a merge so compares only the keys with the delivery and writes none anew that stay the
same.  Once many layers lie over each other, the next merge joins them.  All files of a merge come into
use in one step, so a merge that is stopped changes nothing and can be started again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wharf.catalog.versions import Part, current_parts, publish, write_partitioned

SPLIT = "key_split"
SPLITS = 16
# When a row was merged, and up to when the rows of a key are replaced.
MERGED, UNTIL = "merged_at", "replaced_until"
# A merge adds up to two layers; with more than this many, the next one joins them.
MAX_LAYERS = 48


def _replaced(dataset: str) -> str:
    return f"{dataset}_replaced_keys"


def _layers(part: Part) -> list[str]:
    """The folders that hold rows of a split, oldest first.

    The split's part is its newest layer; ``source`` has the number of splits and the names of the
    layers below.
    """
    base = part.folder.rpartition("/")[0]
    return [f"{base}/{name}" for name in part.source.split(" ")[1:]] + [part.folder]


def _read(spark: SparkSession, paths: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """The rows of several folders, which all have the columns of the first."""
    return spark.read.schema(schema or spark.read.parquet(paths[0]).schema).parquet(*paths)


def _row_schema(spark: SparkSession, part: Part) -> StructType:
    """The columns of stored rows; those of older datasets lack the time of their merge, which is read as NULL."""
    schema = spark.read.parquet(part.path).schema
    return schema if MERGED in schema.names else schema.add(MERGED, "long")


def _places(parts: Sequence[Part]) -> list[str]:
    """Where the rows of all layers of ``parts`` are, also those that were replaced."""
    return [f"{folder}/{p.part}" for p in parts for folder in _layers(p)]


def _matching(rows: DataFrame, keys: DataFrame, how: str, later: bool = False) -> DataFrame:
    """The rows whose key is (``left_semi``) or is not (``left_anti``) in ``keys``; NULL is a key, too.

    With ``later``, only keys replaced after the row was merged count.
    """
    key = keys.columns[0]
    other = keys.toDF("_key", *["_until"] * later)
    same = F.col(key).eqNullSafe(F.col("_key"))
    return rows.join(other, same & (F.coalesce(MERGED, F.lit(0)) <= F.col("_until")) if later else same, how)


def _current(spark: SparkSession, held: Sequence[Part], replaced: Sequence[Part]) -> DataFrame:
    """The rows that no later merge replaced, read split by split.

    So the replaced keys of a split, as a rule, are few enough for Spark to send them to every task.
    """
    by_split: dict[str, list[str]] = {}
    for part in replaced:
        by_split.setdefault(part.part.split("/")[0], []).append(part.path)
    schema = _row_schema(spark, held[0])
    keys = spark.read.parquet(replaced[0].path).schema if replaced else None
    whole = [p for p in held if p.part not in by_split]
    rows = [_read(spark, _places(whole), schema)] if whole else []
    for part in held:
        if part.part in by_split:
            gone = _read(spark, by_split[part.part], keys)
            rows.append(_matching(_read(spark, _places([part]), schema), gone, "left_anti", later=True))
    return reduce(DataFrame.unionByName, rows).drop(MERGED)


def read_stored(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """All rows that merges have stored, also those that later ones replaced."""
    return _read(spark, _places(current_parts(spark, root)[dataset])).drop(MERGED)


def read_keyed(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """All rows of a dataset that merges have filled."""
    parts = current_parts(spark, root)
    return _current(spark, parts[dataset], parts.get(_replaced(dataset), []))


def merge_by_key(
    delivery: DataFrame,
    root: str,
    dataset: str,
    key: str,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    splits: int = SPLITS,
    everywhere: bool = False,
) -> None:
    """Merge ``delivery`` into ``dataset``, which is created if it is not there.

    ``combine`` takes stored rows and delivered ones, and returns what to store, with the same
    columns; it must treat every key on its own, and accept what it returned for a delivery alone in
    place of that delivery.  ``splits`` counts only for a new dataset.  With ``everywhere`` all stored
    rows are merged, not only those with keys of the delivery.
    """
    spark = delivery.sparkSession
    current = current_parts(spark, root)
    held, replaced = current.get(dataset, []), current.get(_replaced(dataset), [])
    splits = int(held[0].source.split(" ")[0]) if held else splits
    split = F.pmod(F.xxhash64(key), F.lit(splits)).cast("int")
    now = time.time_ns()

    def write(rows: DataFrame, at: int, even: bool) -> dict[str, Part]:
        rows = rows.withColumns({MERGED: F.lit(at), SPLIT: split})
        # Spark evens out the sizes of the written files, also if one split is much larger.
        rows = rows.hint("rebalance", SPLIT) if even else rows
        return {p.part: p for p in write_partitioned(rows, root, dataset, [SPLIT])}

    if held and (everywhere or max(len(_layers(p)) for p in held) > MAX_LAYERS):
        written = write(combine(_current(spark, held, replaced), delivery), now, even=True)
        gone = [Part(p.dataset, None, p.part) for p in [*held, *replaced] if p.part not in written]
        publish(spark, root, [Part(dataset, p.folder, p.part, str(splits)) for p in written.values()] + gone, whole=False)
        return

    written = write(combine(delivery.limit(0), delivery), now, even=False)
    if not written:
        return
    below = [p for p in held if p.part in written]
    again, known = {}, []
    if below:
        new = _read(spark, [p.path for p in written.values()])
        stored = _read(spark, _places(below), new.schema)
        keys = _matching(stored.select(key), new.select(key), "left_semi").distinct()
        keys = keys.withColumns({UNTIL: F.lit(now), SPLIT: split, MERGED: F.lit(now)}).hint("rebalance", SPLIT)
        known = write_partitioned(keys, root, _replaced(dataset), [SPLIT, MERGED])
    if known:
        keys = _read(spark, [p.path for p in known]).select(key)
        old, more = _matching(stored, keys, "left_semi"), _matching(new, keys, "left_semi")
        if replaced:
            old = _matching(old, _read(spark, [p.path for p in replaced]), "left_anti", later=True)
        again = write(combine(old.drop(MERGED), more.drop(MERGED)), now + 1, even=True)
    lower = {p.part: _layers(p) for p in below}
    parts = []
    for place, part in written.items():
        layers = [*lower.get(place, []), part.folder, *([again[place].folder] if place in again else [])]
        names = [folder.rpartition("/")[2] for folder in layers[:-1]]
        parts.append(Part(dataset, layers[-1], place, " ".join([str(splits), *names])))
    publish(spark, root, parts + known, whole=False)
