"""Which folders make up a stored dataset now.

Datasets are never overwritten.  Every write goes to a folder of its own, and only once that is
complete does one row in the ledger make it current.  The rows of one step are a single file, so
readers see all of a step or nothing: a stopped or failed write leaves the earlier version as it
was, and results read before stay readable.  Parts of a dataset (a month, a range of keys) can
be replaced alone; the files of the others are not touched.

Earlier folders are kept; removing them is a separate housekeeping decision.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wharf.sources.parquet import MAX_RECORDS_PER_FILE

LEDGER = "ledger.parquet"
LEDGER_SCHEMA = "dataset string, part string, folder string, source string, whole boolean, version bigint"


@dataclass(frozen=True)
class Part:
    """A folder with data of a dataset.

    ``part`` is the place of a partition below ``folder``, such as ``year=2016``, or '' for all of
    it.  Without a folder, the part (or dataset) is gone.  ``source`` tells what it was made from.
    """

    dataset: str
    folder: str | None
    part: str = ""
    source: str | None = None

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.part}" if self.part else self.folder


def new_folder(root: str, dataset: str) -> str:
    """A folder for the next version of ``dataset`` that nothing else uses."""
    return f"{root.rstrip('/')}/{dataset}/v{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, root: str, parts: Sequence[Part], whole: bool = True) -> None:
    """Make ``parts`` current in one step: with ``whole`` in place of all parts of their datasets."""
    version = time.time_ns()
    rows = [(p.dataset, p.part, p.folder, p.source, whole, version) for p in parts]
    spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{LEDGER}")


def current_parts(spark: SparkSession, root: str) -> dict[str, list[Part]]:
    """The parts that make up every dataset below ``root``; datasets that are gone have none."""
    try:
        rows = spark.read.schema(LEDGER_SCHEMA).parquet(f"{root.rstrip('/')}/{LEDGER}").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    found: dict[str, dict[str, Part]] = {}
    replaced: dict[str, int] = {}
    for r in sorted(rows, key=lambda r: r.version):
        if r.whole and replaced.get(r.dataset) != r.version:
            found[r.dataset], replaced[r.dataset] = {}, r.version
        held = found.setdefault(r.dataset, {})
        held.pop(r.part, None)
        if r.folder is not None:
            held[r.part] = Part(r.dataset, r.folder, r.part, r.source)
    return {dataset: list(parts.values()) for dataset, parts in found.items()}


def read_parts(spark: SparkSession, parts: Sequence[Part]) -> DataFrame:
    """The rows of ``parts``, with the columns that their places below their folders give."""
    by_folder: dict[str, list[str]] = {}
    for p in parts:
        by_folder.setdefault(p.folder, []).append(p.path)
    read = [spark.read.option("basePath", folder).parquet(*paths) for folder, paths in by_folder.items()]
    rows = read[0]
    for more in read[1:]:
        rows = rows.unionByName(more)
    return rows


def write_partitioned(df: DataFrame, root: str, dataset: str, partition_by: Sequence[str]) -> list[Part]:
    """Write ``df`` to a new folder with one subfolder per value of ``partition_by``; returns its parts.

    No shuffle is added: each task writes the partitions it holds, so one that holds much of the
    data is still written by many tasks.
    """
    folder = new_folder(root, dataset)
    df.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*partition_by).parquet(folder)
    files = df.sparkSession.read.schema(df.schema).parquet(folder).inputFiles()
    places = {"/".join(file.split("/")[-1 - len(partition_by):-1]) for file in files}
    return [Part(dataset, folder, place) for place in sorted(places)]


def replace_dataset(df: DataFrame, root: str, dataset: str, source: str | None = None) -> DataFrame:
    """Write ``df`` as the new version of a whole dataset and return its rows as stored."""
    folder = new_folder(root, dataset)
    df.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(folder)
    publish(df.sparkSession, root, [Part(dataset, folder, source=source)])
    return df.sparkSession.read.parquet(folder)
