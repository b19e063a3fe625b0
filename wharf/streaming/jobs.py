"""Streaming jobs over deliveries of Parquet files.

Deliveries land as files under a folder (or glob).  Each job reads them with the
file stream source, so progress is tracked per file in the checkpoint and a restart
resumes after the last committed batch: nothing is lost or counted twice.

* Appending jobs (the fact, the calendar) write through the Parquet file sink,
  which commits each batch's files in its own log; readers only see committed files.
* Aggregating jobs (daily port counts, yearly temperatures) keep running totals in
  Spark's state store and emit, per batch, the current value of every group that
  changed ("update" mode).  Each batch is written into its own ``batch_id`` partition
  with a dynamic overwrite, so a replayed batch rewrites the same rows.  The current
  table is the latest value of each group across batches.

By default no watermark is set: late rows must still count on their own day.  State
therefore holds one entry per group (per port and day, per series and year, per
date), a size set by the calendar and the lookups rather than by the number of
records.  The port-day counts accept an optional lateness bound for deployments that
prefer bounded state over counting very late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wharf.functions.dates import calendar_columns, epoch_days_to_date
from wharf.plans.staging import yearly_temperatures
from wharf.plans.warehouse import build_fact
from wharf.tables import IMMIGRATION_SCHEMA, SERIES_KEYS, TEMPERATURE_SCHEMA

BATCH = "batch_id"


def deliveries(spark: SparkSession, source: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``source``: all new files per batch, or at
    most ``files_per_batch`` of them."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(writer, checkpoint: str, every: str | None) -> StreamingQuery:
    """Start the query: every ``every`` (e.g. '1 minute') or, when None, on what is
    available now and then stop.  Progress is kept in ``checkpoint``."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def _appending(df: DataFrame, sink: str):
    return df.writeStream.format("parquet").outputMode("append").option("path", sink)


def _upserting(df: DataFrame, sink: str):
    return df.writeStream.outputMode("update").foreachBatch(_batch_writer(sink))




def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(sink)
        )

    return write




def latest_values(
    spark: SparkSession, sink: str, keys: list[str], values: list[str], snapshot: str | None = None
) -> DataFrame:
    """The current table of an aggregating job: each group's value from its latest batch.

    With a ``snapshot`` (see :func:`write_snapshot`), only batches after the one it
    covers are read; the ``batch_id`` filter prunes older batch folders at the scan.
    """
    written = spark.read.parquet(sink)
    if snapshot is not None:
        base = spark.read.parquet(snapshot)
        covered = base.agg(F.max(BATCH)).collect()[0][0]
        if covered is not None:
            written = base.unionByName(written.where(F.col(BATCH) > covered))
    latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    return written.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def write_snapshot(
    spark: SparkSession, sink: str, keys: list[str], values: list[str], snapshot: str, previous: str | None = None
) -> str:
    """Write the current table, tagged with the last batch it covers, to a new folder.

    Readers then start from the snapshot instead of every batch ever written.  Written
    with ``errorifexists``: each snapshot goes to a folder of its own.
    """
    written = spark.read.parquet(sink)
    last = written.agg(F.max(BATCH)).collect()[0][0]
    current = latest_values(spark, sink, keys, values, previous).withColumn(BATCH, F.lit(last).cast("long"))
    current.write.mode("errorifexists").parquet(snapshot)
    return snapshot


# ---------------------------------------------------------------- jobs


def fact_rows(records: DataFrame) -> DataFrame:
    """Fact rows of arriving records, exactly as the batch fact builds them."""
    return build_fact(records)


def unseen_calendar_dates(records: DataFrame) -> DataFrame:
    """Arrival dates not seen before, once each, with their calendar attributes."""
    dates = records.select(epoch_days_to_date("arrdate").alias("date")).dropDuplicates(["date"])
    return dates.select(*calendar_columns("date"))


PORT_DAY = ["port_id", "arrival_date"]


def port_day_counts(records: DataFrame) -> DataFrame:
    """Arrivals per port and arrival day; late rows count on their own day.

    No row is ever dropped for lateness; the state keeps one entry per port and day.
    """
    days = records.where(F.col("arrdate").isNotNull()).select(
        F.col("i94port").alias("port_id"), epoch_days_to_date("arrdate").alias("arrival_date")
    )
    return days.groupBy(*PORT_DAY).agg(F.count(F.lit(1)).alias("arrivals"))


YEAR_SERIES = ["year", *SERIES_KEYS]


def start_fact_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      files_per_batch: int | None = None, every: str | None = None) -> StreamingQuery:
    """Start appending fact rows; stop and start it again at any time."""
    records = deliveries(spark, source, IMMIGRATION_SCHEMA, files_per_batch)
    return _start(_appending(fact_rows(records), sink), checkpoint, every)


def start_calendar_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          files_per_batch: int | None = None, every: str | None = None) -> StreamingQuery:
    """Start growing the calendar with arrival dates not seen before."""
    records = deliveries(spark, source, IMMIGRATION_SCHEMA, files_per_batch)
    return _start(_appending(unseen_calendar_dates(records), sink), checkpoint, every)


def start_port_day_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          files_per_batch: int | None = None, every: str | None = None) -> StreamingQuery:
    """Start keeping arrivals per port and day current."""
    records = deliveries(spark, source, IMMIGRATION_SCHEMA, files_per_batch)
    return _start(_upserting(port_day_counts(records), sink), checkpoint, every)


def start_yearly_temperature_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                    files_per_batch: int | None = None, every: str | None = None) -> StreamingQuery:
    """Start keeping yearly mean temperatures per series current."""
    readings = deliveries(spark, source, TEMPERATURE_SCHEMA, files_per_batch)
    return _start(_upserting(yearly_temperatures(readings), sink), checkpoint, every)


def _to_completion(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_fact(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append one fact row per arriving record; returns the fact table read from the sink."""
    _to_completion(start_fact_stream(spark, source, sink, checkpoint, files_per_batch))
    return spark.read.parquet(sink)


def stream_calendar(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Add each arrival date not seen before to the calendar, once, with its attributes."""
    _to_completion(start_calendar_stream(spark, source, sink, checkpoint, files_per_batch))
    return spark.read.parquet(sink)


def stream_port_day_counts(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep arrivals per port and arrival day current; returns the current counts."""
    _to_completion(start_port_day_stream(spark, source, sink, checkpoint, files_per_batch))
    return latest_values(spark, sink, PORT_DAY, ["arrivals"])


def stream_yearly_temperatures(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the yearly mean of every series current as monthly readings arrive."""
    _to_completion(start_yearly_temperature_stream(spark, source, sink, checkpoint, files_per_batch))
    return latest_values(spark, sink, YEAR_SERIES, ["AverageTemperature"])
