"""Streaming jobs end equal to their batch builders, across a restart."""

from pyspark.sql import functions as F

from tests.support import data_dir
from wharf.plans.staging import yearly_temperatures
from wharf.plans.warehouse import build_calendar, build_fact
from wharf.streaming import jobs
from wharf.tables import read_table


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def run_in_waves(spark, tmp_path, table, job, waves=3):
    """Deliver the odd table in random waves, restarting the job after each."""
    rows = read_table(spark, data_dir("odd"), table).withColumn("_w", F.floor(F.rand(5) * waves))
    source = str(tmp_path / "in" / "*" / "*.parquet")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for w in range(waves):
        rows.where(F.col("_w") == w).drop("_w").repartition(2).write.parquet(str(tmp_path / "in" / f"w{w}"))
        result = job(spark, source, sink, ckpt, files_per_batch=1)
    # Starting again with nothing new changes nothing.
    again = job(spark, source, sink, ckpt)
    assert same(result, again)
    return result, rows.drop("_w")


def test_fact_stream_appends_each_row_once(spark, tmp_path):
    result, rows = run_in_waves(spark, tmp_path, "immigration_records", jobs.stream_fact)
    assert same(result, build_fact(rows))


def test_calendar_stream_adds_each_date_once(spark, tmp_path):
    result, rows = run_in_waves(spark, tmp_path, "immigration_records", jobs.stream_calendar)
    assert result.count() == result.select("date").distinct().count()
    assert same(result, build_calendar(build_fact(rows)))


def test_port_day_counts_stream_keeps_totals(spark, tmp_path):
    result, rows = run_in_waves(spark, tmp_path, "immigration_records", jobs.stream_port_day_counts)
    expected = (
        build_fact(rows).where(F.col("arrival_date").isNotNull())
        .groupBy(F.col("port_name").alias("port_id"), "arrival_date").agg(F.count(F.lit(1)).alias("arrivals"))
    )
    assert same(result, expected)


def test_yearly_temperature_stream_matches_staging(spark, tmp_path):
    result, rows = run_in_waves(spark, tmp_path, "city_temperatures", jobs.stream_yearly_temperatures)
    expected = yearly_temperatures(rows)
    keys = jobs.YEAR_SERIES
    joined = result.alias("r").join(expected.alias("e"), [F.col(f"r.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys],
                                    "full_outer")
    bad = joined.where(
        F.col("r.year").isNull() | F.col("e.year").isNull()
        | ~F.coalesce(F.abs(F.col("r.AverageTemperature") - F.col("e.AverageTemperature")) < 1e-9,
                      F.col("r.AverageTemperature").isNull() & F.col("e.AverageTemperature").isNull())
    )
    assert bad.count() == 0 and result.count() == expected.count()


def test_replayed_batch_rewrites_instead_of_adding(spark, tmp_path):
    sink = str(tmp_path / "sink")
    write = jobs._batch_writer(sink)
    # Made-up running counts of two ports, as two batches would emit them.
    first = spark.createDataFrame([("HBR", 3), ("XYZ", 1)], "port_id string, arrivals long")
    write(first, 0)
    write(spark.createDataFrame([("HBR", 5)], "port_id string, arrivals long"), 1)
    # Batch 1 runs again after a failure, with the same rows: nothing is doubled.
    write(spark.createDataFrame([("HBR", 5)], "port_id string, arrivals long"), 1)
    current = {r.port_id: r.arrivals for r in jobs.latest_values(spark, sink, ["port_id"], ["arrivals"]).collect()}
    assert current == {"HBR": 5, "XYZ": 1}
    assert spark.read.parquet(sink).count() == 3


def test_snapshot_then_later_batches_equal_full_read(spark, tmp_path):
    sink = str(tmp_path / "sink")
    write = jobs._batch_writer(sink)
    # Made-up running counts of three ports over four batches.
    batches = [[("A", 1), ("B", 2)], [("A", 4)], [("C", 1)], [("B", 7), ("C", 3)]]
    for i, rows in enumerate(batches[:2]):
        write(spark.createDataFrame(rows, "port_id string, arrivals long"), i)
    snap = jobs.write_snapshot(spark, sink, ["port_id"], ["arrivals"], str(tmp_path / "snap1"))
    for i, rows in enumerate(batches[2:], start=2):
        write(spark.createDataFrame(rows, "port_id string, arrivals long"), i)
    full = {r.port_id: r.arrivals for r in jobs.latest_values(spark, sink, ["port_id"], ["arrivals"]).collect()}
    fast = {r.port_id: r.arrivals for r in
            jobs.latest_values(spark, sink, ["port_id"], ["arrivals"], snapshot=snap).collect()}
    assert full == fast == {"A": 4, "B": 7, "C": 3}


def _stop_after_batches(query, batches, timeout=120):
    import time

    deadline = time.time() + timeout
    while time.time() < deadline:
        progress = query.lastProgress
        if progress is not None and progress["batchId"] >= batches:
            break
        time.sleep(0.2)
    query.stop()


def test_running_stream_stopped_mid_run_then_restarted(spark, tmp_path):
    rows = read_table(spark, data_dir("odd"), "immigration_records")
    rows.repartition(6).write.parquet(str(tmp_path / "in" / "all"))
    source = str(tmp_path / "in" / "*" / "*.parquet")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    running = jobs.start_port_day_stream(spark, source, sink, ckpt, files_per_batch=1, every="200 milliseconds")
    _stop_after_batches(running, 2)
    result = jobs.stream_port_day_counts(spark, source, sink, ckpt)
    expected = jobs.port_day_counts(rows)
    assert same(result, expected)

    fact_sink, fact_ckpt = str(tmp_path / "fact"), str(tmp_path / "fact_ckpt")
    running = jobs.start_fact_stream(spark, source, fact_sink, fact_ckpt, files_per_batch=1, every="200 milliseconds")
    _stop_after_batches(running, 1)
    assert same(jobs.stream_fact(spark, source, fact_sink, fact_ckpt), build_fact(rows))
