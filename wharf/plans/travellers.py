"""Travellers over time: who comes again, and how many are in each state on a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.functions.dates import epoch_days_to_date
from wharf.plans.warehouse import build_fact
from wharf.tables import IMMIGRATION, REENTRIES, read_table

# What the fact is built from, and what tells the versions of a record apart.
FACT_SOURCE = ["cicid", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate", "i94bir", "i94visa",
               "gender", "biryear", "visatype"]
VERSION = ["i94yr", "i94mon", "dtadfile"]


def returning_travellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admission numbers with visits in several file months, and the days between the visits.

    A visit is a distinct arrival date, so repeated and re-sent records add none.  Rows are
    first reduced to one per number and date, so no number gathers its raw records.
    """
    columns = ["admnum", "arrdate", "i94yr", "i94mon"]
    records = read_table(spark, source_dir, IMMIGRATION).select(*columns)
    records = records.unionByName(read_table(spark, source_dir, REENTRIES).select(*columns))
    file_month = F.col("i94yr") * 12 + F.col("i94mon")
    visits = (
        records.where(F.col("admnum").isNotNull() & F.col("arrdate").isNotNull())
        .groupBy(F.col("admnum").cast("bigint").alias("admission_number"), epoch_days_to_date("arrdate").alias("arrival"))
        .agg(F.min(file_month).alias("first_file"), F.max(file_month).alias("last_file"))
    )
    numbers = visits.groupBy("admission_number").agg(
        F.sort_array(F.collect_list("arrival")).alias("dates"),
        F.min("first_file").alias("first_file"),
        F.max("last_file").alias("last_file"),
    )
    later = F.slice("dates", F.lit(2), F.size("dates") - 1)
    return numbers.where((F.size("dates") > 1) & (F.col("first_file") < F.col("last_file"))).select(
        "admission_number",
        F.size("dates").cast("bigint").alias("visits"),
        F.element_at("dates", 1).alias("first_arrival"),
        F.element_at("dates", -1).alias("last_arrival"),
        F.transform(later, lambda date, i: F.date_diff(date, F.get("dates", i))).alias("days_between"),
    )


def latest_facts(records: DataFrame) -> DataFrame:
    """Fact rows of the latest version of every record.

    The latest file that holds a record counts, and in it the greatest ``dtadfile`` (NULL
    lowest).  Tied versions are all kept if they differ in the fact's columns.
    """
    newest = Window.partitionBy("cicid").orderBy(*[F.col(c).desc_nulls_last() for c in VERSION])
    versions = records.select(*FACT_SOURCE, *VERSION).distinct()
    return build_fact(versions.withColumn("_rank", F.rank().over(newest)).where("_rank = 1")).distinct()


def visitors_present_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Travellers in each destination state on every day, with those who arrive and depart.

    Stays are not expanded into days: arrivals and departures are counted per day, and a
    running sum over a state's days gives those present.  Stays without both dates, or with
    a departure before the arrival, are left out.
    """
    stays = latest_facts(read_table(spark, source_dir, IMMIGRATION)).where("arrival_date <= departure_date")
    changes = stays.select("destination_state", F.inline(F.array(
        _change(F.col("arrival_date"), 1, 1, 0),
        _change(F.col("departure_date"), 0, 0, 1),
        _change(F.date_add("departure_date", 1), -1, 0, 0),
    )))
    days = changes.groupBy("destination_state", "day").agg(
        *[F.sum(c).alias(c) for c in ("change", "arriving", "departing")])
    in_order = Window.partitionBy("destination_state").orderBy("day")
    spans = days.select(
        "destination_state",
        F.col("day").alias("first"),
        F.sum("change").over(in_order).alias("present"),
        "arriving",
        "departing",
        F.lead("day").over(in_order).alias("next"),
    ).where("present > 0")
    each_day = spans.withColumn("day", F.explode(F.sequence("first", F.date_sub("next", 1))))
    changed = F.col("day") == F.col("first")
    return each_day.select(
        "destination_state", "day", "present",
        *[F.when(changed, F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c) for c in ("arriving", "departing")],
    )


def _change(day, change: int, arriving: int, departing: int):
    counts = {"change": change, "arriving": arriving, "departing": departing}
    return F.struct(day.alias("day"), *[F.lit(n).cast("bigint").alias(c) for c, n in counts.items()])


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

RETURNING_TRAVELLERS_SQL = """
WITH r AS (
  SELECT admnum, arrdate, i94yr, i94mon FROM immigration_records
  UNION ALL SELECT admnum, arrdate, i94yr, i94mon FROM reentry_records),
d AS (
  SELECT CAST(admnum AS BIGINT) AS n, DATE '1960-01-01' + CAST(round(arrdate) AS INTEGER) AS a, i94yr, i94mon
  FROM r WHERE admnum IS NOT NULL AND arrdate IS NOT NULL),
k AS (SELECT n FROM d GROUP BY n HAVING count(DISTINCT (i94yr, i94mon)) > 1 AND count(DISTINCT a) > 1),
g AS (SELECT n, a, a - lag(a) OVER (PARTITION BY n ORDER BY a) AS gap FROM (SELECT DISTINCT n, a FROM d SEMI JOIN k USING (n)))
SELECT n AS admission_number, count(*) AS visits, min(a) AS first_arrival, max(a) AS last_arrival,
       list(CAST(gap AS INTEGER) ORDER BY a) FILTER (WHERE gap IS NOT NULL) AS days_between
FROM g GROUP BY n
"""

VISITORS_PRESENT_BY_DAY_SQL = """
WITH latest AS (
  SELECT * FROM immigration_records
  QUALIFY rank() OVER (PARTITION BY cicid ORDER BY i94yr DESC, i94mon DESC, dtadfile DESC NULLS LAST) = 1),
stays AS (
  SELECT DISTINCT cicid, i94res, i94port, DATE '1960-01-01' + CAST(round(arrdate) AS INTEGER) AS a, i94mode, i94addr,
         DATE '1960-01-01' + CAST(round(depdate) AS INTEGER) AS d, i94bir, i94visa, gender, biryear, visatype
  FROM latest)
SELECT i94addr AS destination_state, CAST(day AS DATE) AS day, count(*) AS present,
       count(*) FILTER (WHERE day = a) AS arriving, count(*) FILTER (WHERE day = d) AS departing
FROM (SELECT i94addr, a, d, unnest(generate_series(a, d, INTERVAL 1 DAY)) AS day FROM stays WHERE a <= d)
GROUP BY ALL
"""
