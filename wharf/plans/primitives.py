"""One small query per building block of the warehouse, each over the whole tables.

They show each step on its own (a projection, a cast, a date part, a pivot, an
ordinal SQL group or sort) so it can be inspected, timed and checked separately from
the table builds that compose it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.catalog.layout import Layout, default_layout
from wharf.catalog.versions import new_folder
from wharf.functions.casts import code_as_text, exact_decimal
from wharf.functions.dates import epoch_days_to_date, rounded_days, sunday_week, year_of
from wharf.functions.labels import race_column
from wharf.operators.aggregates import distinct_values
from wharf.plans.refresh import register_source_tables
from wharf.plans.staging import renamed_demographics, yearly_temperatures
from wharf.plans.warehouse import build_city_demo, build_fact
from wharf.sources.parquet import write_parquet
from wharf.tables import COUNTRIES, DEMOGRAPHICS, IMMIGRATION, TEMPERATURES, read_table


def _arrival_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    rec = read_table(spark, source_dir, IMMIGRATION)
    return distinct_values(rec.select(epoch_days_to_date("arrdate").alias("date")), "date")


def project_alias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pick, order and rename columns: the arrival fact's projection."""
    return build_fact(read_table(spark, source_dir, IMMIGRATION))


def derive_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add a computed column: the year of every temperature reading."""
    readings = read_table(spark, source_dir, TEMPERATURES)
    return readings.withColumn("year", year_of("dt"))


def year_of_reading(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year of each reading date."""
    return read_table(spark, source_dir, TEMPERATURES).select("dt", year_of("dt").alias("year"))


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The demographics with their multi-word headers renamed."""
    return renamed_demographics(read_table(spark, source_dir, DEMOGRAPHICS))


def derived_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select everything from a derived table: the distinct arrival dates."""
    return _arrival_dates(spark, source_dir).select("*")


def filter_equals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings whose country is exactly 'United States' (case-sensitive, NULL drops)."""
    return read_table(spark, source_dir, TEMPERATURES).where(F.col("Country") == "United States")


def case_recode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each demographics row's race label mapped to its dimension column (NULL if none)."""
    rows = read_table(spark, source_dir, DEMOGRAPHICS)
    return rows.select("City", "State", "Race", race_column("Race").alias("population"), "Count")


def group_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly mean temperature per series (mean of monthly readings)."""
    return yearly_temperatures(read_table(spark, source_dir, TEMPERATURES))


def group_avg_ordinal(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same mean again, written in SQL with grouping keys given by position."""
    yearly = yearly_temperatures(read_table(spark, source_dir, TEMPERATURES))
    return spark.sql(
        "SELECT year, City, Country, Latitude, Longitude, AVG(AverageTemperature) AS AverageTemperature "
        "FROM {yearly} GROUP BY 1, 2, 3, 4, 5",
        yearly=yearly,
    )


def distinct_arrival_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct arrival dates; a NULL date survives once."""
    return _arrival_dates(spark, source_dir)


def pivot_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long to wide: five label populations per city attribute combination."""
    return build_city_demo(renamed_demographics(read_table(spark, source_dir, DEMOGRAPHICS)))


def order_by_ordinal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cities sorted by state name, then city name, with keys given by position in SQL."""
    demo = renamed_demographics(read_table(spark, source_dir, DEMOGRAPHICS))
    return spark.sql(
        "SELECT DISTINCT City AS city_name, State AS state_name FROM {demo} ORDER BY 2, 1", demo=demo
    )


def epoch_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival day counts decoded to dates."""
    rec = read_table(spark, source_dir, IMMIGRATION)
    return rec.select("cicid", "arrdate", epoch_days_to_date("arrdate").alias("arrival_date"))


def cast_int(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival day counts as integers, rounded half away from zero."""
    rec = read_table(spark, source_dir, IMMIGRATION)
    return rec.select("cicid", "arrdate", rounded_days("arrdate").alias("arrival_day"))


def cast_string(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mode and visa codes as text without decimals."""
    rec = read_table(spark, source_dir, IMMIGRATION)
    return rec.select(
        "cicid", code_as_text(rec, "i94mode").alias("arrival_mode"), code_as_text(rec, "i94visa").alias("visa_category")
    )


def cast_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age and birth year as exact decimal(38,9)."""
    rec = read_table(spark, source_dir, IMMIGRATION)
    return rec.select("cicid", exact_decimal("i94bir").alias("age"), exact_decimal("biryear").alias("birth_year"))


def extract_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day, month, year and quarter of every distinct arrival date."""
    d = F.col("date")
    return _arrival_dates(spark, source_dir).select(
        "date",
        F.dayofmonth(d).cast("long").alias("day"),
        F.month(d).cast("long").alias("month"),
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
    )


def extract_dayofweek(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekday of every distinct arrival date, Sunday = 1."""
    return _arrival_dates(spark, source_dir).select("date", F.dayofweek("date").cast("long").alias("dayofweek"))


def extract_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sunday-based week number of every distinct arrival date."""
    return _arrival_dates(spark, source_dir).select("date", sunday_week("date").alias("weekofyear"))


def parquet_overwrite(spark: SparkSession, source_dir: str, layout: Layout | None = None) -> DataFrame:
    """Write the country lookup, then the arrival records, to the same dataset: the
    second write replaces the first entirely (rows and schema), so the read-back holds
    exactly the arrival records."""
    layout = layout or default_layout(spark)
    path = new_folder(layout.staging_dir, "overwritten_dataset")
    write_parquet(read_table(spark, source_dir, COUNTRIES), path)
    write_parquet(read_table(spark, source_dir, IMMIGRATION), path)
    return spark.read.parquet(path)


def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the raw tables in the catalog and scan the arrival records by name."""
    register_source_tables(spark, source_dir, names=(IMMIGRATION,))
    return spark.table(f"arrivals_sources.{IMMIGRATION}")


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

_ARR = "(DATE '1960-01-01' + CAST(round(arrdate) AS INTEGER))"

EPOCH_DAYS_SQL = f"SELECT cicid, arrdate, {_ARR} AS arrival_date FROM immigration_records"
CAST_INT_SQL = "SELECT cicid, arrdate, CAST(round(arrdate) AS INTEGER) AS arrival_day FROM immigration_records"
CAST_STRING_SQL = """
SELECT cicid,
       CASE WHEN i94mode = floor(i94mode) THEN CAST(CAST(i94mode AS BIGINT) AS VARCHAR)
            ELSE CAST(i94mode AS VARCHAR) END AS arrival_mode,
       CASE WHEN i94visa = floor(i94visa) THEN CAST(CAST(i94visa AS BIGINT) AS VARCHAR)
            ELSE CAST(i94visa AS VARCHAR) END AS visa_category
FROM immigration_records
"""
CAST_NUMERIC_SQL = """
SELECT cicid, CAST(i94bir AS DECIMAL(38, 9)) AS age, CAST(biryear AS DECIMAL(38, 9)) AS birth_year
FROM immigration_records
"""
DISTINCT_ARRIVAL_DATES_SQL = f"SELECT DISTINCT {_ARR} AS date FROM immigration_records"
EXTRACT_DATE_PARTS_SQL = f"""
SELECT date, CAST(day(date) AS BIGINT) AS day, CAST(month(date) AS BIGINT) AS month,
       CAST(year(date) AS BIGINT) AS year, CAST(quarter(date) AS BIGINT) AS quarter
FROM (SELECT DISTINCT {_ARR} AS date FROM immigration_records)
"""
EXTRACT_DAYOFWEEK_SQL = f"""
SELECT date, CAST(dayofweek(date) + 1 AS BIGINT) AS dayofweek
FROM (SELECT DISTINCT {_ARR} AS date FROM immigration_records)
"""
EXTRACT_WEEK_SQL = f"""
SELECT date, CAST(strftime(date, '%U') AS BIGINT) AS weekofyear
FROM (SELECT DISTINCT {_ARR} AS date FROM immigration_records)
"""
YEAR_OF_READING_SQL = "SELECT dt, CAST(year(dt) AS INTEGER) AS year FROM city_temperatures"
DERIVE_COLUMN_SQL = "SELECT *, CAST(year(dt) AS INTEGER) AS year FROM city_temperatures"
FILTER_EQUALS_SQL = "SELECT * FROM city_temperatures WHERE Country = 'United States'"
CASE_RECODE_SQL = """
SELECT City, State, Race,
       CASE WHEN Race = 'White' THEN 'white_population'
            WHEN Race = 'Black or African-American' THEN 'black_population'
            WHEN Race = 'Asian' THEN 'asian_population'
            WHEN Race = 'Hispanic or Latino' THEN 'latino_population'
            WHEN Race = 'American Indian and Alaska Native' THEN 'native_population' END AS population,
       Count
FROM city_demographics
"""
ORDER_BY_ORDINAL_SQL = """
SELECT DISTINCT City AS city_name, State AS state_name FROM city_demographics ORDER BY 2, 1
"""
TABLE_SCAN_SQL = "SELECT * FROM immigration_records"
