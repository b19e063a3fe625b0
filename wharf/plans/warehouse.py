"""The warehouse: one arrival fact and six dimensions.

Builders take the staged (or raw) tables as DataFrames and return the table rows.
The query functions read the raw tables from a folder, stage what needs staging,
store each table through a safe replacement with its description, and return the
stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.catalog.layout import Layout, default_layout
from wharf.catalog.tables import ensure_database, register_parts, replace_table_as
from wharf.catalog.versions import current_parts
from wharf.functions.casts import code_as_text, exact_decimal
from wharf.functions.dates import calendar_columns, epoch_days_to_date
from wharf.functions.labels import RACE_COLUMNS
from wharf.operators.aggregates import conditional_pivot
from wharf.plans.staging import (
    DEMOGRAPHICS_DATASET,
    TEMPERATURE_DATASET,
    stage_demographics,
    stage_temperatures,
)
from wharf.tables import COUNTRIES, IMMIGRATION, PORTS, STATES, read_table

# Table descriptions stored with each warehouse table.
DESCRIPTIONS = {
    "f_immigration_data": "Fact table IMMIGRATION_DATA",
    "d_country": "Dimension table COUNTRY",
    "d_time": "Dimension table TIME",
    "d_port": "Dimension table PORT",
    "d_state": "Dimension table STATE",
    "d_weather": "Dimension table WEATHER",
    "d_city_demo": "Dimension table CITY_DEMO",
}

WAREHOUSE_TABLES = tuple(DESCRIPTIONS)

# Table property that names the version of the input a table was built from.
BUILT_FROM = "wharf.built_from"


# ---------------------------------------------------------------- builders


def build_fact(records: DataFrame) -> DataFrame:
    """One fact row per arrival record; nothing is filtered or de-duplicated."""
    return records.select(
        F.col("cicid"),
        F.col("i94res").alias("country_of_origin"),
        F.col("i94port").alias("port_name"),
        epoch_days_to_date("arrdate").alias("arrival_date"),
        code_as_text(records, "i94mode").alias("arrival_mode"),
        F.col("i94addr").alias("destination_state"),
        epoch_days_to_date("depdate").alias("departure_date"),
        exact_decimal("i94bir").alias("age"),
        code_as_text(records, "i94visa").alias("visa_category"),
        F.col("gender"),
        exact_decimal("biryear").alias("birth_year"),
        F.col("visatype").alias("visa_type"),
    )


def build_country(countries: DataFrame) -> DataFrame:
    """Country dimension rows: codes as text without decimals, names unchanged."""
    return countries.select(
        code_as_text(countries, "code").alias("country_id"), F.col("i94ctry").alias("country_name")
    )


def build_port(ports: DataFrame) -> DataFrame:
    """Port dimension rows: codes and names unchanged."""
    return ports.select(F.col("id").alias("port_id"), F.col("port").alias("port_name"))


def build_state(states: DataFrame) -> DataFrame:
    """State dimension rows: codes (including 'NA' and '99') and names unchanged."""
    return states.select(F.col("code").alias("state_id"), F.col("state").alias("state_name"))


def calendar_rows(fact: DataFrame) -> DataFrame:
    """Distinct arrival dates of the fact with their calendar attributes (unsorted).

    The distinct runs before the date parts, so only one row per date is shuffled.  A
    NULL arrival date gives one all-NULL row.
    """
    dates = fact.select(F.col("arrival_date").alias("date")).distinct()
    return dates.select(*calendar_columns("date"))


def build_calendar(fact: DataFrame) -> DataFrame:
    """The calendar dimension: :func:`calendar_rows` sorted by date (NULL first)."""
    return calendar_rows(fact).orderBy("date")


def weather_rows(staged_temperatures: DataFrame) -> DataFrame:
    """Yearly mean temperature of United States series (unsorted).

    The country filter is an exact, case-sensitive match on a grouping key, so it is
    pushed into the Parquet scan of the staged table.
    """
    us = staged_temperatures.where(F.col("Country") == "United States")
    # Group on the staged columns themselves (renaming and casting afterwards), so when
    # the input is the yearly roll-up of the same plan, its partitioning is reused and
    # no second shuffle is needed.
    return (
        us.groupBy("year", "City", "Country", "Latitude", "Longitude")
        .agg(F.avg("AverageTemperature").alias("avg_temperature"))
        .select(
            F.col("year").cast("long").alias("year"),
            F.col("City").alias("city"),
            F.col("Country").alias("country"),
            F.col("Latitude").alias("latitude"),
            F.col("Longitude").alias("longitude"),
            "avg_temperature",
        )
    )


def build_weather(staged_temperatures: DataFrame) -> DataFrame:
    """The weather dimension: :func:`weather_rows` sorted by year and city."""
    return weather_rows(staged_temperatures).orderBy("year", "city")


CITY_DEMO_KEYS = [
    "city_name",
    "state_name",
    "state_id",
    "median_age",
    "male_population",
    "female_population",
    "foreign_born",
]


def city_demo_rows(staged_demographics: DataFrame) -> DataFrame:
    """One wide row per city attribute combination with five label populations (unsorted).

    A single aggregation with one conditional sum per label replaces a two-pass pivot.
    """
    rows = staged_demographics.select(
        F.col("City").alias("city_name"),
        F.col("State").alias("state_name"),
        F.col("StateCode").alias("state_id"),
        F.col("MedianAge").alias("median_age"),
        exact_decimal("MalePopulation").alias("male_population"),
        exact_decimal("FemalePopulation").alias("female_population"),
        exact_decimal("ForeignBorn").alias("foreign_born"),
        F.col("Race"),
        F.col("Count"),
    )
    return conditional_pivot(rows, CITY_DEMO_KEYS, "Race", "Count", RACE_COLUMNS)


def build_city_demo(staged_demographics: DataFrame) -> DataFrame:
    """The city demographics dimension: :func:`city_demo_rows` sorted by state and city."""
    return city_demo_rows(staged_demographics).orderBy("state_name", "city_name")


# ---------------------------------------------------------------- storing


def store(spark: SparkSession, df: DataFrame, name: str, layout: Layout, built_from: str = "") -> DataFrame:
    """Replace warehouse table ``name`` with ``df`` and its description.

    ``built_from`` tells which version of its input the table was made of.
    """
    ensure_database(spark, layout.warehouse_db, f"{layout.warehouse_dir}/_catalog")
    return replace_table_as(spark, df, layout.warehouse_table(name), DESCRIPTIONS[name], layout.warehouse_dir,
                            {BUILT_FROM: built_from})


def register_staged(spark: SparkSession, dataset: str, layout: Layout) -> DataFrame:
    """Register the current version of a staged dataset as a table in the staging database and return it."""
    ensure_database(spark, layout.staging_db, f"{layout.staging_dir}/_catalog")
    return register_parts(spark, layout.staged_table(dataset), current_parts(spark, layout.staging_dir)[dataset])


# ---------------------------------------------------------------- queries


def f_immigration_data(spark: SparkSession, source_dir: str, layout: Layout | None = None) -> DataFrame:
    """Build and store the arrival fact from the raw arrival records."""
    layout = layout or default_layout(spark)
    return store(spark, build_fact(read_table(spark, source_dir, IMMIGRATION)), "f_immigration_data", layout)


def d_country(spark: SparkSession, source_dir: str, layout: Layout | None = None) -> DataFrame:
    """Build and store the country dimension from the country lookup."""
    layout = layout or default_layout(spark)
    return store(spark, build_country(read_table(spark, source_dir, COUNTRIES)), "d_country", layout)


def d_port(spark: SparkSession, source_dir: str, layout: Layout | None = None) -> DataFrame:
    """Build and store the port dimension from the port lookup."""
    layout = layout or default_layout(spark)
    return store(spark, build_port(read_table(spark, source_dir, PORTS)), "d_port", layout)


def d_state(spark: SparkSession, source_dir: str, layout: Layout | None = None) -> DataFrame:
    """Build and store the state dimension from the state lookup."""
    layout = layout or default_layout(spark)
    return store(spark, build_state(read_table(spark, source_dir, STATES)), "d_state", layout)


def d_time(spark: SparkSession, source_dir: str, layout: Layout | None = None) -> DataFrame:
    """Store the fact, then the calendar of the stored fact's arrival dates."""
    layout = layout or default_layout(spark)
    fact = f_immigration_data(spark, source_dir, layout)
    return store(spark, build_calendar(fact), "d_time", layout)


def d_weather(spark: SparkSession, source_dir: str, layout: Layout | None = None) -> DataFrame:
    """Stage the yearly temperatures, register them, and build the weather dimension."""
    layout = layout or default_layout(spark)
    stage_temperatures(spark, source_dir, layout)
    staged = register_staged(spark, TEMPERATURE_DATASET, layout)
    return store(spark, build_weather(staged), "d_weather", layout)


def d_city_demo(spark: SparkSession, source_dir: str, layout: Layout | None = None) -> DataFrame:
    """Stage the demographics, register them, and build the city demographics dimension."""
    layout = layout or default_layout(spark)
    stage_demographics(spark, source_dir, layout)
    staged = register_staged(spark, DEMOGRAPHICS_DATASET, layout)
    return store(spark, build_city_demo(staged), "d_city_demo", layout)


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

F_IMMIGRATION_DATA_SQL = """
SELECT cicid,
       i94res AS country_of_origin,
       i94port AS port_name,
       DATE '1960-01-01' + CAST(round(arrdate) AS INTEGER) AS arrival_date,
       CASE WHEN i94mode = floor(i94mode) THEN CAST(CAST(i94mode AS BIGINT) AS VARCHAR)
            ELSE CAST(i94mode AS VARCHAR) END AS arrival_mode,
       i94addr AS destination_state,
       DATE '1960-01-01' + CAST(round(depdate) AS INTEGER) AS departure_date,
       CAST(i94bir AS DECIMAL(38, 9)) AS age,
       CASE WHEN i94visa = floor(i94visa) THEN CAST(CAST(i94visa AS BIGINT) AS VARCHAR)
            ELSE CAST(i94visa AS VARCHAR) END AS visa_category,
       gender,
       CAST(biryear AS DECIMAL(38, 9)) AS birth_year,
       visatype AS visa_type
FROM immigration_records
"""

D_COUNTRY_SQL = "SELECT CAST(code AS VARCHAR) AS country_id, i94ctry AS country_name FROM country_codes"

D_PORT_SQL = "SELECT id AS port_id, port AS port_name FROM port_codes"

D_STATE_SQL = "SELECT code AS state_id, state AS state_name FROM state_codes"

D_TIME_SQL = """
SELECT date,
       CAST(day(date) AS BIGINT) AS day,
       CAST(month(date) AS BIGINT) AS month,
       CAST(year(date) AS BIGINT) AS year,
       CAST(quarter(date) AS BIGINT) AS quarter,
       CAST(dayofweek(date) + 1 AS BIGINT) AS dayofweek,
       CAST(strftime(date, '%U') AS BIGINT) AS weekofyear
FROM (SELECT DISTINCT DATE '1960-01-01' + CAST(round(arrdate) AS INTEGER) AS date
      FROM immigration_records)
ORDER BY date NULLS FIRST
"""

D_WEATHER_SQL = """
WITH staged AS (
  SELECT CAST(year(dt) AS INTEGER) AS year, City, Country, Latitude, Longitude,
         avg(AverageTemperature) AS AverageTemperature
  FROM city_temperatures GROUP BY ALL
)
SELECT CAST(year AS BIGINT) AS year, City AS city, Country AS country,
       Latitude AS latitude, Longitude AS longitude,
       avg(AverageTemperature) AS avg_temperature
FROM staged
WHERE Country = 'United States'
GROUP BY 1, 2, 3, 4, 5
ORDER BY 1, 2
"""

D_CITY_DEMO_SQL = """
SELECT City AS city_name, State AS state_name, State_Code AS state_id, Median_Age AS median_age,
       CAST(Male_Population AS DECIMAL(38, 9)) AS male_population,
       CAST(Female_Population AS DECIMAL(38, 9)) AS female_population,
       CAST(Foreign_born AS DECIMAL(38, 9)) AS foreign_born,
       CAST(sum(Count) FILTER (WHERE Race = 'White') AS BIGINT) AS white_population,
       CAST(sum(Count) FILTER (WHERE Race = 'Black or African-American') AS BIGINT) AS black_population,
       CAST(sum(Count) FILTER (WHERE Race = 'Asian') AS BIGINT) AS asian_population,
       CAST(sum(Count) FILTER (WHERE Race = 'Hispanic or Latino') AS BIGINT) AS latino_population,
       CAST(sum(Count) FILTER (WHERE Race = 'American Indian and Alaska Native') AS BIGINT)
         AS native_population
FROM city_demographics
GROUP BY 1, 2, 3, 4, 5, 6, 7
ORDER BY 2 NULLS FIRST, 1 NULLS FIRST
"""
