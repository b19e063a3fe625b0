"""The warehouse as a set of stored SQL statements.

Each statement fills one table with the same rows as its builder in ``wharf.plans.warehouse``.
They suit installations that keep their transformations as SQL; see ``wharf.catalog.statements``
for how a set is run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.catalog.layout import Layout, default_layout
from wharf.catalog.statements import Statement, run_statements
from wharf.catalog.tables import ensure_database, register_external_table
from wharf.plans.staging import DEMOGRAPHICS_DATASET, TEMPERATURE_DATASET, stage_demographics, stage_temperatures
from wharf.plans.warehouse import DESCRIPTIONS, register_staged
from wharf.tables import COUNTRIES, IMMIGRATION, PORTS, STATES

IMMIGRATION_QUERY = """
SELECT cicid,
       i94res AS country_of_origin,
       i94port AS port_name,
       date_add(DATE'1960-01-01', CAST(round(arrdate) AS INT)) AS arrival_date,
       CASE WHEN i94mode = floor(i94mode) THEN CAST(CAST(i94mode AS BIGINT) AS STRING)
            ELSE CAST(i94mode AS STRING) END AS arrival_mode,
       i94addr AS destination_state,
       date_add(DATE'1960-01-01', CAST(round(depdate) AS INT)) AS departure_date,
       CAST(i94bir AS DECIMAL(38, 9)) AS age,
       CASE WHEN i94visa = floor(i94visa) THEN CAST(CAST(i94visa AS BIGINT) AS STRING)
            ELSE CAST(i94visa AS STRING) END AS visa_category,
       gender,
       CAST(biryear AS DECIMAL(38, 9)) AS birth_year,
       visatype AS visa_type
FROM IDENTIFIER(:staged_arrivals)
"""

WEATHER_QUERY = """
SELECT CAST(year AS BIGINT) AS year,
       City AS city,
       Country AS country,
       Latitude AS latitude,
       Longitude AS longitude,
       avg(AverageTemperature) AS avg_temperature
FROM IDENTIFIER(:staged_temperatures)
WHERE Country = 'United States'
GROUP BY 1, 2, 3, 4, 5
ORDER BY 1, 2
"""

DEMOGRAPHICS_QUERY = """
SELECT City AS city_name,
       State AS state_name,
       StateCode AS state_id,
       MedianAge AS median_age,
       CAST(MalePopulation AS DECIMAL(38, 9)) AS male_population,
       CAST(FemalePopulation AS DECIMAL(38, 9)) AS female_population,
       CAST(ForeignBorn AS DECIMAL(38, 9)) AS foreign_born,
       sum(Count) FILTER (WHERE Race = 'White') AS white_population,
       sum(Count) FILTER (WHERE Race = 'Black or African-American') AS black_population,
       sum(Count) FILTER (WHERE Race = 'Asian') AS asian_population,
       sum(Count) FILTER (WHERE Race = 'Hispanic or Latino') AS latino_population,
       sum(Count) FILTER (WHERE Race = 'American Indian and Alaska Native') AS native_population
FROM IDENTIFIER(:staged_demographics)
GROUP BY 1, 2, 3, 4, 5, 6, 7
ORDER BY 2, 1
"""

COUNTRY_QUERY = "SELECT CAST(code AS STRING) AS country_id, i94ctry AS country_name FROM IDENTIFIER(:staged_countries)"

PORT_QUERY = "SELECT id AS port_id, port AS port_name FROM IDENTIFIER(:staged_ports)"

STATE_QUERY = "SELECT code AS state_id, state AS state_name FROM IDENTIFIER(:staged_states)"

TIME_QUERY = """
SELECT date,
       CAST(day(date) AS BIGINT) AS day,
       CAST(month(date) AS BIGINT) AS month,
       CAST(year(date) AS BIGINT) AS year,
       CAST(quarter(date) AS BIGINT) AS quarter,
       CAST(dayofweek(date) AS BIGINT) AS dayofweek,
       CAST(floor((dayofyear(date) + 7 - dayofweek(date)) / 7) AS BIGINT) AS weekofyear
FROM (SELECT DISTINCT arrival_date AS date FROM IDENTIFIER(:f_immigration_data))
ORDER BY date
"""

ENRICHED_QUERY = """
SELECT f.cicid,
       f.arrival_date,
       f.port_name,
       f.destination_state,
       f.visa_type,
       c.country_name,
       p.port_label,
       s.state_name,
       t.dayofweek,
       t.weekofyear
FROM IDENTIFIER(:f_immigration_data) f
LEFT JOIN (SELECT CAST(country_id AS DOUBLE) AS code, min(country_name) AS country_name
           FROM IDENTIFIER(:d_country) GROUP BY 1) c ON f.country_of_origin = c.code
LEFT JOIN (SELECT port_id, min(port_name) AS port_label FROM IDENTIFIER(:d_port) GROUP BY port_id) p
       ON f.port_name = p.port_id
LEFT JOIN (SELECT state_id, min(state_name) AS state_name FROM IDENTIFIER(:d_state) GROUP BY state_id) s
       ON f.destination_state = s.state_id
LEFT JOIN IDENTIFIER(:d_time) t ON f.arrival_date = t.date
"""

WAREHOUSE_STATEMENTS = [
    Statement("immigration", IMMIGRATION_QUERY, "f_immigration_data", DESCRIPTIONS["f_immigration_data"]),
    Statement("weather", WEATHER_QUERY, "d_weather", DESCRIPTIONS["d_weather"]),
    Statement("demo", DEMOGRAPHICS_QUERY, "d_city_demo", DESCRIPTIONS["d_city_demo"]),
    Statement("country", COUNTRY_QUERY, "d_country", DESCRIPTIONS["d_country"]),
    Statement("port", PORT_QUERY, "d_port", DESCRIPTIONS["d_port"]),
    Statement("state", STATE_QUERY, "d_state", DESCRIPTIONS["d_state"]),
    Statement("time", TIME_QUERY, "d_time", DESCRIPTIONS["d_time"]),
    Statement("enriched", ENRICHED_QUERY, "arrivals_enriched", "Arrivals with the names of their lookups"),
]


def staged_inputs(spark: SparkSession, source_dir: str, layout: Layout) -> dict[str, str]:
    """Stage and register the tables in ``source_dir``; returns the table of each parameter."""
    ensure_database(spark, layout.staging_db, f"{layout.staging_dir}/_catalog")
    found = {}
    for parameter, name in {"staged_arrivals": IMMIGRATION, "staged_countries": COUNTRIES, "staged_ports": PORTS,
                            "staged_states": STATES}.items():
        found[parameter] = layout.staged_table(name)
        register_external_table(spark, found[parameter], f"{source_dir.rstrip('/')}/{name}.parquet")
    stage_temperatures(spark, source_dir, layout)
    stage_demographics(spark, source_dir, layout)
    for parameter, dataset in {"staged_temperatures": TEMPERATURE_DATASET, "staged_demographics": DEMOGRAPHICS_DATASET}.items():
        register_staged(spark, dataset, layout)
        found[parameter] = layout.staged_table(dataset)
    return found


def run_statement_set(
    spark: SparkSession, source_dir: str, layout: Layout | None = None, statements: list[Statement] | None = None
) -> DataFrame:
    """Fill the fact, the six dimensions and the enriched arrivals from their stored SQL.

    Returns one row per statement: ``name``, ``target`` and the ``rows`` that the target holds.
    """
    layout = layout or default_layout(spark)
    ensure_database(spark, layout.warehouse_db, f"{layout.warehouse_dir}/_catalog")
    return run_statements(spark, WAREHOUSE_STATEMENTS if statements is None else statements,
                          staged_inputs(spark, source_dir, layout), layout.warehouse_db, layout.warehouse_dir)


def enriched_by_sql(spark: SparkSession, source_dir: str, layout: Layout | None = None) -> DataFrame:
    """The enriched arrivals as their stored SQL fills them, after all statements that it needs."""
    layout = layout or default_layout(spark)
    run_statement_set(spark, source_dir, layout)
    return spark.table(layout.warehouse_table("arrivals_enriched"))


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

RUN_STATEMENT_SET_SQL = """
SELECT 'immigration' AS name, 'f_immigration_data' AS target, count(*) AS rows FROM immigration_records
UNION ALL SELECT 'enriched', 'arrivals_enriched', count(*) FROM immigration_records
UNION ALL SELECT 'country', 'd_country', count(*) FROM country_codes
UNION ALL SELECT 'port', 'd_port', count(*) FROM port_codes
UNION ALL SELECT 'state', 'd_state', count(*) FROM state_codes
UNION ALL SELECT 'weather', 'd_weather', count(*) FROM (
  SELECT DISTINCT year(dt), City, Country, Latitude, Longitude FROM city_temperatures WHERE Country = 'United States')
UNION ALL SELECT 'demo', 'd_city_demo', count(*) FROM (
  SELECT DISTINCT City, State, State_Code, Median_Age, Male_Population, Female_Population, Foreign_born
  FROM city_demographics)
UNION ALL SELECT 'time', 'd_time', count(*) FROM (
  SELECT DISTINCT DATE '1960-01-01' + CAST(round(arrdate) AS INTEGER) FROM immigration_records)
"""
