"""Names and schemas of the raw tables, and how to read them from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

IMMIGRATION = "immigration_records"
TEMPERATURES = "city_temperatures"
DEMOGRAPHICS = "city_demographics"
COUNTRIES = "country_codes"
PORTS = "port_codes"
STATES = "state_codes"
AIRPORTS = "airport_codes"
AIRPORT_ADDITIONS = "airport_additions"
REENTRIES = "reentry_records"

RAW_TABLES = (IMMIGRATION, COUNTRIES, PORTS, STATES, TEMPERATURES, DEMOGRAPHICS, AIRPORTS)

# Declared schema of the arrival records export, in file column order.
IMMIGRATION_SCHEMA = (
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, "
    "i94port string, arrdate double, i94mode double, i94addr string, depdate double, "
    "i94bir double, i94visa double, count double, dtadfile string, visapost string, "
    "occup string, biryear double, dtaddto string, gender string, airline string, "
    "admnum double, fltno string, visatype string"
)
IMMIGRATION_COLUMNS = [f.strip().split(" ")[0] for f in IMMIGRATION_SCHEMA.split(",")]

# Columns that identify one temperature series (a city at one pair of coordinates).
SERIES_KEYS = ["City", "Country", "Latitude", "Longitude"]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")

# Declared schema of the monthly city temperature readings.
TEMPERATURE_SCHEMA = (
    "dt date, AverageTemperature double, AverageTemperatureUncertainty double, "
    "City string, Country string, Latitude string, Longitude string"
)

# Declared schemas of the other raw tables, in file column order.
DEMOGRAPHICS_SCHEMA = (
    "City string, State string, Median_Age double, Male_Population bigint, Female_Population bigint, "
    "Total_Population bigint, Number_of_Veterans bigint, Foreign_born bigint, "
    "Average_Household_Size double, State_Code string, Race string, Count bigint"
)
COUNTRY_SCHEMA = "code bigint, i94ctry string"
PORT_SCHEMA = "id string, port string"
STATE_SCHEMA = "code string, state string"
AIRPORT_SCHEMA = (
    "ident string, type string, name string, elevation_ft double, continent string, iso_country string, "
    "iso_region string, municipality string, gps_code string, iata_code string, local_code string, "
    "coordinates string"
)
