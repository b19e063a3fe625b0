"""Staging: raw exports to Parquet datasets.

Temperatures are rolled up to yearly means per series; demographics get their headers
renamed; every other file passes through with its rows and inferred types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.catalog.layout import Layout, default_layout
from wharf.catalog.versions import replace_dataset
from wharf.functions.dates import year_of
from wharf.operators.aggregates import group_avg
from wharf.operators.columns import rename_columns
from wharf.tables import DEMOGRAPHICS, SERIES_KEYS, TEMPERATURES, read_table

TEMPERATURE_DATASET = "globallandtemperaturesbycity"
DEMOGRAPHICS_DATASET = "us_cities_demographics"

# Demographics headers of the export and their staged names.
DEMOGRAPHICS_HEADERS = {
    "Median Age": "MedianAge",
    "Male Population": "MalePopulation",
    "Female Population": "FemalePopulation",
    "Total Population": "TotalPopulation",
    "Number of Veterans": "NumberOfVeterans",
    "Foreign-born": "ForeignBorn",
    "Average Household Size": "AverageHouseholdSize",
    "State Code": "StateCode",
}


def _underscored(header: str) -> str:
    return header.replace(" ", "_").replace("-", "_")


# The same renames for exports whose headers use '_' for blanks and hyphens.
DEMOGRAPHICS_RENAMES = {
    **DEMOGRAPHICS_HEADERS,
    **{_underscored(raw): staged for raw, staged in DEMOGRAPHICS_HEADERS.items()},
}


def yearly_temperatures(readings: DataFrame) -> DataFrame:
    """Yearly mean temperature per series and year, all countries.

    Columns: year, City, Country, Latitude, Longitude, AverageTemperature.  The mean
    skips NULL readings and is NULL when all are; repeated readings count each time.
    """
    with_year = readings.select(year_of("dt").alias("year"), *SERIES_KEYS, "AverageTemperature")
    return group_avg(with_year, ["year", *SERIES_KEYS], "AverageTemperature")


def renamed_demographics(rows: DataFrame) -> DataFrame:
    """Demographics rows with the eight multi-word headers renamed; nothing else changes."""
    return rename_columns(rows, DEMOGRAPHICS_RENAMES)


def stage_temperatures(spark: SparkSession, source_dir: str, layout: Layout | None = None) -> DataFrame:
    """Write the yearly temperatures as the staged temperatures dataset and read it back."""
    layout = layout or default_layout(spark)
    return replace_dataset(
        yearly_temperatures(read_table(spark, source_dir, TEMPERATURES)), layout.staging_dir, TEMPERATURE_DATASET)


def stage_demographics(spark: SparkSession, source_dir: str, layout: Layout | None = None) -> DataFrame:
    """Write the renamed demographics as the staged demographics dataset and read it back."""
    layout = layout or default_layout(spark)
    return replace_dataset(
        renamed_demographics(read_table(spark, source_dir, DEMOGRAPHICS)), layout.staging_dir, DEMOGRAPHICS_DATASET)


STAGE_TEMPERATURES_SQL = """
SELECT CAST(year(dt) AS INTEGER) AS year, City, Country, Latitude, Longitude,
       avg(AverageTemperature) AS AverageTemperature
FROM city_temperatures
GROUP BY ALL
"""

STAGE_DEMOGRAPHICS_SQL = """
SELECT City, State, Median_Age AS MedianAge, Male_Population AS MalePopulation,
       Female_Population AS FemalePopulation, Total_Population AS TotalPopulation,
       Number_of_Veterans AS NumberOfVeterans, Foreign_born AS ForeignBorn,
       Average_Household_Size AS AverageHouseholdSize, State_Code AS StateCode, Race, Count
FROM city_demographics
"""

__all__ = [
    "DEMOGRAPHICS_DATASET",
    "TEMPERATURE_DATASET",
    "renamed_demographics",
    "stage_demographics",
    "stage_temperatures",
    "yearly_temperatures",
]
