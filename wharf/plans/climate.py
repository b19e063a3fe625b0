"""Temperature analytics: trends, rankings, anomalies, decades and climate normals.

A series is one city at one pair of coordinates in one country.  Yearly means come
from the staging roll-up; the monthly jobs read the readings directly.  Windows only
ever hold one series' yearly rows (at most a few hundred).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.functions.dates import epoch_days_to_date
from wharf.operators.ranking import top_with_ties
from wharf.plans.staging import yearly_temperatures
from wharf.plans.warehouse import weather_rows
from wharf.tables import DEMOGRAPHICS, IMMIGRATION, SERIES_KEYS, TEMPERATURES, read_table

SERIES_OUT = ["city", "country", "latitude", "longitude"]


def _series_lower():
    return [F.col(k).alias(k.lower()) for k in SERIES_KEYS]


def _readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, TEMPERATURES)


def temperature_trend_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares slope of yearly mean temperature on year, per century, per series."""
    yearly = yearly_temperatures(_readings(spark, source_dir))
    return yearly.groupBy(*_series_lower()).agg(
        F.count("AverageTemperature").alias("years"),
        (F.regr_slope("AverageTemperature", "year") * 100).alias("slope_per_century"),
    )


def warmest_years_per_city(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` warmest years of each series by yearly mean, ties at the cut kept."""
    yearly = yearly_temperatures(_readings(spark, source_dir)).where(F.col("AverageTemperature").isNotNull())
    ranked = top_with_ties(yearly, SERIES_KEYS, F.col("AverageTemperature").desc(), k)
    return ranked.select(*_series_lower(), "year", F.col("AverageTemperature").alias("avg_temperature"), "rank")


# Base period of the temperature anomalies.
ANOMALY_BASE_YEARS = (1951, 1980)


def temperature_anomaly_by_year(
    spark: SparkSession, source_dir: str, base_years: tuple[int, int] = ANOMALY_BASE_YEARS
) -> DataFrame:
    """Each weather-dimension row's mean minus its series' mean over the base years."""
    weather = weather_rows(yearly_temperatures(_readings(spark, source_dir)))
    first, last = base_years
    in_base = F.col("year").between(first, last)
    base = F.avg(F.when(in_base, F.col("avg_temperature"))).over(Window.partitionBy(*SERIES_OUT))
    return weather.select("year", *SERIES_OUT, (F.col("avg_temperature") - base).alias("anomaly"))


def decade_mean_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of the monthly readings of every series per decade, with their count."""
    readings = _readings(spark, source_dir)
    decade = (F.floor(F.year("dt") / 10) * 10).cast("int")
    return readings.groupBy(*_series_lower(), decade.alias("decade")).agg(
        F.count("AverageTemperature").alias("readings"),
        F.avg("AverageTemperature").alias("mean_temperature"),
    )


# Standard climate-normal period.
NORMAL_YEARS = (1961, 1990)


def monthly_normals(readings: DataFrame, years: tuple[int, int] = NORMAL_YEARS) -> DataFrame:
    """Mean temperature per series and calendar month over ``years`` (both inclusive).

    The period is a range on ``dt``, so it reaches the Parquet scan as a pushed filter.
    """
    first, last = years
    in_period = (
        (F.col("dt") >= F.lit(f"{first}-01-01").cast("date"))
        & (F.col("dt") < F.lit(f"{last + 1}-01-01").cast("date"))
        & F.col("AverageTemperature").isNotNull()
    )
    return (
        readings.where(in_period)
        .groupBy(*_series_lower(), F.month("dt").alias("month"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("AverageTemperature").alias("normal"))
    )


def monthly_climate_normals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Climate normal of each series: mean temperature per calendar month, 1961-1990."""
    return monthly_normals(_readings(spark, source_dir))


def weather_country_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country spellings equal to 'United States' up to case and blanks, with counts.

    Only the exact spelling is kept by the weather dimension; ``kept`` says which.
    """
    country = F.col("Country")
    return (
        _readings(spark, source_dir)
        .where(F.lower(F.trim(country)) == "united states")
        .groupBy(country.alias("country"))
        .agg(F.count(F.lit(1)).alias("readings"))
        .withColumn("kept", F.col("country") == "United States")
    )


# Years of readings that stand for the climate arrivals meet; readings end before they begin.
ARRIVAL_CLIMATE_YEARS = (1990, 2013)


def arrival_month_temperature(
    spark: SparkSession, source_dir: str, years: tuple[int, int] = ARRIVAL_CLIMATE_YEARS
) -> DataFrame:
    """Arrivals per destination state and calendar month with the mean temperature met there.

    A state's readings are those of United States series named like one of its cities.  They
    are summed per city name and month before the join, and arrivals per state and month.
    """
    first, last = (F.lit(f"{year}-{day}").cast("date") for year, day in zip(years, ("01-01", "12-31")))
    by_city = (
        _readings(spark, source_dir)
        .where(F.col("dt").between(first, last) & (F.col("Country") == "United States"))
        .where(F.col("AverageTemperature").isNotNull())
        .groupBy("City", F.month("dt").alias("month"))
        .agg(F.count("*").alias("n"), F.sum("AverageTemperature").alias("total"))
    )
    cities = read_table(spark, source_dir, DEMOGRAPHICS).select(
        "City", F.col("State_Code").alias("destination_state")).distinct()
    by_state = by_city.join(cities, "City").groupBy("destination_state", "month").agg(
        F.sum("n").alias("readings"), (F.sum("total") / F.sum("n")).alias("mean_temperature"))
    arrivals = (
        read_table(spark, source_dir, IMMIGRATION)
        .where(F.col("i94addr").isNotNull() & F.col("arrdate").isNotNull())
        .groupBy(F.col("i94addr").alias("destination_state"), F.month(epoch_days_to_date("arrdate")).alias("month"))
        .agg(F.count("*").alias("arrivals"))
    )
    return arrivals.join(by_state, ["destination_state", "month"], "left").select(
        "destination_state", "month", "arrivals",
        F.coalesce("readings", F.lit(0)).alias("readings"), "mean_temperature")


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

_YEARLY = """
yearly AS (
  SELECT CAST(year(dt) AS INTEGER) AS year, City, Country, Latitude, Longitude,
         avg(AverageTemperature) AS AverageTemperature
  FROM city_temperatures GROUP BY ALL)
"""

TEMPERATURE_TREND_PER_CITY_SQL = f"""
WITH {_YEARLY}
SELECT City AS city, Country AS country, Latitude AS latitude, Longitude AS longitude,
       count(AverageTemperature) AS years,
       regr_slope(AverageTemperature, year) * 100 AS slope_per_century
FROM yearly GROUP BY ALL
"""

WARMEST_YEARS_PER_CITY_SQL = f"""
WITH {_YEARLY},
r AS (SELECT *, CAST(rank() OVER (PARTITION BY City, Country, Latitude, Longitude
                                  ORDER BY AverageTemperature DESC) AS INTEGER) AS rank
      FROM yearly WHERE AverageTemperature IS NOT NULL)
SELECT City AS city, Country AS country, Latitude AS latitude, Longitude AS longitude, year,
       AverageTemperature AS avg_temperature, rank
FROM r WHERE rank <= 3
"""

TEMPERATURE_ANOMALY_BY_YEAR_SQL = f"""
WITH {_YEARLY},
w AS (SELECT CAST(year AS BIGINT) AS year, City AS city, Country AS country, Latitude AS latitude,
             Longitude AS longitude, avg(AverageTemperature) AS avg_temperature
      FROM yearly WHERE Country = 'United States' GROUP BY ALL)
SELECT year, city, country, latitude, longitude,
       avg_temperature - avg(avg_temperature) FILTER (WHERE year BETWEEN 1951 AND 1980)
                         OVER (PARTITION BY city, country, latitude, longitude) AS anomaly
FROM w
"""

DECADE_MEAN_TEMPERATURE_SQL = """
SELECT City AS city, Country AS country, Latitude AS latitude, Longitude AS longitude,
       CAST(floor(year(dt) / 10) * 10 AS INTEGER) AS decade,
       count(AverageTemperature) AS readings, avg(AverageTemperature) AS mean_temperature
FROM city_temperatures GROUP BY ALL
"""

MONTHLY_CLIMATE_NORMALS_SQL = """
SELECT City AS city, Country AS country, Latitude AS latitude, Longitude AS longitude,
       CAST(month(dt) AS INTEGER) AS month, count(*) AS readings, avg(AverageTemperature) AS normal
FROM city_temperatures
WHERE year(dt) BETWEEN 1961 AND 1990 AND AverageTemperature IS NOT NULL
GROUP BY ALL
"""

WEATHER_COUNTRY_VARIANTS_SQL = """
SELECT Country AS country, count(*) AS readings, Country = 'United States' AS kept
FROM city_temperatures WHERE lower(trim(Country)) = 'united states' GROUP BY Country
"""

ARRIVAL_MONTH_TEMPERATURE_SQL = """
WITH t AS (
  SELECT c.State_Code AS s, month(dt) AS m, count(*) AS readings, avg(AverageTemperature) AS mean_temperature
  FROM city_temperatures JOIN (SELECT DISTINCT City, State_Code FROM city_demographics) c USING (City)
  WHERE year(dt) BETWEEN 1990 AND 2013 AND Country = 'United States' AND AverageTemperature IS NOT NULL
  GROUP BY ALL),
a AS (
  SELECT i94addr AS s, month(DATE '1960-01-01' + CAST(round(arrdate) AS INTEGER)) AS m, count(*) AS arrivals
  FROM immigration_records WHERE i94addr IS NOT NULL AND arrdate IS NOT NULL GROUP BY ALL)
SELECT s AS destination_state, m AS month, arrivals, coalesce(readings, 0) AS readings, mean_temperature
FROM a LEFT JOIN t USING (s, m)
"""
