"""City demographics analytics, alone and against arrivals and temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.functions.labels import RACE_COLUMNS
from wharf.plans.staging import renamed_demographics, yearly_temperatures
from wharf.plans.warehouse import city_demo_rows, weather_rows
from wharf.tables import DEMOGRAPHICS, IMMIGRATION, STATES, TEMPERATURES, read_table

LABEL_COLUMNS = [column for _, column in RACE_COLUMNS]


def _city_demo(spark: SparkSession, source_dir: str) -> DataFrame:
    return city_demo_rows(renamed_demographics(read_table(spark, source_dir, DEMOGRAPHICS)))


def state_population_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """State totals of the city demographics dimension."""
    sums = [F.sum(c).alias(c) for c in ["male_population", "female_population", "foreign_born", *LABEL_COLUMNS]]
    return _city_demo(spark, source_dir).groupBy("state_id", "state_name").agg(
        F.count(F.lit(1)).alias("cities"), *sums
    )


def race_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population per state and mapped race label, and the label's share of the five."""
    labels = [label for label, _ in RACE_COLUMNS]
    rows = read_table(spark, source_dir, DEMOGRAPHICS).where(
        F.col("State_Code").isNotNull() & F.col("Race").isin(labels)
    )
    pops = rows.groupBy(F.col("State_Code").alias("state_id"), F.col("Race").alias("label")).agg(
        F.sum("Count").alias("population")
    )
    total = F.sum("population").over(Window.partitionBy("state_id"))
    return pops.withColumn("share", F.when(total != 0, F.col("population") / total))


def arrivals_per_foreign_born(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals declaring each state against the foreign-born residents of its cities."""
    states = read_table(spark, source_dir, STATES).select(F.col("code").alias("state_id")).distinct()
    arrivals = (
        read_table(spark, source_dir, IMMIGRATION)
        .where(F.col("i94addr").isNotNull())
        .groupBy(F.col("i94addr").alias("state_id"))
        .agg(F.count(F.lit(1)).alias("_arrivals"))
    )
    born = _city_demo(spark, source_dir).groupBy("state_id").agg(F.sum("foreign_born").alias("foreign_born"))
    joined = states.join(arrivals, "state_id", "left").join(born, "state_id", "left")
    fb = F.col("foreign_born")
    arr = F.coalesce(F.col("_arrivals"), F.lit(0))
    return joined.select(
        "state_id",
        arr.alias("arrivals"),
        "foreign_born",
        F.when(fb != 0, F.lit(1000.0) * arr / fb.cast("double")).alias("per_thousand"),
    )


# Years of the recent climate used by the city climate profile.
PROFILE_YEARS = (1990, 2013)


def city_climate_profile(
    spark: SparkSession, source_dir: str, years: tuple[int, int] = PROFILE_YEARS
) -> DataFrame:
    """Demographics dimension rows with the recent mean temperature of same-named series.

    Weather rows are reduced to one row per city name before the join, so a city name
    shared by several states or coordinates never multiplies rows.
    """
    first, last = years
    weather = weather_rows(yearly_temperatures(read_table(spark, source_dir, TEMPERATURES)))
    # Two plain aggregations instead of a distinct count: series first, then cities.
    per_series = (
        weather.where(F.col("year").between(first, last))
        .groupBy("city", "latitude", "longitude")
        .agg(F.sum("avg_temperature").alias("_sum"), F.count("avg_temperature").alias("_n"))
    )
    per_city = per_series.groupBy("city").agg(
        F.count(F.lit(1)).alias("series"),
        (F.sum("_sum") / F.sum("_n")).alias("mean_temperature"),
    )
    demo = _city_demo(spark, source_dir)
    return demo.join(per_city, demo["city_name"] == per_city["city"], "inner").select(
        "city_name", "state_name", "state_id", "median_age", "series", "mean_temperature"
    )


CITY_ATTRIBUTES = ["State_Code", "Median_Age", "Male_Population", "Female_Population", "Foreign_born"]


def city_demo_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cities whose repeated attributes differ between race rows (NULL is a value)."""
    combos = read_table(spark, source_dir, DEMOGRAPHICS).select("City", "State", *CITY_ATTRIBUTES).distinct()
    return (
        combos.groupBy(F.col("City").alias("city"), F.col("State").alias("state"))
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
    )


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

_CITY_DEMO = """
demo AS (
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
  FROM city_demographics GROUP BY 1, 2, 3, 4, 5, 6, 7)
"""

STATE_POPULATION_ROLLUP_SQL = f"""
WITH {_CITY_DEMO}
SELECT state_id, state_name, count(*) AS cities,
       CAST(sum(male_population) AS DECIMAL(38, 9)) AS male_population,
       CAST(sum(female_population) AS DECIMAL(38, 9)) AS female_population,
       CAST(sum(foreign_born) AS DECIMAL(38, 9)) AS foreign_born,
       CAST(sum(white_population) AS BIGINT) AS white_population,
       CAST(sum(black_population) AS BIGINT) AS black_population,
       CAST(sum(asian_population) AS BIGINT) AS asian_population,
       CAST(sum(latino_population) AS BIGINT) AS latino_population,
       CAST(sum(native_population) AS BIGINT) AS native_population
FROM demo GROUP BY state_id, state_name
"""

RACE_SHARE_BY_STATE_SQL = """
WITH p AS (
  SELECT State_Code AS state_id, Race AS label, CAST(sum(Count) AS BIGINT) AS population
  FROM city_demographics
  WHERE State_Code IS NOT NULL AND Race IN ('White', 'Black or African-American', 'Asian',
        'Hispanic or Latino', 'American Indian and Alaska Native')
  GROUP BY ALL)
SELECT state_id, label, population,
       CASE WHEN sum(population) OVER (PARTITION BY state_id) <> 0
            THEN population / sum(population) OVER (PARTITION BY state_id) END AS share
FROM p
"""

ARRIVALS_PER_FOREIGN_BORN_SQL = f"""
WITH {_CITY_DEMO},
s AS (SELECT DISTINCT code AS state_id FROM state_codes),
a AS (SELECT i94addr AS state_id, count(*) AS arrivals FROM immigration_records
      WHERE i94addr IS NOT NULL GROUP BY ALL),
b AS (SELECT state_id, CAST(sum(foreign_born) AS DECIMAL(38, 9)) AS foreign_born FROM demo GROUP BY ALL)
SELECT s.state_id, coalesce(a.arrivals, 0) AS arrivals, b.foreign_born,
       CASE WHEN b.foreign_born <> 0
            THEN 1000.0 * coalesce(a.arrivals, 0) / CAST(b.foreign_born AS DOUBLE) END AS per_thousand
FROM s LEFT JOIN a ON s.state_id = a.state_id LEFT JOIN b ON s.state_id = b.state_id
"""

CITY_CLIMATE_PROFILE_SQL = f"""
WITH {_CITY_DEMO},
yearly AS (
  SELECT CAST(year(dt) AS INTEGER) AS year, City, Country, Latitude, Longitude,
         avg(AverageTemperature) AS AverageTemperature
  FROM city_temperatures GROUP BY ALL),
w AS (SELECT year, City AS city, Latitude AS latitude, Longitude AS longitude,
             avg(AverageTemperature) AS avg_temperature
      FROM yearly WHERE Country = 'United States' GROUP BY year, City, Country, Latitude, Longitude),
c AS (SELECT city, count(DISTINCT (latitude, longitude)) AS series, avg(avg_temperature) AS mean_temperature
      FROM w WHERE year BETWEEN 1990 AND 2013 GROUP BY city)
SELECT demo.city_name, demo.state_name, demo.state_id, demo.median_age, c.series, c.mean_temperature
FROM demo JOIN c ON demo.city_name = c.city
"""

CITY_DEMO_ATTRIBUTE_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT City, State, State_Code, Median_Age, Male_Population, Female_Population,
                           Foreign_born FROM city_demographics)
SELECT City AS city, State AS state, count(*) AS variants FROM d GROUP BY ALL HAVING count(*) > 1
"""
