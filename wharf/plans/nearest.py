"""Climate of airports, from the nearest place with temperature readings.

City names are ambiguous, coordinates are not.  The nearest place is searched through a grid of
cubes around the points of the unit sphere, where neither the poles nor the date line are
special.  Every airport meets only places of its own and the neighbouring cubes; those without
one near enough go on to cubes twice as wide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.tables import AIRPORTS, TEMPERATURES, read_table
from wharf.workspace import fresh_workspace

RADIUS_KM = 6371.0
FIRST_YEAR, LAST_YEAR = 1990, 2013
SMALLEST_CELL = 1 / 64  # of the earth's radius, about 100 km
MILLIMETRES = 6  # decimals of a kilometre; distances that agree to these are equal


def degrees(text: Column | str) -> Column:
    """``40.50N`` or ``74.50W`` as degrees, south and west negative; NULL if it reads otherwise."""
    text = F.col(text) if isinstance(text, str) else text
    value = F.regexp_extract(text, r"^([0-9.]+)[NSEW]$", 1).try_cast("double")
    return F.when(F.right(text, F.lit(1)).isin("S", "W"), -value).otherwise(value)


def _cell(size: float) -> list[Column]:
    """The cube of the point at ``lat``, ``lon`` (in radians)."""
    axes = F.cos("lat") * F.cos("lon"), F.cos("lat") * F.sin("lon"), F.sin("lat")
    return [F.floor(axis / size).cast("int") for axis in axes]


def nearest_places(points: DataFrame, places: DataFrame, tie: list[str], smallest_cell: float = SMALLEST_CELL) -> DataFrame:
    """For every row of ``points`` the nearest of ``places``: its columns ``tie`` and ``distance_km``.

    Both have ``latitude`` and ``longitude`` in degrees; rows without them are left out.  Of
    equally near places the one with the smallest ``tie`` columns counts.  Without any places
    there is no result.
    """
    spark = points.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        at = fresh_workspace(spark, "nearest")
        rows.write.parquet(at)
        return spark.read.parquet(at)

    def in_radians(rows: DataFrame) -> DataFrame:
        return rows.where("latitude is not null and longitude is not null").withColumns(
            {"lat": F.radians("latitude"), "lon": F.radians("longitude")})

    columns = points.columns
    places = stored(in_radians(places).select("lat", "lon", F.struct(*tie).alias("place")))
    left = in_radians(points).withColumn("point", F.struct(*columns)).select("lat", "lon", "point")
    found, size = None, smallest_cell
    if places.isEmpty():
        left = left.limit(0)
    while True:
        x, y, z = _cell(size)
        around = F.array(*(F.struct((x + i).alias("x"), (y + j).alias("y"), (z + k).alias("z"))
                           for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)))
        near = places.select(F.struct(x.alias("x"), y.alias("y"), z.alias("z")).alias("cell"),
                             F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "place")
        half = F.pow(F.sin((F.col("lat") - F.col("lat2")) / 2), 2) + F.cos("lat") * F.cos("lat2") * F.pow(
            F.sin((F.col("lon") - F.col("lon2")) / 2), 2)
        distance = 2 * RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
        met = left.withColumn("cell", F.explode(around)).join(near, "cell", "left").groupBy("point", "lat", "lon").agg(
            F.min(F.when(F.col("place").isNotNull(), F.struct(
                F.round(distance, MILLIMETRES).alias("rounded"), "place", distance.alias("distance_km")))).alias("best"))
        met = stored(met)
        # What lies outside the cubes around is farther than the side of one.
        reach = 2 * RADIUS_KM * float(size / 2) * (1 - 1e-9)
        sure = F.coalesce(F.col("best.distance_km") <= reach, F.lit(False)) if size < 2 else F.lit(True)
        done = met.where(sure).select("point.*", "best.place.*", "best.distance_km")
        found = done if found is None else found.union(done)
        left = met.where(~sure).select("lat", "lon", "point")
        if size >= 2 or left.isEmpty():
            return found
        size *= 2


def airport_climate(
    spark: SparkSession, source_dir: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Mean temperature per airport and calendar month at the nearest place with readings.

    Readings of all cities at a place count, repeats included; months without one are left out.
    """
    readings = read_table(spark, source_dir, TEMPERATURES).where(
        (F.col("dt") >= F.make_date(F.lit(first_year), F.lit(1), F.lit(1)))
        & (F.col("dt") <= F.make_date(F.lit(last_year), F.lit(12), F.lit(31))) & F.col("AverageTemperature").isNotNull())
    monthly = readings.groupBy("Latitude", "Longitude", F.month("dt").alias("month")).agg(
        F.count("*").alias("readings"), F.avg("AverageTemperature").alias("mean_temperature"))
    at = fresh_workspace(spark, "airport_climate")
    monthly.write.parquet(at)
    monthly = spark.read.parquet(at).withColumnsRenamed({"Latitude": "lat_text", "Longitude": "lon_text"})
    places = monthly.select("lat_text", "lon_text").distinct().select(
        "lat_text", "lon_text", degrees("lat_text").alias("latitude"), degrees("lon_text").alias("longitude"))
    lon, lat = (F.trim(F.split_part("coordinates", F.lit(","), F.lit(i))).try_cast("double") for i in (1, 2))
    airports = read_table(spark, source_dir, AIRPORTS).select("ident", lat.alias("latitude"), lon.alias("longitude"))
    nearest = nearest_places(airports, places, ["lat_text", "lon_text"]).drop("latitude", "longitude")
    return nearest.join(monthly, ["lat_text", "lon_text"]).select(
        "ident", "month", F.col("lat_text").alias("latitude"), F.col("lon_text").alias("longitude"), "distance_km",
        "readings", "mean_temperature")


# ---------------------------------------------------------------- cross-check SQL (DuckDB): compares all pairs

AIRPORT_CLIMATE_SQL = """
WITH r AS (
  SELECT Latitude, Longitude, CAST(month(dt) AS INTEGER) AS month, count(*) AS readings,
         avg(AverageTemperature) AS mean_temperature
  FROM city_temperatures
  WHERE year(dt) BETWEEN 1990 AND 2013 AND AverageTemperature IS NOT NULL GROUP BY ALL),
l AS (
  SELECT DISTINCT Latitude, Longitude,
         radians(CAST(Latitude[:-2] AS DOUBLE) * CASE WHEN Latitude[-1] = 'S' THEN -1 ELSE 1 END) AS lat,
         radians(CAST(Longitude[:-2] AS DOUBLE) * CASE WHEN Longitude[-1] = 'W' THEN -1 ELSE 1 END) AS lon
  FROM r),
a AS (
  SELECT ident, radians(CAST(split_part(coordinates, ',', 2) AS DOUBLE)) AS lat,
         radians(CAST(split_part(coordinates, ',', 1) AS DOUBLE)) AS lon
  FROM airport_codes),
d AS (
  SELECT ident, Latitude, Longitude, 2 * 6371 * asin(sqrt(least(1,
         sin((a.lat - l.lat) / 2) ** 2 + cos(a.lat) * cos(l.lat) * sin((a.lon - l.lon) / 2) ** 2))) AS distance_km
  FROM a, l),
n AS (
  SELECT *, row_number() OVER (PARTITION BY ident ORDER BY round(distance_km, 6), Latitude, Longitude) AS place FROM d)
SELECT ident, month, Latitude AS latitude, Longitude AS longitude, distance_km, readings, mean_temperature
FROM n JOIN r USING (Latitude, Longitude) WHERE place = 1
"""
