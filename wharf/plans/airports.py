"""Ports of entry and the airports of their towns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.tables import AIRPORT_ADDITIONS, AIRPORTS, PORTS, read_table

# Region codes of the home country are this prefix and the state code.
HOME_REGION = "QU-"


def port_airports(spark: SparkSession, source_dir: str, home_region: str = HOME_REGION) -> DataFrame:
    """Every pair of a port of entry and an airport in the same town and state.

    Port names read ``CITY, ST``, split at the last comma; names without one match nothing.
    Case and outer blanks do not matter, accents do.
    """
    airports = read_table(spark, source_dir, AIRPORTS).unionByName(read_table(spark, source_dir, AIRPORT_ADDITIONS))
    city, state = (F.lower(F.trim(F.regexp_extract("port", r"(?s)^(.*),([^,]*)$", i))) for i in (1, 2))
    ports = read_table(spark, source_dir, PORTS).where(F.col("port").contains(",")).select(
        F.col("id").alias("port_id"), F.col("port").alias("port_name"),
        city.alias("town"), F.concat(F.lit(home_region.lower()), state).alias("region"))
    places = airports.select(
        "ident", F.col("name").alias("airport_name"), "type", "iata_code",
        F.lower(F.trim("municipality")).alias("town"), F.lower("iso_region").alias("region"))
    return ports.join(places, ["town", "region"]).select(
        "port_id", "port_name", "ident", "airport_name", "type", "iata_code")


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

PORT_AIRPORTS_SQL = """
SELECT p.id AS port_id, p.port AS port_name, a.ident, a.name AS airport_name, a.type, a.iata_code
FROM port_codes p
JOIN (SELECT * FROM airport_codes UNION ALL BY NAME SELECT * FROM airport_additions) a
  ON lower(trim(a.municipality)) = lower(trim(array_to_string(string_split(p.port, ',')[:-2], ',')))
 AND lower(a.iso_region) = 'qu-' || lower(trim(string_split(p.port, ',')[-1]))
WHERE contains(p.port, ',')
"""
