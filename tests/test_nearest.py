"""Nearest places on the sphere against comparing all pairs."""

import math
import random

import pytest

from tests.support import assert_same_rows, data_dir, duckdb_rows
from wharf.plans.nearest import AIRPORT_CLIMATE_SQL, airport_climate, nearest_places


@pytest.mark.parametrize("source", ["odd", "sf0.01"])
def test_airport_climate_equals_comparing_all_pairs(spark, source):
    assert_same_rows(airport_climate(spark, data_dir(source)), *duckdb_rows(data_dir(source), AIRPORT_CLIMATE_SQL), rel=1e-7)


def distance(a, b):
    (lat, lon), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    half = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, half)))


@pytest.mark.parametrize("count", [1, 3, 400])
def test_poles_date_line_and_ties(spark, count):
    rng = random.Random(count)
    places = [(90.0, 0.0), (0.0, 180.0), (0.0, -180.0)][:count]
    places += [(rng.randint(-9, 9) * 10.0, rng.randint(-18, 18) * 10.0) for _ in range(count - len(places))]
    points = [(90.0, 30.0), (-90.0, 0.0), (0.0, 179.9), (0.0, -179.9), (5.0, 5.0), (89.9, -120.0)]
    points += [(rng.randint(-90, 90) * 1.0, rng.randint(-180, 180) * 1.0) for _ in range(60)]
    found = nearest_places(
        spark.createDataFrame([(i, *p) for i, p in enumerate([*points, (None, 1.0)])], "id int, latitude double, longitude double"),
        spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "place int, latitude double, longitude double"), ["place"])
    got = {r.id: r.place for r in found.collect()}
    assert got == {i: min(range(count), key=lambda j: (round(distance(p, places[j]), 6), j)) for i, p in enumerate(points)}
