"""The fact and six dimensions against DuckDB cross-check SQL, plus hand-made edge rows."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, data_dir, duckdb_rows
from wharf.catalog.tables import table_description
from wharf.plans import warehouse as wh

CASES = [
    (wh.f_immigration_data, wh.F_IMMIGRATION_DATA_SQL),
    (wh.d_country, wh.D_COUNTRY_SQL),
    (wh.d_port, wh.D_PORT_SQL),
    (wh.d_state, wh.D_STATE_SQL),
    (wh.d_time, wh.D_TIME_SQL),
    (wh.d_weather, wh.D_WEATHER_SQL),
    (wh.d_city_demo, wh.D_CITY_DEMO_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, layout, folder, query, sql):
    source = data_dir(folder)
    got = query(spark, source, layout)
    cols, rows = duckdb_rows(source, sql)
    assert_same_rows(got, cols, rows)
    name = query.__name__
    assert table_description(spark, layout.warehouse_table(name)) == wh.DESCRIPTIONS[name]


def test_fact_decodes_edge_rows(spark):
    # Made-up arrival rows: a half day, NULL dates, a fractional age.
    schema = "cicid double, i94res double, i94port string, arrdate double, i94mode double, " \
             "i94addr string, depdate double, i94bir double, i94visa double, gender string, " \
             "biryear double, visatype string"
    rows = [
        (1.0, 101.0, "AAA", 20545.0, 1.0, "NY", 20574.0, 34.0, 2.0, "F", 1982.0, "B2"),
        (4.0, 999.0, "ZZZ", 20454.0, 2.0, "NY", 20820.0, 20.5, 2.0, "F", 1995.0, "WT"),
        (5.0, 102.0, "BBB", 20546.5, 1.0, "IL", None, 7.0, 2.0, "M", 2009.0, "B2"),
        (6.0, 101.0, "AAA", None, None, None, None, None, None, None, None, None),
    ]
    fact = wh.build_fact(spark.createDataFrame(rows, schema)).orderBy("cicid").collect()
    assert fact[0]["arrival_date"] == dt.date(2016, 4, 1)
    assert fact[0]["departure_date"] == dt.date(2016, 4, 30)
    assert fact[0]["arrival_mode"] == "1" and fact[0]["visa_category"] == "2"
    assert fact[1]["arrival_date"] == dt.date(2016, 1, 1)
    assert fact[1]["age"] == Decimal("20.500000000")
    assert fact[2]["arrival_date"] == dt.date(2016, 4, 3)
    assert fact[3]["arrival_date"] is None and fact[3]["arrival_mode"] is None

    cal = wh.build_calendar(wh.build_fact(spark.createDataFrame(rows, schema))).collect()
    assert cal[0]["date"] is None and all(v is None for v in cal[0])
    weeks = {r["date"]: (r["dayofweek"], r["weekofyear"]) for r in cal[1:]}
    assert weeks[dt.date(2016, 1, 1)] == (6, 0)
    assert weeks[dt.date(2016, 4, 1)] == (6, 13)
    assert weeks[dt.date(2016, 4, 3)] == (1, 14)


def test_city_demo_pivot_edges(spark):
    # Made-up demographics rows: a repeated label, NULL attributes, an unmapped label.
    cols = ["City", "State", "MedianAge", "MalePopulation", "FemalePopulation", "ForeignBorn",
            "StateCode", "Race", "Count"]
    rows = [
        ("Alder", "New York", 35.5, 490, 510, 120, "NY", "White", 600),
        ("Alder", "New York", 35.5, 490, 510, 120, "NY", "White", 10),
        ("Alder", "New York", 35.5, 490, 510, 120, "NY", "Asian", 90),
        ("Alder", "Illinois", 41.0, None, None, None, "IL", "Asian", 30),
        ("Birch", "Illinois", 29.0, 100, 100, 20, "IL", "Other", 200),
    ]
    df = spark.createDataFrame(rows, cols)
    out = [r.asDict() for r in wh.build_city_demo(df).collect()]
    assert [r["city_name"] for r in out] == ["Alder", "Birch", "Alder"]
    assert out[0]["asian_population"] == 30 and out[0]["male_population"] is None
    assert out[1]["white_population"] is None and out[1]["foreign_born"] == Decimal(20)
    assert out[2]["white_population"] == 610 and out[2]["black_population"] is None
