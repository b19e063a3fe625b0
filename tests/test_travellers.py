"""Traveller, airport and profile queries against DuckDB, on clean and odd tables."""

import duckdb
import pytest

from tests.support import assert_same_rows, data_dir, duckdb_rows
from wharf.plans import airports, climate, profile, travellers

CASES = [
    (travellers.returning_travellers, travellers.RETURNING_TRAVELLERS_SQL),
    (travellers.visitors_present_by_day, travellers.VISITORS_PRESENT_BY_DAY_SQL),
    (airports.port_airports, airports.PORT_AIRPORTS_SQL),
    (climate.arrival_month_temperature, climate.ARRIVAL_MONTH_TEMPERATURE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_duckdb_sql(spark, folder, query, sql):
    source = data_dir(folder)
    cols, rows = duckdb_rows(source, sql)
    assert rows
    assert_same_rows(query(spark, source), cols, rows, rel=1e-7)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_equals_one_query_per_column(spark, folder):
    source = data_dir(folder)
    expected = {}
    for table in (*profile.RAW_TABLES, profile.AIRPORT_ADDITIONS, profile.REENTRIES):
        rel = duckdb.sql(f"SELECT * FROM read_parquet('{source}/{table}.parquet')")
        for name, kind in zip(rel.columns, rel.types):
            number = str(kind) in ("DOUBLE", "BIGINT", "INTEGER")
            low, high = (f'{f}("{name}")::{"DOUBLE" if number else "VARCHAR"}' for f in ("min", "max"))
            rows, present, distinct, a, b = rel.aggregate(
                f'count(*), count("{name}"), count(DISTINCT "{name}"), {low}, {high}').fetchall()[0]
            expected[table, name] = (rows, rows - present, distinct, *((a, b, None, None) if number else (None, None, a, b)))
    got = profile.profile_raw_tables(spark, source).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == expected and len(got) == len(expected)
