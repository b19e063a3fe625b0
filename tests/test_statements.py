"""Sets of stored SQL statements: any order, failures, and the same tables as the builders."""

import random
from graphlib import CycleError

import pytest

from tests.support import assert_same_rows, data_dir, duckdb_rows
from wharf.catalog.statements import Statement, StatementSetError, run_statements, table_parameters
from wharf.catalog.tables import ensure_database, table_description
from wharf.plans import arrivals, statements, warehouse

TABLES_SQL = {
    "f_immigration_data": warehouse.F_IMMIGRATION_DATA_SQL, "d_country": warehouse.D_COUNTRY_SQL,
    "d_port": warehouse.D_PORT_SQL, "d_state": warehouse.D_STATE_SQL, "d_time": warehouse.D_TIME_SQL,
    "d_weather": warehouse.D_WEATHER_SQL, "d_city_demo": warehouse.D_CITY_DEMO_SQL,
    "arrivals_enriched": arrivals.ARRIVALS_ENRICHED_SQL,
}


@pytest.mark.parametrize("source", ["odd", "sf0.001"])
def test_statements_fill_the_tables_of_the_builders_in_any_order(spark, layout, source):
    shuffled = random.Random(source).sample(statements.WAREHOUSE_STATEMENTS, 8)
    report = statements.run_statement_set(spark, data_dir(source), layout, shuffled)
    assert_same_rows(report, *duckdb_rows(data_dir(source), statements.RUN_STATEMENT_SET_SQL))
    for table, sql in TABLES_SQL.items():
        assert_same_rows(spark.table(layout.warehouse_table(table)), *duckdb_rows(data_dir(source), sql))
    assert table_description(spark, layout.warehouse_table("d_time")) == "Dimension table TIME"


def test_a_failed_statement_stops_only_what_reads_its_table(spark, layout):
    ensure_database(spark, layout.warehouse_db, f"{layout.warehouse_dir}/_catalog")

    def run(query):
        chain = [Statement("last", "SELECT n + 1 AS n FROM IDENTIFIER(:set_middle)", "set_last", "c"),
                 Statement("middle", "SELECT n + 1 AS n FROM IDENTIFIER(:set_first)", "set_middle", "b"),
                 Statement("first", query, "set_first", "a"), Statement("other", f"SELECT {len(query)} AS n", "set_other", "d")]
        return run_statements(spark, chain, {}, layout.warehouse_db, layout.warehouse_dir)

    def values():
        return [spark.table(layout.warehouse_table(f"set_{t}")).first().n for t in ("first", "middle", "last", "other")]

    run("SELECT 1 AS n")
    assert values() == [1, 2, 3, 13]
    with pytest.raises(StatementSetError, match="first: .*boom") as error:
        run("SELECT CAST(raise_error('boom') AS INT) AS n")
    assert list(error.value.failed) == ["first"] and error.value.skipped == ["last", "middle"]
    assert values() == [1, 2, 3, 44]


def test_statements_in_a_circle_do_not_run(spark):
    circle = [Statement("a", "SELECT * FROM IDENTIFIER(:y)", "x", ""), Statement("b", "SELECT * FROM IDENTIFIER(:x)", "y", "")]
    with pytest.raises(CycleError):
        run_statements(spark, circle, {}, "nowhere", "nowhere")


def test_parameters_in_text_and_comments_are_no_tables(spark):
    query = "SELECT 'IDENTIFIER(:a)' FROM IDENTIFIER(:b) WHERE x IN (SELECT y FROM IDENTIFIER(:c)) -- IDENTIFIER(:d)"
    assert table_parameters(spark, query) == {"b", "c"}
