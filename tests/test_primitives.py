"""Building-block queries, staging and report queries against DuckDB cross-check SQL."""

import pytest

from tests.support import assert_same_rows, data_dir, duckdb_rows
from wharf.plans import primitives as p, refresh, staging, warehouse

CASES = [
    (p.project_alias, warehouse.F_IMMIGRATION_DATA_SQL),
    (p.derive_column, p.DERIVE_COLUMN_SQL),
    (p.year_of_reading, p.YEAR_OF_READING_SQL),
    (p.rename_columns, staging.STAGE_DEMOGRAPHICS_SQL),
    (p.derived_table, p.DISTINCT_ARRIVAL_DATES_SQL),
    (p.filter_equals, p.FILTER_EQUALS_SQL),
    (p.case_recode, p.CASE_RECODE_SQL),
    (p.group_avg, staging.STAGE_TEMPERATURES_SQL),
    (p.group_avg_ordinal, staging.STAGE_TEMPERATURES_SQL),
    (p.distinct_arrival_dates, p.DISTINCT_ARRIVAL_DATES_SQL),
    (p.pivot_sum, warehouse.D_CITY_DEMO_SQL),
    (p.order_by_ordinal, p.ORDER_BY_ORDINAL_SQL),
    (p.epoch_days, p.EPOCH_DAYS_SQL),
    (p.cast_int, p.CAST_INT_SQL),
    (p.cast_string, p.CAST_STRING_SQL),
    (p.cast_numeric, p.CAST_NUMERIC_SQL),
    (p.extract_date_parts, p.EXTRACT_DATE_PARTS_SQL),
    (p.extract_dayofweek, p.EXTRACT_DAYOFWEEK_SQL),
    (p.extract_week, p.EXTRACT_WEEK_SQL),
    (p.table_scan, p.TABLE_SCAN_SQL),
    (refresh.register_source_tables, refresh.REGISTER_SOURCE_TABLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, folder, query, sql):
    source = data_dir(folder)
    cols, rows = duckdb_rows(source, sql)
    assert_same_rows(query(spark, source), cols, rows)
