"""Arrival analytics against DuckDB cross-check SQL on the small and the odd tables."""

import pytest

from tests.support import assert_same_rows, data_dir, duckdb_rows
from wharf.plans import arrivals as a

CASES = [
    (a.arrivals_by_country_month, a.ARRIVALS_BY_COUNTRY_MONTH_SQL),
    (a.arrivals_by_port, a.ARRIVALS_BY_PORT_SQL),
    (a.arrivals_by_state_visa, a.ARRIVALS_BY_STATE_VISA_SQL),
    (a.arrivals_by_weekday, a.ARRIVALS_BY_WEEKDAY_SQL),
    (a.arrivals_by_week, a.ARRIVALS_BY_WEEK_SQL),
    (a.top_ports_per_month, a.TOP_PORTS_PER_MONTH_SQL),
    (a.stay_length_by_visa, a.STAY_LENGTH_BY_VISA_SQL),
    (a.stay_length_histogram, a.STAY_LENGTH_HISTOGRAM_SQL),
    (a.age_bands_by_visa, a.AGE_BANDS_BY_VISA_SQL),
    (a.gender_mix_by_country, a.GENDER_MIX_BY_COUNTRY_SQL),
    (a.arrivals_rollup_port_month, a.ARRIVALS_ROLLUP_PORT_MONTH_SQL),
    (a.daily_arrivals_running_total, a.DAILY_ARRIVALS_RUNNING_TOTAL_SQL),
    (a.busiest_day_per_port, a.BUSIEST_DAY_PER_PORT_SQL),
    (a.arrivals_by_airline, a.ARRIVALS_BY_AIRLINE_SQL),
    (a.visa_mix_per_port, a.VISA_MIX_PER_PORT_SQL),
    (a.overstay_by_visa, a.OVERSTAY_BY_VISA_SQL),
    (a.arrivals_enriched, a.ARRIVALS_ENRICHED_SQL),
    (a.stay_length_by_country, a.STAY_LENGTH_BY_COUNTRY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, folder, query, sql):
    source = data_dir(folder)
    cols, rows = duckdb_rows(source, sql)
    assert_same_rows(query(spark, source), cols, rows)


def test_visa_shares_add_up(spark):
    df = a.visa_mix_per_port(spark, data_dir("odd"))
    sums = df.groupBy("port_id").sum("share").collect()
    assert all(abs(r[1] - 1.0) < 1e-9 for r in sums)


def test_gender_columns_partition_arrivals(spark):
    rows = a.gender_mix_by_country(spark, data_dir("odd")).collect()
    assert all(r.female + r.male + r.other + r.unknown == r.arrivals for r in rows)
