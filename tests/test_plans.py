"""Physical-plan properties the jobs rely on at scale (checked on the small tables)."""

import contextlib
import io

from tests.support import data_dir
from wharf.catalog.layout import Layout
from wharf.plans import arrivals, climate, profile
from wharf.plans.staging import stage_temperatures
from wharf.plans.warehouse import build_weather, register_staged


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def tree(text: str) -> str:
    return text.split("\n\n")[0]


def test_enriched_fact_streams_through_broadcast_joins(spark):
    text = tree(plan(arrivals.arrivals_enriched(spark, data_dir("sf0.001"))))
    assert text.count("BroadcastHashJoin") == 3
    assert text.count("BroadcastExchange") == 3
    # Every shuffle sits under a broadcast (the lookup reductions), none on the fact.
    assert text.count("Exchange") == 6


def test_counts_read_only_the_columns_they_use(spark):
    text = plan(arrivals.arrivals_by_port(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<cicid:double,i94port:string>" in text


def test_period_filter_reaches_the_scan(spark):
    text = plan(climate.monthly_climate_normals(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(dt,1961-01-01)" in text and "LessThan(dt,1991-01-01)" in text


def test_country_filter_reaches_the_staged_table_scan(spark, tmp_path):
    layout = Layout(staging_dir=str(tmp_path / "staging"), warehouse_dir=str(tmp_path / "warehouse"))
    stage_temperatures(spark, data_dir("sf0.001"), layout)
    staged = register_staged(spark, "globallandtemperaturesbycity", layout)
    assert "EqualTo(Country,United States)" in plan(build_weather(staged))


def test_yearly_rollup_and_weather_share_one_shuffle(spark):
    text = tree(plan(climate.temperature_anomaly_by_year(spark, data_dir("sf0.001"))))
    # One exchange for both aggregations, one for the per-series window.
    assert text.count("Exchange") == 2


def test_winner_per_key_aggregates_partially_before_the_shuffle(spark):
    from wharf.plans import approximate, corrections
    from wharf.tables import IMMIGRATION, read_table

    source = data_dir("sf0.001")
    # A key holding a third of all rows still sends one partial row per task.
    assert "partial_min(" in plan(arrivals.busiest_day_per_port(spark, source))
    records = read_table(spark, source, IMMIGRATION)
    assert "partial_max(" in plan(corrections.merge_delivery(records, records))
    assert "partial_count(" in plan(approximate.approx_stay_quantiles_by_port(spark, source))
    assert "partial_approx_count_distinct(" in plan(approximate.approx_distinct_admissions_by_port(spark, source))


def test_known_date_filters_reach_the_scan(spark):
    source = data_dir("sf0.001")
    assert "PushedFilters: [IsNotNull(arrdate)]" in plan(arrivals.arrivals_by_weekday(spark, source))
    assert "IsNotNull(arrdate), IsNotNull(depdate)" in plan(arrivals.stay_length_by_visa(spark, source))


def test_label_pivot_is_one_aggregation(spark):
    from wharf.plans.staging import renamed_demographics
    from wharf.plans.warehouse import city_demo_rows
    from wharf.tables import DEMOGRAPHICS, read_table

    rows = city_demo_rows(renamed_demographics(read_table(spark, data_dir("sf0.001"), DEMOGRAPHICS)))
    text = tree(plan(rows))
    assert text.count("Exchange") == 1 and text.count("HashAggregate") == 2


def test_sorted_query_stays_sorted(spark):
    from wharf.plans.primitives import order_by_ordinal

    rows = order_by_ordinal(spark, data_dir("sf0.01")).collect()
    keys = [(r[1] or "", r[0] or "") for r in rows]
    assert len(set(keys)) > 10 and keys == sorted(keys)


def test_profile_counts_the_values_of_one_column_at_a_time(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (2, None), (2, "b")], "id long, name string").write.parquet(f"{tmp_path}/t")
    found = profile.profile_columns(spark.read.parquet(f"{tmp_path}/t"))
    read = [line for line in plan(found).splitlines() if line.startswith("ReadSchema")]
    assert sorted(read) == ["ReadSchema: struct<id:bigint>", "ReadSchema: struct<name:string>"]
    assert sorted(map(tuple, found.collect())) == [
        ("id", 3, 0, 2, 1.0, 2.0, None, None), ("name", 3, 1, 2, None, None, "a", "b")]
