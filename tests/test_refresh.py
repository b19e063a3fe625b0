"""Raw folder -> staging -> catalog -> warehouse, on small hand-made export files."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wharf.catalog.tables import (
    drop_table,
    ensure_database,
    replace_table_as,
    table_description,
    table_location,
    table_scan,
)
from wharf.catalog.versions import current_parts, read_parts
from wharf.plans import refresh
from wharf.plans.warehouse import DESCRIPTIONS, build_weather

# Made-up export files covering half days, NULL dates, repeated codes, quoted commas,
# 'NA' as a real state code, one city at two coordinates and unmapped race labels.
RAW = {
    "immigration_data_sample.csv": """cicid,i94res,i94port,arrdate,i94mode,i94addr,depdate,i94bir,i94visa,gender,biryear,visatype
1.0,101.0,AAA,20545.0,1.0,NY,20574.0,34.0,2.0,F,1982.0,B2
2.0,102.0,BBB,20547.0,3.0,IL,,61.0,1.0,M,1955.0,B1
3.0,101.0,AAA,20545.0,,,20546.0,,3.0,,,F1
4.0,999.0,ZZZ,20454.0,2.0,NY,20820.0,20.5,2.0,F,1995.0,WT
5.0,102.0,BBB,20546.5,1.0,IL,,7.0,2.0,M,2009.0,B2
6.0,101.0,AAA,,1.0,NY,,40.0,1.0,F,1976.0,B1
""",
    "uscountry.csv": "code,i94ctry\n101,Northland\n102,Southland\n102,Southland\n",
    "usport.csv": 'id,port\nAAA,"Alder, NY"\nBBB,"Birch, IL"\n',
    "usstate.csv": "code,state\nNY,New York\nIL,Illinois\nNA,Not available\n",
    "GlobalLandTemperaturesByCity.csv": """dt,AverageTemperature,City,Country,Latitude,Longitude
1743-11-01,,Alder,United States,40.50N,74.50W
2012-01-01,1.0,Alder,United States,40.50N,74.50W
2012-02-01,,Alder,United States,40.50N,74.50W
2012-07-01,24.0,Alder,United States,40.50N,74.50W
2012-07-01,30.0,Alder,United States,33.50N,97.50W
2012-07-01,18.0,Birch,Canada,45.50N,73.50W
2012-07-01,19.0,Cedar,united states,41.50N,87.50W
""",
    "us-cities-demographics.csv": """City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;Foreign-born;Average Household Size;State Code;Race;Count
Alder;New York;35.5;490;510;1000;40;120;2.5;NY;White;600
Alder;New York;35.5;490;510;1000;40;120;2.5;NY;White;10
Alder;New York;35.5;490;510;1000;40;120;2.5;NY;Black or African-American;200
Alder;New York;35.5;490;510;1000;40;120;2.5;NY;Asian;90
Alder;New York;35.5;490;510;1000;40;120;2.5;NY;Hispanic or Latino;150
Alder;New York;35.5;490;510;1000;40;120;2.5;NY;American Indian and Alaska Native;5
Alder;Illinois;41.0;;;300;;;;IL;Asian;30
Birch;Illinois;29.0;100;100;200;5;20;3.0;IL;Other;200
""",
    "airport-codes_csv.csv": "ident,type,name\nX1,small_airport,Alder Field\n",
}


def write_raw(folder, files=RAW):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    return str(folder)


@pytest.fixture()
def raw_dir(tmp_path):
    return write_raw(tmp_path / "raw")


def rows(spark, layout, table):
    return [r.asDict() for r in spark.table(layout.warehouse_table(table)).collect()]


def test_full_refresh_goldens(spark, layout, raw_dir):
    counts = {r.table_name: r.rows for r in refresh.build_warehouse(spark, raw_dir, layout).collect()}
    assert counts == {"f_immigration_data": 6, "d_country": 3, "d_port": 2, "d_state": 3,
                      "d_weather": 3, "d_city_demo": 3, "d_time": 4}
    fact = {r["cicid"]: r for r in rows(spark, layout, "f_immigration_data")}
    assert fact[5.0]["arrival_date"] == dt.date(2016, 4, 3)
    assert fact[4.0]["departure_date"] == dt.date(2017, 1, 1) and fact[4.0]["age"] == Decimal("20.5")
    assert fact[1.0]["arrival_mode"] == "1" and fact[6.0]["arrival_date"] is None
    assert sorted(r["country_id"] for r in rows(spark, layout, "d_country")) == ["101", "102", "102"]
    assert {r["port_name"] for r in rows(spark, layout, "d_port")} == {"Alder, NY", "Birch, IL"}
    assert "NA" in {r["state_id"] for r in rows(spark, layout, "d_state")}
    weather = {(r["year"], r["latitude"]): r["avg_temperature"] for r in rows(spark, layout, "d_weather")}
    assert weather == {(1743, "40.50N"): None, (2012, "40.50N"): 12.5, (2012, "33.50N"): 30.0}
    calendar = spark.table(layout.warehouse_table("d_time")).orderBy("date").collect()
    assert calendar[0]["date"] is None
    assert [(r["date"], r["weekofyear"]) for r in calendar[1:]] == [
        (dt.date(2016, 1, 1), 0), (dt.date(2016, 4, 1), 13), (dt.date(2016, 4, 3), 14)]
    demo = {(r["city_name"], r["state_name"]): r for r in rows(spark, layout, "d_city_demo")}
    assert demo[("Alder", "New York")]["white_population"] == 610
    assert demo[("Birch", "Illinois")]["white_population"] is None
    assert demo[("Alder", "Illinois")]["asian_population"] == 30
    assert refresh.warehouse_descriptions(spark, layout) == DESCRIPTIONS


def test_changed_input_reaches_calendar_in_same_run(spark, layout, tmp_path):
    raw = write_raw(tmp_path / "raw")
    refresh.build_warehouse(spark, raw, layout)
    changed = dict(RAW)
    changed["immigration_data_sample.csv"] = RAW["immigration_data_sample.csv"] + \
        "7.0,101.0,AAA,20600.0,1.0,NY,,30.0,2.0,F,1986.0,B2\n"
    write_raw(tmp_path / "raw", changed)
    counts = {r.table_name: r.rows for r in refresh.build_warehouse(spark, raw, layout).collect()}
    assert counts["f_immigration_data"] == 7 and counts["d_time"] == 5


class Stop(RuntimeError):
    pass


def test_restart_after_stop_matches_uninterrupted_run(spark, layout, raw_dir):
    first = sorted(refresh.build_warehouse(spark, raw_dir, layout).collect())

    def stop(step):
        if step == "build d_city_demo":
            raise Stop(step)

    with pytest.raises(Stop):
        refresh.build_warehouse(spark, raw_dir, layout, progress=stop)
    # While the run is stopped, every earlier table stays readable with its description.
    assert refresh.warehouse_descriptions(spark, layout) == DESCRIPTIONS
    assert spark.table(layout.warehouse_table("d_city_demo")).count() == 3
    again = sorted(refresh.build_warehouse(spark, raw_dir, layout).collect())
    assert first == again


def test_failed_replacement_keeps_old_table(spark, layout):
    table = layout.warehouse_table("d_port")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layout.warehouse_db} LOCATION '{layout.warehouse_dir}/_catalog'")
    replace_table_as(spark, spark.range(3), table, "first", layout.warehouse_dir)
    failing = spark.range(5).select(F.raise_error(F.lit("boom")).alias("id"))
    with pytest.raises(Exception):
        replace_table_as(spark, failing, table, "second", layout.warehouse_dir)
    assert spark.table(table).count() == 3 and table_description(spark, table) == "first"


def test_colliding_names_fail_before_writing(spark, layout, tmp_path):
    raw = write_raw(tmp_path / "raw")
    write_raw(tmp_path / "raw" / "sub", {"usstate.csv": RAW["usstate.csv"]})
    with pytest.raises(ValueError, match="usstate"):
        refresh.stage_folder(spark, raw, layout)
    assert not os.path.exists(layout.staging_dir)


def test_registration_replaces_stale_definitions(spark, layout, raw_dir):
    refresh.stage_folder(spark, raw_dir, layout)
    first = {r.table_name: r.rows for r in refresh.register_staged_tables(spark, layout).collect()}
    assert first["uscountry"] == 3 and first["globallandtemperaturesbycity"] == 5
    write_raw(raw_dir, {"uscountry.csv": "code,i94ctry,extra\n101,Northland,x\n"})
    refresh.stage_folder(spark, raw_dir, layout)
    second = {r.table_name: (r.rows, r.columns) for r in refresh.register_staged_tables(spark, layout).collect()}
    assert second["uscountry"] == (1, 3)


def test_removed_file_fails_only_the_tables_that_need_it(spark, layout, raw_dir):
    refresh.build_warehouse(spark, raw_dir, layout)
    less = {name: text for name, text in RAW.items() if name != "usport.csv"}
    raw = write_raw(f"{raw_dir}-less", less | {"usstate.csv": "code,state\nNY,New York\n"})
    with pytest.raises(FileNotFoundError, match="usport"):
        refresh.build_warehouse(spark, raw, layout)
    assert spark.table(layout.warehouse_table("d_port")).count() == 2
    assert spark.table(layout.warehouse_table("d_state")).count() == 1


def test_failed_staging_keeps_the_datasets_of_the_run_before(spark, layout, raw_dir, monkeypatch):
    refresh.stage_folder(spark, raw_dir, layout)
    before = current_parts(spark, layout.staging_dir)
    write_raw(raw_dir, {"usport.csv": "id,port\nCCC,Cedar\n"})
    stage = refresh.stage_raw_file

    def failing(spark, path, dataset, schema=None):
        if dataset == "usstate":
            raise Stop(dataset)
        return stage(spark, path, dataset, schema)

    monkeypatch.setattr(refresh, "stage_raw_file", failing)
    with pytest.raises(Stop):
        refresh.stage_folder(spark, raw_dir, layout)
    assert current_parts(spark, layout.staging_dir) == before


@pytest.mark.parametrize("stopped_before", range(1, 6))
def test_stop_while_a_table_changes_its_columns(spark, layout, monkeypatch, stopped_before):
    from wharf.catalog import tables

    ensure_database(spark, layout.warehouse_db, f"{layout.warehouse_dir}/_catalog")
    name = layout.warehouse_table("changing")
    drop_table(spark, name)
    replace_table_as(spark, spark.range(3), name, "old", layout.warehouse_dir)
    steps = []

    class Stopping:
        """A session that stops before one of the statements that change the catalog."""

        def __getattr__(self, attribute):
            return getattr(spark, attribute)

        def sql(self, text):
            if text.startswith(("CREATE", "ALTER", "DROP")):
                steps.append(text)
                if len(steps) == stopped_before + 2:  # two statements tidy up before the change
                    raise Stop(text)
            return spark.sql(text)

    try:
        tables.replace_table_as(Stopping(), spark.range(5).selectExpr("cast(id as string) id"), name, "new", layout.warehouse_dir)
    except Stop:
        pass
    found = table_scan(spark, name)
    assert (found.count(), table_description(spark, name)) == ((5, "new") if found.dtypes[0][1] == "string" else (3, "old"))
    replace_table_as(spark, spark.range(7).selectExpr("cast(id as double) id"), name, "newer", layout.warehouse_dir)
    assert spark.table(name).count() == 7 and table_description(spark, name) == "newer"
    assert [t.name for t in spark.catalog.listTables(layout.warehouse_db) if "changing" in t.name] == ["changing"]


def test_only_changed_files_are_staged_and_built_again(spark, layout, raw_dir):
    def locations():
        return {t: table_location(spark, layout.warehouse_table(t)) for t in DESCRIPTIONS}

    def run():
        return {r.table_name for r in refresh.refresh_changed_files(spark, raw_dir, layout).collect() if r.rebuilt}

    refresh.build_warehouse(spark, raw_dir, layout)
    before = locations()
    assert run() == set() and locations() == before
    header, *lines = RAW["immigration_data_sample.csv"].splitlines()
    write_raw(raw_dir, {"immigration_data_sample.csv": "\n".join([header, *lines[:3]]) + "\n"})
    # A stop after staging is made up for by the next run.
    with pytest.raises(Stop):
        refresh.refresh_changed_files(spark, raw_dir, layout, progress=stop_at("build f_immigration_data"))
    assert run() == {"f_immigration_data", "d_time"}
    after = locations()
    assert {t for t in before if before[t] != after[t]} == {"f_immigration_data", "d_time"}
    assert spark.table(layout.warehouse_table("d_time")).count() == 2
    assert run() == set() and locations() == after


def stop_at(name):
    def progress(step):
        if step == name:
            raise Stop(step)

    return progress


def test_weather_by_stored_sql_equals_builder(spark, layout):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    by_sql = refresh.weather_by_sql(spark, source, layout)
    staged = spark.table(layout.staged_table("globallandtemperaturesbycity"))
    assert by_sql.exceptAll(build_weather(staged)).count() == 0
    assert by_sql.count() == build_weather(staged).count()
    assert table_description(spark, layout.warehouse_table("d_weather")) == "Dimension table WEATHER"


def test_full_refresh_from_odd_export_equals_direct_builds(spark, layout, tmp_path):
    from wharf.plans import warehouse as wh
    from wharf.plans.staging import renamed_demographics, yearly_temperatures
    from wharf.tables import read_table
    from tests.support import write_csv_export

    source = data_dir_of("odd")
    raw = write_csv_export(spark, source, str(tmp_path / "export"))
    refresh.build_warehouse(spark, raw, layout)
    direct = {
        "f_immigration_data": wh.build_fact(read_table(spark, source, "immigration_records")),
        "d_country": wh.build_country(read_table(spark, source, "country_codes")),
        "d_port": wh.build_port(read_table(spark, source, "port_codes")),
        "d_state": wh.build_state(read_table(spark, source, "state_codes")),
        "d_weather": wh.build_weather(yearly_temperatures(read_table(spark, source, "city_temperatures"))),
        "d_city_demo": wh.build_city_demo(renamed_demographics(read_table(spark, source, "city_demographics"))),
    }
    direct["d_time"] = wh.build_calendar(direct["f_immigration_data"])
    for name, expected in direct.items():
        stored = spark.table(layout.warehouse_table(name))
        assert stored.columns == expected.columns, name
        assert stored.count() == expected.count(), name
        assert stored.exceptAll(expected).count() == 0, name


def data_dir_of(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_declared_schema_skips_inference(spark, layout, raw_dir):
    refresh.stage_folder(spark, raw_dir, layout, schemas={"uscountry": "code string, i94ctry string"})
    datasets = current_parts(spark, layout.staging_dir)
    staged = read_parts(spark, datasets["uscountry"])
    assert staged.schema.simpleString() == "struct<code:string,i94ctry:string>"
    inferred = read_parts(spark, datasets["usstate"])
    assert inferred.count() == 3


def test_failure_in_one_concurrent_build_is_raised(spark, layout, raw_dir):
    refresh.build_warehouse(spark, raw_dir, layout)
    before = {t: spark.table(layout.warehouse_table(t)).count() for t in DESCRIPTIONS}

    def fail_port(step):
        if step == "build d_port":
            raise Stop(step)

    with pytest.raises(Stop):
        refresh.build_warehouse(spark, raw_dir, layout, progress=fail_port)
    after = {t: spark.table(layout.warehouse_table(t)).count() for t in DESCRIPTIONS}
    assert after == before
    assert refresh.warehouse_descriptions(spark, layout) == DESCRIPTIONS


def test_file_names_with_pattern_characters_are_staged(spark, layout, tmp_path):
    # Made-up exports: one named like a pattern, one hidden although it looks like a partition.
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a[1].csv").write_text("x,y\n1,2\n3,4\n")
    (tmp_path / "raw" / "_x=1.csv").write_text("x,y\n1,2\n")
    staged = refresh.stage_folder(spark, str(tmp_path / "raw"), layout).collect()
    assert [tuple(r) for r in staged] == [("a[1]", 2)]
    assert "_x=1" not in [r.dataset for r in refresh.raw_file_manifest(spark, str(tmp_path / "raw")).collect()]


def test_partitioned_staging_replaces_the_whole_dataset(spark, tmp_path):
    from wharf.sources.parquet import write_parquet_partitioned

    path = str(tmp_path / "by_month")
    # Made-up monthly rows: twelve months first, then a single month.
    full = spark.createDataFrame([(2016.0, float(m), m) for m in range(1, 13)], "i94yr double, i94mon double, v int")
    write_parquet_partitioned(full, path, ["i94yr", "i94mon"])
    write_parquet_partitioned(full.where("i94mon = 1"), path, ["i94yr", "i94mon"])
    back = spark.read.parquet(path)
    assert back.count() == 1 and back.first().i94mon == 1.0


def test_checked_refresh_passes_and_reports_every_invariant(spark, layout, raw_dir):
    steps = []
    refresh.build_warehouse(spark, raw_dir, layout, progress=steps.append, check=True)
    assert steps[-1] == "check"
    rows = {r.name: (r.expected, r.actual, r.ok) for r in refresh.reconcile_stored(spark, layout).collect()}
    assert rows == {"fact_rows": (6, 6, True), "calendar_rows": (4, 4, True),
                    "weather_rows": (3, 3, True), "label_total": (1085, 1085, True)}


def test_checked_refresh_fails_on_a_broken_table(spark, layout, raw_dir):
    refresh.build_warehouse(spark, raw_dir, layout)
    # Simulate a damaged calendar: store it again without its NULL-date row.
    broken = spark.table(layout.warehouse_table("d_time")).where("date IS NOT NULL")
    from wharf.plans.warehouse import store

    store(spark, broken, "d_time", layout)
    bad = [r.name for r in refresh.reconcile_stored(spark, layout).collect() if not r.ok]
    assert bad == ["calendar_rows"]


def test_refresh_with_declared_export_schemas_builds_the_same_warehouse(spark, tmp_path):
    from tests.support import write_csv_export
    from wharf.catalog.layout import Layout

    raw = write_csv_export(spark, data_dir_of("odd"), str(tmp_path / "export"))
    inferred = Layout(staging_dir=str(tmp_path / "s1"), warehouse_dir=str(tmp_path / "w1"),
                      staging_db="inferred_staging", warehouse_db="inferred_dwh")
    declared = Layout(staging_dir=str(tmp_path / "s2"), warehouse_dir=str(tmp_path / "w2"),
                      staging_db="declared_staging", warehouse_db="declared_dwh")
    refresh.build_warehouse(spark, raw, inferred)
    refresh.build_warehouse(spark, raw, declared, schemas=refresh.EXPORT_SCHEMAS, check=True)
    for table in DESCRIPTIONS:
        a = spark.table(inferred.warehouse_table(table))
        b = spark.table(declared.warehouse_table(table))
        assert a.schema == b.schema, table
        assert a.count() == b.count() and a.exceptAll(b).count() == 0, table
    staged = spark.table(declared.staged_table("immigration_data_sample"))
    assert dict(staged.dtypes)["dtadfile"] == "string"
