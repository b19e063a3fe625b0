"""The full refresh: raw CSV folder -> staged Parquet -> catalog -> warehouse.

``build_warehouse`` runs every step in one Spark application: stage each raw file,
register each staged dataset as an external table, then build the fact and the six
dimensions, the calendar last and from the fact stored in the same run.

Restarting after a stop or failure is safe by construction: staged datasets and warehouse
tables are written to new folders, which come into use only once they are complete.  A
rerun therefore ends with the same warehouse as an uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from graphlib import TopologicalSorter
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wharf.catalog.layout import Layout, default_layout
from wharf.catalog.sql import sql_transform
from wharf.catalog.tables import (
    complete_swap,
    drop_table,
    ensure_database,
    register_external_table,
    register_parts,
    replace_table_as,
    table_description,
    table_location,
    table_property,
)
from wharf.catalog.versions import Part, current_parts, new_folder, publish
from wharf.plans.quality import reconcile
from wharf.plans.staging import (
    DEMOGRAPHICS_DATASET,
    TEMPERATURE_DATASET,
    renamed_demographics,
    stage_temperatures,
    yearly_temperatures,
)
from wharf.plans.warehouse import (
    BUILT_FROM,
    DESCRIPTIONS,
    WAREHOUSE_TABLES,
    build_calendar,
    build_city_demo,
    build_country,
    build_fact,
    build_port,
    build_state,
    build_weather,
    register_staged,
    store,
)
from wharf.sources.csv import read_csv, sampled_schema
from wharf.sources.manifest import literal_path, raw_file_manifest
from wharf.sources.parquet import write_parquet
from wharf.tables import (
    AIRPORT_SCHEMA,
    COUNTRY_SCHEMA,
    DEMOGRAPHICS_SCHEMA,
    IMMIGRATION,
    IMMIGRATION_SCHEMA,
    PORT_SCHEMA,
    RAW_TABLES,
    STATE_SCHEMA,
    TEMPERATURE_SCHEMA,
    read_table,
)
from wharf.workspace import fresh_workspace

# Staged dataset names of the raw export files (file name without '.csv', '-' -> '_',
# lower case) that the warehouse reads.
ARRIVALS_DATASET = "immigration_data_sample"
COUNTRY_DATASET = "uscountry"
PORT_DATASET = "usport"
STATE_DATASET = "usstate"

# Separator of each raw file; files not listed use ','.
SEPARATORS = {DEMOGRAPHICS_DATASET: ";"}

Progress = Callable[[str], None]
T = TypeVar("T")

# Declared schemas of the export files by dataset name, for refreshes that should not
# pay a type-inference pass over every file (pass as ``schemas=EXPORT_SCHEMAS``).
EXPORT_SCHEMAS = {
    ARRIVALS_DATASET: IMMIGRATION_SCHEMA,
    COUNTRY_DATASET: COUNTRY_SCHEMA,
    PORT_DATASET: PORT_SCHEMA,
    STATE_DATASET: STATE_SCHEMA,
    TEMPERATURE_DATASET: TEMPERATURE_SCHEMA,
    DEMOGRAPHICS_DATASET: DEMOGRAPHICS_SCHEMA,
    "airport_codes_csv": AIRPORT_SCHEMA,
}

# About so many lines of a raw file give its column types at first, if it has ten times as many.
SAMPLED_LINES = 100_000

# Independent Spark jobs (one per staged file, one per table) submitted at the same time.
CONCURRENT_JOBS = 4


def _noop(step: str) -> None:
    return None


def concurrently(jobs: list[Callable[[], T]], workers: int = CONCURRENT_JOBS) -> list[T]:
    """Run independent driver-side job submissions in a small thread pool.

    Each callable submits its own Spark jobs; running several at once keeps the
    cluster busy when single jobs are small.  Results keep the order of ``jobs``; the
    first failure is raised after the others have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(jobs)))) as pool:
        futures = [pool.submit(job) for job in jobs]
        wait(futures)
    return [f.result() for f in futures]


# ---------------------------------------------------------------- staging


Schemas = Mapping[str, StructType | str]


def stage_raw_file(
    spark: SparkSession, path: str, dataset: str, schema: StructType | str | None = None, **options: str
) -> DataFrame:
    """The staged rows of one raw file: temperatures and demographics get their own
    staging, every other file passes through.

    Types are inferred from the text unless a ``schema`` is given; inference parses the
    whole file once more.
    """
    rows = read_csv(spark, path, sep=SEPARATORS.get(dataset, ","), schema=schema, **options)
    if dataset == TEMPERATURE_DATASET:
        return yearly_temperatures(rows)
    if dataset == DEMOGRAPHICS_DATASET:
        return renamed_demographics(rows)
    return rows


def content_print(spark: SparkSession, path: str) -> str:
    """A fingerprint of a text file's lines, whatever their order; the file is read once, in splits.

    It starts with the number of lines.
    """
    line = F.xxhash64("value")
    row = spark.read.text(literal_path(path)).agg(
        F.count("*"), F.sum(line.cast("decimal(38,0)")), F.bit_xor(line)).first()
    return ":".join(map(str, row))


def write_staged(
    spark: SparkSession, path: str, dataset: str, folder: str, lines: int, schema: StructType | str | None = None
) -> None:
    """Write the staged rows of one raw file of ``lines`` lines to ``folder``.

    The types of a large file are taken from a sample and checked against every line while the
    file is staged.  Only if a line does not fit are they inferred from the whole file.
    """
    if schema is None and lines >= 10 * SAMPLED_LINES:
        likely = sampled_schema(spark, path, SEPARATORS.get(dataset, ","), SAMPLED_LINES / lines)
        if likely is not None:
            try:
                return write_parquet(stage_raw_file(spark, path, dataset, likely, mode="FAILFAST"), folder)
            except Exception as error:
                if "MALFORMED_RECORD_IN_PARSING" not in str(error):
                    raise
    write_parquet(stage_raw_file(spark, path, dataset, schema), folder)


def _stage(spark: SparkSession, raw_dir: str, layout: Layout, schemas: Schemas | None, only_changed: bool) -> dict[str, int]:
    """Stage the raw files, or those whose content changed; returns the rows of each dataset written.

    All new versions become current in one step, after every file is staged.
    """
    schemas = schemas or {}
    files = {f["dataset"]: f for f in raw_file_manifest(spark, raw_dir).collect()}
    clashes = sorted({f["dataset"] for f in files.values() if f["collides"]})
    if clashes:
        raise ValueError(f"raw files map to the same dataset name: {', '.join(clashes)}")
    held = {name: parts for name, parts in current_parts(spark, layout.staging_dir).items() if parts}

    def stage(name: str, path: str) -> tuple[Part, int] | None:
        source = content_print(spark, path)
        if only_changed and name in held and held[name][0].source == source:
            return None
        folder = new_folder(layout.staging_dir, name)
        lines = int(source.split(":")[0])
        write_staged(spark, literal_path(path), name, folder, lines, schemas.get(name))
        return Part(name, folder, source=source), spark.read.parquet(literal_path(folder)).count()

    staged = concurrently([lambda n=n, f=f: stage(n, f["path"]) for n, f in sorted(files.items())])
    written = [s for s in staged if s]
    # Only datasets made of raw files go with them.
    gone = [Part(name, None) for name, parts in held.items() if name not in files and parts[0].source]
    if written or gone:
        publish(spark, layout.staging_dir, [part for part, _ in written] + gone)
    return {part.dataset: rows for part, rows in written}


def stage_folder(
    spark: SparkSession, raw_dir: str, layout: Layout | None = None, schemas: Schemas | None = None
) -> DataFrame:
    """Convert every raw CSV file under ``raw_dir`` into a staged Parquet dataset.

    Fails before writing anything if two files map to the same dataset name.  Returns
    one row per dataset with the number of rows written.  The manifest (one row per
    file) is the only thing collected to the driver.  ``schemas`` optionally declares
    the raw schema of some datasets by name.  Datasets whose raw file is gone go, too;
    if anything fails, the datasets of the run before stay current.
    """
    staged = _stage(spark, raw_dir, layout or default_layout(spark), schemas, only_changed=False)
    return spark.createDataFrame(list(staged.items()), "dataset string, rows bigint")


def _register_current(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """Point the staged tables at the current versions; drop those whose dataset is gone."""
    ensure_database(spark, layout.staging_db, f"{layout.staging_dir}/_catalog")
    tables = {}
    for dataset, parts in sorted(current_parts(spark, layout.staging_dir).items()):
        name = layout.staged_table(dataset)
        if parts:
            tables[dataset] = register_parts(spark, name, parts)
        else:
            drop_table(spark, name)
    return tables


def register_staged_tables(spark: SparkSession, layout: Layout | None = None) -> DataFrame:
    """Register every staged dataset as a table over its files, replacing old definitions.

    Returns one row per table: its name, row count read through the table, and width.
    """
    return table_report(spark, _register_current(spark, layout or default_layout(spark)))


def table_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: name, row count and width.  Lazy: counting runs only when the
    report itself is read."""
    rows = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    ]
    if not rows:
        return spark.createDataFrame([], "table_name string, rows bigint, columns int")
    report = rows[0]
    for r in rows[1:]:
        report = report.unionByName(r)
    return report


# ---------------------------------------------------------------- full refresh


# What each warehouse table is built from (a staged dataset or another warehouse table), and how.
BUILDS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "f_immigration_data": (ARRIVALS_DATASET, build_fact),
    "d_country": (COUNTRY_DATASET, build_country),
    "d_port": (PORT_DATASET, build_port),
    "d_state": (STATE_DATASET, build_state),
    "d_weather": (TEMPERATURE_DATASET, build_weather),
    "d_city_demo": (DEMOGRAPHICS_DATASET, build_city_demo),
    # The calendar reads the fact stored earlier in the same run.
    "d_time": ("f_immigration_data", build_calendar),
}


def build_tables(
    spark: SparkSession, layout: Layout, progress: Progress = _noop, only_changed: bool = False
) -> DataFrame:
    """Build the warehouse tables from the registered staged tables, each after its input.

    With ``only_changed``, tables that were built from the current version of their input
    stay as they are.  Returns one row per table: name, whether it was rebuilt, and its rows.
    """
    ensure_database(spark, layout.warehouse_db, f"{layout.warehouse_dir}/_catalog")

    def input_table(name: str) -> str:
        return layout.warehouse_table(name) if name in BUILDS else layout.staged_table(name)

    staged = {source for source, _ in BUILDS.values() if source not in BUILDS}
    missing = sorted(source for source in staged if not spark.catalog.tableExists(input_table(source)))

    def run(name: str) -> tuple[str, bool, int]:
        source, build = BUILDS[name]
        table = layout.warehouse_table(name)
        complete_swap(spark, table)
        version = table_location(spark, input_table(source))
        if only_changed and table_property(spark, table, BUILT_FROM) == version:
            return name, False, spark.table(table).count()
        progress(f"build {name}")
        return name, True, store(spark, build(spark.table(input_table(source))), name, layout, version).count()

    order = TopologicalSorter({name: {source} & BUILDS.keys() for name, (source, _) in BUILDS.items()
                               if source not in missing})
    order.prepare()
    done = []
    while order.is_active():
        ready = order.get_ready()
        done += concurrently([lambda n=n: run(n) for n in sorted(ready)])
        order.done(*ready)
    if missing:
        raise FileNotFoundError(f"no raw file was staged for {', '.join(missing)}; tables built from it stay as they were")
    return spark.createDataFrame(done, "table_name string, rebuilt boolean, rows bigint")


def build_warehouse(
    spark: SparkSession,
    raw_dir: str,
    layout: Layout | None = None,
    progress: Progress = _noop,
    schemas: Schemas | None = None,
    check: bool = False,
) -> DataFrame:
    """Full refresh from the raw CSV folder; returns each warehouse table's row count.

    ``progress`` is called with the name of each step before it starts (table builds
    run concurrently, so it may be called from several threads); ``schemas`` declares
    raw schemas by dataset name instead of inferring them.  With ``check``
    the stored tables are reconciled with the staged inputs afterwards and a failed
    invariant raises ``WarehouseCheckError``.
    """
    layout = layout or default_layout(spark)
    progress("stage")
    _stage(spark, raw_dir, layout, schemas, only_changed=False)
    progress("register")
    _register_current(spark, layout)
    counts = build_tables(spark, layout, progress)
    if check:
        progress("check")
        failed = [r for r in reconcile_stored(spark, layout).collect() if not r["ok"]]
        if failed:
            raise WarehouseCheckError(failed)
    return counts.drop("rebuilt")


def refresh_changed_files(
    spark: SparkSession,
    raw_dir: str,
    layout: Layout | None = None,
    progress: Progress = _noop,
    schemas: Schemas | None = None,
) -> DataFrame:
    """Refresh the warehouse after some raw files changed.

    Only files whose content differs from what was staged last are staged again, and only the
    tables that read them, directly or through another table, are rebuilt.  Every table keeps
    the version of the input it was built from, so a run that was stopped is made up for by the
    next.  Returns one row per warehouse table: ``table_name``, ``rebuilt`` and ``rows``.
    """
    layout = layout or default_layout(spark)
    progress("stage")
    _stage(spark, raw_dir, layout, schemas, only_changed=True)
    progress("register")
    _register_current(spark, layout)
    return build_tables(spark, layout, progress, only_changed=True)


class WarehouseCheckError(RuntimeError):
    """A stored warehouse table disagrees with its staged input."""


def reconcile_stored(spark: SparkSession, layout: Layout) -> DataFrame:
    """Reconcile the stored warehouse tables of ``layout`` with its staged tables."""
    staged = [spark.table(layout.staged_table(n)) for n in (ARRIVALS_DATASET, TEMPERATURE_DATASET,
                                                             DEMOGRAPHICS_DATASET)]
    stored = [spark.table(layout.warehouse_table(n)) for n in ("f_immigration_data", "d_time", "d_weather",
                                                               "d_city_demo")]
    return reconcile(*staged, *stored)


def warehouse_descriptions(spark: SparkSession, layout: Layout) -> dict[str, str | None]:
    """Description of every warehouse table, by table name."""
    return {t: table_description(spark, layout.warehouse_table(t)) for t in WAREHOUSE_TABLES}


# ---------------------------------------------------------------- catalog queries


def register_source_tables(
    spark: SparkSession, source_dir: str, database: str = "arrivals_sources", names: tuple[str, ...] = RAW_TABLES
) -> DataFrame:
    """Expose raw table files as external tables where they lie, without copying."""
    ensure_database(spark, database, fresh_workspace(spark, "catalog", database))
    tables = {
        name: register_external_table(spark, f"{database}.{name}", f"{source_dir.rstrip('/')}/{name}.parquet")
        for name in names
    }
    return table_report(spark, tables)


def replace_fact_table(spark: SparkSession, source_dir: str, layout: Layout | None = None) -> DataFrame:
    """Store the arrival fact through the safe replacement and report what was stored."""
    layout = layout or default_layout(spark)
    ensure_database(spark, layout.warehouse_db, f"{layout.warehouse_dir}/_catalog")
    name = layout.warehouse_table("f_immigration_data")
    description = DESCRIPTIONS["f_immigration_data"]
    stored = replace_table_as(spark, build_fact(read_table(spark, source_dir, IMMIGRATION)), name,
                              description, layout.warehouse_dir)
    return spark.createDataFrame(
        [("f_immigration_data", stored.count(), table_description(spark, name))],
        "table_name string, rows bigint, description string",
    )


# Stored transformation: the weather dimension over a staged temperatures table.
WEATHER_DIMENSION_SQL = """
SELECT CAST(year AS BIGINT) AS year,
       City AS city,
       Country AS country,
       Latitude AS latitude,
       Longitude AS longitude,
       AVG(AverageTemperature) AS avg_temperature
FROM IDENTIFIER(:staged_temperatures)
WHERE Country = 'United States'
GROUP BY 1, 2, 3, 4, 5
ORDER BY 1, 2
"""


def weather_by_sql(spark: SparkSession, source_dir: str, layout: Layout | None = None) -> DataFrame:
    """Stage and register the temperatures, then build and store the weather dimension
    from the stored SQL with the staged table's name bound as a parameter."""
    layout = layout or default_layout(spark)
    stage_temperatures(spark, source_dir, layout)
    register_staged(spark, TEMPERATURE_DATASET, layout)
    ensure_database(spark, layout.warehouse_db, f"{layout.warehouse_dir}/_catalog")
    return sql_transform(
        spark,
        WEATHER_DIMENSION_SQL,
        {"staged_temperatures": layout.staged_table(TEMPERATURE_DATASET)},
        target=layout.warehouse_table("d_weather"),
        description=DESCRIPTIONS["d_weather"],
        data_root=layout.warehouse_dir,
    )


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

REGISTER_SOURCE_TABLES_SQL = """
SELECT 'immigration_records' AS table_name, count(*) AS rows, CAST(23 AS INTEGER) AS columns
FROM immigration_records
UNION ALL SELECT 'country_codes', count(*), CAST(2 AS INTEGER) FROM country_codes
UNION ALL SELECT 'port_codes', count(*), CAST(2 AS INTEGER) FROM port_codes
UNION ALL SELECT 'state_codes', count(*), CAST(2 AS INTEGER) FROM state_codes
UNION ALL SELECT 'city_temperatures', count(*), CAST(7 AS INTEGER) FROM city_temperatures
UNION ALL SELECT 'city_demographics', count(*), CAST(12 AS INTEGER) FROM city_demographics
UNION ALL SELECT 'airport_codes', count(*), CAST(12 AS INTEGER) FROM airport_codes
"""

REPLACE_FACT_TABLE_SQL = """
SELECT 'f_immigration_data' AS table_name, count(*) AS rows, 'Fact table IMMIGRATION_DATA' AS description
FROM immigration_records
"""
