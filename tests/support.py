"""Shared helpers: where the test tables are, and comparing Spark results to DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "immigration_records",
    "city_temperatures",
    "city_demographics",
    "country_codes",
    "port_codes",
    "state_codes",
    "airport_codes",
    "airport_additions",
    "reentry_records",
)


def data_dir(name: str) -> str:
    """Folder ``name`` (e.g. ``sf0.001`` or ``odd``) under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table of ``source_dir`` registered as a view."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected_cols, expected_rows, rel=1e-9):
    """Spark rows equal the expected rows as a multiset (floats within ``rel``)."""
    assert spark_df.columns == list(expected_cols), (spark_df.columns, expected_cols)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"{g} != {w}"


# Raw export names of the tables, with their separators.
RAW_EXPORTS = {
    "immigration_records": ("immigration_data_sample.csv", ","),
    "country_codes": ("uscountry.csv", ","),
    "port_codes": ("usport.csv", ","),
    "state_codes": ("usstate.csv", ","),
    "city_temperatures": ("GlobalLandTemperaturesByCity.csv", ","),
    "city_demographics": ("us-cities-demographics.csv", ";"),
    "airport_codes": ("airport-codes_csv.csv", ","),
}


def write_csv_export(spark, source_dir: str, folder: str) -> str:
    """Write every table of ``source_dir`` as one raw CSV export file under ``folder``."""
    import glob
    import shutil

    os.makedirs(folder, exist_ok=True)
    for table, (name, sep) in RAW_EXPORTS.items():
        parts = os.path.join(folder, f"_{name}.parts")
        (spark.read.parquet(f"{source_dir}/{table}.parquet").coalesce(1).write.mode("overwrite")
         .option("header", "true").option("sep", sep).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .csv(parts))
        [part] = glob.glob(os.path.join(parts, "part-*.csv"))
        shutil.move(part, os.path.join(folder, name))
    return folder
