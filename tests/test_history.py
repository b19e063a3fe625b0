"""Stored tables that monthly deliveries are merged into."""

import datetime as dt

from pyspark.sql import functions as F

from tests.support import assert_same_rows, data_dir, duckdb_rows
from wharf.catalog import keyed
from wharf.catalog.keyed import merge_by_key, read_keyed
from wharf.catalog.versions import current_parts
from wharf.plans import corrections, history
from wharf.tables import IMMIGRATION, read_table


def test_history_equals_its_sql_and_files_may_be_loaded_again(spark, layout):
    source = data_dir("odd")
    expected = duckdb_rows(source, history.ARRIVAL_FACT_HISTORY_SQL)
    assert_same_rows(history.arrival_fact_history(spark, source, layout), *expected)
    records = read_table(spark, source, IMMIGRATION)
    first = records.agg(F.min(F.struct("i94yr", "i94mon")).alias("m")).first().m
    rows = records.where((F.col("i94yr") == first.i94yr) & (F.col("i94mon") == first.i94mon))
    history.load_file(rows, dt.date(int(first.i94yr), int(first.i94mon), 1), layout.warehouse_dir)
    assert_same_rows(read_keyed(spark, layout.warehouse_dir, history.HISTORY_DATASET), *expected)


def test_files_in_any_order_and_with_fewer_records(spark, tmp_path):
    # Made-up files of three months that hold some records again.
    names = ("cicid double, i94res double, i94port string, arrdate double, i94mode double, i94addr string, depdate double, "
             "i94bir double, i94visa double, gender string, biryear double, visatype string, dtadfile string")
    months = {m: dt.date(2016, m, 1) for m in (1, 2, 3)}

    def load(month, ids):
        rows = [(float(i), None, str(month), None, None, None, None, None, None, None, None, None, added) for i, added in ids]
        history.load_file(spark.createDataFrame(rows, names), months[month], str(tmp_path))

    def versions():
        rows = read_keyed(spark, str(tmp_path), history.HISTORY_DATASET).collect()
        return sorted((int(r.cicid), r.valid_from.month, r.valid_to and r.valid_to.month) for r in rows)

    load(3, [(1, None), (2, None)])
    load(1, [(1, "a"), (1, None), (2, None), (3, None)])
    assert versions() == [(1, 1, 3), (1, 3, None), (2, 1, 3), (2, 3, None), (3, 1, None)]
    load(2, [(1, None)])
    assert versions() == [(1, 1, 2), (1, 2, 3), (1, 3, None), (2, 1, 3), (2, 3, None), (3, 1, None)]
    load(3, [(2, None)])
    assert versions() == [(1, 1, 2), (1, 2, None), (2, 1, 3), (2, 3, None), (3, 1, None)]
    stored = read_keyed(spark, str(tmp_path), history.HISTORY_DATASET)
    known = history.known_at(stored, dt.date(2016, 2, 20))
    assert sorted((int(r.cicid), r.port_name) for r in known.collect()) == [(1, "2"), (2, "1"), (3, "1")]


def test_corrections_merged_month_by_month_equal_one_pass(spark, layout):
    source = data_dir("odd")
    merged = corrections.merge_arrival_corrections(spark, source, layout)
    assert_same_rows(merged, *duckdb_rows(source, corrections.MERGE_ARRIVAL_CORRECTIONS_SQL))


def test_a_merge_leaves_the_files_of_other_splits(spark, tmp_path):
    root = str(tmp_path)

    def merge(rows):
        merge_by_key(spark.createDataFrame(rows, "id long, v int"), root, "d", "id", lambda old, new: old.join(
            new, "id", "left_anti").unionByName(new), splits=8)
        return {p.part: p.path for p in current_parts(spark, root)["d"]}

    before = merge([(i, 0) for i in range(100)])
    after = merge([(5, 1)])
    assert len(before) == 8 and sum(before[p] != after[p] for p in before) == 1
    found = {r.id: r.v for r in read_keyed(spark, root, "d").collect()}
    assert found == {i: int(i == 5) for i in range(100)}


def test_a_merge_writes_only_rows_of_delivered_keys(spark, tmp_path, monkeypatch):
    root = str(tmp_path)

    def merge(rows):
        merge_by_key(spark.createDataFrame(rows, "id long, v int"), root, "d", "id", lambda old, new: old.join(
            new, old["id"].eqNullSafe(new["id"]), "left_anti").unionByName(new), splits=1)
        [part] = current_parts(spark, root)["d"]
        stored = read_keyed(spark, root, "d").collect()
        return len(stored), {r.id: r.v for r in stored}, spark.read.parquet(part.path).count()

    expected = {i: 0 for i in [*range(50), None]}
    assert merge(list(expected.items())) == (51, expected, 51)
    for v, ids in ((1, [5, None, 60]), (2, [5, 70])):
        expected |= {i: v for i in ids}
        count, found, written = merge([(i, v) for i in ids])
        assert (count, found) == (len(expected), expected) and written <= len(ids)
    monkeypatch.setattr(keyed, "MAX_LAYERS", 2)
    expected |= {5: 3}
    assert merge([(5, 3)]) == (53, expected, 53)
