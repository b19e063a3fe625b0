"""Catalog helpers: external tables, descriptions and parameterised SQL."""

import pytest

from wharf.catalog.sql import sql_transform
from wharf.catalog.tables import ensure_database, register_external_table, table_description


def test_external_table_keeps_its_description_and_follows_new_files(spark, tmp_path):
    ensure_database(spark, "catalog_test", str(tmp_path / "db"))
    path = str(tmp_path / "data")
    spark.range(3).write.parquet(path)
    table = register_external_table(spark, "catalog_test.numbers", path, description="Some numbers")
    assert table.count() == 3 and table_description(spark, "catalog_test.numbers") == "Some numbers"
    spark.range(5).selectExpr("id", "id * 2 AS twice").write.mode("overwrite").parquet(path)
    again = register_external_table(spark, "catalog_test.numbers", path)
    assert again.count() == 5 and again.columns == ["id", "twice"]


def test_sql_transform_binds_table_names(spark, tmp_path):
    ensure_database(spark, "catalog_sql", str(tmp_path / "db"))
    path = str(tmp_path / "data")
    spark.range(10).write.parquet(path)
    register_external_table(spark, "catalog_sql.source", path)
    query = "SELECT count(*) AS n FROM IDENTIFIER(:src) WHERE id % 2 = 0"
    assert sql_transform(spark, query, {"src": "catalog_sql.source"}).first().n == 5
    stored = sql_transform(spark, query, {"src": "catalog_sql.source"}, target="catalog_sql.evens",
                           description="Even count", data_root=str(tmp_path / "wh"))
    assert stored.first().n == 5 and table_description(spark, "catalog_sql.evens") == "Even count"
    with pytest.raises(ValueError):
        sql_transform(spark, query, {"src": "catalog_sql.source"}, target="catalog_sql.other")
