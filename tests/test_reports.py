"""Climate, demographics, data-quality and correction queries against DuckDB cross-check SQL."""

import pytest

from tests.support import data_dir
from wharf.plans import climate as c
from wharf.plans import corrections as m
from wharf.plans import demographics as d
from wharf.tables import IMMIGRATION, read_table


def test_merging_month_by_month_equals_one_pass(spark):
    records = read_table(spark, data_dir("odd"), IMMIGRATION)
    months = sorted((r.i94yr, r.i94mon) for r in records.select("i94yr", "i94mon").distinct().collect())
    current = None
    for yr, mon in months:
        delivery = records.where((records.i94yr == yr) & (records.i94mon == mon))
        current = m.current_records(delivery) if current is None else m.merge_delivery(current, delivery)
        current = current.checkpoint()
    again = m.merge_delivery(current, records.where((records.i94yr == months[-1][0]) & (records.i94mon == months[-1][1])))
    one_pass = m.current_records(records)
    assert current.exceptAll(one_pass).count() == 0 and one_pass.exceptAll(current).count() == 0
    assert again.exceptAll(current).count() == 0 and current.count() == again.count()
