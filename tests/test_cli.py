"""The command-line entry runs queries and the full refresh."""

import pytest

from tests.support import data_dir
from tests.test_refresh import write_raw
from wharf.__main__ import main
from wharf.plans import arrivals


def test_query_writes_its_result(spark, tmp_path):
    out = str(tmp_path / "weeks")
    assert main(["query", "arrivals.arrivals_by_week", data_dir("sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    expected = arrivals.arrivals_by_week(spark, data_dir("sf0.001"))
    assert written.count() == expected.count() and written.exceptAll(expected).count() == 0


def test_refresh_from_a_raw_folder(spark, tmp_path, capsys):
    raw = write_raw(tmp_path / "raw")
    code = main(["refresh", raw, "--staging", str(tmp_path / "s"), "--warehouse", str(tmp_path / "w"), "--check"])
    assert code == 0
    printed = capsys.readouterr().out
    assert "wharf: stage" in printed and "wharf: check" in printed and "f_immigration_data" in printed


def test_unknown_query_name_is_refused():
    with pytest.raises(SystemExit):
        main(["query", "top_ports_per_month", "/nowhere"])
