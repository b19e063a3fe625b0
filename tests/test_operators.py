"""Operators and column functions on small hand-made rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from wharf.functions.dates import calendar_columns, epoch_days_to_date, parse_mmddyyyy, sunday_week
from wharf.operators import (
    conditional_pivot,
    first_by,
    lookup_names,
    rename_columns,
    rollup_counts,
    top_with_ties,
)
from wharf.plans.warehouse import build_calendar, build_weather


def test_top_with_ties_keeps_everyone_tied_at_the_cut(spark):
    rows = [("m", "a", 9), ("m", "b", 7), ("m", "c", 7), ("m", "d", 5), ("n", "e", 1)]
    df = spark.createDataFrame(rows, "g string, k string, v long")
    got = sorted((r.k, r["rank"]) for r in top_with_ties(df, ["g"], F.col("v").desc(), 2).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2), ("e", 1)]


def test_first_by_prefers_larger_count_then_earlier_date(spark):
    # Made-up daily counts of two ports with a tie on the largest count.
    rows = [("p", dt.date(2016, 1, 3), 4), ("p", dt.date(2016, 1, 1), 4), ("p", dt.date(2016, 1, 2), 3),
            ("q", dt.date(2016, 5, 1), 1)]
    df = spark.createDataFrame(rows, "port string, d date, n long")
    got = {r.port: (r.d, r.n) for r in first_by(df, ["port"], [-F.col("n"), F.col("d")], ["d", "n"]).collect()}
    assert got == {"p": (dt.date(2016, 1, 1), 4), "q": (dt.date(2016, 5, 1), 1)}


def test_lookup_names_one_row_per_code_smallest_name(spark):
    # Made-up lookup rows: a repeated code with two names, an exact repeat, a NULL code.
    rows = [(1, "Zeta"), (1, "Alpha"), (2, "Beta"), (2, "Beta"), (None, "Nil"), (3, "Émile"), (3, "Ezra")]
    df = spark.createDataFrame(rows, "code long, name string")
    got = {r.c: r.n for r in lookup_names(df, "code", "name", "c", "n").collect()}
    assert got == {1: "Alpha", 2: "Beta", 3: "Ezra"}


def test_rollup_levels_keep_real_null_groups(spark):
    # Made-up port and month values, with NULLs that are real groups.
    rows = [("A", 1), ("A", 1), ("A", None), (None, 2), (None, None)]
    df = spark.createDataFrame(rows, "p string, m int")
    got = sorted(((r.level, r.p, r.m, r.arrivals) for r in
                  rollup_counts(df, "p", "m", ["port_month", "port", "all"]).collect()), key=str)
    assert ("all", None, None, 5) in got
    assert ("port", None, None, 2) in got and ("port", "A", None, 3) in got
    assert ("port_month", None, None, 1) in got and ("port_month", "A", None, 1) in got
    assert ("port_month", "A", 1, 2) in got and ("port_month", None, 2, 1) in got and len(got) == 7


def test_conditional_pivot_absent_label_is_null(spark):
    rows = [("x", "White", 3), ("x", "White", 4), ("y", "Other", 9)]
    df = spark.createDataFrame(rows, "k string, label string, v long")
    got = {r.k: (r.w, r.a) for r in conditional_pivot(df, ["k"], "label", "v", [("White", "w"), ("Asian", "a")]).collect()}
    assert got == {"x": (7, None), "y": (None, None)}


def test_rename_only_present_columns(spark):
    df = spark.createDataFrame([(1, 2)], "`Median Age` int, City int")
    assert rename_columns(df, {"Median Age": "MedianAge", "State Code": "StateCode"}).columns == ["MedianAge", "City"]


def test_day_counts_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(20545.0,), (20546.5,), (20545.4,), (-0.5,), (None,)], "x double")
    got = [r.d for r in df.select(epoch_days_to_date("x").alias("d")).collect()]
    assert got == [dt.date(2016, 4, 1), dt.date(2016, 4, 3), dt.date(2016, 4, 1), dt.date(1959, 12, 31), None]


def test_sunday_weeks_match_strftime_u_over_several_years(spark):
    days = spark.range(0, 366 * 6).select(F.date_add(F.lit("2014-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    got = {r.d: r.w for r in days.select("d", sunday_week("d").alias("w")).collect()}
    assert all(w == int(d.strftime("%U")) for d, w in got.items())
    assert got[dt.date(2016, 1, 1)] == 0 and got[dt.date(2017, 12, 31)] == 53


def test_calendar_columns_are_bigint(spark):
    df = spark.createDataFrame([(dt.date(2016, 4, 3),)], "d date").select(*calendar_columns("d"))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["date"] + ["bigint"] * 6


def test_admitted_until_parser(spark):
    # Made-up admitted-until values: valid, 'D/S', impossible dates, wrong lengths.
    rows = [("11062016",), ("D/S",), ("02302016",), ("13012016",), ("1106201",), ("",), (None,), ("02292016",)]
    got = [r.d for r in spark.createDataFrame(rows, "t string").select(parse_mmddyyyy("t").alias("d")).collect()]
    assert got == [dt.date(2016, 11, 6), None, None, None, None, None, None, dt.date(2016, 2, 29)]


def test_builders_sort_their_output(spark):
    fact = spark.createDataFrame(
        [(dt.date(2016, 4, 3),), (None,), (dt.date(2016, 1, 1),), (dt.date(2016, 4, 3),)], "arrival_date date")
    assert [r.date for r in build_calendar(fact).collect()] == [None, dt.date(2016, 1, 1), dt.date(2016, 4, 3)]
    staged = spark.createDataFrame(
        [(2012, "B", "United States", "1N", "1W", 1.0), (1900, "C", "United States", "1N", "1W", 2.0),
         (2012, "A", "United States", "1N", "1W", 3.0), (2012, "A", "Canada", "1N", "1W", 4.0)],
        "year int, City string, Country string, Latitude string, Longitude string, AverageTemperature double")
    assert [(r.year, r.city) for r in build_weather(staged).collect()] == [(1900, "C"), (2012, "A"), (2012, "B")]
