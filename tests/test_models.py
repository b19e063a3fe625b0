"""Approximate aggregates, sampling and models checked against brute-force answers."""

import bisect
import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from tests.support import data_dir
from wharf.plans import approximate as a
from wharf.plans import models
from wharf.plans.arrivals import stay_days
from wharf.tables import IMMIGRATION, read_table


def records(spark):
    return read_table(spark, data_dir("odd"), IMMIGRATION)


def test_distinct_admissions_within_error(spark):
    approx = {r.port_id: r.admissions for r in a.approx_distinct_admissions_by_port(spark, data_dir("odd")).collect()}
    exact = {r.i94port: r.n for r in records(spark).groupBy("i94port").agg(F.countDistinct("admnum").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for port, n in exact.items():
        assert abs(approx[port] - n) <= max(0.05 * n, 2), (port, approx[port], n)


def rank_ok(sorted_values, value, q, eps=0.01):
    """``value`` is an eps-approximate q-quantile: it is one of the values, at most
    (q + eps) n values lie below it and at least (q - eps) n lie at or below it."""
    n = len(sorted_values)
    below = bisect.bisect_left(sorted_values, value)
    at_or_below = bisect.bisect_right(sorted_values, value)
    return at_or_below > below and below <= (q + eps) * n and at_or_below >= (q - eps) * n


def strict_rank_ok(sorted_values, value, q):
    """Some 1-based rank held by ``value`` lies within 1% of n of q * n."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    return lo <= hi and lo - 0.01 * n <= q * n <= hi + 0.01 * n


def strict_possible(sorted_values, q):
    n = len(sorted_values)
    return any(abs(r - q * n) <= 0.01 * n for r in range(1, n + 1))


def check_quantiles(result, groups, probs, names):
    assert {r[0] for r in result} == set(groups)
    for r in result:
        values = sorted(groups[r[0]])
        assert r["n"] == len(values)
        for q, name in zip(probs, names):
            assert rank_ok(values, r[name], q), (r[0], name, r[name])
            if strict_possible(values, q):
                assert strict_rank_ok(values, r[name], q), (r[0], name, r[name], len(values))


def test_age_quartiles_rank_within_one_percent(spark):
    ages = records(spark).where("i94bir >= 0").select("visatype", "i94bir").collect()
    groups = {}
    for row in ages:
        groups.setdefault(row.visatype, []).append(row.i94bir)
    result = a.approx_age_quantiles_by_visa(spark, data_dir("odd")).collect()
    check_quantiles(result, groups, [0.25, 0.5, 0.75], ["p25", "p50", "p75"])


def test_stay_percentiles_rank_within_one_percent(spark):
    rec = records(spark)
    stays = rec.select("i94port", stay_days().alias("s")).where("s >= 0").collect()
    groups = {}
    for row in stays:
        groups.setdefault(row.i94port, []).append(row.s)
    result = a.approx_stay_quantiles_by_port(spark, data_dir("odd")).collect()
    check_quantiles(result, groups, [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def test_sample_is_reproducible_subset_of_expected_size(spark):
    n = records(spark).count()
    first = a.sample_immigration_records(spark, data_dir("odd"), 0.05, 3)
    second = a.sample_immigration_records(spark, data_dir("odd"), 0.05, 3)
    k = first.count()
    assert abs(k - n * 0.05) <= 4 * math.sqrt(n * 0.05 * 0.95)
    assert first.exceptAll(records(spark)).count() == 0
    assert first.exceptAll(second).count() == 0 and second.count() == k


def test_clusters_separate_distinct_climates_and_use_nearest_centre(spark):
    # Made-up series: three clearly different climates, four series each.
    rows = []
    for zone, (base, swing) in enumerate([(-10.0, 25.0), (12.0, 8.0), (27.0, 1.0)]):
        for s in range(4):
            for m in range(1, 13):
                temp = base + s * 0.3 + swing * math.sin((m - 4) / 12 * 2 * math.pi)
                rows.append((dt.date(2000, m, 1), temp, f"C{zone}{s}", "Land", f"{zone}N", f"{s}E"))
    readings = spark.createDataFrame(rows, "dt date, AverageTemperature double, City string, Country string, "
                                           "Latitude string, Longitude string")
    profiles = models.monthly_profiles(readings)
    zoned = models.cluster_profiles(profiles, zones=3).collect()
    by_zone = {}
    for r in zoned:
        by_zone.setdefault(r.city[1], set()).add(r.zone)
    assert all(len(z) == 1 for z in by_zone.values()) and len({min(z) for z in by_zone.values()}) == 3
    vectors = {r.city: np.array([r[c] for c in models.MONTH_COLUMNS]) for r in zoned}
    centres = {}
    for r in zoned:
        centres.setdefault(r.zone, []).append(vectors[r.city])
    centres = {z: np.mean(v, axis=0) for z, v in centres.items()}
    for r in zoned:
        nearest = min(centres, key=lambda z: np.sum((vectors[r.city] - centres[z]) ** 2))
        assert nearest == r.zone


def test_forecast_equals_least_squares_line(spark):
    history = models.monthly_port_history(records(spark))
    forecast = models.trend_forecast(history, 2).collect()
    series = {}
    for r in history.collect():
        series.setdefault(r.port_id, []).append((r.month, r.arrivals))
    got = {(r.port_id, r.horizon): r.forecast for r in forecast}
    for port, points in series.items():
        points.sort()
        t = np.array([(m.year - 1970) * 12 + m.month - 1 for m, _ in points], dtype=float)
        y = np.array([v for _, v in points], dtype=float)
        for h in (1, 2):
            if len(points) > 1:
                slope, intercept = np.polyfit(t, y, 1)
                want = max(0.0, intercept + slope * (t[-1] + h))
            else:
                want = max(0.0, y[0])
            assert math.isclose(got[(port, h)], want, rel_tol=1e-6, abs_tol=1e-6), (port, h)


def test_country_stay_percentiles_rank_within_one_percent(spark):
    rec = records(spark)
    stays = rec.select(rec.i94res.cast("long").alias("c"), stay_days().alias("s")).where("s >= 0").collect()
    groups = {}
    for row in stays:
        groups.setdefault(row.c, []).append(row.s)
    result = a.approx_stay_quantiles_by_country(spark, data_dir("odd")).collect()
    check_quantiles(result, groups, [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def test_sample_does_not_depend_on_how_files_are_split(spark):
    def sampled():
        return sorted(r.cicid for r in a.sample_immigration_records(spark, data_dir("sf0.01"), 0.05, 3).collect())

    before, setting = sampled(), "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "200000")
    try:
        assert sampled() == before
    finally:
        spark.conf.set(setting, usual)


def test_every_port_has_a_forecast(spark):
    # Made-up records: port B only has an arrival before the first file month.
    rows = [("A", 2016.0, 1.0, 20460.0), ("A", 2016.0, 2.0, 20490.0), ("B", 2016.0, 1.0, 20400.0)]
    history = models.monthly_port_history(spark.createDataFrame(rows, "i94port string, i94yr double, i94mon double, arrdate double"))
    assert {r.port_id for r in models.trend_forecast(history).collect()} == {"A", "B"}
