"""Property checks of the column functions against plain Python arithmetic."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from wharf.functions.casts import code_as_text
from wharf.functions.dates import epoch_days_to_date, rounded_days

# Day counts around the arrival period, with exact halves and negatives mixed in.
days = st.one_of(
    st.integers(-40000, 40000).map(float),
    st.integers(-40000, 40000).map(lambda i: i + 0.5),
    st.floats(-40000, 40000, allow_nan=False, allow_infinity=False),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(days, min_size=1, max_size=200))
def test_rounding_and_decoding_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", rounded_days("x").alias("n"), epoch_days_to_date("x").alias("d")).collect()
    for row in got:
        n = int(Decimal(row.x).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        assert row.n == n, row
        assert row.d == dt.date(1960, 1, 1) + dt.timedelta(days=n), row


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.integers(-10**12, 10**12).map(float), st.none()), min_size=1, max_size=200))
def test_whole_codes_lose_their_decimals(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(code_as_text(df, "x").alias("t")).collect()]
    assert got == [None if v is None else str(int(v)) for v in values]
