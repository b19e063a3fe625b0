"""Arrival analytics over the arrival records and the lookups.

Every query aggregates the arrival records first (with map-side partial aggregation,
so a port holding a large share of all rows never moves as raw rows) and only then
joins the small, size-checked lookups or applies windows.  Windows always run over
aggregated rows: the ports of one month, the days of one port-year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.functions.casts import code_as_text, whole_number
from wharf.functions.dates import epoch_days_to_date, parse_mmddyyyy, sunday_week
from wharf.operators.aggregates import count_where, rollup_counts
from wharf.operators.lookups import lookup_names
from wharf.operators.ranking import first_by, top_with_ties
from wharf.plans.warehouse import build_fact
from wharf.tables import COUNTRIES, IMMIGRATION, PORTS, STATES, read_table


def _rows() -> Column:
    return F.count(F.lit(1))


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, IMMIGRATION)


def _known(c: str) -> Column:
    """``c`` is not NULL; written on raw columns so the filter reaches the Parquet scan."""
    return F.col(c).isNotNull()


def _arrival(c: str = "arrdate") -> Column:
    return epoch_days_to_date(c)


def _country_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return lookup_names(read_table(spark, source_dir, COUNTRIES), "code", "i94ctry", "_code", "country_name")


def _port_names(spark: SparkSession, source_dir: str, alias: str = "port_name") -> DataFrame:
    return lookup_names(read_table(spark, source_dir, PORTS), "id", "port", "_id", alias)


def _state_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return lookup_names(read_table(spark, source_dir, STATES), "code", "state", "_code", "state_name")


def stay_days() -> Column:
    """Departure minus arrival date in days (NULL unless both are known)."""
    return F.datediff(_arrival("depdate"), _arrival("arrdate"))


# ---------------------------------------------------------------- per country, port, state


def arrivals_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly arrivals per country of residence with the country's name."""
    rec = _records(spark, source_dir).where(F.col("i94res").isNotNull() & _known("arrdate"))
    rec = rec.select("i94res", _arrival().alias("d"))
    counts = (
        rec
        .groupBy("i94res", F.year("d").alias("year"), F.month("d").alias("month"))
        .agg(_rows().alias("arrivals"))
    )
    names = _country_names(spark, source_dir)
    return counts.join(names, counts["i94res"] == names["_code"], "left").select(
        whole_number("i94res").alias("country_code"), "country_name", "year", "month", "arrivals"
    )


def arrivals_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals and distinct record ids per port code (NULL port is one group)."""
    counts = (
        _records(spark, source_dir)
        .groupBy(F.col("i94port").alias("port_id"))
        .agg(_rows().alias("arrivals"), F.countDistinct("cicid").alias("records"))
    )
    names = _port_names(spark, source_dir)
    return counts.join(names, counts["port_id"] == names["_id"], "left").select(
        "port_id", "port_name", "arrivals", "records"
    )


def arrivals_by_state_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per destination state and visa category with the state's name."""
    rec = _records(spark, source_dir)
    counts = rec.groupBy(
        F.col("i94addr").alias("destination_state"), code_as_text(rec, "i94visa").alias("visa_category")
    ).agg(_rows().alias("arrivals"))
    names = _state_names(spark, source_dir)
    return counts.join(names, counts["destination_state"] == names["_code"], "left").select(
        "destination_state", "state_name", "visa_category", "arrivals"
    )


def gender_mix_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per country of residence split by recorded gender."""
    g = F.col("gender")
    return (
        _records(spark, source_dir)
        .where(F.col("i94res").isNotNull())
        .groupBy("i94res")
        .agg(
            _rows().alias("arrivals"),
            count_where(g == "F").alias("female"),
            count_where(g == "M").alias("male"),
            count_where(g.isNotNull() & ~g.isin("F", "M")).alias("other"),
            count_where(g.isNull()).alias("unknown"),
        )
        .select(whole_number("i94res").alias("country_code"), "arrivals", "female", "male", "other", "unknown")
    )


def arrivals_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals and distinct (flight number, arrival date) pairs per carrier and mode."""
    rec = _records(spark, source_dir)
    return rec.groupBy(
        F.col("airline"), code_as_text(rec, "i94mode").alias("arrival_mode")
    ).agg(
        _rows().alias("arrivals"),
        F.countDistinct(F.col("fltno"), _arrival()).alias("flights"),
    )


# ---------------------------------------------------------------- calendar


def arrivals_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per year and weekday (Sunday = 1), as the calendar dimension numbers days.

    The weekday is computed from the arrival date with the calendar's own expression
    instead of joining the fact to the calendar table; the result is the same and the
    fact is never shuffled for a join.
    """
    d = _records(spark, source_dir).where(_known("arrdate")).select(_arrival().alias("d"))
    return d.groupBy(
        F.year("d").cast("long").alias("year"), F.dayofweek("d").cast("long").alias("dayofweek")
    ).agg(_rows().alias("arrivals"))


def arrivals_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per year and Sunday-based week number (0-53)."""
    d = _records(spark, source_dir).where(_known("arrdate")).select(_arrival().alias("d"))
    return d.groupBy(F.year("d").cast("long").alias("year"), sunday_week("d").alias("weekofyear")).agg(
        _rows().alias("arrivals")
    )


def _port_day_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    rec = _records(spark, source_dir).where(_known("i94port") & _known("arrdate"))
    rec = rec.select(F.col("i94port").alias("port_id"), _arrival().alias("arrival_date"))
    return (
        rec.groupBy("port_id", "arrival_date")
        .agg(_rows().alias("arrivals"))
    )


def top_ports_per_month(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest ports of each arrival month, ties at the cut kept."""
    rec = _records(spark, source_dir).where(_known("i94port") & _known("arrdate"))
    rec = rec.select(F.col("i94port").alias("port_id"), _arrival().alias("d"))
    counts = (
        rec.groupBy(F.year("d").alias("year"), F.month("d").alias("month"), "port_id")
        .agg(_rows().alias("arrivals"))
    )
    return top_with_ties(counts, ["year", "month"], F.col("arrivals").desc(), k)


def daily_arrivals_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily arrivals per port with the running total through the calendar year."""
    daily = _port_day_counts(spark, source_dir)
    year_to_date = (
        Window.partitionBy("port_id", F.year("arrival_date"))
        .orderBy("arrival_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("running_total", F.sum("arrivals").over(year_to_date))


def busiest_day_per_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per port, the date with the most arrivals; the earliest date wins a tie."""
    daily = _port_day_counts(spark, source_dir)
    best = first_by(daily, ["port_id"], [-F.col("arrivals"), F.col("arrival_date")], ["arrival_date", "arrivals"])
    return best.select("port_id", F.col("arrival_date").alias("busiest_date"), "arrivals")


def arrivals_rollup_port_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per port and month, per port, and overall, told apart by ``level``."""
    rec = _records(spark, source_dir).select(
        F.col("i94port").alias("port_id"), F.month(_arrival()).alias("month")
    )
    return rollup_counts(rec, "port_id", "month", ["port_month", "port", "all"])


def visa_mix_per_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each visa class among the arrivals of every port."""
    counts = (
        _records(spark, source_dir)
        .where(F.col("i94port").isNotNull())
        .groupBy(F.col("i94port").alias("port_id"), F.col("visatype").alias("visa_type"))
        .agg(_rows().alias("arrivals"))
    )
    port_total = F.sum("arrivals").over(Window.partitionBy("port_id"))
    return counts.withColumn("share", F.col("arrivals") / port_total)


# ---------------------------------------------------------------- stays and visas


def stay_length_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips with both dates per visa class: count, mean and longest stay, negative stays."""
    rec = _records(spark, source_dir)
    stays = rec.where(_known("arrdate") & _known("depdate")).select(
        F.col("visatype").alias("visa_type"), stay_days().alias("stay")
    )
    ok = F.col("stay") >= 0
    return stays.groupBy("visa_type").agg(
        count_where(ok).alias("trips"),
        F.avg(F.when(ok, F.col("stay"))).alias("mean_stay"),
        F.max(F.when(ok, F.col("stay"))).cast("long").alias("max_stay"),
        count_where(~ok).alias("negative"),
    )


def stay_length_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips with both dates per country of residence, with the country's name:
    count, mean and longest non-negative stay, and stays dated before arrival."""
    rec = _records(spark, source_dir)
    stays = rec.where(_known("i94res") & _known("arrdate") & _known("depdate")).select(
        "i94res", stay_days().alias("stay")
    )
    ok = F.col("stay") >= 0
    per_country = stays.groupBy("i94res").agg(
        count_where(ok).alias("trips"),
        F.avg(F.when(ok, F.col("stay"))).alias("mean_stay"),
        F.max(F.when(ok, F.col("stay"))).cast("long").alias("max_stay"),
        count_where(~ok).alias("negative"),
    )
    names = _country_names(spark, source_dir)
    return per_country.join(names, per_country["i94res"] == names["_code"], "left").select(
        whole_number("i94res").alias("country_code"), "country_name", "trips", "mean_stay", "max_stay", "negative"
    )


# Stay-length buckets: (label, inclusive upper bound in days); the last is open-ended.
STAY_BUCKETS = [("<0", -1), ("0", 0), ("1-7", 7), ("8-30", 30), ("31-90", 90), ("91-180", 180), ("181-365", 365)]
STAY_OVERFLOW = ">365"


def stay_bucket(stay: Column) -> Column:
    """Label of the stay-length bucket a stay in days falls into."""
    expr = None
    for label, upper in STAY_BUCKETS:
        expr = F.when(stay <= upper, F.lit(label)) if expr is None else expr.when(stay <= upper, F.lit(label))
    return expr.otherwise(F.lit(STAY_OVERFLOW))


def stay_length_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per visa category and stay-length bucket."""
    rec = _records(spark, source_dir)
    stays = rec.where(_known("arrdate") & _known("depdate")).select(
        code_as_text(rec, "i94visa").alias("visa_category"), stay_days().alias("stay")
    )
    return stays.groupBy("visa_category", stay_bucket(F.col("stay")).alias("bucket")).agg(_rows().alias("trips"))


def age_bands_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per visa category and ten-year age band (NULL band for unknown ages)."""
    rec = _records(spark, source_dir)
    age = F.col("i94bir")
    band = F.when(age >= 0, (F.floor(age / 10) * 10).cast("int"))
    return rec.groupBy(code_as_text(rec, "i94visa").alias("visa_category"), band.alias("band")).agg(
        _rows().alias("arrivals")
    )


# Default reporting cutoff for travellers still present.
OVERSTAY_CUTOFF = "2017-12-31"


def overstay_by_visa(spark: SparkSession, source_dir: str, cutoff: str = OVERSTAY_CUTOFF) -> DataFrame:
    """Per visa class: open admissions, departures after the admitted-until date, and
    records with no departure whose admitted-until date lies before ``cutoff``."""
    rec = _records(spark, source_dir).select(
        F.col("visatype").alias("visa_type"),
        _arrival("depdate").alias("dep"),
        parse_mmddyyyy("dtaddto").alias("until"),
    )
    dep, until = F.col("dep"), F.col("until")
    return rec.groupBy("visa_type").agg(
        _rows().alias("records"),
        count_where(until.isNull()).alias("open"),
        count_where(dep > until).alias("overstayed"),
        count_where(dep.isNull() & (until < F.lit(cutoff).cast("date"))).alias("still_present"),
    )


# ---------------------------------------------------------------- denormalised fact


def arrivals_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with country, port and state names and calendar attributes of its date.

    Lookups are reduced to one row per code and small enough for Spark to broadcast, so the fact streams through
    three map-side joins without a shuffle and is never multiplied.
    """
    fact = build_fact(_records(spark, source_dir))
    countries = _country_names(spark, source_dir)
    ports = _port_names(spark, source_dir, "port_label")
    states = _state_names(spark, source_dir)
    joined = (
        fact.join(countries, fact["country_of_origin"] == countries["_code"], "left")
        .join(ports, fact["port_name"] == ports["_id"], "left")
        .join(states, fact["destination_state"] == states["_code"], "left")
    )
    return joined.select(
        "cicid",
        "arrival_date",
        "port_name",
        "destination_state",
        "visa_type",
        "country_name",
        "port_label",
        "state_name",
        F.dayofweek("arrival_date").cast("long").alias("dayofweek"),
        sunday_week("arrival_date").alias("weekofyear"),
    )


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

_ARR = "(DATE '1960-01-01' + CAST(round(arrdate) AS INTEGER))"
_DEP = "(DATE '1960-01-01' + CAST(round(depdate) AS INTEGER))"


def _text(c: str) -> str:
    return f"CASE WHEN {c} = floor({c}) THEN CAST(CAST({c} AS BIGINT) AS VARCHAR) ELSE CAST({c} AS VARCHAR) END"


ARRIVALS_BY_COUNTRY_MONTH_SQL = f"""
WITH c AS (
  SELECT i94res, CAST(year({_ARR}) AS INTEGER) AS year, CAST(month({_ARR}) AS INTEGER) AS month,
         count(*) AS arrivals
  FROM immigration_records WHERE i94res IS NOT NULL AND arrdate IS NOT NULL GROUP BY ALL),
n AS (SELECT code, min(i94ctry) AS country_name FROM country_codes WHERE code IS NOT NULL GROUP BY code)
SELECT CAST(c.i94res AS BIGINT) AS country_code, n.country_name, c.year, c.month, c.arrivals
FROM c LEFT JOIN n ON c.i94res = n.code
"""

ARRIVALS_BY_PORT_SQL = """
WITH c AS (SELECT i94port AS port_id, count(*) AS arrivals, count(DISTINCT cicid) AS records
           FROM immigration_records GROUP BY ALL),
n AS (SELECT id, min(port) AS port_name FROM port_codes WHERE id IS NOT NULL GROUP BY id)
SELECT c.port_id, n.port_name, c.arrivals, c.records FROM c LEFT JOIN n ON c.port_id = n.id
"""

ARRIVALS_BY_STATE_VISA_SQL = f"""
WITH c AS (SELECT i94addr AS destination_state, {_text('i94visa')} AS visa_category, count(*) AS arrivals
           FROM immigration_records GROUP BY ALL),
n AS (SELECT code, min(state) AS state_name FROM state_codes WHERE code IS NOT NULL GROUP BY code)
SELECT c.destination_state, n.state_name, c.visa_category, c.arrivals
FROM c LEFT JOIN n ON c.destination_state = n.code
"""

ARRIVALS_BY_WEEKDAY_SQL = f"""
SELECT CAST(year({_ARR}) AS BIGINT) AS year, CAST(dayofweek({_ARR}) + 1 AS BIGINT) AS dayofweek,
       count(*) AS arrivals
FROM immigration_records WHERE arrdate IS NOT NULL GROUP BY ALL
"""

ARRIVALS_BY_WEEK_SQL = f"""
SELECT CAST(year({_ARR}) AS BIGINT) AS year, CAST(strftime({_ARR}, '%U') AS BIGINT) AS weekofyear,
       count(*) AS arrivals
FROM immigration_records WHERE arrdate IS NOT NULL GROUP BY ALL
"""

TOP_PORTS_PER_MONTH_SQL = f"""
WITH c AS (
  SELECT CAST(year({_ARR}) AS INTEGER) AS year, CAST(month({_ARR}) AS INTEGER) AS month,
         i94port AS port_id, count(*) AS arrivals
  FROM immigration_records WHERE arrdate IS NOT NULL AND i94port IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY arrivals DESC) AS INTEGER) AS rank FROM c)
SELECT year, month, port_id, arrivals, rank FROM r WHERE rank <= 5
"""

STAY_LENGTH_BY_VISA_SQL = f"""
WITH s AS (SELECT visatype AS visa_type, CAST({_DEP} - {_ARR} AS BIGINT) AS stay
           FROM immigration_records WHERE arrdate IS NOT NULL AND depdate IS NOT NULL)
SELECT visa_type, count(*) FILTER (WHERE stay >= 0) AS trips,
       avg(stay) FILTER (WHERE stay >= 0) AS mean_stay,
       max(stay) FILTER (WHERE stay >= 0) AS max_stay,
       count(*) FILTER (WHERE stay < 0) AS negative
FROM s GROUP BY visa_type
"""

STAY_LENGTH_HISTOGRAM_SQL = f"""
WITH s AS (SELECT {_text('i94visa')} AS visa_category, CAST({_DEP} - {_ARR} AS BIGINT) AS stay
           FROM immigration_records WHERE arrdate IS NOT NULL AND depdate IS NOT NULL)
SELECT visa_category,
       CASE WHEN stay < 0 THEN '<0' WHEN stay = 0 THEN '0' WHEN stay <= 7 THEN '1-7'
            WHEN stay <= 30 THEN '8-30' WHEN stay <= 90 THEN '31-90' WHEN stay <= 180 THEN '91-180'
            WHEN stay <= 365 THEN '181-365' ELSE '>365' END AS bucket,
       count(*) AS trips
FROM s GROUP BY ALL
"""

AGE_BANDS_BY_VISA_SQL = f"""
SELECT {_text('i94visa')} AS visa_category,
       CASE WHEN i94bir >= 0 THEN CAST(floor(i94bir / 10) * 10 AS INTEGER) END AS band,
       count(*) AS arrivals
FROM immigration_records GROUP BY ALL
"""

GENDER_MIX_BY_COUNTRY_SQL = """
SELECT CAST(i94res AS BIGINT) AS country_code, count(*) AS arrivals,
       count(*) FILTER (WHERE gender = 'F') AS female,
       count(*) FILTER (WHERE gender = 'M') AS male,
       count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('F', 'M')) AS other,
       count(*) FILTER (WHERE gender IS NULL) AS unknown
FROM immigration_records WHERE i94res IS NOT NULL GROUP BY i94res
"""

ARRIVALS_ROLLUP_PORT_MONTH_SQL = f"""
WITH r AS (SELECT i94port AS port_id, CAST(month({_ARR}) AS INTEGER) AS month FROM immigration_records)
SELECT 'port_month' AS level, port_id, month, count(*) AS arrivals FROM r GROUP BY port_id, month
UNION ALL
SELECT 'port', port_id, CAST(NULL AS INTEGER), count(*) FROM r GROUP BY port_id
UNION ALL
SELECT 'all', CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), count(*) FROM r
"""

DAILY_ARRIVALS_RUNNING_TOTAL_SQL = f"""
WITH c AS (SELECT i94port AS port_id, {_ARR} AS arrival_date, count(*) AS arrivals
           FROM immigration_records WHERE arrdate IS NOT NULL AND i94port IS NOT NULL GROUP BY ALL)
SELECT port_id, arrival_date, arrivals,
       CAST(sum(arrivals) OVER (PARTITION BY port_id, year(arrival_date) ORDER BY arrival_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM c
"""

BUSIEST_DAY_PER_PORT_SQL = f"""
WITH c AS (SELECT i94port AS port_id, {_ARR} AS arrival_date, count(*) AS arrivals
           FROM immigration_records WHERE arrdate IS NOT NULL AND i94port IS NOT NULL GROUP BY ALL)
SELECT port_id, arrival_date AS busiest_date, arrivals
FROM c QUALIFY row_number() OVER (PARTITION BY port_id ORDER BY arrivals DESC, arrival_date) = 1
"""

ARRIVALS_BY_AIRLINE_SQL = f"""
SELECT airline, {_text('i94mode')} AS arrival_mode, count(*) AS arrivals,
       count(DISTINCT CASE WHEN fltno IS NOT NULL AND arrdate IS NOT NULL
                           THEN fltno || '|' || CAST({_ARR} AS VARCHAR) END) AS flights
FROM immigration_records GROUP BY ALL
"""

VISA_MIX_PER_PORT_SQL = """
WITH c AS (SELECT i94port AS port_id, visatype AS visa_type, count(*) AS arrivals
           FROM immigration_records WHERE i94port IS NOT NULL GROUP BY ALL)
SELECT port_id, visa_type, arrivals,
       CAST(arrivals AS DOUBLE) / sum(arrivals) OVER (PARTITION BY port_id) AS share
FROM c
"""

OVERSTAY_BY_VISA_SQL = f"""
WITH r AS (
  SELECT visatype AS visa_type, {_DEP} AS dep,
         CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}')
              THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS until
  FROM immigration_records)
SELECT visa_type, count(*) AS records,
       count(*) FILTER (WHERE until IS NULL) AS open,
       count(*) FILTER (WHERE dep > until) AS overstayed,
       count(*) FILTER (WHERE dep IS NULL AND until < DATE '2017-12-31') AS still_present
FROM r GROUP BY visa_type
"""

ARRIVALS_ENRICHED_SQL = f"""
WITH cn AS (SELECT code, min(i94ctry) AS country_name FROM country_codes WHERE code IS NOT NULL GROUP BY code),
pn AS (SELECT id, min(port) AS port_label FROM port_codes WHERE id IS NOT NULL GROUP BY id),
sn AS (SELECT code, min(state) AS state_name FROM state_codes WHERE code IS NOT NULL GROUP BY code),
f AS (SELECT cicid, i94res, {_ARR} AS arrival_date, i94port AS port_name, i94addr AS destination_state,
             visatype AS visa_type FROM immigration_records)
SELECT f.cicid, f.arrival_date, f.port_name, f.destination_state, f.visa_type,
       cn.country_name, pn.port_label, sn.state_name,
       CAST(dayofweek(f.arrival_date) + 1 AS BIGINT) AS dayofweek,
       CAST(strftime(f.arrival_date, '%U') AS BIGINT) AS weekofyear
FROM f LEFT JOIN cn ON f.i94res = cn.code LEFT JOIN pn ON f.port_name = pn.id
       LEFT JOIN sn ON f.destination_state = sn.code
"""

STAY_LENGTH_BY_COUNTRY_SQL = f"""
WITH s AS (SELECT i94res, CAST({_DEP} - {_ARR} AS BIGINT) AS stay FROM immigration_records
           WHERE i94res IS NOT NULL AND arrdate IS NOT NULL AND depdate IS NOT NULL),
c AS (SELECT i94res, count(*) FILTER (WHERE stay >= 0) AS trips, avg(stay) FILTER (WHERE stay >= 0) AS mean_stay,
             max(stay) FILTER (WHERE stay >= 0) AS max_stay, count(*) FILTER (WHERE stay < 0) AS negative
      FROM s GROUP BY i94res),
n AS (SELECT code, min(i94ctry) AS country_name FROM country_codes WHERE code IS NOT NULL GROUP BY code)
SELECT CAST(c.i94res AS BIGINT) AS country_code, n.country_name, c.trips, c.mean_stay, c.max_stay, c.negative
FROM c LEFT JOIN n ON c.i94res = n.code
"""
