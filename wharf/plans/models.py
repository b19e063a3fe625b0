"""Models over the warehouse inputs: climate zones and arrival forecasts.

Both run as Spark jobs end to end: features are aggregates, the clustering is MLlib's
distributed k-means, and the forecast is a per-port least-squares fit computed with
aggregate functions.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.dates import epoch_days_to_date
from wharf.tables import IMMIGRATION, SERIES_KEYS, TEMPERATURES, read_table
from wharf.workspace import checkpoint_root

MONTHS = list(range(1, 13))
MONTH_COLUMNS = [f"m{m:02d}" for m in MONTHS]
SERIES_OUT = [k.lower() for k in SERIES_KEYS]


def monthly_profiles(readings: DataFrame) -> DataFrame:
    """Per series, the mean temperature of each calendar month over its whole record.

    A month without readings takes the series' annual mean, so every series with any
    reading gets a full twelve-month profile.
    """
    per_month = (
        readings.where(F.col("AverageTemperature").isNotNull())
        .groupBy(*[F.col(k).alias(k.lower()) for k in SERIES_KEYS], F.month("dt").alias("month"))
        .agg(F.avg("AverageTemperature").alias("t"))
    )
    wide = per_month.groupBy(*SERIES_OUT).agg(
        *[F.avg(F.when(F.col("month") == m, F.col("t"))).alias(c) for m, c in zip(MONTHS, MONTH_COLUMNS)],
        F.avg("t").alias("mean_temperature"),
        F.count(F.lit(1)).alias("months"),
    )
    filled = [F.coalesce(F.col(c), F.col("mean_temperature")).alias(c) for c in MONTH_COLUMNS]
    return wide.select(*SERIES_OUT, *filled, "mean_temperature", "months").withColumn(
        "seasonal_range", F.greatest(*MONTH_COLUMNS) - F.least(*MONTH_COLUMNS)
    )


# Default number of climate zones and clustering seed.
ZONES = 5
ZONE_SEED = 7


def cluster_profiles(profiles: DataFrame, zones: int = ZONES, seed: int = ZONE_SEED, max_iter: int = 40) -> DataFrame:
    """Assign each profile to one of ``zones`` k-means clusters of its twelve monthly means."""
    # The profiles are an aggregation over every reading; write them once to the shared
    # checkpoint folder so the counting, the k-means passes and the assignment reuse
    # them, and a lost executor does not send the fit back to the raw readings.
    checkpoint_root(profiles.sparkSession)
    profiles = profiles.checkpoint()
    features = VectorAssembler(inputCols=MONTH_COLUMNS, outputCol="features").transform(profiles)
    n = profiles.count()
    k = max(1, min(zones, n))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="zone").fit(features)
    return model.transform(features).drop("features")


def climate_clusters(spark: SparkSession, source_dir: str, zones: int = ZONES, seed: int = ZONE_SEED) -> DataFrame:
    """Climate zone of every temperature series from its monthly profile.

    Series without any reading keep a row with a NULL zone.
    """
    readings = read_table(spark, source_dir, TEMPERATURES)
    profiles = monthly_profiles(readings)
    zoned = cluster_profiles(profiles, zones, seed).select(
        *SERIES_OUT, "zone", "mean_temperature", "seasonal_range", "months"
    )
    series = readings.select(*[F.col(k).alias(k.lower()) for k in SERIES_KEYS]).distinct()
    keys = [series[c].eqNullSafe(zoned[c]) for c in SERIES_OUT]
    return series.join(zoned, keys, "left").select(
        *[series[c] for c in SERIES_OUT], "zone", "mean_temperature", "seasonal_range", "months"
    )


# Months ahead to forecast.
HORIZON = 3


def monthly_port_history(records: DataFrame) -> DataFrame:
    """Arrivals per port and arrival month over the months the deliveries cover.

    Months before the first delivery month hold only late records and do not count.  A port's
    history begins with its first arrivals in the span, or with the span if it has none there;
    months without arrivals count as 0.
    """
    file_month = F.make_date(F.col("i94yr").cast("int"), F.col("i94mon").cast("int"), F.lit(1))
    span = records.agg(F.min(file_month).alias("first"), F.max(file_month).alias("last")).collect()[0]
    month = F.trunc(epoch_days_to_date("arrdate"), "month")
    counts = (
        records.where(F.col("i94port").isNotNull())
        .select(F.col("i94port").alias("port_id"), month.alias("month"))
        .groupBy("port_id", "month")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    covered = F.when(F.col("month").between(span["first"], span["last"]), F.col("month"))
    ports = counts.groupBy("port_id").agg(F.coalesce(F.min(covered), F.lit(span["first"])).alias("_first"))
    all_months = ports.select(
        "port_id",
        F.explode(F.sequence(F.col("_first"), F.lit(span["last"]), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    return all_months.join(counts, ["port_id", "month"], "left").select(
        "port_id", "month", F.coalesce(F.col("arrivals"), F.lit(0)).alias("arrivals")
    )


def trend_forecast(history: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Least-squares linear trend per port, extended ``horizon`` months past its last month.

    A port with one month of history is forecast flat at that month's value; forecasts
    never go below zero.
    """
    t = F.months_between(F.col("month"), F.lit("1970-01-01").cast("date")).cast("double")
    fit = history.withColumn("t", t).groupBy("port_id").agg(
        F.regr_slope("arrivals", "t").alias("slope"),
        F.regr_intercept("arrivals", "t").alias("intercept"),
        F.avg("arrivals").alias("level"),
        F.count(F.lit(1)).alias("history_months"),
        F.max("month").alias("last_month"),
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    month = F.add_months(F.col("last_month"), F.col("horizon"))
    t_ahead = F.months_between(month, F.lit("1970-01-01").cast("date"))
    value = F.coalesce(F.col("intercept") + F.col("slope") * t_ahead, F.col("level"))
    return ahead.select(
        "port_id",
        month.alias("month"),
        "horizon",
        F.greatest(value, F.lit(0.0)).alias("forecast"),
        "slope",
        "history_months",
    )


def monthly_arrivals_forecast(spark: SparkSession, source_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Forecast the next ``horizon`` months of arrivals per port from its monthly history."""
    return trend_forecast(monthly_port_history(read_table(spark, source_dir, IMMIGRATION)), horizon)
