"""Approximate aggregates and sampling over the arrival records.

Distinct counts use HyperLogLog++ sketches and quantiles use counts per value.  Both are
built per task and merged, so a port holding a third of all records costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.plans.arrivals import stay_days
from wharf.tables import IMMIGRATION, read_table

# Relative standard deviation of the distinct-count sketch (about 12 KB per group).
DISTINCT_RSD = 0.01


def approx_distinct_admissions_by_port(spark: SparkSession, source_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate number of distinct admission numbers per port (NULL port is a group)."""
    rec = read_table(spark, source_dir, IMMIGRATION)
    return rec.groupBy(F.col("i94port").alias("port_id")).agg(
        F.approx_count_distinct("admnum", rsd).alias("admissions")
    )


def _quantiles(df: DataFrame, key: str, value: str, probs: list[float], names: list[str], cast: str | None) -> DataFrame:
    """Per ``key``: n and the ``probs`` quantiles of ``value``.

    Rows are counted per group and value first; running sums over those counts give the
    rank of every value.  Ages and stays take few distinct values, so what is ranked stays
    small however many rows a group has.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(key)
    ranked = counts.withColumn("n", F.sum("_rows").over(group)).withColumn(
        "_last", F.sum("_rows").over(group.orderBy(value)))
    picks = []
    for q, name in zip(probs, names):
        # The nearest rank when it lies within 1% of n of q * n, else the ceiling rank
        # (which always has at most (q + 1%) n values below it and (q - 1%) n at or below).
        target = F.lit(q) * F.col("n")
        nearest = F.round(target)
        chosen = F.when(F.abs(nearest - target) <= F.lit(0.01) * F.col("n"), nearest).otherwise(F.ceil(target))
        rank = F.least(F.greatest(chosen.cast("long"), F.lit(1)), F.col("n"))
        picks.append(F.min(F.when(F.col("_last") >= rank, F.col(value))).cast(cast or "double").alias(name))
    return ranked.groupBy(key).agg(F.max("n").alias("n"), *picks)


def approx_age_quantiles_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of traveller age per visa class."""
    ages = read_table(spark, source_dir, IMMIGRATION).where(F.col("i94bir") >= 0)
    ages = ages.select(F.col("visatype").alias("visa_type"), "i94bir")
    return _quantiles(ages, "visa_type", "i94bir", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], None)


def approx_stay_quantiles_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stay length per port."""
    rec = read_table(spark, source_dir, IMMIGRATION).where(F.col("arrdate").isNotNull() & F.col("depdate").isNotNull())
    stays = rec.select(F.col("i94port").alias("port_id"), stay_days().alias("stay")).where(F.col("stay") >= 0)
    return _quantiles(stays, "port_id", "stay", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], "long")


def approx_stay_quantiles_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stay length per country of
    residence (stays of zero days or more; NULL country is a group)."""
    rec = read_table(spark, source_dir, IMMIGRATION).where(F.col("arrdate").isNotNull() & F.col("depdate").isNotNull())
    stays = rec.select(F.col("i94res").cast("long").alias("country_code"), stay_days().alias("stay")).where(
        F.col("stay") >= 0
    )
    return _quantiles(stays, "country_code", "stay", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], "long")


# Default share and seed of the reproducible sample.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def sample_immigration_records(
    spark: SparkSession, source_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Keep each record (repeats separately) with probability ``fraction``.

    A record is chosen by a hash of the seed and its place in its file, so the same seed and
    input give the same rows however the files are split.
    """
    rec = read_table(spark, source_dir, IMMIGRATION)
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return rec.where(F.pmod(place, F.lit(1 << 40)) < F.lit(int(fraction * (1 << 40))))
