"""Grouping steps: means, distinct values, conditional-sum pivots and rollups.

All of them are plain ``groupBy`` aggregations, so Spark combines partial results on
the map side before the shuffle and a hot key never travels as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_avg(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Unweighted mean of ``value`` per ``keys``; NULLs skipped, all-NULL groups give NULL."""
    return df.groupBy(*keys).agg(F.avg(value).alias(alias or value))


def distinct_values(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Distinct values of one column; NULL survives once."""
    return df.select(F.col(column).alias(alias or column)).distinct()


def conditional_pivot(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    value: str,
    columns: Sequence[tuple[str, str]],
) -> DataFrame:
    """Long to wide: one ``sum(value)`` column per ``(label value, column name)`` pair.

    Equivalent to ``groupBy(keys).pivot(label, values).sum(value)`` but with a single
    aggregation (and so a single shuffle).  A label absent from a group gives NULL,
    and a group holding only unlisted labels keeps its row with NULLs.
    """
    lab = F.col(label)
    sums = [F.sum(F.when(lab == text, F.col(value))).alias(name) for text, name in columns]
    return df.groupBy(*keys).agg(*sums)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def rollup_counts(df: DataFrame, outer: str, inner: str, levels: Sequence[str]) -> DataFrame:
    """Row counts per ``(outer, inner)``, per ``outer`` and overall in one result.

    ``levels`` names the three levels, finest first.  The level column tells a real NULL
    group from a rolled-up one.  Rows are counted per finest group before the rollup
    multiplies them, so the expansion works on counts, not on raw rows.
    """
    gid = F.grouping_id(outer, inner)
    # Count the finest groups first; the rollup then expands only those counts.
    finest = df.groupBy(outer, inner).agg(F.count(F.lit(1)).alias("_n"))
    return (
        finest.rollup(outer, inner)
        .agg(F.sum("_n").alias("arrivals"), gid.alias("_gid"))
        .select(
            F.when(F.col("_gid") == 0, F.lit(levels[0]))
            .when(F.col("_gid") == 1, F.lit(levels[1]))
            .otherwise(F.lit(levels[2]))
            .alias("level"),
            outer,
            inner,
            "arrivals",
        )
    )
