"""Top-k with ties and skew-safe "row with the largest value" per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_with_ties(
    df: DataFrame, partition: Sequence[str], order: Column, k: int, rank_name: str = "rank"
) -> DataFrame:
    """Rows whose rank (1 + rows of the partition strictly ahead) is at most ``k``.

    Meant for already aggregated rows: each window partition holds one group's
    aggregates (e.g. the ports of one month), never raw fact rows.
    """
    w = Window.partitionBy(*partition).orderBy(order)
    return df.withColumn(rank_name, F.rank().over(w)).where(F.col(rank_name) <= k)


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], keep: Sequence[str]) -> DataFrame:
    """Per group of ``keys``, the row that sorts first by ``order`` (ascending).

    Uses ``min`` over a struct instead of a window, so it aggregates partially on the
    map side: a key holding a third of all rows still shuffles one row per task.
    """
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(c) for c in keep]
    best = F.min(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in keep])
