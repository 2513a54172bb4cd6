"""Ranks within groups of any size, and the correlation of two of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(value: Column) -> Column:
    """A number that never falls as ``value`` grows; values of like magnitude share one."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value) * 1e6) * 50)


def add_mean_rank(df: DataFrame, group: list[str], column: str, output: str) -> DataFrame:
    """Rank of ``column`` within its group from 1 up; equal values share their mean rank.

    Equal values are counted first and ranked within buckets of values, and each
    bucket starts where the one below it ends. So no task sorts a whole group.
    Group keys and values must not be null.
    """
    counts = df.groupBy(*group, column).agg(F.count(F.lit(1)).alias("_n")).withColumn("_bucket", _bucket(F.col(column)))
    below = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = counts.groupBy(*group, "_bucket").agg(F.sum("_n").alias("_size"))
    buckets = buckets.select(*group, "_bucket", F.coalesce(F.sum("_size").over(below), F.lit(0)).alias("_below"))
    within = Window.partitionBy(*group, "_bucket").orderBy(column).rowsBetween(Window.unboundedPreceding, 0)
    ranks = (
        counts.withColumn("_up_to", F.sum("_n").over(within))
        .join(buckets, [*group, "_bucket"])
        .select(*group, column, (F.col("_below") + F.col("_up_to") - (F.col("_n") - 1) / 2).alias(output))
    )
    return df.join(ranks, [*group, column])


def rank_correlation(df: DataFrame, group: list[str], x: str, y: str) -> DataFrame:
    """Per group, the rows with both values (``n``) and the correlation of their ranks (``ic``).

    ``ic`` is null for fewer than two such rows, or when all values of one side are equal.
    """
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*group, x, y)
    ranked = add_mean_rank(add_mean_rank(both, group, x, "_rx"), group, y, "_ry")
    ic = F.try_divide(F.covar_pop("_rx", "_ry"), F.stddev_pop("_rx") * F.stddev_pop("_ry"))
    found = ranked.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), ic.alias("ic"))
    return df.select(*group).distinct().join(found, group, "left").fillna(0, ["n"])
