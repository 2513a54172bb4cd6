"""Larger bars built from smaller ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_up(df: DataFrame, keys: list[str], time_col: str = "bob", *extra: Column) -> DataFrame:
    """One bar per ``keys``: first open, last close, highest high, lowest low, total volume and amount.

    Nulls are skipped, so a value is null only when all of its rows are. The
    input must hold one row per bar start. ``extra`` aggregates are appended.
    """

    def when_known(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.col(time_col))

    return df.groupBy(*keys).agg(
        F.min_by("open", when_known("open")).alias("open"),
        F.max_by("close", when_known("close")).alias("close"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("amount").alias("amount"),
        *extra,
    )
