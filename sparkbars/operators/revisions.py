"""Revisions of bars: repeated rows, corrections and snapshots of one bar.

A bar is identified by its symbol (exactly as stored) and start time. Feeds
send the same bar more than once: exact repeats of a file, corrections with a
higher ``sequence``, and for some symbols a run of partial snapshots. The
final row of a bar is the one last by ``sequence`` (null first),
``received_at``, ``src_path`` and ``line_no``.

All reductions here are aggregations (``max_by`` over the revision rank), so
Spark combines partial results before the shuffle and a key with many
revisions costs no more than its number of map-side partials.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.columns import revision_rank

BAR_KEY = ["symbol", "bob"]


def _row_struct(df: DataFrame, exclude: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in df.columns if c not in exclude])


def final_bars(df: DataFrame, key: list[str] = BAR_KEY) -> DataFrame:
    """One row per key: the last revision, all columns of that row."""
    best = df.groupBy(*key).agg(F.max_by(_row_struct(df, key), revision_rank()).alias("_row"))
    return best.select(*[F.col(k) if k in key else F.col(f"_row.{k}").alias(k) for k in df.columns])


def latest_per_symbol(df: DataFrame, by: str = "symbol", time_col: str = "bob") -> DataFrame:
    """Per symbol, the row last by bar start and then revision."""
    best = df.groupBy(by).agg(F.max_by(_row_struct(df, [by]), revision_rank(time_col)).alias("_row"))
    return best.select(*[F.col(c) if c == by else F.col(f"_row.{c}").alias(c) for c in df.columns])


VALUE_COLUMNS = ["open", "close", "high", "low", "volume", "amount"]


def duplicate_report(df: DataFrame, key: list[str] = BAR_KEY) -> DataFrame:
    """Keys with more than one row: how many, how many distinct, and whether values conflict.

    Nulls count as values both for distinct rows and for conflicts. Equal rows
    are counted first, so a key with many repeats is spread over tasks.
    """
    values = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*key)
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.max("sequence").alias("max_sequence"),
            (~F.min(values).eqNullSafe(F.max(values))).alias("conflict"),
        )
        .where(F.col("n_rows") > 1)
    )


def upsert(table: DataFrame, batch: DataFrame, key: list[str] = BAR_KEY) -> DataFrame:
    """Merge a batch into a keyed bar table: a row replaces the stored one when it is a later revision.

    Re-merging a batch changes nothing, since the stored row is already at
    least as late as any row of the batch.
    """
    return final_bars(table.unionByName(batch), key)
