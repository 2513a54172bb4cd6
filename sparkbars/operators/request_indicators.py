"""Indicators over the bars of every load request, each request's warm-up starting at its own first bar.

Requests for one symbol overlap, so the rows returned can be many times the
bars. Sorting them by request would move them all; instead the work is done
once per bar and corrected for each request when the rows are joined.

A request covers whole local days, so its bars are a run of its symbol's
series. The moving average is that of the series once the request has enough
bars. A recursive mean is linear in the value it starts from: within a day it
is ``unit * y + rest``, where ``y`` is the mean at the day's first change, and
only ``y`` depends on the request. It is carried from day to day for each
symbol and first day asked for, a table bounded by requests times days. All
terms are positive, so nothing cancels.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.functions.time import local_date
from sparkbars.operators.indicators import rsi_expr
from sparkbars.operators.recurrence import POS, Ewm, apply_recurrences, wilder_alpha
from sparkbars.operators.requests import ROWS_PER_TASK, asked_days, join_days
from sparkbars.operators.series import (
    CHUNK, DEFAULT_CHUNK_ROWS, SeriesLayout, delta_expr, gain_expr, loss_expr, sma_expr, window_columns,
)

DAY = ["symbol", "_day"]


def _day_columns(bars: DataFrame, sma: int, alpha: float, chunk_rows: int) -> DataFrame:
    """``bars`` with the moving average of their symbol and the parts of the recursive means of their day."""
    columns = {"_sma": lambda w: sma_expr("close", sma, w), "_delta": lambda w: delta_expr("close", w),
               POS: lambda w: F.row_number().over(w).cast("long")}
    df = window_columns(bars, columns, max(sma - 1, 1), ["close"], chunk_rows=chunk_rows, keep_chunk=True)
    w = Window.partitionBy(*DAY).orderBy(CHUNK, POS)
    w_sofar = w.rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumns({"_row": F.row_number().over(w).cast("long"), "_seen": F.count("_delta").over(w_sofar),
                         "_at_open": F.first(F.col("_delta").isNotNull()).over(w_sofar).cast("long")})
    df = df.drop(CHUNK, POS).withColumnRenamed("_row", POS).withColumn("_own_seen", F.col("_seen") - F.col("_at_open"))
    delta = F.col("_delta")
    first = delta.isNotNull() & (F.col("_seen") == 1)
    # A request that starts on this day has no change at the day's first bar.
    own = F.when(F.col(POS) > 1, delta)
    df = df.withColumns({
        "_x_unit": F.when(delta.isNotNull(), first.cast("double")),
        "_x_gain": F.when(first, F.lit(0.0)).otherwise(gain_expr(delta)),
        "_x_loss": F.when(first, F.lit(0.0)).otherwise(loss_expr(delta)),
        "_x_own_gain": gain_expr(own),
        "_x_own_loss": loss_expr(own),
    })
    inputs = [c for c in df.columns if c.startswith("_x_")]
    steps = [Ewm(c.replace("_x_", "_"), c, alpha, 1) for c in inputs]
    return apply_recurrences(SeriesLayout(df, tuple(DAY), "bob", False), steps)[0].df.drop("_at_open", *inputs)


def _day_summaries(df: DataFrame) -> DataFrame:
    """Per symbol and day what a request's means need to pass over the day."""
    at = F.when(F.col("_delta").isNotNull(), F.col(POS))
    return df.groupBy(*DAY).agg(
        F.max(POS).alias("rows"),
        F.max("_seen").alias("seen"),
        F.max("_own_seen").alias("own_seen"),
        (F.min(at) - 1).alias("lead"),
        (F.max(POS) - F.max(at)).alias("trail"),
        F.min_by(F.struct(gain_expr(F.col("_delta")).alias("gain"), loss_expr(F.col("_delta")).alias("loss")), at).alias("first"),
        F.max_by(F.struct("_unit", "_gain", "_loss", "_own_gain", "_own_loss"), at).alias("last"),
    )


ENTERING = "symbol string, _start date, _day date, _before long, _seen_before long, _y_gain double, _y_loss double"


def _entering_states(starts: DataFrame, days: DataFrame, alpha: float) -> DataFrame:
    """Per symbol, first day asked for and later day: bars and changes before it, and the means at its first change."""

    def over_days(asked: pa.Table, summaries: pa.Table) -> pa.Table:
        days = sorted(summaries.to_pylist(), key=lambda d: d["_day"])
        out = []
        for ask in asked.to_pylist():
            rows = seen = gap = 0
            gain = loss = None
            for d in days:
                if not ask["_start"] <= d["_day"] <= ask["_end"]:
                    continue
                y_gain = y_loss = None
                last = d["last"]
                if not rows:
                    if d["own_seen"]:
                        gain, loss, gap = last["_own_gain"], last["_own_loss"], d["trail"]
                elif d["seen"]:
                    y_gain, y_loss = d["first"]["gain"], d["first"]["loss"]
                    if seen:
                        u = (1.0 - alpha) ** (gap + d["lead"] + 1)
                        y_gain, y_loss = ((u * y + alpha * x) / (u + alpha) for y, x in ((gain, y_gain), (loss, y_loss)))
                    gain, loss = last["_unit"] * y_gain + last["_gain"], last["_unit"] * y_loss + last["_loss"]
                    gap = d["trail"]
                else:
                    gap += d["rows"]
                out.append((ask["symbol"], ask["_start"], d["_day"], rows, seen, y_gain, y_loss))
                seen += d["seen"] if rows else d["own_seen"]
                rows += d["rows"]
        kinds = [pa.string(), pa.date32(), pa.date32(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        names = [c.split()[0] for c in ENTERING.split(", ")]
        return pa.table([pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)], names=names)

    return starts.groupBy("symbol").cogroup(days.groupBy("symbol")).applyInArrow(over_days, ENTERING)


def serve_with_indicators(
    requests: DataFrame,
    bars: DataFrame,
    freq: str,
    scratch: str,
    sma: int = 20,
    rsi: int = 14,
    rows_per_task: int = ROWS_PER_TASK,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """The rows of ``serve_requests`` with ``close_sma_{sma}`` and ``close_rsi_{rsi}`` over each request's own bars.

    The bars asked for are written to the new folder ``scratch`` once, with the columns that all requests share.
    """
    alpha = wilder_alpha(rsi)
    days, tagged = asked_days(requests, bars, freq)
    days = days.withColumn("_start", local_date("_from"))
    wanted = days.select(F.col("_req_symbol").alias("symbol"), "_day").distinct()
    _day_columns(tagged.join(wanted, DAY, "left_semi").select(*tagged.columns), sma, alpha, chunk_rows).write.option(
        "compression", "zstd").parquet(scratch)
    shared = bars.sparkSession.read.parquet(scratch)
    starts = days.groupBy(F.col("_req_symbol").alias("symbol"), "_start").agg(F.max("_day").alias("_end"))
    entering = _entering_states(starts, _day_summaries(shared), alpha).withColumnRenamed("symbol", "_req_symbol")
    joined = join_days(days.join(entering, ["_req_symbol", "_start", "_day"]), shared, rows_per_task)

    starting = F.col("_before") == 0
    gain = F.when(starting, F.col("_own_gain")).otherwise(F.col("_unit") * F.col("_y_gain") + F.col("_gain"))
    loss = F.when(starting, F.col("_own_loss")).otherwise(F.col("_unit") * F.col("_y_loss") + F.col("_loss"))
    seen = F.when(starting, F.col("_own_seen")).otherwise(F.col("_seen_before") + F.col("_seen"))
    return joined.select(
        "request_id", "freq", *bars.columns,
        F.when(F.col("_before") + F.col(POS) >= sma, F.col("_sma")).alias(f"close_sma_{sma}"),
        F.when(seen >= rsi, rsi_expr(gain, loss)).alias(f"close_rsi_{rsi}"),
    )
