"""Ordered per-symbol series: chunking, halo rows and row-window operators.

A series is one symbol's rows in ``series_order`` (bar start, then the
revision tie-break). Row windows such as ``lag`` or a 20-row mean only need a
bounded number of preceding rows, so a long series can be cut into chunks that
are processed in parallel, as long as each chunk first receives a *halo*: the
last rows of the series before it.

Chunks are time buckets of ``bob`` whose width is chosen per symbol from its
row count, so a symbol holding a large share of all rows is spread over many
tasks while ordinary symbols stay in one chunk. The decision needs one small
aggregate (rows and time span per symbol); when no symbol is larger than the
target chunk size, no chunking or halo is planned at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.functions.columns import REVISION_ORDER, series_order

# Rows per chunk above which a symbol's series is split across tasks.
DEFAULT_CHUNK_ROWS = 2_000_000

# Narrowest chunk: one 15-minute bar slot, in microseconds.
MIN_CHUNK_MICROS = 15 * 60 * 1_000_000

CHUNK = "_chunk"
IS_DATA = "_is_data"


@dataclass(frozen=True)
class SeriesLayout:
    """A series DataFrame tagged with its chunk column.

    ``split`` is False when every symbol fits in one chunk; then ``_chunk``
    is the constant 0 and windows partition by the symbol alone.
    """

    df: DataFrame
    by: tuple[str, ...]
    time_col: str
    split: bool
    # With ``split``: the (small, collected) table of the keys that were split.
    hot: DataFrame | None = None

    @property
    def keys(self) -> list[str]:
        return list(self.by) + ([CHUNK] if self.split else [])


def order_columns(time_col: str = "bob") -> list[str]:
    return [time_col] + REVISION_ORDER


def plan_chunks(
    df: DataFrame,
    by: str | tuple[str, ...] = "symbol",
    time_col: str = "bob",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> SeriesLayout:
    """Tag each row with the chunk of its series.

    Per-symbol row counts are aggregated (with map-side partial aggregation,
    so a hot symbol costs no more than any other). Symbols above
    ``chunk_rows`` get a bucket width of about ``span * chunk_rows / rows``
    microseconds; the table of those symbols has at most
    ``total_rows / chunk_rows`` entries, which bounds both bringing it to the
    driver once and the broadcast that attaches widths to rows.
    """
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be at least 1")
    by = (by,) if isinstance(by, str) else tuple(by)
    t = F.unix_micros(F.col(time_col))
    stats = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.min(t).alias("_tmin"), F.max(t).alias("_tmax")
    )
    span = F.col("_tmax") - F.col("_tmin") + F.lit(1)
    hot = stats.where(F.col("_n") > chunk_rows).select(
        *by,
        "_tmin",
        F.greatest(
            F.lit(MIN_CHUNK_MICROS).cast("long"),
            F.ceil(span.cast("double") * F.lit(float(chunk_rows)) / F.col("_n")).cast("long"),
        ).alias("_width"),
    )
    # Taken once, so later stages reuse the widths instead of re-aggregating the input.
    hot_rows = hot.collect()
    if not hot_rows:
        return SeriesLayout(df.withColumn(CHUNK, F.lit(0)), by, time_col, False)
    hot = df.sparkSession.createDataFrame(hot_rows, hot.schema)
    tagged = df.join(F.broadcast(hot), list(by), "left").withColumn(
        CHUNK,
        F.when(F.col("_width").isNull(), F.lit(0).cast("long")).otherwise(
            F.coalesce(F.floor((t - F.col("_tmin")) / F.col("_width")), F.lit(-1)).cast("long")
        ),
    ).drop("_tmin", "_width")
    return SeriesLayout(tagged.select(*df.columns, CHUNK), by, time_col, True, hot.select(*by))


def with_halo(layout: SeriesLayout, n_prev: int, value_cols: list[str]) -> DataFrame:
    """Rows of the layout plus, per chunk, the ``n_prev`` series rows before it.

    Data rows get ``_is_data = 1``; halo rows get ``_is_data = 0``, the target
    chunk, the order columns and ``value_cols``, and nulls elsewhere. A halo
    row comes from the tail of an earlier chunk: each chunk's last ``n_prev``
    rows are offered to the next ``n_prev`` chunks and kept where their global
    position falls in the target's window. All tables here are bounded by
    ``n_prev`` squared times the number of chunks.
    """
    df = layout.df.withColumn(IS_DATA, F.lit(1))
    if not layout.split or n_prev <= 0:
        return df
    by = list(layout.by)
    oc = order_columns(layout.time_col)
    counts = df.groupBy(*by, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    ws = Window.partitionBy(*by).orderBy(CHUNK)
    counts = counts.withColumn("_idx", F.row_number().over(ws)).withColumn(
        "_start",
        F.coalesce(F.sum("_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    w_tail = Window.partitionBy(*by, CHUNK).orderBy(*[F.col(c).desc_nulls_last() for c in oc])
    tails = (
        df.select(*by, CHUNK, *oc, *value_cols)
        .withColumn("_rd", F.row_number().over(w_tail))
        .where(F.col("_rd") <= n_prev)
        .join(counts.select(*by, CHUNK, "_idx", "_start", "_n"), by + [CHUNK])
        .withColumn("_pos", F.col("_start") + F.col("_n") - F.col("_rd"))
        .withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(n_prev))))
        .withColumn("_tidx", F.col("_idx") + F.col("_k"))
        .drop(CHUNK, "_idx", "_start", "_n", "_rd", "_k")
    )
    targets = counts.select(*by, F.col("_idx").alias("_tidx"), F.col("_start").alias("_tstart"),
                            F.col(CHUNK).alias("_tchunk"))
    halo = (
        tails.join(targets, by + ["_tidx"])
        .where(F.col("_pos") >= F.col("_tstart") - F.lit(n_prev))
        .select(*by, F.col("_tchunk").alias(CHUNK), *oc, *value_cols, F.lit(0).alias(IS_DATA))
    )
    return df.unionByName(halo, allowMissingColumns=True)


def series_window(layout: SeriesLayout) -> Window:
    """Window over a (possibly halo-extended) series: halo rows first, then series order."""
    return Window.partitionBy(*layout.keys).orderBy(
        F.col(IS_DATA).asc(), *series_order(layout.time_col)
    )


def _finish(layout: SeriesLayout, df: DataFrame, new_cols: list[str], keep_chunk: bool = False) -> DataFrame:
    base = [c for c in layout.df.columns if keep_chunk or c != CHUNK]
    if layout.split:
        df = df.where(F.col(IS_DATA) == 1)
    return df.select(*base, *new_cols)


def prev_value(x: str, w: Window) -> Column:
    return F.lag(F.col(x), 1).over(w)


def delta_expr(x: str, w: Window) -> Column:
    return F.col(x) - prev_value(x, w)


def gain_expr(d: Column) -> Column:
    """Non-negative part of a change; null stays null (never ``greatest(d, 0)``)."""
    return F.when(d > 0, d).when(d.isNotNull(), F.lit(0.0))


def loss_expr(d: Column) -> Column:
    return F.when(d < 0, -d).when(d.isNotNull(), F.lit(0.0))


def true_range_expr(prev_close: Column) -> Column:
    """Largest of high-low, |high-prev| and |low-prev|, skipping nulls."""
    return F.greatest(
        F.col("high") - F.col("low"),
        F.abs(F.col("high") - prev_close),
        F.abs(F.col("low") - prev_close),
    )


def sma_expr(x: str, n: int, w: Window) -> Column:
    """Mean of the last ``n`` rows; null unless all ``n`` rows exist and are non-null."""
    f = w.rowsBetween(1 - n, 0)
    return F.when(F.count(F.col(x)).over(f) == n, F.avg(F.col(x)).over(f))


def check_period(n: int, what: str = "window") -> None:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"{what} must be a positive integer, got {n!r}")


def window_columns(
    df: DataFrame,
    columns: dict[str, callable],
    n_prev: int,
    value_cols: list[str],
    by: str = "symbol",
    time_col: str = "bob",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    layout: SeriesLayout | None = None,
    keep_chunk: bool = False,
) -> DataFrame:
    """Append row-window columns to a series.

    ``columns`` maps output names to functions of the series window that
    return a Column; ``n_prev`` is how many preceding rows they read and
    ``value_cols`` the columns those preceding rows must carry.
    """
    layout = layout or plan_chunks(df, by, time_col, chunk_rows)
    ext = with_halo(layout, n_prev, value_cols)
    w = series_window(layout)
    ext = ext.withColumns({name: fn(w) for name, fn in columns.items()})
    return _finish(layout, ext, list(columns), keep_chunk)


def add_prev_close(df: DataFrame, column: str = "close", output: str = "prev_close", **kw) -> DataFrame:
    """Previous row's value within the symbol; null on the first row."""
    return window_columns(df, {output: lambda w: prev_value(column, w)}, 1, [column], **kw)


def add_price_delta(df: DataFrame, column: str = "close", output: str | None = None, **kw) -> DataFrame:
    """Change from the previous row of the same symbol; null on the first row."""
    output = output or f"{column}_delta"
    return window_columns(df, {output: lambda w: delta_expr(column, w)}, 1, [column], **kw)


def add_gain_loss(df: DataFrame, column: str = "close", **kw) -> DataFrame:
    """Split the change into ``{column}_gain`` and ``{column}_loss``."""
    return window_columns(
        df,
        {
            f"{column}_gain": lambda w: gain_expr(delta_expr(column, w)),
            f"{column}_loss": lambda w: loss_expr(delta_expr(column, w)),
        },
        1,
        [column],
        **kw,
    )


def add_true_range(df: DataFrame, output: str = "true_range", **kw) -> DataFrame:
    """True range using the previous close of the same symbol."""
    return window_columns(df, {output: lambda w: true_range_expr(prev_value("close", w))}, 1, ["close"], **kw)


def add_sma(df: DataFrame, column: str = "close", window: int = 20, **kw) -> DataFrame:
    """``{column}_sma_{window}``: mean of the last ``window`` rows of the symbol."""
    check_period(window)
    return window_columns(
        df, {f"{column}_sma_{window}": lambda w: sma_expr(column, window, w)}, window - 1, [column], **kw
    )
