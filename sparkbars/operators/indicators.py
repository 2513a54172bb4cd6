"""Per-symbol technical indicators as lazy DataFrame transformations.

Every function appends columns to its input and keeps all input rows and
columns; temporary columns never leave the function. Series are one symbol's
rows, the symbol compared exactly as stored, in bar-start order with the
revision tie-break (``sequence`` null first, ``received_at``, ``src_path``,
``line_no``). Windows count rows, not time, so they run across nights and
suspensions. Warm-up rows stay null and are never filled.

Several indicators requested together share one chunk plan, one halo window
stage and one recursive-mean stage, so ``with_indicators`` costs about as much
as its most expensive member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.operators.recurrence import POS, Diff, Ewm, apply_recurrences, ema_alpha, wilder_alpha
from sparkbars.operators.series import (
    CHUNK,
    DEFAULT_CHUNK_ROWS,
    SeriesLayout,
    check_period,
    delta_expr,
    gain_expr,
    loss_expr,
    plan_chunks,
    prev_value,
    sma_expr,
    true_range_expr,
    window_columns,
)

DEFAULT_INDICATORS = ("sma", "ema", "macd", "rsi", "atr")


def rsi_expr(g, l):
    """100 when the mean loss is zero (a flat series gives 100), null while warming up."""
    return (
        F.when(g.isNull() | l.isNull(), F.lit(None).cast("double"))
        .when(l == 0, F.lit(100.0))
        .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / l))
    )


def compute(
    df: DataFrame,
    sma: list[tuple[str, int]] = (),
    ema: list[tuple[str, int]] = (),
    wilder: list[tuple[str, int]] = (),
    macd: list[tuple[str, int, int, int]] = (),
    rsi: list[tuple[str, int]] = (),
    atr: list[int] = (),
    by: str = "symbol",
    time_col: str = "bob",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    macd_prefix: str = "",
    position: str | None = None,
) -> DataFrame:
    """Append any mix of indicators in one plan.

    ``sma``/``ema``/``wilder``/``rsi`` take ``(column, period)``, ``macd``
    takes ``(column, fast, slow, signal)`` with an optional fifth item, a
    column prefix for that MACD (default ``macd_prefix``), and ``atr`` takes
    periods. With
    ``position``, a column of that name orders rows exactly as the series
    was processed, which tells exact repeats apart.
    """
    for _, n in list(sma) + list(ema) + list(wilder) + list(rsi):
        check_period(n)
    macd = [(c, f, s, g, rest[0] if rest else macd_prefix) for c, f, s, g, *rest in macd]
    names = [f"{m[4]}{m[0]}_macd" for m in macd]
    if len(set(names)) < len(names):
        raise ValueError(f"MACD outputs collide: {names}; give each a different prefix")
    for _, f, s, g, _ in macd:
        for n in (f, s, g):
            check_period(n)
    for n in atr:
        check_period(n)

    layout = plan_chunks(df, by, time_col, chunk_rows)
    if layout.split and layout.hot is not None:
        # Only the split keys take the chunked path; every other key runs in
        # the single ordered pass. A key's rows all land on one side.
        keys = F.broadcast(layout.hot)
        cond = [layout.df[k].eqNullSafe(keys[k]) for k in layout.by]
        parts = [
            SeriesLayout(layout.df.join(keys, cond, "left_anti"), layout.by, time_col, False),
            SeriesLayout(layout.df.join(keys, cond, "left_semi"), layout.by, time_col, True),
        ]
        runs = [_compute_on(df, part, sma, ema, wilder, macd, rsi, atr, by, time_col, position) for part in parts]
        return runs[0].unionByName(runs[1])
    return _compute_on(df, layout, sma, ema, wilder, macd, rsi, atr, by, time_col, position)


def _compute_on(df, layout, sma, ema, wilder, macd, rsi, atr, by, time_col, position) -> DataFrame:
    win: dict = {}
    n_prev = 0
    lag_cols: set[str] = set()
    for col, n in sma:
        win[f"{col}_sma_{n}"] = (lambda c, k: lambda w: sma_expr(c, k, w))(col, n)
        n_prev = max(n_prev, n - 1)
        lag_cols.add(col)
    for col, _ in rsi:
        win[f"_{col}__delta"] = (lambda c: lambda w: delta_expr(c, w))(col)
        n_prev = max(n_prev, 1)
        lag_cols.add(col)
    if atr:
        win["_close__prev"] = lambda w: prev_value("close", w)
        n_prev = max(n_prev, 1)
        lag_cols.add("close")

    frame = layout.df
    if position and not win:
        win["_close__prev"] = lambda w: prev_value("close", w)
    if win and (position or ema or wilder or macd or rsi or atr):
        # Exact repeats tie on every order column but get different lagged
        # values; the recursive stage must see them in the window's order.
        win[POS] = lambda w: F.row_number().over(w).cast("long")
    if win:
        frame = window_columns(df, win, n_prev, sorted(lag_cols), by=by, time_col=time_col,
                               layout=layout, keep_chunk=True)
    derived = {}
    for col, _ in rsi:
        d = F.col(f"_{col}__delta")
        derived[f"_{col}__gain"] = gain_expr(d)
        derived[f"_{col}__loss"] = loss_expr(d)
    if atr:
        derived["_tr"] = true_range_expr(F.col("_close__prev"))
    if derived:
        frame = frame.withColumns(derived)

    steps = []
    for col, n in ema:
        steps.append(Ewm(f"{col}_ema_{n}", col, ema_alpha(n), n))
    for col, n in wilder:
        steps.append(Ewm(f"{col}_wilder_{n}", col, wilder_alpha(n), n))
    final = {}
    for col, fast, slow, signal, prefix in macd:
        p = f"{prefix}{col}_macd"
        steps += [
            Ewm(f"_{p}__fast", col, ema_alpha(fast), slow),
            Ewm(f"_{p}__slow", col, ema_alpha(slow), slow),
            Diff(f"{p}_diff", f"_{p}__fast", f"_{p}__slow"),
            Ewm(f"{p}_dea", f"{p}_diff", ema_alpha(signal), signal),
        ]
        final[f"{p}_bar"] = F.lit(2.0) * (F.col(f"{p}_diff") - F.col(f"{p}_dea"))
    for col, n in rsi:
        steps += [
            Ewm(f"_{col}__g{n}", f"_{col}__gain", wilder_alpha(n), n),
            Ewm(f"_{col}__l{n}", f"_{col}__loss", wilder_alpha(n), n),
        ]
        final[f"{col}_rsi_{n}"] = rsi_expr(F.col(f"_{col}__g{n}"), F.col(f"_{col}__l{n}"))
    for n in atr:
        steps.append(Ewm(f"atr_{n}", "_tr", wilder_alpha(n), n))

    if steps:
        out_layout, _ = apply_recurrences(SeriesLayout(frame, layout.by, time_col, layout.split), steps)
        frame = out_layout.df
    if final:
        frame = frame.withColumns(final)

    outputs = [f"{c}_sma_{n}" for c, n in sma]
    outputs += [f"{c}_ema_{n}" for c, n in ema]
    outputs += [f"{c}_wilder_{n}" for c, n in wilder]
    for c, _, _, _, prefix in macd:
        p = f"{prefix}{c}_macd"
        outputs += [f"{p}_diff", f"{p}_dea", f"{p}_bar"]
    outputs += [f"{c}_rsi_{n}" for c, n in rsi]
    outputs += [f"atr_{n}" for n in atr]
    if position:
        frame = frame.withColumn(position, F.struct(F.col(CHUNK).cast("long").alias("chunk"), F.col(POS).alias("row")))
        outputs.append(position)
    return frame.select(*[c for c in df.columns if c != CHUNK], *outputs)


def add_sma(df: DataFrame, column: str = "close", window: int = 20, **kw) -> DataFrame:
    """``{column}_sma_{window}``: mean of the row and the ``window-1`` rows before it."""
    return compute(df, sma=[(column, window)], **kw)


def add_ema(df: DataFrame, column: str = "close", window: int = 20, **kw) -> DataFrame:
    """``{column}_ema_{window}`` = E(column, 2/(window+1), window), seeded by the first value."""
    return compute(df, ema=[(column, window)], **kw)


def add_wilder_smooth(df: DataFrame, column: str = "close", window: int = 14, **kw) -> DataFrame:
    """``{column}_wilder_{window}`` = E(column, 1/window, window)."""
    return compute(df, wilder=[(column, window)], **kw)


def add_macd(df: DataFrame, column: str = "close", fast: int = 12, slow: int = 26, signal: int = 9,
             prefix: str = "", **kw) -> DataFrame:
    """``{column}_macd_diff``, ``_dea`` and ``_bar`` (2 x (diff - dea)).

    Both legs of the diff wait for ``slow`` values; the signal line starts at
    the first visible diff. ``prefix`` keeps two MACD calls from colliding.
    """
    return compute(df, macd=[(column, fast, slow, signal)], macd_prefix=prefix, **kw)


def add_rsi(df: DataFrame, column: str = "close", window: int = 14, **kw) -> DataFrame:
    """``{column}_rsi_{window}`` with Wilder-smoothed gains and losses."""
    return compute(df, rsi=[(column, window)], **kw)


def add_atr(df: DataFrame, window: int = 14, **kw) -> DataFrame:
    """``atr_{window}``: Wilder-smoothed true range; the first true range is high - low."""
    return compute(df, atr=[window], **kw)


def with_indicators(df: DataFrame, column: str = "close", **kw) -> DataFrame:
    """All five indicators at their default periods, computed in one job."""
    return compute(
        df,
        sma=[(column, 20)],
        ema=[(column, 20)],
        macd=[(column, 12, 26, 9)],
        rsi=[(column, 14)],
        atr=[14],
        **kw,
    )
