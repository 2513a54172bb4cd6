"""Indicator jobs over the intraday and daily bar stores.

Series are one symbol's rows exactly as stored (a padded symbol is its own
series) in bar-start order with the revision tie-break. Every input row is
kept, repeats included; the jobs only append columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkbars.operators import indicators, series
from sparkbars.operators.revisions import final_bars
from sparkbars.plans.tables import daily, intraday


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.add_sma(intraday(spark, data_dir), "close", 20)


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.add_ema(intraday(spark, data_dir), "close", 20)


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.add_macd(intraday(spark, data_dir), "close", 12, 26, 9)


FAST_MACD = ("close", 6, 13, 5, "fast_")


def macd_custom_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default MACD of close next to a faster one (periods 6, 13, 5) under a ``fast_`` prefix.

    Both are computed in one pass over each series.
    """
    return indicators.compute(intraday(spark, data_dir), macd=[("close", 12, 26, 9), FAST_MACD])


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.add_rsi(intraday(spark, data_dir), "close", 14)


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.add_atr(intraday(spark, data_dir), 14)


def wilder_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.add_wilder_smooth(intraday(spark, data_dir), "close", 14)


def with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.with_indicators(intraday(spark, data_dir))


def indicators_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.with_indicators(daily(spark, data_dir))


def final_bar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five indicators on closed bars only: the last revision per symbol and bar start."""
    return indicators.with_indicators(final_bars(intraday(spark, data_dir)))


def prev_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.add_prev_close(intraday(spark, data_dir))


def price_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.add_price_delta(intraday(spark, data_dir))


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.add_gain_loss(intraday(spark, data_dir))


def true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.add_true_range(intraday(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). The recursive mean is a recursive CTE stepping one
# row per symbol at a time, which states the definition literally.
# ---------------------------------------------------------------------------

SERIES_ORDER_SQL = "bob, sequence NULLS FIRST, received_at, src_path, line_no"


def _ewm_step(x: str, i: int, alpha: float, m: int) -> list[str]:
    q = repr(1.0 - alpha)
    a = repr(alpha)
    u = f"pow({q}, r.k{i} + 1)"
    y = f"CASE WHEN {x} IS NULL THEN r.y{i} WHEN r.sd{i} THEN ({u} * r.y{i} + {a} * {x}) / ({u} + {a}) ELSE {x} END"
    return [
        f"{y} AS y{i}",
        f"CASE WHEN {x} IS NULL THEN r.k{i} + 1 ELSE 0 END AS k{i}",
        f"r.n{i} + CASE WHEN {x} IS NULL THEN 0 ELSE 1 END AS n{i}",
        f"(r.sd{i} OR {x} IS NOT NULL) AS sd{i}",
        f"CASE WHEN {x} IS NOT NULL AND r.n{i} + 1 >= {m} THEN {y} END AS o{i}",
    ]


def ewm_sql(source: str, specs: list[tuple[str, str, float, int]], by: str = "symbol",
            order: str = SERIES_ORDER_SQL, keep_rn: bool = False) -> str:
    """SQL appending ``E(input, alpha, m)`` columns to the rows of ``source``.

    ``specs`` holds ``(output, input_column, alpha, min_periods)``. A source
    that already numbers its rows in ``_rn`` keeps that numbering, so exact
    repeats stay in the order an earlier pass gave them.
    """
    numbered = f"SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY {order}) AS _rn FROM ({source})"
    if keep_rn:
        numbered = source
    zero = ", ".join(f"0.0::DOUBLE AS y{i}, 0 AS k{i}, 0 AS n{i}, false AS sd{i}" for i in range(len(specs)))
    steps = ", ".join(e for i, (_, x, a, m) in enumerate(specs) for e in _ewm_step(f"s.{x}", i, a, m))
    outs = ", ".join(f"r.o{i} AS {name}" for i, (name, *_) in enumerate(specs))
    tail = "s.*" if keep_rn else "s.* EXCLUDE (_rn)"
    return f"""(WITH RECURSIVE s AS ({numbered}), r AS (
    SELECT s.{by} AS _key, s._rn, {steps} FROM s, (SELECT {zero}) r WHERE s._rn = 1
    UNION ALL
    SELECT s.{by} AS _key, s._rn, {steps}
    FROM r JOIN s ON s.{by} IS NOT DISTINCT FROM r._key AND s._rn = r._rn + 1
)
SELECT {tail}, {outs} FROM s JOIN r ON s.{by} IS NOT DISTINCT FROM r._key AND s._rn = r._rn)"""


_W = f"OVER (PARTITION BY symbol ORDER BY {SERIES_ORDER_SQL}"
_N = "OVER (PARTITION BY symbol ORDER BY _rn"


def _numbered(source: str) -> str:
    """Number each symbol's rows once; every later window and recursion uses ``_rn``."""
    return f"SELECT *, row_number() {_W}) AS _rn FROM ({source})"


def _sma_sql(source: str) -> str:
    return f"""SELECT *, CASE WHEN count(close) {_N} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
               THEN avg(close) {_N} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS close_sma_20
               FROM ({source})"""


def _ema_sql(source: str) -> str:
    return f"SELECT * FROM {ewm_sql(source, [('close_ema_20', 'close', 2 / 21, 20)], keep_rn=True)}"


def _macd_sql(source: str, fast: int = 12, slow: int = 26, signal: int = 9, prefix: str = "") -> str:
    p = f"{prefix}close_macd"
    legs = ewm_sql(source, [("_fast", "close", 2 / (fast + 1), slow), ("_slow", "close", 2 / (slow + 1), slow)],
                   keep_rn=True)
    with_diff = f"SELECT * EXCLUDE (_fast, _slow), _fast - _slow AS {p}_diff FROM {legs}"
    dea = ewm_sql(with_diff, [(f"{p}_dea", f"{p}_diff", 2 / (signal + 1), signal)], keep_rn=True)
    return f"SELECT *, 2 * ({p}_diff - {p}_dea) AS {p}_bar FROM {dea}"


def _rsi_sql(source: str) -> str:
    gl = f"""SELECT * EXCLUDE (_d), CASE WHEN _d > 0 THEN _d WHEN _d IS NOT NULL THEN 0.0 END AS _gain,
             CASE WHEN _d < 0 THEN -_d WHEN _d IS NOT NULL THEN 0.0 END AS _loss
             FROM (SELECT *, close - lag(close) {_N}) AS _d FROM ({source}))"""
    e = ewm_sql(gl, [("_g", "_gain", 1 / 14, 14), ("_l", "_loss", 1 / 14, 14)], keep_rn=True)
    return f"""SELECT * EXCLUDE (_gain, _loss, _g, _l),
       CASE WHEN _g IS NULL OR _l IS NULL THEN NULL WHEN _l = 0 THEN 100.0
            ELSE 100.0 - 100.0 / (1.0 + _g / _l) END AS close_rsi_14 FROM {e}"""


_TR = "list_max([high - low, abs(high - p), abs(low - p)])"


def _atr_sql(source: str) -> str:
    tr = f"SELECT * EXCLUDE (p), {_TR} AS _tr FROM (SELECT *, lag(close) {_N}) AS p FROM ({source}))"
    return f"SELECT * EXCLUDE (_tr) FROM {ewm_sql(tr, [('atr_14', '_tr', 1 / 14, 14)], keep_rn=True)}"


def _unnumbered(sql: str) -> str:
    return f"SELECT * EXCLUDE (_rn) FROM ({sql})"


def _all_sql(source: str) -> str:
    return _unnumbered(_atr_sql(_rsi_sql(_macd_sql(_ema_sql(_sma_sql(_numbered(source)))))))


_BARS = "SELECT * FROM bars_15m"

SMA_SQL = _unnumbered(_sma_sql(_numbered(_BARS)))

PREV_CLOSE_SQL = f"SELECT *, lag(close) {_W}) AS prev_close FROM bars_15m"

PRICE_DELTA_SQL = f"SELECT *, close - lag(close) {_W}) AS close_delta FROM bars_15m"

GAIN_LOSS_SQL = f"""
SELECT * EXCLUDE (d), CASE WHEN d > 0 THEN d WHEN d IS NOT NULL THEN 0.0 END AS close_gain,
       CASE WHEN d < 0 THEN -d WHEN d IS NOT NULL THEN 0.0 END AS close_loss
FROM (SELECT *, close - lag(close) {_W}) AS d FROM bars_15m)
"""

TRUE_RANGE_SQL = f"""
SELECT * EXCLUDE (p), {_TR} AS true_range
FROM (SELECT *, lag(close) {_W}) AS p FROM bars_15m)
"""

EMA_SQL = _unnumbered(_ema_sql(_numbered(_BARS)))

WILDER_SMOOTH_SQL = _unnumbered(
    f"SELECT * FROM {ewm_sql(_numbered(_BARS), [('close_wilder_14', 'close', 1 / 14, 14)], keep_rn=True)}"
)

MACD_SQL = _unnumbered(_macd_sql(_numbered(_BARS)))

MACD_CUSTOM_PERIODS_SQL = _unnumbered(_macd_sql(_macd_sql(_numbered(_BARS)), *FAST_MACD[1:4], FAST_MACD[4]))

RSI_SQL = _unnumbered(_rsi_sql(_numbered(_BARS)))

ATR_SQL = _unnumbered(_atr_sql(_numbered(_BARS)))

WITH_INDICATORS_SQL = _all_sql(_BARS)

INDICATORS_DAILY_SQL = _all_sql("SELECT * FROM bars_1d")

FINAL_BARS_SQL = """
SELECT * EXCLUDE (_rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bob
        ORDER BY sequence DESC NULLS LAST, received_at DESC, src_path DESC, line_no DESC) AS _rk
    FROM bars_15m) WHERE _rk = 1
"""

FINAL_BAR_INDICATORS_SQL = _all_sql(FINAL_BARS_SQL)


# Building blocks for reference SQL of jobs that reuse these indicators.
numbered_sql = _numbered
sma_sql = _sma_sql
macd_sql = _macd_sql
rsi_sql = _rsi_sql
atr_sql = _atr_sql
