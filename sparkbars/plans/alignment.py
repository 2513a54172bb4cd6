"""Attaching daily bars to intraday bars without look-ahead.

Every intraday bar gets the values of the last daily bar of its symbol that
had closed (``eob <= bob``, inclusive, no tolerance) by the bar's start, so
holidays and suspensions fall back to any earlier day, and a bar before the
first daily close keeps null features. The point-in-time variant also
requires the daily row to have arrived (``received_at <= bob``), which is what
a live system would have known.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.functions.columns import FEATURE_COLUMNS, revision_rank
from sparkbars.operators import indicators
from sparkbars.operators.asof import align_last_closed, asof_join, bar_payload
from sparkbars.plans.tables import daily, intraday

PREFIX = "prev_1d_"


def prefix_features(df: DataFrame, features: list[str] = FEATURE_COLUMNS, prefix: str = PREFIX,
                    by: str = "symbol", time_col: str = "eob") -> DataFrame:
    """Project daily bars to key, close time and the renamed feature columns."""
    return df.select(by, time_col, *[F.col(c).alias(prefix + c) for c in features])


def align_daily(bars: DataFrame, days: DataFrame, features: list[str] = FEATURE_COLUMNS,
                require_arrival: bool = False, tiebreak: tuple[str, ...] = (),
                times: DataFrame | None = None) -> DataFrame:
    return align_last_closed(bars, days, features, PREFIX, require_arrival=require_arrival, tiebreak=tiebreak,
                             times=times)


def coverage(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Rows in, rows out and rows whose previous daily close is null."""
    aligned = align_daily(bars, days, ["close"])
    unmatched = F.col("prev_1d_close").isNull()
    rows = bars.select(F.lit(False).alias("aligned"), F.lit(False).alias("unmatched")).union(
        aligned.select(F.lit(True), unmatched)
    )
    return rows.agg(
        F.count_if(~F.col("aligned")).alias("n_input"),
        F.count_if("aligned").alias("n_aligned"),
        F.count_if("unmatched").alias("n_null_prev_close"),
    )


def coverage_by_symbol(bars: DataFrame, days: DataFrame) -> DataFrame:
    matched = asof_join(bars, days, "symbol", "bob", F.col("eob"), revision_rank("eob"),
                        bar_payload(["close"]))
    return matched.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_match.close").isNull()).alias("n_null_prev_close"),
        F.min(F.when(F.col("_match").isNotNull(), F.col("bob"))).alias("first_matched_bob"),
    )


def snapshot(days: DataFrame, at: _dt.datetime, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Market-wide as-of snapshot: each symbol's last daily bar closed by ``at``."""
    best = (
        days.where(F.col("eob") <= F.lit(at))
        .groupBy("symbol")
        .agg(F.max_by(F.struct("eob", *features), revision_rank("eob")).alias("_b"))
    )
    return best.select("symbol", F.col("_b.eob").alias("eob"),
                       *[F.col(f"_b.{c}").alias(PREFIX + c) for c in features])


def with_daily_indicators(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Attach the daily close, SMA(20), RSI(14) and ATR(14) of the last closed day to rows with a symbol and a time ``bob``.

    Exact repeated daily rows carry different indicator values (each sees its
    twin in its window); the later one in series order is taken.
    """
    days = indicators.compute(days, sma=[("close", 20)], rsi=[("close", 14)], atr=[14], position="_series_pos")
    return align_daily(bars, days, ["close", "close_sma_20", "close_rsi_14", "atr_14"], tiebreak=("_series_pos",))


# ---------------------------------------------------------------------------
# Jobs over a data folder.
# ---------------------------------------------------------------------------


def align_daily_to_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every intraday bar with the OHLCV of the last daily bar closed by its start."""
    return align_daily(intraday(spark, data_dir), daily(spark, data_dir))


def point_in_time_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``align_daily_to_intraday``, using only daily rows that had arrived by the bar's start."""
    return align_daily(intraday(spark, data_dir), daily(spark, data_dir), require_arrival=True)


def prefix_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars as alignment features: symbol, eob and prev_1d_* values."""
    return prefix_features(daily(spark, data_dir))


def alignment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage(intraday(spark, data_dir), daily(spark, data_dir))


def alignment_coverage_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_by_symbol(intraday(spark, data_dir), daily(spark, data_dir))


def aligned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: intraday bars with the last closed daily OHLCV and their own 20-row SMA.

    The SMA is computed on the intraday series before the join, so the join
    never changes its windows.
    """
    bars = indicators.add_sma(intraday(spark, data_dir), "close", 20)
    aligned = align_daily(bars, daily(spark, data_dir))
    return aligned.select(*[c for c in aligned.columns if c != "close_sma_20"], "close_sma_20")


def daily_indicators_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intraday bars with the daily close, SMA(20), RSI(14) and ATR(14) of the last closed day."""
    return with_daily_indicators(intraday(spark, data_dir), daily(spark, data_dir))


def align_daily_with_eob(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``align_daily_to_intraday``, also returning the matched daily bar's close as ``prev_1d_eob``.

    ``bob - prev_1d_eob`` tells how stale each bar's daily features are, for
    example after a holiday or a suspension.
    """
    return align_daily(intraday(spark, data_dir), daily(spark, data_dir), ["eob", *FEATURE_COLUMNS])


def aligned_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every intraday bar with its own five indicators and the last closed daily OHLCV.

    The usual load, align and indicator run as one job. The indicators are
    computed on the intraday series before the join, so the join never
    changes their windows.
    """
    bars = intraday(spark, data_dir)
    with_ind = indicators.with_indicators(bars)
    added = [c for c in with_ind.columns if c not in bars.columns]
    aligned = align_daily(with_ind, daily(spark, data_dir), times=bars)
    return aligned.select(*[c for c in aligned.columns if c not in added], *added)


SNAPSHOT_AT = _dt.datetime(2024, 12, 20, 0, 0, tzinfo=_dt.timezone(_dt.timedelta(hours=8)))


def asof_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's last daily bar closed by 2024-12-20 00:00 local time."""
    return snapshot(daily(spark, data_dir), SNAPSHOT_AT)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.
# ---------------------------------------------------------------------------

_DAILY_LAST_REVISION = """
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY symbol, eob
            ORDER BY sequence DESC NULLS LAST, received_at DESC, src_path DESC, line_no DESC) AS rk
        FROM bars_1d WHERE symbol IS NOT NULL AND eob IS NOT NULL) WHERE rk = 1
"""

ALIGN_DAILY_TO_INTRADAY_SQL = f"""
WITH d AS ({_DAILY_LAST_REVISION})
SELECT b.*, d.open AS prev_1d_open, d.close AS prev_1d_close, d.high AS prev_1d_high,
       d.low AS prev_1d_low, d.volume AS prev_1d_volume, d.amount AS prev_1d_amount
FROM bars_15m b ASOF LEFT JOIN d ON b.symbol = d.symbol AND b.bob >= d.eob
"""

POINT_IN_TIME_ALIGN_SQL = """
WITH d AS (
    SELECT symbol, eob, greatest(eob, received_at) AS known, open, close, high, low, volume, amount,
           sequence, received_at, src_path, line_no
    FROM bars_1d WHERE symbol IS NOT NULL AND eob IS NOT NULL
), m AS (
    SELECT b.*, (SELECT struct_pack(open := x.open, close := x.close, high := x.high, low := x.low,
                                    volume := x.volume, amount := x.amount)
                 FROM d x WHERE x.symbol = b.symbol AND x.known <= b.bob
                 ORDER BY x.eob DESC, x.sequence DESC NULLS LAST, x.received_at DESC,
                          x.src_path DESC, x.line_no DESC LIMIT 1) AS p
    FROM bars_15m b
)
SELECT * EXCLUDE (p), p.open AS prev_1d_open, p.close AS prev_1d_close, p.high AS prev_1d_high,
       p.low AS prev_1d_low, p.volume AS prev_1d_volume, p.amount AS prev_1d_amount
FROM m
"""

PREFIX_FEATURES_SQL = """
SELECT symbol, eob, open AS prev_1d_open, close AS prev_1d_close, high AS prev_1d_high,
       low AS prev_1d_low, volume AS prev_1d_volume, amount AS prev_1d_amount
FROM bars_1d
"""

ALIGNMENT_COVERAGE_SQL = f"""
WITH a AS ({ALIGN_DAILY_TO_INTRADAY_SQL})
SELECT count(*) AS n_input, count(*) AS n_aligned,
       count(*) FILTER (WHERE prev_1d_close IS NULL) AS n_null_prev_close
FROM a
"""

ALIGNMENT_COVERAGE_BY_SYMBOL_SQL = f"""
WITH d AS ({_DAILY_LAST_REVISION}),
a AS (SELECT b.symbol, b.bob, d.eob AS m_eob, d.close AS c
      FROM bars_15m b ASOF LEFT JOIN d ON b.symbol = d.symbol AND b.bob >= d.eob)
SELECT symbol, count(*) AS n_rows, count(*) FILTER (WHERE c IS NULL) AS n_null_prev_close,
       min(bob) FILTER (WHERE m_eob IS NOT NULL) AS first_matched_bob
FROM a GROUP BY symbol
"""

ASOF_SNAPSHOT_SQL = f"""
WITH d AS ({_DAILY_LAST_REVISION.replace("WHERE symbol", "WHERE eob <= TIMESTAMPTZ '2024-12-19 16:00:00+00' AND symbol")}),
l AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY eob DESC) AS r2 FROM d)
SELECT symbol, eob, open AS prev_1d_open, close AS prev_1d_close, high AS prev_1d_high,
       low AS prev_1d_low, volume AS prev_1d_volume, amount AS prev_1d_amount
FROM l WHERE r2 = 1
"""

ALIGNED_FEATURES_SQL = ALIGN_DAILY_TO_INTRADAY_SQL.replace(
    "FROM bars_15m b ASOF LEFT JOIN d",
    "FROM (SELECT * EXCLUDE (close_sma_20), close_sma_20 FROM ({sma})) b ASOF LEFT JOIN d",
).replace("SELECT b.*, d.open", "SELECT b.* EXCLUDE (close_sma_20), d.open").replace(
    "d.amount AS prev_1d_amount\n", "d.amount AS prev_1d_amount, b.close_sma_20\n"
)

DAILY_INDICATORS_ALIGNED_SQL = """
WITH i AS ({daily_numbered}),
d AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY symbol, eob
            ORDER BY sequence DESC NULLS LAST, received_at DESC, src_path DESC, line_no DESC, _rn DESC) AS rk
        FROM i WHERE symbol IS NOT NULL AND eob IS NOT NULL) WHERE rk = 1)
SELECT b.*, d.close AS prev_1d_close, d.close_sma_20 AS prev_1d_close_sma_20,
       d.close_rsi_14 AS prev_1d_close_rsi_14, d.atr_14 AS prev_1d_atr_14
FROM bars_15m b ASOF LEFT JOIN d ON b.symbol = d.symbol AND b.bob >= d.eob
"""


ALIGN_DAILY_WITH_EOB_SQL = ALIGN_DAILY_TO_INTRADAY_SQL.replace(
    "SELECT b.*, d.open", "SELECT b.*, d.eob AS prev_1d_eob, d.open"
)

ALIGNED_INDICATORS_SQL = ALIGN_DAILY_TO_INTRADAY_SQL.replace(
    "FROM bars_15m b ASOF LEFT JOIN d", "FROM ({indicators}) b ASOF LEFT JOIN d"
)


def _compose_reference_sql() -> None:
    from sparkbars.plans import indicator_jobs as ij

    global ALIGNED_FEATURES_SQL, DAILY_INDICATORS_ALIGNED_SQL, ALIGNED_INDICATORS_SQL
    ALIGNED_FEATURES_SQL = ALIGNED_FEATURES_SQL.format(sma=ij.SMA_SQL)
    ALIGNED_INDICATORS_SQL = ALIGNED_INDICATORS_SQL.format(indicators=ij.WITH_INDICATORS_SQL)
    numbered = ij.atr_sql(ij.rsi_sql(ij.sma_sql(ij.numbered_sql("SELECT * FROM bars_1d"))))
    DAILY_INDICATORS_ALIGNED_SQL = DAILY_INDICATORS_ALIGNED_SQL.format(daily_numbered=numbered)


_compose_reference_sql()
