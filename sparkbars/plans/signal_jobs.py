"""How well indicators foretell prices: rank correlations with returns, and returns after a signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkbars.functions.columns import REVISION_ORDER
from sparkbars.functions.time import local_date
from sparkbars.operators import indicators
from sparkbars.operators.ranks import rank_correlation
from sparkbars.operators.revisions import final_bars
from sparkbars.plans.indicator_jobs import FINAL_BARS_SQL, macd_sql, numbered_sql, rsi_sql, sma_sql
from sparkbars.plans.tables import daily, intraday

# A MACD bar has to exceed this to count as positive, so that rounding makes no cross.
CROSS_LEVEL = 1e-9


FACTORS = ("rsi", "macd", "sma_gap")


def predictors(days: DataFrame) -> DataFrame:
    """Factors of every final daily bar, and the return until the symbol's next bar, all rounded to 9 decimals.

    Factors are the RSI, the MACD bar relative to the close, and the gap
    between the close and its moving average. A symbol's next bar is found in a
    window over its final bars, of which it has one per market day.
    """
    final = final_bars(days.select("symbol", "bob", "close", *REVISION_ORDER))
    rows = indicators.compute(final, sma=[("close", 20)], macd=[("close", 12, 26, 9)], rsi=[("close", 14)])
    following = Window.partitionBy("symbol").orderBy("bob")
    values = {
        "rsi": F.col("close_rsi_14"),
        "macd": F.try_divide("close_macd_bar", "close"),
        "sma_gap": F.try_divide("close", "close_sma_20") - 1,
        "next_return": F.try_divide(F.lead("close").over(following), F.col("close")) - 1,
    }
    return rows.select(
        "symbol", "bob", F.lead("bob").over(following).alias("next_bob"), *[F.round(v, 9).alias(name) for name, v in values.items()]
    )


def factor_correlations(days: DataFrame) -> DataFrame:
    """Per daily bar start and factor, the rank correlation with the next bar's return over all symbols."""
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("factor"), F.col(name).alias("value")) for name in FACTORS]))
    rows = predictors(days).select("bob", "next_return", pairs.alias("f")).select("bob", "next_return", "f.factor", "f.value")
    return rank_correlation(rows, ["bob", "factor"], "value", "next_return")


def cross_returns(bars: DataFrame) -> DataFrame:
    """What each upward MACD cross earned from the next bar's open to the day's last close.

    A cross on the last bar of a day gives no row. Windows run over final bars,
    so a symbol has one row per bar start, however many revisions were sent.
    """
    final = final_bars(bars.select("symbol", "bob", "open", "close", *REVISION_ORDER))
    series = Window.partitionBy("symbol").orderBy("bob")
    day = Window.partitionBy("symbol", "date")
    rows = indicators.add_macd(final).withColumn("date", local_date("bob"))
    rows = rows.select(
        "symbol", "bob", "date", "close_macd_bar",
        F.lag("close_macd_bar").over(series).alias("before"),
        F.lead(F.struct("bob", "open", "date")).over(series).alias("entry"),
        F.max(F.struct("bob", "close")).over(day).alias("exit"),
    )
    crossed = (F.col("close_macd_bar") > CROSS_LEVEL) & (F.col("before") <= CROSS_LEVEL)
    return rows.where(crossed & (F.col("entry.date") == F.col("date"))).select(
        "symbol",
        F.col("bob").alias("signal_bob"),
        F.col("entry.bob").alias("entry_bob"),
        F.col("exit.bob").alias("exit_bob"),
        F.col("entry.open").alias("entry_price"),
        F.col("exit.close").alias("exit_price"),
        (100 * (F.try_divide("exit.close", "entry.open") - 1)).alias("return_pct"),
    )


def factor_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily indicators as predictors of the next bar's return."""
    return factor_correlations(daily(spark, data_dir))


def macd_signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns of upward MACD crosses on closed 15-minute bars, held to the end of the day."""
    return cross_returns(intraday(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

_FINAL_DAYS = FINAL_BARS_SQL.replace("bars_15m", "bars_1d")

FACTOR_IC_SQL = f"""
WITH i AS ({macd_sql(rsi_sql(sma_sql(numbered_sql(_FINAL_DAYS))))}),
r AS (SELECT *, round(lead(close) OVER (PARTITION BY symbol ORDER BY bob) / nullif(close, 0) - 1, 9) AS ret FROM i),
f AS (SELECT bob, ret, 'rsi' AS factor, round(close_rsi_14, 9) AS v FROM r
      UNION ALL SELECT bob, ret, 'macd', round(close_macd_bar / nullif(close, 0), 9) FROM r
      UNION ALL SELECT bob, ret, 'sma_gap', round(close / nullif(close_sma_20, 0) - 1, 9) FROM r),
k AS (SELECT bob, factor,
             rank() OVER (PARTITION BY bob, factor ORDER BY v)
                 + (count(*) OVER (PARTITION BY bob, factor, v) - 1) / 2 AS rv,
             rank() OVER (PARTITION BY bob, factor ORDER BY ret)
                 + (count(*) OVER (PARTITION BY bob, factor, ret) - 1) / 2 AS rr
      FROM f WHERE v IS NOT NULL AND ret IS NOT NULL),
c AS (SELECT bob, factor, count(*) AS n,
             CASE WHEN min(rv) < max(rv) AND min(rr) < max(rr) THEN corr(rv, rr) END AS ic FROM k GROUP BY bob, factor)
SELECT g.bob, g.factor, coalesce(c.n, 0) AS n, c.ic
FROM (SELECT DISTINCT bob, factor FROM f) g LEFT JOIN c ON c.bob = g.bob AND c.factor = g.factor
"""

MACD_SIGNAL_RETURNS_SQL = f"""
WITH m AS (SELECT *, ((bob AT TIME ZONE 'UTC') + INTERVAL 8 HOUR)::DATE AS date
           FROM ({macd_sql(numbered_sql(FINAL_BARS_SQL))})),
s AS (SELECT *, lag(close_macd_bar) OVER s AS before, lead(bob) OVER s AS entry_bob, lead(open) OVER s AS entry_price,
             lead(date) OVER s AS entry_date, last(bob) OVER d AS exit_bob, last(close) OVER d AS exit_price
      FROM m WINDOW s AS (PARTITION BY symbol ORDER BY bob),
           d AS (PARTITION BY symbol, date ORDER BY bob ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT symbol, bob AS signal_bob, entry_bob, exit_bob, entry_price, exit_price,
       100 * (exit_price / nullif(entry_price, 0) - 1) AS return_pct
FROM s WHERE close_macd_bar > {CROSS_LEVEL} AND before <= {CROSS_LEVEL} AND entry_date = date
"""
