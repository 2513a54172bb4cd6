"""Market research on stored bars: how bars changed over time, unusual volume, market beta, backtests and forecasts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkbars.functions.columns import REVISION_ORDER, revision_rank
from sparkbars.functions.time import local_date, local_time, local_year
from sparkbars.operators import indicators
from sparkbars.operators.revisions import final_bars
from sparkbars.plans.alignment import DAILY_INDICATORS_ALIGNED_SQL, with_daily_indicators
from sparkbars.plans.indicator_jobs import FINAL_BARS_SQL
from sparkbars.plans.signal_jobs import FACTORS, MACD_SIGNAL_RETURNS_SQL, cross_returns, predictors
from sparkbars.plans.tables import daily, intraday

# The symbol of the market index.
MARKET = "899502"

# What counts as a change of a bar.
BAR_VALUES = ["eob", "open", "close", "high", "low", "volume", "amount"]

# Rows that a usual volume and a regression look back on.
LOOK_BACK = 20

# A buyer pays this share more than the quoted price, and a seller gets as much less.
SLIPPAGE = 0.001

# Averages and returns must exceed a level by more than this, so that rounding decides nothing.
MARGIN = 1e-9

# Keeps the coefficients of a forecast small where factors hardly vary.
PENALTY = 0.001

FAST, SLOW = (5, 10, 15, 20), (30, 60, 90, 120)


def versions(bars: DataFrame) -> DataFrame:
    """The periods in which each bar was known with the same values, numbered from 1.

    At any time the last revision that has arrived is known. ``valid_to`` is
    excluded, and null for the last version. A revision that arrives late or
    repeats known values starts no version. Rows that arrive together are
    reduced to the last revision first, so repeats never reach a window.
    """
    key = ["symbol", "bob"]
    arrived = bars.groupBy(*key, "received_at").agg(F.max(F.struct(revision_rank().alias("rank"), F.struct(*BAR_VALUES).alias("values"))).alias("row"))
    order = Window.partitionBy(*key).orderBy("received_at")
    known = arrived.select(*key, "received_at", F.max("row").over(order)["values"].alias("known"))
    before = F.lag("known").over(order)
    changed = known.withColumn("changed", before.isNull() | ~before.eqNullSafe(F.col("known"))).where("changed")
    return changed.select(
        *key,
        F.row_number().over(order).alias("version"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(order).alias("valid_to"),
        "known.*",
    )


def volume_outliers(bars: DataFrame, least_ratio: float = 3.0) -> DataFrame:
    """Bars with at least ``least_ratio`` times the mean volume of their symbol's last 20 bars of the same time of day.

    Only final bars with a volume count, and only earlier dates.
    """
    final = final_bars(bars.select("symbol", "bob", "volume", *REVISION_ORDER)).where(F.col("volume").isNotNull())
    clock = F.date_format(local_time("bob"), "HH:mm:ss.SSSSSS")
    before = Window.partitionBy("symbol", "clock").orderBy("bob").rowsBetween(-LOOK_BACK, -1)
    usual = F.when(F.count("volume").over(before) == LOOK_BACK, F.avg("volume").over(before))
    rows = final.select("symbol", "bob", "volume", clock.alias("clock")).withColumn("usual_volume", usual)
    rows = rows.withColumn("ratio", F.try_divide("volume", "usual_volume"))
    return rows.where(F.round("ratio", 6) >= least_ratio).drop("clock")


def betas(days: DataFrame, market: str = MARKET) -> DataFrame:
    """Each symbol's daily return, the market's over the same period, and a regression of the one on the other.

    The regression takes the symbol's last 20 returns. A return over a
    suspension is set against the market's return over all of it. Windows hold
    one row per market day; the market's closes join by time, one row per day.
    """
    final = final_bars(days.select("symbol", "bob", "close", *REVISION_ORDER)).select("symbol", "bob", "close")
    index = final.where(F.col("symbol") == market)
    series = Window.partitionBy("symbol").orderBy("bob")
    rows = final.where(F.col("symbol") != market).select("*", F.lag(F.struct("bob", "close")).over(series).alias("before"))
    rows = rows.join(index.select("bob", F.col("close").alias("market_close")), "bob")
    rows = rows.join(index.select(F.col("bob").alias("from"), F.col("close").alias("market_before")), F.col("before.bob") == F.col("from"))
    rows = rows.select(
        "symbol",
        "bob",
        (F.try_divide("close", "before.close") - 1).alias("own_return"),
        (F.try_divide("market_close", "market_before") - 1).alias("market_return"),
    ).where(F.col("own_return").isNotNull() & F.col("market_return").isNotNull())
    last = series.rowsBetween(1 - LOOK_BACK, 0)
    own, index_return = F.col("own_return"), F.col("market_return")
    varied = (F.count(F.lit(1)).over(last) == LOOK_BACK) & (F.min(index_return).over(last) < F.max(index_return).over(last))
    beta = F.when(varied, F.try_divide(F.covar_pop(own, index_return).over(last), F.var_pop(index_return).over(last)))
    rows = rows.withColumns({"beta": beta, "_own": F.avg(own).over(last), "_market": F.avg(index_return).over(last)})
    rows = rows.withColumn("alpha", F.col("_own") - F.col("beta") * F.col("_market"))
    return rows.select("symbol", "bob", "own_return", "market_return", "alpha", "beta", (own - F.col("alpha") - F.col("beta") * index_return).alias("residual"))


def _earned(bought: F.Column, sold: F.Column) -> F.Column:
    return F.try_divide(sold * (1 - SLIPPAGE), bought * (1 + SLIPPAGE)) - 1


def sweep(bars: DataFrame, fast: tuple[int, ...] = FAST, slow: tuple[int, ...] = SLOW) -> DataFrame:
    """What each pair of moving averages earned per local year, held while the fast one is above the slow one.

    A run of such bars is bought at its first close and sold at the close after
    its last, always on the same date. All pairs are judged in one window per
    symbol and date, and only the bars at which a run starts become rows.
    """
    final = final_bars(bars.select("symbol", "bob", "close", *REVISION_ORDER))
    rows = indicators.compute(final, sma=[("close", n) for n in (*fast, *slow)]).withColumn("date", local_date("bob"))
    pairs = [(f, s) for f in fast for s in slow]
    day = Window.partitionBy("symbol", "date").orderBy("bob")
    above = [F.coalesce(F.col(f"close_sma_{f}") - F.col(f"close_sma_{s}") > MARGIN, F.lit(False)) for f, s in pairs]
    rows = rows.select("symbol", "date", "bob", "close", F.array(*above).alias("above"), F.lead(F.lit(True), 1, False).over(day).alias("goes_on"))
    rows = rows.withColumn("held", F.transform("above", lambda x: x & F.col("goes_on")))
    later = day.rowsBetween(1, Window.unboundedFollowing)
    before = F.lag("held").over(day)
    trades = []
    for i, (f, s) in enumerate(pairs):
        starts = F.get("held", F.lit(i)) & ~F.coalesce(F.get(before, F.lit(i)), F.lit(False))
        sold = F.first(F.when(~F.get("held", F.lit(i)), F.struct("close")), ignorenulls=True).over(later)
        trades.append(F.when(starts, F.struct(F.lit(f).alias("fast"), F.lit(s).alias("slow"), sold["close"].alias("sold"))))
    runs = rows.select("bob", "close", F.array(*trades).alias("trades")).select("bob", "close", F.explode(F.array_compact("trades")).alias("trade"))
    earned = runs.select("trade.fast", "trade.slow", local_year("bob").alias("year"), _earned(F.col("close"), F.col("trade.sold")).alias("earned"))
    return earned.where(F.col("earned").isNotNull()).groupBy("fast", "slow", "year").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.avg("earned").alias("mean_return"),
        F.avg((F.col("earned") > MARGIN).cast("double")).alias("win_rate"),
    )


def backtest(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Daily results of buying upward MACD crosses of symbols above their daily moving average, sold by the end of the day.

    ``equity`` multiplies the mean returns of all dates so far. Only this last
    step looks at all dates together, with one row for each.
    """
    trades = cross_returns(bars).withColumn("bob", F.col("signal_bob"))
    trades = with_daily_indicators(trades, days).where(F.col("prev_1d_close") - F.col("prev_1d_close_sma_20") > MARGIN)
    earned = trades.select(local_date("bob").alias("date"), _earned(F.col("entry_price"), F.col("exit_price")).alias("earned"))
    by_date = earned.where(F.col("earned").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("n_trades"), F.avg("earned").alias("day_return"))
    dates = bars.select(local_date("bob").alias("date")).distinct().join(by_date, "date", "left").fillna(0, ["n_trades", "day_return"])
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    result = dates.withColumn("equity", F.product(1 + F.col("day_return")).over(so_far))
    return result.withColumn("drawdown", F.col("equity") / F.greatest(F.max("equity").over(so_far), F.lit(1.0)) - 1)


def _solve(products: list[float], with_return: list[float]) -> list[float]:
    """Coefficients of least squares with a small penalty on all but the constant."""
    n = len(with_return)
    penalty = np.diag([0.0] + [PENALTY] * (n - 1))
    return np.linalg.solve(np.array(products).reshape(n, n) + penalty, np.array(with_return)).tolist()


def forecasts(days: DataFrame, least_rows: int = 100) -> DataFrame:
    """Forecast each symbol's next daily return with a linear model of its factors, fitted anew for every local month.

    A month's model learns from all rows whose return was known before the
    month began. Rows are summed up once, by the month from which they are
    known; the sums of earlier months are then added up, a few numbers a month.
    """
    rows = predictors(days).withColumn("rsi", F.col("rsi") / 100)
    rows = rows.where(F.greatest(*[F.col(name).isNull() for name in FACTORS]) == F.lit(False))
    rows = rows.withColumn("month", F.trunc(local_date("bob"), "month"))
    x = [F.lit(1.0), *map(F.col, FACTORS)]
    sums = {f"s{i}": F.sum(value) for i, value in enumerate([a * b for a in x for b in x] + [a * F.col("next_return") for a in x])}
    known = F.add_months(F.trunc(local_date("next_bob"), "month"), 1)
    learned = rows.where(F.col("next_return").isNotNull()).groupBy(known.alias("month")).agg(
        F.count(F.lit(1)).alias("n_train"), *[total.alias(name) for name, total in sums.items()]
    )
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    months = rows.select("month").union(learned.select("month")).distinct().join(learned, "month", "left")
    months = months.select("month", *[F.sum(name).over(so_far).alias(name) for name in ("n_train", *sums)]).where(F.col("n_train") >= least_rows)
    names, size = list(sums), len(x) ** 2
    fit = F.udf(_solve, "array<double>", useArrow=True)(F.array(*names[:size]), F.array(*names[size:]))
    models = months.select("month", "n_train", fit.alias("b"))
    forecast = sum((F.get("b", F.lit(i)) * value for i, value in enumerate(x[1:], 1)), F.get("b", F.lit(0)))
    return rows.join(models, "month").select("symbol", "bob", "n_train", forecast.alias("forecast"), F.col("next_return").alias("actual"))


def bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of every intraday bar, to load the market as it was known at any past moment."""
    return versions(intraday(spark, data_dir))


def unusual_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute bars that traded three times as much as usual at their time of day."""
    return volume_outliers(intraday(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns split into the market's part and the symbol's own."""
    return betas(daily(spark, data_dir))


def strategy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen pairs of moving averages on closed 15-minute bars, compared by year."""
    return sweep(intraday(spark, data_dir))


def intraday_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The equity curve of MACD entries with a daily trend filter."""
    return backtest(intraday(spark, data_dir), daily(spark, data_dir))


def walk_forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next daily returns, forecast by a model that never sees the future."""
    return forecasts(daily(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

_LOCAL = "((bob AT TIME ZONE 'UTC') + INTERVAL 8 HOUR)"
_VALUES = ", ".join(BAR_VALUES)

BAR_HISTORY_SQL = f"""
WITH t AS (SELECT DISTINCT symbol, bob, received_at AS moment FROM bars_15m),
k AS (SELECT t.symbol, t.bob, t.moment, b.* EXCLUDE (symbol, bob)
      FROM t JOIN bars_15m b ON b.symbol = t.symbol AND b.bob = t.bob AND b.received_at <= t.moment
      QUALIFY row_number() OVER (PARTITION BY t.symbol, t.bob, t.moment
          ORDER BY b.sequence DESC NULLS LAST, b.received_at DESC, b.src_path DESC, b.line_no DESC) = 1),
c AS (SELECT * FROM k WINDOW w AS (PARTITION BY symbol, bob ORDER BY moment)
      QUALIFY row_number() OVER w = 1 OR ({_VALUES}) IS DISTINCT FROM lag(({_VALUES})) OVER w)
SELECT symbol, bob, (row_number() OVER w)::INT AS version, moment AS valid_from, lead(moment) OVER w AS valid_to, {_VALUES}
FROM c WINDOW w AS (PARTITION BY symbol, bob ORDER BY moment)
"""

UNUSUAL_VOLUME_SQL = f"""
SELECT symbol, bob, volume, usual_volume, volume / usual_volume AS ratio
FROM (SELECT *, avg(volume) OVER w AS usual_volume, count(*) OVER w AS n
      FROM ({FINAL_BARS_SQL}) WHERE volume IS NOT NULL
      WINDOW w AS (PARTITION BY symbol, {_LOCAL}::TIME ORDER BY bob ROWS BETWEEN {LOOK_BACK} PRECEDING AND 1 PRECEDING))
WHERE n = {LOOK_BACK} AND usual_volume > 0 AND round(volume / usual_volume, 6) >= 3
"""

MARKET_BETA_SQL = f"""
WITH f AS ({FINAL_BARS_SQL.replace("bars_15m", "bars_1d")}),
m AS (SELECT bob, close FROM f WHERE symbol = '{MARKET}'),
s AS (SELECT symbol, bob, close, lag(bob) OVER w AS b0, lag(close) OVER w AS c0
      FROM f WHERE symbol <> '{MARKET}' WINDOW w AS (PARTITION BY symbol ORDER BY bob)),
r AS (SELECT s.symbol, s.bob, s.close / nullif(c0, 0) - 1 AS own_return, m1.close / nullif(m0.close, 0) - 1 AS market_return
      FROM s JOIN m m1 ON m1.bob = s.bob JOIN m m0 ON m0.bob = b0),
g AS (SELECT *, count(*) OVER w AS n, min(market_return) OVER w AS low, max(market_return) OVER w AS high,
             regr_slope(own_return, market_return) OVER w AS b, regr_intercept(own_return, market_return) OVER w AS a
      FROM r WHERE own_return IS NOT NULL AND market_return IS NOT NULL
      WINDOW w AS (PARTITION BY symbol ORDER BY bob ROWS {LOOK_BACK - 1} PRECEDING))
SELECT symbol, bob, own_return, market_return, CASE WHEN ok THEN a END AS alpha, CASE WHEN ok THEN b END AS beta,
       CASE WHEN ok THEN own_return - a - b * market_return END AS residual
FROM (SELECT *, n = {LOOK_BACK} AND low < high AS ok FROM g)
"""

_MEANS = ", ".join(
    f"CASE WHEN count(close) OVER (w ROWS {n - 1} PRECEDING) = {n} THEN avg(close) OVER (w ROWS {n - 1} PRECEDING) END AS m{n}"
    for n in (*FAST, *SLOW)
)
_PAIRS = " UNION ALL ".join(
    f"SELECT symbol, bob, date, close, {f} AS fast, {s} AS slow, "
    f"coalesce(m{f} - m{s} > {MARGIN}, false) AND coalesce(next_date = date, false) AS held FROM a"
    for f in FAST for s in SLOW
)

STRATEGY_SWEEP_SQL = f"""
WITH a AS MATERIALIZED (SELECT *, {_LOCAL}::DATE AS date, lead({_LOCAL}::DATE) OVER w AS next_date, {_MEANS}
      FROM ({FINAL_BARS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY bob)),
p AS ({_PAIRS}),
r AS (SELECT *, sum((NOT held)::INT) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run, lead(close) OVER w AS next_close
      FROM p WINDOW w AS (PARTITION BY fast, slow, symbol, date ORDER BY bob)),
t AS (SELECT fast, slow, year(date)::INT AS year, first(close ORDER BY bob) AS bought, last(next_close ORDER BY bob) AS sold
      FROM r WHERE held GROUP BY fast, slow, symbol, date, coalesce(run, 0)),
e AS (SELECT *, sold * {1 - SLIPPAGE} / nullif(bought * {1 + SLIPPAGE}, 0) - 1 AS earned FROM t)
SELECT fast, slow, year, count(*) AS n_trades, avg(earned) AS mean_return, avg((earned > {MARGIN})::INT) AS win_rate
FROM e WHERE earned IS NOT NULL GROUP BY fast, slow, year
"""

INTRADAY_BACKTEST_SQL = f"""
WITH d AS (SELECT DISTINCT symbol, bob FROM ({DAILY_INDICATORS_ALIGNED_SQL}) WHERE prev_1d_close - prev_1d_close_sma_20 > {MARGIN}),
t AS (SELECT {_LOCAL}::DATE AS date, exit_price * {1 - SLIPPAGE} / nullif(entry_price * {1 + SLIPPAGE}, 0) - 1 AS earned
      FROM ({MACD_SIGNAL_RETURNS_SQL}) s JOIN d ON d.symbol = s.symbol AND d.bob = s.signal_bob),
r AS (SELECT date, count(earned) AS n_trades, coalesce(avg(earned), 0) AS day_return
      FROM (SELECT DISTINCT {_LOCAL}::DATE AS date FROM bars_15m) LEFT JOIN t USING (date) GROUP BY date),
e AS (SELECT *, product(1 + day_return) OVER (ORDER BY date) AS equity FROM r)
SELECT *, equity / greatest(max(equity) OVER (ORDER BY date), 1) - 1 AS drawdown FROM e
"""
