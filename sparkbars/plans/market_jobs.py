"""Checks and features that set bars of one length against another: reconciliation, gaps and larger bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.functions.columns import FEATURE_COLUMNS, REVISION_ORDER, revision_rank
from sparkbars.functions.time import MARKET_OFFSET, local_date, local_time, offset_seconds
from sparkbars.operators.asof import align_closed, utc_day
from sparkbars.operators.resample import add_up
from sparkbars.operators.revisions import final_bars
from sparkbars.plans.tables import daily, intraday

# Fields that a reconciliation compares, in the order in which it names them.
COMPARED = ["open", "high", "low", "close", "volume", "amount"]

# Local starts of the hourly windows, as minutes after midnight: 09:30, 10:30, 13:00 and 14:00.
HOUR_STARTS = [570, 630, 780, 840]

# Column for the UTC day by which bars are dealt out.
BAR_DAY = "_bar_day"


def _differ(a: Column, b: Column, tolerance: float) -> Column:
    far = F.abs(a - b) > F.greatest(F.abs(a), F.abs(b)) * tolerance
    return F.coalesce(far, a.isNotNull() | b.isNotNull())


def reconcile(bars: DataFrame, days: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Compare each symbol's daily bar with the sum of its intraday bars of that local date.

    Spaces around symbols are ignored, and the last revision of every bar
    counts. ``status`` is ``only_daily``, ``only_intraday``, ``equal`` or
    ``different``; ``diff_fields`` names the fields that differ by more than
    ``tolerance`` of the larger value.
    """
    symbol = F.trim("symbol").alias("symbol")
    date = local_date("bob").alias("date")
    needed = [*COMPARED, *REVISION_ORDER]
    small = final_bars(bars.select(symbol, "bob", *needed)).select("*", date)
    summed = add_up(small, ["symbol", "date"], "bob", F.count(F.lit(1)).alias("n_bars"))
    values = F.struct(*COMPARED)
    daily_rows = days.select(symbol, date, "bob", *needed).groupBy("symbol", "date").agg(
        F.max_by(values, revision_rank("bob")).alias("daily")
    )
    both = summed.select("symbol", "date", "n_bars", values.alias("summed")).join(daily_rows, ["symbol", "date"], "full")
    names = F.array_compact(F.array(*[
        F.when(_differ(F.col(f"summed.{c}"), F.col(f"daily.{c}"), tolerance), F.lit(c)) for c in COMPARED
    ]))
    status = (
        F.when(F.col("summed").isNull(), "only_daily")
        .when(F.col("daily").isNull(), "only_intraday")
        .when(F.size(names) == 0, "equal")
        .otherwise("different")
    )
    return both.select(
        "symbol", "date", F.coalesce("n_bars", F.lit(0)).alias("n_bars"), status.alias("status"),
        F.when(status == "different", F.array_join(names, ",")).alias("diff_fields"),
    )


def gaps(bars: DataFrame) -> DataFrame:
    """Bar starts that each symbol lacks, per local date, between its own first and last bar.

    The market's bar starts are those at which any symbol has a bar. Both are
    compared as one short list per date, so no row is made for a bar that is there.
    """
    starts = bars.select(F.trim("symbol").alias("symbol"), "bob").distinct()
    date = local_date("bob").alias("date")
    market = bars.select("bob").distinct().groupBy(date).agg(F.collect_list("bob").alias("market"))
    present = starts.groupBy("symbol", date).agg(F.collect_list("bob").alias("present"))
    spans = starts.groupBy("symbol").agg(F.min("bob").alias("first"), F.max("bob").alias("last"))
    dates = F.explode(F.sequence(local_date("first"), local_date("last"))).alias("date")
    expected = spans.select("*", dates).join(market, "date").select(
        "symbol", "date",
        F.filter("market", lambda t: (t >= F.col("first")) & (t <= F.col("last"))).alias("expected"),
    )
    missing = F.when(F.col("present").isNull(), F.col("expected")).otherwise(F.array_except("expected", "present"))
    return (
        expected.join(present, ["symbol", "date"], "left")
        .withColumn("missing", missing)
        .where(F.size("missing") > 0)
        .select(
            "symbol", "date",
            F.size("expected").cast("long").alias("n_expected"),
            F.size("missing").cast("long").alias("n_missing"),
            F.array_min("missing").alias("first_missing"),
            F.array_max("missing").alias("last_missing"),
            F.col("present").isNull().alias("suspended"),
        )
    )


def _instant(local: Column) -> Column:
    """The instant at which the market's clock shows ``local``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_seconds(F.timestamp_diff("SECOND", epoch, local) - offset_seconds(MARKET_OFFSET))


def hourly_bars(bars: DataFrame, *also: str) -> DataFrame:
    """Bars of the four market hours of a day from final 15-minute bars; ``closed_at`` is the hour's end.

    ``also`` names columns that are the same for all bars of an hour.
    """
    clock = local_time("bob")
    minute = F.hour(clock) * 60 + F.minute(clock)
    start = F.coalesce(*[F.when((minute >= m) & (minute < m + 60), F.lit(m)) for m in HOUR_STARTS])
    end = F.timestamp_add("MINUTE", start + 60, F.date_trunc("day", clock).cast("timestamp_ntz"))
    return add_up(bars.withColumn("closed_at", _instant(end)).where(F.col("closed_at").isNotNull()), ["symbol", *also, "closed_at"])


def weekly_bars(days: DataFrame) -> DataFrame:
    """Bars of whole weeks from final daily bars; ``closed_at`` is the next Monday's local midnight."""
    monday = F.next_day(local_date("bob"), "monday").cast("timestamp_ntz")
    return add_up(days.withColumn("closed_at", _instant(monday)), ["symbol", "closed_at"])


def with_larger_bars(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Final 15-minute bars with the last hourly and weekly bar of their symbol closed by their start.

    The bars are dealt out once, by symbol and UTC day. Their revisions, their
    hours (none runs over midnight UTC) and both joins then need no other exchange of them.
    """
    needed = ["symbol", "bob", *FEATURE_COLUMNS, *REVISION_ORDER]

    def final(rows: DataFrame) -> DataFrame:
        dealt = rows.withColumn(BAR_DAY, utc_day(F.col("bob"))).repartition("symbol", BAR_DAY)
        return final_bars(dealt, ["symbol", BAR_DAY, "bob"])

    hours = hourly_bars(final(bars.select(*needed)), BAR_DAY)
    weeks = weekly_bars(final_bars(days.select(*needed)))
    times = bars.select("symbol", "bob")
    out = align_closed(final(bars), hours, "closed_at", FEATURE_COLUMNS, "prev_60m_", times=times, left_day=BAR_DAY)
    return align_closed(out, weeks, "closed_at", FEATURE_COLUMNS, "prev_1w_", times=times, left_day=BAR_DAY).drop(BAR_DAY)


def daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol's daily bar against the day its intraday bars add up to."""
    return reconcile(intraday(spark, data_dir), daily(spark, data_dir))


def missing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-minute bars that each symbol lacks, day by day."""
    return gaps(intraday(spark, data_dir))


def multi_timeframe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every closed 15-minute bar with its symbol's last closed hourly and weekly bar."""
    return with_larger_bars(intraday(spark, data_dir), daily(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

_LOCAL = "((bob AT TIME ZONE 'UTC') + INTERVAL 8 HOUR)"
_LAST = "sequence DESC NULLS LAST, received_at DESC, src_path DESC, line_no DESC"


def _summed_sql(source: str, keys: str) -> str:
    return f"""SELECT {keys}, first(open ORDER BY bob) FILTER (open IS NOT NULL) AS open,
    last(close ORDER BY bob) FILTER (close IS NOT NULL) AS close, max(high) AS high, min(low) AS low,
    sum(volume) AS volume, sum(amount) AS amount, count(*) AS n_bars FROM ({source}) GROUP BY ALL"""


_DIFFERS = ", ".join(
    f"CASE WHEN (s.{c} IS NULL) <> (d.{c} IS NULL) OR abs(s.{c} - d.{c}) > 1e-6 * greatest(abs(s.{c}), abs(d.{c})) "
    f"THEN '{c}' END" for c in COMPARED
)

DAILY_RECONCILIATION_SQL = f"""
WITH b AS (SELECT * REPLACE (trim(symbol) AS symbol), {_LOCAL}::DATE AS date FROM bars_15m
           QUALIFY row_number() OVER (PARTITION BY trim(symbol), bob ORDER BY {_LAST}) = 1),
d AS (SELECT * REPLACE (trim(symbol) AS symbol), {_LOCAL}::DATE AS date FROM bars_1d
      QUALIFY row_number() OVER (PARTITION BY trim(symbol), {_LOCAL}::DATE ORDER BY bob DESC, {_LAST}) = 1),
s AS ({_summed_sql("SELECT * FROM b", "symbol, date")}),
j AS (SELECT symbol, date, coalesce(s.n_bars, 0) AS n_bars, s.n_bars IS NULL AS no_bars, d.bob IS NULL AS no_day,
             array_to_string(list_filter([{_DIFFERS}], lambda x: x IS NOT NULL), ',') AS names
      FROM s FULL JOIN d USING (symbol, date))
SELECT symbol, date, n_bars,
       CASE WHEN no_bars THEN 'only_daily' WHEN no_day THEN 'only_intraday' WHEN names = '' THEN 'equal'
            ELSE 'different' END AS status,
       CASE WHEN NOT no_bars AND NOT no_day AND names <> '' THEN names END AS diff_fields
FROM j
"""

MISSING_BARS_SQL = f"""
WITH p AS (SELECT DISTINCT trim(symbol) AS symbol, bob FROM bars_15m),
e AS (SELECT s.symbol, m.bob FROM (SELECT symbol, min(bob) AS a, max(bob) AS z FROM p GROUP BY symbol) s
      JOIN (SELECT DISTINCT bob FROM bars_15m) m ON m.bob BETWEEN s.a AND s.z),
x AS (SELECT e.symbol, e.bob, {_LOCAL.replace("bob", "e.bob")}::DATE AS date, p.bob IS NULL AS lacks
      FROM e LEFT JOIN p ON p.symbol = e.symbol AND p.bob = e.bob)
SELECT symbol, date, count(*) AS n_expected, count(*) FILTER (lacks) AS n_missing,
       min(bob) FILTER (lacks) AS first_missing, max(bob) FILTER (lacks) AS last_missing, bool_and(lacks) AS suspended
FROM x GROUP BY symbol, date HAVING bool_or(lacks)
"""


def _final_sql(table: str) -> str:
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY symbol, bob ORDER BY {_LAST}) = 1"


_HOUR_END = f"""CASE WHEN {_LOCAL}::TIME >= '09:30' AND {_LOCAL}::TIME < '10:30' THEN INTERVAL 150 MINUTE
    WHEN {_LOCAL}::TIME >= '10:30' AND {_LOCAL}::TIME < '11:30' THEN INTERVAL 210 MINUTE
    WHEN {_LOCAL}::TIME >= '13:00' AND {_LOCAL}::TIME < '14:00' THEN INTERVAL 360 MINUTE
    WHEN {_LOCAL}::TIME >= '14:00' AND {_LOCAL}::TIME < '15:00' THEN INTERVAL 420 MINUTE END"""


def _closed_sql(table: str, closed_at: str) -> str:
    rows = f"SELECT *, ({closed_at}) AT TIME ZONE 'UTC' AS closed_at FROM ({_final_sql(table)})"
    return _summed_sql(f"SELECT * FROM ({rows}) WHERE closed_at IS NOT NULL", "symbol, closed_at")


_LARGER = ", ".join(f"{t}.{c} AS prev_{p}_{c}" for t, p in (("h", "60m"), ("w", "1w")) for c in FEATURE_COLUMNS)

MULTI_TIMEFRAME_FEATURES_SQL = f"""
WITH b AS ({_final_sql("bars_15m")}),
h AS ({_closed_sql("bars_15m", f"date_trunc('day', {_LOCAL}) + ({_HOUR_END})")}),
w AS ({_closed_sql("bars_1d", f"date_trunc('week', {_LOCAL}) + INTERVAL 7 DAY - INTERVAL 8 HOUR")})
SELECT b.*, {_LARGER}
FROM b ASOF LEFT JOIN h ON b.symbol = h.symbol AND b.bob >= h.closed_at
ASOF LEFT JOIN w ON b.symbol = w.symbol AND b.bob >= w.closed_at
"""
