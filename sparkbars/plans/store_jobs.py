"""Jobs over the bar stores: partitioning, scans, loads, validation and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.functions.columns import series_order
from sparkbars.functions.time import local_month, local_year
from sparkbars.operators import revisions
from sparkbars.operators.request_indicators import serve_with_indicators
from sparkbars.operators.requests import serve_requests
from sparkbars.operators.validation import validate_bars, validate_requests
from sparkbars.plans.indicator_jobs import ewm_sql
from sparkbars.plans.tables import daily, intraday, read_table
from sparkbars.sources import store

# ---------------------------------------------------------------------------
# Operators used by the jobs.
# ---------------------------------------------------------------------------


def with_partition_columns(df: DataFrame, year_col: str = "part_year", month_col: str = "part_month") -> DataFrame:
    """Store partition year and ``YYYYMM`` month of each bar from its local start time."""
    return df.withColumns({year_col: local_year("bob"), month_col: local_month("bob")})


def misfiled(df: DataFrame) -> DataFrame:
    """Bars whose stored year or month disagrees with their local start time."""
    tagged = with_partition_columns(df, "local_year", "local_month")
    bad = (F.col("year") != F.col("local_year")) | (F.col("month") != F.col("local_month"))
    return tagged.where(bad).select("symbol", "bob", "src_path", "line_no", "year", "month",
                                    "local_year", "local_month")


def union_frequencies(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Intraday and daily rows in one table by column name, tagged with ``freq``."""
    a = bars.withColumn("freq", F.lit("15m"))
    b = days.withColumn("freq", F.lit("1d"))
    return a.unionByName(b, allowMissingColumns=True).select("freq", *bars.columns)


def partition_summary(df: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Rows, distinct symbols and files, and time range per stored partition.

    With ``approx_rsd`` the distinct counts are HyperLogLog++ estimates with
    that relative standard deviation, which keeps per-partition state fixed
    in size however many symbols or files a partition holds.
    """
    if approx_rsd is None:
        return df.groupBy("year", "month").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("symbol").alias("n_symbols"),
            F.count_distinct("src_path").alias("n_files"),
            F.min("bob").alias("min_bob"),
            F.max("bob").alias("max_bob"),
        )
    return df.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("symbol", approx_rsd).cast("double").alias("n_symbols_est"),
        F.approx_count_distinct("src_path", approx_rsd).cast("double").alias("n_files_est"),
    )


def sort_bars(df: DataFrame) -> DataFrame:
    """Total order by symbol (binary), bar start and revision; identical rows are interchangeable."""
    return df.orderBy(F.col("symbol").asc_nulls_first(), *series_order())


# ---------------------------------------------------------------------------
# Jobs.
# ---------------------------------------------------------------------------


def partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_partition_columns(intraday(spark, data_dir))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_frequencies(intraday(spark, data_dir), daily(spark, data_dir))


def parquet_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the intraday bars to a fresh partitioned store and read the store back."""
    path = store.work_dir(spark, "partitioned-write") + "/15m"
    bars = intraday(spark, data_dir)
    store.write_bars(bars, path, store.PARTITIONS["15m"])
    return store.scan_bars(spark, path).select(*bars.columns)


def store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.scan_bars(spark, f"{data_dir.rstrip('/')}/bars_15m.parquet")


def store_partition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return misfiled(intraday(spark, data_dir))


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return partition_summary(intraday(spark, data_dir))


def store_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return partition_summary(intraday(spark, data_dir), approx_rsd=0.005)


LOAD_SYMBOL, LOAD_START, LOAD_END, LOAD_FREQ = "899502", "2024-12-01", "2024-12-31", "15m"


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot index's intraday bars for December 2024, in series order."""
    loaded = store.load_bars(
        {"15m": lambda: intraday(spark, data_dir), "1d": lambda: daily(spark, data_dir)},
        LOAD_SYMBOL, LOAD_START, LOAD_END, LOAD_FREQ,
    )
    return loaded.orderBy(*series_order())


DAILY_LOAD_START, DAILY_LOAD_END = "2024-11-01", "2024-12-31"


def load_bars_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot index's daily bars for November and December 2024, in series order."""
    loaded = store.load_bars(
        {"15m": lambda: intraday(spark, data_dir), "1d": lambda: daily(spark, data_dir)},
        LOAD_SYMBOL, DAILY_LOAD_START, DAILY_LOAD_END, "1d",
    )
    return loaded.orderBy(*series_order())


ALL_START, ALL_END = "2024-12-02", "2024-12-31"


def load_bars_all_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.filter_bob_range(intraday(spark, data_dir), ALL_START, ALL_END)


def sorted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_bars(intraday(spark, data_dir))


def bar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every intraday bar with the first bar rule it breaks.

    The invalid rows are also written to a quarantine table in this run's
    work folder.
    """
    flagged = validate_bars(intraday(spark, data_dir))
    quarantine = store.work_dir(spark, "bar-quarantine")
    flagged.where(~F.col("valid")).write.option("compression", "zstd").parquet(quarantine)
    return flagged


def duplicate_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.duplicate_report(intraday(spark, data_dir))


def final_bar_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.final_bars(intraday(spark, data_dir))


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_requests(read_table(spark, data_dir, "load_requests")).select("request_id", "valid", "reason")


REQUEST_COLUMNS = ["symbol", "bob", "eob", "open", "close", "high", "low", "volume", "amount",
                   "sequence", "src_path", "line_no", "received_at"]


def _requests_by_freq(spark: SparkSession, data_dir: str, freqs: list[str]) -> dict[str, DataFrame]:
    reqs = validate_requests(read_table(spark, data_dir, "load_requests"))
    tables = {"15m": lambda: intraday(spark, data_dir), "1d": lambda: daily(spark, data_dir)}
    return {f: serve_requests(reqs, tables[f](), f) for f in freqs}


def load_requests_batch(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every valid load request's bars, both frequencies, in one job.

    Invalid requests are appended with their reason to the table ``quarantine``
    (default: a work folder).
    """
    checked = validate_requests(read_table(spark, data_dir, "load_requests"))
    target = quarantine or store.work_dir(spark, "request-quarantine")
    checked.where(~F.col("valid")).drop("valid").write.mode("append").parquet(target)
    parts = _requests_by_freq(spark, data_dir, ["15m", "1d"])
    cols = ["request_id", "freq", *REQUEST_COLUMNS]
    return parts["15m"].select(*cols).unionByName(parts["1d"].select(*cols))


def request_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMA(20) and RSI(14) over each valid intraday request's own bars."""
    requests = validate_requests(read_table(spark, data_dir, "load_requests"))
    bars = intraday(spark, data_dir).select(*REQUEST_COLUMNS)
    return serve_with_indicators(requests, bars, "15m", store.work_dir(spark, "request-bars") + "/15m")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

_LOCAL = "(bob AT TIME ZONE 'UTC') + INTERVAL 8 HOUR"

PARTITION_COLUMNS_SQL = f"""
SELECT *, year({_LOCAL})::INT AS part_year, (year({_LOCAL}) * 100 + month({_LOCAL}))::INT AS part_month
FROM bars_15m
"""

UNION_BY_NAME_SQL = """
SELECT '15m' AS freq, * FROM bars_15m
UNION ALL BY NAME
SELECT '1d' AS freq, * FROM bars_1d
"""

STORE_SCAN_SQL = "SELECT * FROM bars_15m"

PARQUET_PARTITIONED_WRITE_SQL = STORE_SCAN_SQL

STORE_PARTITION_CHECK_SQL = f"""
SELECT symbol, bob, src_path, line_no, year, month, local_year, local_month FROM (
    SELECT *, year({_LOCAL})::INT AS local_year, (year({_LOCAL}) * 100 + month({_LOCAL}))::INT AS local_month
    FROM bars_15m)
WHERE year <> local_year OR month <> local_month
"""

STORE_SUMMARY_SQL = """
SELECT year, month, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols,
       count(DISTINCT src_path) AS n_files, min(bob) AS min_bob, max(bob) AS max_bob
FROM bars_15m GROUP BY year, month
"""

LOAD_BARS_SQL = """
SELECT * FROM bars_15m
WHERE symbol = '899502' AND bob >= TIMESTAMPTZ '2024-12-01 00:00:00+08:00'
  AND bob < TIMESTAMPTZ '2025-01-01 00:00:00+08:00'
ORDER BY bob, sequence NULLS FIRST, received_at, src_path, line_no
"""

LOAD_BARS_DAILY_SQL = """
SELECT * FROM bars_1d
WHERE symbol = '899502' AND bob >= TIMESTAMPTZ '2024-11-01 00:00:00+08:00'
  AND bob < TIMESTAMPTZ '2025-01-01 00:00:00+08:00'
ORDER BY bob, sequence NULLS FIRST, received_at, src_path, line_no
"""

LOAD_BARS_ALL_SYMBOLS_SQL = """
SELECT * FROM bars_15m
WHERE bob >= TIMESTAMPTZ '2024-12-02 00:00:00+08:00' AND bob < TIMESTAMPTZ '2025-01-01 00:00:00+08:00'
"""

SORT_BARS_SQL = """
SELECT * FROM bars_15m ORDER BY symbol, bob, sequence NULLS FIRST, received_at, src_path, line_no
"""

BAR_VALIDATION_SQL = """
SELECT *, reason IS NULL AS valid FROM (
  SELECT *, CASE
    WHEN symbol IS NULL OR NOT regexp_full_match(symbol, '[0-9]{6}') THEN 'bad_symbol'
    WHEN open IS NULL OR close IS NULL OR high IS NULL OR low IS NULL THEN 'null_price'
    WHEN high < low THEN 'high_below_low'
    WHEN eob <= bob THEN 'bad_interval'
    WHEN volume IS NULL OR amount IS NULL THEN 'null_volume'
  END AS reason FROM bars_15m)
"""

DUPLICATE_BAR_REPORT_SQL = """
SELECT symbol, bob, count(*) AS n_rows, count(DISTINCT bars_15m) AS n_distinct,
       max(sequence) AS max_sequence,
       count(DISTINCT (open, close, high, low, volume, amount)) > 1 AS conflict
FROM bars_15m GROUP BY symbol, bob HAVING count(*) > 1
"""

FINAL_BAR_DEDUPE_SQL = """
SELECT * EXCLUDE (_rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bob
        ORDER BY sequence DESC NULLS LAST, received_at DESC, src_path DESC, line_no DESC) AS _rk
    FROM bars_15m) WHERE _rk = 1
"""

REQUEST_VALIDATION_SQL = """
SELECT request_id, reason IS NULL AS valid, reason FROM (
  SELECT request_id, CASE
    WHEN symbol IS NULL THEN 'null_symbol'
    WHEN freq IS NULL OR freq NOT IN ('15m', '1d') THEN 'bad_freq'
    WHEN NOT (coalesce(regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
              AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL
              AND coalesce(regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
              AND try_strptime(end_date, '%Y-%m-%d') IS NOT NULL) THEN 'bad_date'
  END AS reason FROM load_requests)
"""

_VALID_REQUESTS = f"""
SELECT request_id, symbol, freq,
       (strptime(start_date, '%Y-%m-%d')::DATE::TIMESTAMP AT TIME ZONE 'UTC') - INTERVAL 8 HOUR AS lo,
       (strptime(end_date, '%Y-%m-%d')::DATE::TIMESTAMP AT TIME ZONE 'UTC') + INTERVAL 16 HOUR AS hi
FROM ({REQUEST_VALIDATION_SQL.replace("SELECT request_id, reason IS NULL AS valid, reason FROM (",
                                      "SELECT * FROM (").replace("SELECT request_id, CASE", "SELECT *, CASE")})
WHERE reason IS NULL
"""

LOAD_REQUESTS_BATCH_SQL = f"""
WITH q AS ({_VALID_REQUESTS})
SELECT q.request_id, q.freq, b.symbol, b.bob, b.eob, b.open, b.close, b.high, b.low, b.volume, b.amount,
       b.sequence, b.src_path, b.line_no, b.received_at
FROM q JOIN bars_15m b ON q.freq = '15m' AND b.symbol = q.symbol AND b.bob >= q.lo AND b.bob < q.hi
UNION ALL
SELECT q.request_id, q.freq, b.symbol, b.bob, b.eob, b.open, b.close, b.high, b.low, b.volume, b.amount,
       b.sequence, b.src_path, b.line_no, b.received_at
FROM q JOIN bars_1d b ON q.freq = '1d' AND b.symbol = q.symbol AND b.bob >= q.lo AND b.bob < q.hi
"""

REQUEST_INDICATORS_SQL = f"""
WITH q AS ({_VALID_REQUESTS}),
rs AS (
    SELECT q.request_id, q.freq, b.symbol, b.bob, b.eob, b.open, b.close, b.high, b.low, b.volume, b.amount,
           b.sequence, b.src_path, b.line_no, b.received_at
    FROM q JOIN bars_15m b ON q.freq = '15m' AND b.symbol = q.symbol AND b.bob >= q.lo AND b.bob < q.hi),
n AS (SELECT *, row_number() OVER (PARTITION BY request_id
          ORDER BY bob, sequence NULLS FIRST, received_at, src_path, line_no) AS _rn FROM rs),
m AS (SELECT *, CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS close_sma_20,
             close - lag(close) OVER (PARTITION BY request_id ORDER BY _rn) AS _d
      FROM n WINDOW w AS (PARTITION BY request_id ORDER BY _rn ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
g AS (SELECT * EXCLUDE (_d), CASE WHEN _d > 0 THEN _d WHEN _d IS NOT NULL THEN 0.0 END AS _gain,
             CASE WHEN _d < 0 THEN -_d WHEN _d IS NOT NULL THEN 0.0 END AS _loss FROM m)
SELECT * EXCLUDE (_rn, _gain, _loss, _g, _l),
       CASE WHEN _g IS NULL OR _l IS NULL THEN NULL WHEN _l = 0 THEN 100.0
            ELSE 100.0 - 100.0 / (1.0 + _g / _l) END AS close_rsi_14
FROM {ewm_sql("SELECT * FROM g", [("_g", "_gain", 1 / 14, 14), ("_l", "_loss", 1 / 14, 14)],
               by="request_id", keep_rn=True)}
"""
