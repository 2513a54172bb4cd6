"""Jobs over the CSV landing tree: catalogue, census, parsing, quarantine and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.functions.time import local_year
from sparkbars.plans import ingest as ingest_mod
from sparkbars.plans.tables import read_table
from sparkbars.sources import landing
from sparkbars.sources.store import work_dir

# ---------------------------------------------------------------------------
# Operators used by the jobs.
# ---------------------------------------------------------------------------

TYPED_COLUMNS = [n for n, _ in landing.DECLARED]


def typed_scan(catalog: DataFrame, quarantine: str, header: str | None = landing.STANDARD_HEADER) -> DataFrame:
    """Storable lines of catalogued files, typed and bound by name, with their path.

    With ``header`` only files whose header is exactly that text are read;
    None reads every layout. The other lines are appended to the table at
    ``quarantine`` with their reason.
    """
    if header is not None:
        catalog = catalog.where(landing.header_text(F.col("content")) == F.lit(header))
    staging = work_dir(catalog.sparkSession, "typed-scan")
    return landing.storable_lines(catalog, staging, quarantine).select(*TYPED_COLUMNS, "path")


def bar_times(catalog: DataFrame) -> DataFrame:
    """Every data line's bar start and end text and the instants they denote (null if invalid)."""
    return landing.parse_lines(catalog).select("path", "line_no", "bob_text", "eob_text", "bob", "eob")


def landing_summary(catalog: DataFrame) -> DataFrame:
    """Per frequency and path month: distinct days, files (empty ones too) and storable lines."""
    files = catalog.groupBy("freq", "month").agg(
        F.count_distinct("day").alias("n_days"), F.count(F.lit(1)).alias("n_files")
    )
    lines = (
        landing.parse_lines(catalog)
        .where(F.col("reason").isNull())
        .groupBy("freq", "month")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return files.join(lines, ["freq", "month"], "left").select(
        "freq", "month", "n_days", "n_files", F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows")
    )


def misfiled_lines(catalog: DataFrame) -> DataFrame:
    """Storable lines whose local bar year differs from the year of their day directory."""
    parsed = landing.parse_lines(catalog).where(F.col("reason").isNull())
    return parsed.select(
        "path", "line_no", F.col("year").alias("path_year"), local_year("bob").alias("bob_year"), "bob"
    ).where(F.col("path_year") != F.col("bob_year"))


def skipped_files(catalog: DataFrame, stored: DataFrame) -> DataFrame:
    """Catalogued files whose frequency and path year are already in the store."""
    years = stored.select("freq", "year").distinct()
    return catalog.join(F.broadcast(years), ["freq", "year"], "left_semi").select("path", "freq", "year", "modified_at")


def stale_partitions(catalog: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored partitions an overwrite removes: their year is replaced but they get no new rows."""
    replaced = catalog.select("freq", "year").distinct()
    rows = landing.parse_lines(catalog).where(F.col("reason").isNull())
    new = rows.select(
        "freq", local_year("bob").alias("year"),
        F.when(F.col("freq") == "15m", F.col("month")).alias("month"),
    ).distinct()
    hit = stored.join(replaced, ["freq", "year"], "left_semi")
    return hit.join(new, (hit["freq"] == new["freq"]) & (hit["year"] == new["year"])
                    & hit["month"].eqNullSafe(new["month"]), "left_anti").select(
        "partition_path", "freq", "year", "month"
    )


# ---------------------------------------------------------------------------
# Jobs.
# ---------------------------------------------------------------------------


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.file_catalog(landing_files(spark, data_dir)).select("path", "freq", "day", "month", "year")


def header_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.header_census(landing.file_catalog(landing_files(spark, data_dir)))


def csv_typed_scan(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """15-minute bars of files with the standard header; bad lines go to ``quarantine`` (default: a work folder)."""
    catalog = landing.file_catalog(landing_files(spark, data_dir), "15m")
    return typed_scan(catalog, quarantine or work_dir(spark, "quarantine"))


def csv_drift_scan(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """15-minute bars of files with any header; bad lines go to ``quarantine`` (default: a work folder)."""
    catalog = landing.file_catalog(landing_files(spark, data_dir), "15m")
    return typed_scan(catalog, quarantine or work_dir(spark, "quarantine"), header=None)


def parse_bar_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_times(landing.file_catalog(landing_files(spark, data_dir)))


def bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.quarantined(landing.parse_lines(landing.file_catalog(landing_files(spark, data_dir))))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_summary(landing.file_catalog(landing_files(spark, data_dir)))


def partition_year_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return misfiled_lines(landing.file_catalog(landing_files(spark, data_dir)))


def skipped_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = landing.file_catalog(landing_files(spark, data_dir))
    return skipped_files(catalog, read_table(spark, data_dir, "store_partitions"))


def stale_month_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = landing.file_catalog(landing_files(spark, data_dir))
    return stale_partitions(catalog, read_table(spark, data_dir, "store_partitions"))


def _fresh_ingest(spark: SparkSession, data_dir: str, freq: str | None) -> str:
    root = work_dir(spark, "bar-store")
    ingest_mod.ingest(spark, landing_files(spark, data_dir), root, freq=freq, mode="overwrite").collect()
    return root


def ingest_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the 15-minute landing files into a fresh store and return the stored rows."""
    root = _fresh_ingest(spark, data_dir, "15m")
    return ingest_mod.read_store(spark, root, "15m").select(*ingest_mod.STORE_COLUMNS, "year", "month")


def ingest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _fresh_ingest(spark, data_dir, "1d")
    return ingest_mod.read_store(spark, root, "1d").select(*ingest_mod.STORE_COLUMNS, "year")


def ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _fresh_ingest(spark, data_dir, None)
    return ingest_mod.stores_as_rows(spark, root)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): an independent parser of the landing files.
# ---------------------------------------------------------------------------

_DECLARED_SQL = [(n, k) for n, k in landing.DECLARED]
_TIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}"
_DOUBLE_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INT_RE = "[+-]?[0-9]+"

CATALOG_SQL = """
SELECT path, freq, size_bytes, modified_at, content, day,
       substr(day, 1, 6)::INT AS month, substr(day, 1, 4)::INT AS year
FROM (SELECT *, regexp_extract(path, '(?:^|/)([0-9]{8})/[^/]+$', 1) AS day FROM landing_files)
WHERE day <> '' AND ends_with(path, '.csv')
"""

_HEADERS_SQL = f"""
SELECT path, freq, modified_at, day, month, year, ls,
       regexp_replace(regexp_replace(ls[1], '^' || chr(65279), ''), chr(13) || '$', '') AS header
FROM (SELECT *, string_split(content, chr(10)) AS ls FROM ({CATALOG_SQL}))
"""


def _typed_select() -> str:
    parts = []
    bad = []
    for n, k in _DECLARED_SQL:
        t = f"t_{n}"
        if k == "string":
            parts.append(f"{t} AS {n}")
        elif k == "timestamp":
            parts.append(f"{t} AS {n}_text")
            parts.append(f"CASE WHEN regexp_full_match({t}, '{_TIME_RE}') "
                         f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S%z') END AS {n}")
        else:
            sql_type, rx = ("DOUBLE", _DOUBLE_RE) if k == "double" else ("INTEGER", _INT_RE)
            v = f"CASE WHEN regexp_full_match({t}, '{rx}') THEN TRY_CAST({t} AS {sql_type}) END"
            parts.append(f"{v} AS {n}")
            bad.append(f"({t} IS NOT NULL AND {t} <> '' AND {v} IS NULL)")
    return ", ".join(parts) + ", (" + " OR ".join(bad) + ") AS _bad_number"


PARSED_LINES_SQL = f"""
WITH u AS (
    SELECT path, freq, day, month, year, header, string_split(header, ',') AS names,
           unnest(ls[2:]) AS raw, generate_subscripts(ls[2:], 1) AS k
    FROM ({_HEADERS_SQL})),
d AS (
    SELECT * EXCLUDE (raw), regexp_replace(raw, chr(13) || '$', '') AS line FROM u),
x AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY k) AS line_no, string_split(line, ',') AS fields
    FROM d WHERE line <> ''),
t AS (
    SELECT *, {", ".join(f"fields[list_position(names, '{n}')] AS t_{n}" for n, _ in _DECLARED_SQL)} FROM x),
p AS (SELECT *, {_typed_select()} FROM t)
SELECT *, CASE WHEN bob IS NULL OR eob IS NULL THEN 'bad_time'
               WHEN _bad_number THEN 'bad_number'
               WHEN len(fields) <> len(names) THEN 'bad_field_count' END AS reason
FROM p
"""

_STORED = f"SELECT * FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL"
_COLS = ", ".join(n for n, _ in _DECLARED_SQL)
_LOCAL_YEAR = "year((bob AT TIME ZONE 'UTC') + INTERVAL 8 HOUR)::INT"

FILE_CATALOG_SQL = f"SELECT path, freq, day, month, year FROM ({CATALOG_SQL})"

HEADER_CENSUS_SQL = f"""
SELECT freq, header, (CASE WHEN header = '' THEN 0 ELSE len(string_split(header, ',')) END)::INT AS n_columns,
       count(*) AS n_files, count(DISTINCT day) AS n_days
FROM ({_HEADERS_SQL}) GROUP BY freq, header
"""

CSV_TYPED_SCAN_SQL = f"""
SELECT {_COLS}, path FROM ({_STORED})
WHERE freq = '15m' AND header = '{landing.STANDARD_HEADER}'
"""

CSV_DRIFT_SCAN_SQL = f"SELECT {_COLS}, path FROM ({_STORED}) WHERE freq = '15m'"

PARSE_BAR_TIMES_SQL = f"SELECT path, line_no::INT AS line_no, bob_text, eob_text, bob, eob FROM ({PARSED_LINES_SQL})"

BAD_LINE_QUARANTINE_SQL = f"""
SELECT path, line_no::INT AS line_no, reason, line FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL
"""

INGEST_SUMMARY_SQL = f"""
WITH f AS (SELECT freq, month, count(DISTINCT day) AS n_days, count(*) AS n_files FROM ({CATALOG_SQL})
           GROUP BY freq, month),
r AS (SELECT freq, month, count(*) AS n_rows FROM ({_STORED}) GROUP BY freq, month)
SELECT f.freq, f.month, f.n_days, f.n_files, coalesce(r.n_rows, 0) AS n_rows
FROM f LEFT JOIN r USING (freq, month)
"""

PARTITION_YEAR_CHECK_SQL = f"""
SELECT path, line_no::INT AS line_no, year AS path_year, {_LOCAL_YEAR} AS bob_year, bob
FROM ({_STORED}) WHERE year <> {_LOCAL_YEAR}
"""

SKIPPED_LATE_FILES_SQL = f"""
SELECT c.path, c.freq, c.year, c.modified_at FROM ({CATALOG_SQL}) c
WHERE EXISTS (SELECT 1 FROM store_partitions s WHERE s.freq = c.freq AND s.year = c.year)
"""

STALE_MONTH_CLEANUP_SQL = f"""
WITH replaced AS (SELECT DISTINCT freq, year FROM ({CATALOG_SQL})),
new AS (SELECT DISTINCT freq, {_LOCAL_YEAR} AS year, CASE WHEN freq = '15m' THEN month END AS month
        FROM ({_STORED}))
SELECT s.partition_path, s.freq, s.year, s.month FROM store_partitions s
WHERE EXISTS (SELECT 1 FROM replaced r WHERE r.freq = s.freq AND r.year = s.year)
  AND NOT EXISTS (SELECT 1 FROM new n WHERE n.freq = s.freq AND n.year = s.year
                  AND n.month IS NOT DISTINCT FROM s.month)
"""

INGEST_INTRADAY_SQL = f"SELECT {_COLS}, {_LOCAL_YEAR} AS year, month FROM ({_STORED}) WHERE freq = '15m'"

INGEST_DAILY_SQL = f"SELECT {_COLS}, {_LOCAL_YEAR} AS year FROM ({_STORED}) WHERE freq = '1d'"

INGEST_ALL_SQL = f"""
SELECT freq, {_COLS}, {_LOCAL_YEAR} AS year, CASE WHEN freq = '15m' THEN month END AS month FROM ({_STORED})
"""
