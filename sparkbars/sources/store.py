"""The Parquet bar store: Hive-partitioned, zstd-compressed, microsecond timestamps.

Intraday bars live under ``<root>/15m/year=YYYY/month=YYYYMM/`` and daily bars
under ``<root>/1d/year=YYYY/``. Writes replace only the partitions that
receive rows (dynamic partition overwrite) or append; partitions that receive
nothing stay as they were. Files are sorted by symbol and bar start within
each partition so Parquet row-group statistics prune symbol and time filters.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.functions.columns import series_order
from sparkbars.functions.time import local_midnight_utc
from sparkbars.sources.ledger import exists

FREQS = ("15m", "1d")
PARTITIONS = {"15m": ["year", "month"], "1d": ["year"]}


def check_freq(freq: str) -> str:
    """Reject anything but exactly ``15m`` or ``1d`` before any data is read."""
    if freq not in FREQS:
        raise ValueError(f"freq must be one of {FREQS}, got {freq!r}")
    return freq


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, under the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder; a local
    session without one gets a temporary folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        base = current.get()
    else:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            if not sc.master.startswith("local"):
                raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
            base = tempfile.mkdtemp(prefix="sparkbars-")
        sc.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Set session options for the duration of a write and restore them afterwards."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def write_bars(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    mode: str = "overwrite",
    sort_by: tuple[str, ...] = ("symbol", "bob"),
) -> None:
    """Write bars as zstd Parquet partitioned by ``partition_by``.

    ``mode="overwrite"`` uses dynamic partition overwrite, so only partitions
    present in ``df`` are replaced. Rows are clustered by partition (one
    shuffle on the partition columns plus the sort keys, so a large partition
    is spread over several files) and sorted within files.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    spark = df.sparkSession
    settings = {
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    with session_settings(spark, settings):
        keys = [c for c in sort_by if c in df.columns]
        (
            df.repartitionByRange(*partition_by, *keys)
            .sortWithinPartitions(*partition_by, *keys)
            .write.mode(mode)
            .option("compression", "zstd")
            .partitionBy(*partition_by)
            .parquet(path)
        )


def scan_bars(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows of a store dataset with its partition columns; layouts merge by name."""
    reader = spark.read.option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def bob_range(start_date: str, end_date: str) -> tuple[_dt.datetime, _dt.datetime]:
    """UTC bounds of ``[start 00:00, end + 1 day 00:00)`` in market local time."""
    return local_midnight_utc(start_date), local_midnight_utc(end_date, days=1)


def filter_bob_range(df: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Rows whose bar start lies in the inclusive local date range.

    The bounds are literals, so the predicate reaches the Parquet scan and
    skips row groups by their ``bob`` statistics. Partition columns are not
    used for the range: a misfiled row would be lost.
    """
    lo, hi = bob_range(start_date, end_date)
    return df.where((F.col("bob") >= F.lit(lo)) & (F.col("bob") < F.lit(hi)))


# A store file's path from its store on: partition folders and name.
RELATIVE = r"(?:[a-z]+=[^/]+/)*[^/]+$"
RANGES = "file string, first timestamp, last timestamp"


def store_files(spark: SparkSession, path: str) -> list[str]:
    """Parquet files below ``path``, as relative paths; none is opened."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    return [re.search(RELATIVE, file)[0] for file in listed.inputFiles()]


def _ranges(spark: SparkSession, store_root: str, freq: str) -> DataFrame | None:
    path = f"{store_root.rstrip('/')}/ranges/{freq}"
    return spark.read.schema(RANGES).parquet(path) if exists(spark, path) else None


def index_ranges(spark: SparkSession, store_root: str, freq: str) -> None:
    """Note the first and last bar start of every store file that the index ``<store root>/ranges`` lacks.

    Only ``bob`` is read, and only of new files. Entries of files that an
    overwrite removed stay, and match nothing.
    """
    root = store_root.rstrip("/")
    files = store_files(spark, f"{root}/{freq}") if exists(spark, f"{root}/{freq}") else []
    known = _ranges(spark, root, freq)
    new = set(files) - ({row["file"] for row in known.select("file").collect()} if known else set())
    if new:
        bars = spark.read.schema("bob timestamp").parquet(*[f"{root}/{freq}/{file}" for file in sorted(new)])
        file = F.regexp_extract("_metadata.file_path", RELATIVE, 0)
        found = bars.groupBy(file.alias("file")).agg(F.min("bob").alias("first"), F.max("bob").alias("last"))
        found.coalesce(1).write.mode("append").parquet(f"{root}/ranges/{freq}")


def load_store(
    spark: SparkSession,
    store_root: str,
    symbols: str | list[str] | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
    freq: str = "15m",
) -> DataFrame:
    """Bars of the store under ``store_root``, sorted by symbol and bar start.

    Dates are inclusive local dates; without one the range is open on that
    side. ``symbols`` of None loads all. Rows of one bar are in the order of
    their revisions.

    Files whose bar starts all miss the range are not opened, as the range
    index tells. It goes by the bars themselves, so a bar in the partition of
    another month is found; files that are not in the index are read.
    """
    check_freq(freq)
    path = f"{store_root.rstrip('/')}/{freq}"
    inside = F.lit(True)
    if start_date:
        inside &= F.col("bob") >= F.lit(local_midnight_utc(start_date))
    if end_date:
        inside &= F.col("bob") < F.lit(local_midnight_utc(end_date, days=1))
    ranges = _ranges(spark, store_root, freq) if start_date or end_date else None
    if ranges is None:
        bars = scan_bars(spark, path)
    else:
        before = F.lit(False) if not end_date else F.col("first") >= F.lit(local_midnight_utc(end_date, days=1))
        after = F.lit(False) if not start_date else F.col("last") < F.lit(local_midnight_utc(start_date))
        missed = {row["file"] for row in ranges.where(before | after).select("file").collect()}
        files = sorted(store_files(spark, path))
        wanted = [file for file in files if file not in missed] or files[:1]  # one file gives the columns
        reader = spark.read.option("mergeSchema", "true").option("basePath", path)
        bars = reader.parquet(*[f"{path}/{file}" for file in wanted])
    bars = _of_symbols(bars, symbols).where(inside)
    if "received_at" not in bars.columns:
        bars = bars.withColumn("received_at", F.lit(None).cast("timestamp"))
    return bars.orderBy("symbol", *series_order())


def _of_symbols(bars: DataFrame, symbols: str | list[str] | None) -> DataFrame:
    if symbols is None:
        return bars
    return bars.where(F.col("symbol").isin([symbols] if isinstance(symbols, str) else list(symbols)))


def load_bars(
    bars_by_freq: dict[str, callable],
    symbol: str | list[str] | None,
    start_date: str,
    end_date: str,
    freq: str = "15m",
) -> DataFrame:
    """One frequency's bars for symbols and an inclusive local date range, in no set order.

    ``bars_by_freq`` maps ``15m``/``1d`` to a function returning that store's
    DataFrame; the frequency is checked before any of them is called. A
    ``symbol`` of None loads all symbols; symbols compare exactly.
    """
    check_freq(freq)
    return _of_symbols(filter_bob_range(bars_by_freq[freq](), start_date, end_date), symbol)
