"""The CSV landing tree: catalogue, header census and typed parsing of lines.

Landing files are comma-separated with a header line; headers drift between
files (a missing ``sequence``, ``open`` and ``close`` swapped, another column
order, extra undeclared columns). Values always follow their own file's
header, so each line is bound to the declared columns *by name*, using the
header of its own file; one scan handles every layout, and files never need
to be grouped and read separately.

Everything runs on a DataFrame of ``(path, freq, size_bytes, modified_at,
content)``, one row per file: ``read_landing_tree`` builds it from a directory
with Spark's ``binaryFile`` source, and a table of that shape can be used as
it is. Lines are split out of each file's text with built-in array functions,
so parsing stays in the JVM.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkbars.functions.time import local_year, parse_offset_time

log = logging.getLogger(__name__)

# Declared columns of a landing file and their types, in the standard order.
DECLARED = [
    ("exchange", "string"),
    ("symbol", "string"),
    ("open", "double"),
    ("close", "double"),
    ("high", "double"),
    ("low", "double"),
    ("amount", "double"),
    ("volume", "double"),
    ("bob", "timestamp"),
    ("eob", "timestamp"),
    ("type", "int"),
    ("sequence", "int"),
]
DECLARED_NAMES = [n for n, _ in DECLARED]
STANDARD_HEADER = ",".join(DECLARED_NAMES)

# A path's parent directory must be exactly eight ASCII digits: the market day.
DAY_DIR_PATTERN = r"(?:^|/)([0-9]{8})/[^/]+$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INT_PATTERN = r"^[+-]?[0-9]+$"

LANDING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("freq", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])


def read_landing_tree(
    spark: SparkSession,
    root: str,
    freqs: tuple[str, ...] = ("15m", "1d"),
    choose: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Files under ``root/<freq>/`` as landing rows, with paths relative to ``root``.

    A missing frequency folder is reported in the log and gives no rows.
    ``content`` is null for a file that is not UTF-8.

    With ``choose`` the tree is listed first, without opening a file, and only
    the files among the rows that ``choose`` returns are read. Their paths pass
    through the driver, where Spark keeps its own list of the same files.
    """
    root = root.rstrip("/")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    out = spark.createDataFrame([], LANDING_SCHEMA)
    for freq in freqs:
        try:
            files = reader.load(f"{root}/{freq}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            log.warning("no landing folder %s/%s", root, freq)
            continue
        if choose:
            listed = _landing_rows(files, freq).withColumn("content", F.lit(None).cast("string"))
            chosen = [f"{root}/{row['path']}" for row in choose(listed).select("path").collect()]
            if not chosen:
                continue
            files = reader.load([re.sub(r"([{}\[\]*?\\])", r"\\\1", path) for path in sorted(chosen)])
        out = out.unionByName(_landing_rows(files, freq))
    return out


def _landing_rows(files: DataFrame, freq: str) -> DataFrame:
    return files.select(
        F.regexp_extract(F.col("path"), rf"(?:^|/)({freq}/.*)$", 1).alias("path"),
        F.lit(freq).alias("freq"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("content"),
    )


def file_catalog(landing: DataFrame, freq: str | None = None) -> DataFrame:
    """CSV files in 8-digit day directories at any depth, with day, month and year.

    ``freq`` restricts to one frequency; None keeps both. Empty files are
    included; other directories (``notes/``, 7-digit names) and extensions
    are left out.
    """
    day = F.regexp_extract(F.col("path"), DAY_DIR_PATTERN, 1)
    df = landing.withColumn("day", day).where((F.col("day") != "") & F.col("path").endswith(".csv"))
    if freq is not None:
        df = df.where(F.col("freq") == F.lit(freq))
    return df.withColumn("month", F.substring("day", 1, 6).cast("int")).withColumn(
        "year", F.substring("day", 1, 4).cast("int")
    )


def _lines(content: Column) -> Column:
    return F.split(content, "\n", -1)


def header_text(content: Column) -> Column:
    """First line without a leading byte-order mark or trailing CR; '' for an empty file."""
    first = F.element_at(_lines(content), 1)
    return F.regexp_replace(F.regexp_replace(first, "^\\x{FEFF}", ""), "\r$", "")


def header_census(catalog: DataFrame) -> DataFrame:
    """One row per (freq, exact header): column count, files and distinct days."""
    h = catalog.withColumn("header", header_text(F.col("content")))
    n = F.when(F.col("header") == "", F.lit(0)).otherwise(F.size(F.split(F.col("header"), ",", -1)))
    return h.groupBy("freq", "header").agg(
        F.first(n).cast("int").alias("n_columns"),
        F.count(F.lit(1)).alias("n_files"),
        F.count_distinct("day").alias("n_days"),
    )


def data_lines(catalog: DataFrame) -> DataFrame:
    """One row per non-blank data line: the file's columns plus ``line_no``, ``line``, ``_names``.

    ``line_no`` counts data lines from 1 in file order, blank lines not
    counted; ``line`` has its CR removed; ``_names`` is the file's header and
    ``_i_<column>`` the 1-based position of each declared column in it (0
    when absent), located once per file, and ``_others`` its undeclared columns.
    A file without readable content has one row, whose ``line_no`` and ``line``
    are null.
    """
    lines = _lines(F.col("content"))
    body = F.filter(
        F.transform(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))),
                    lambda x: F.regexp_replace(x, "\r$", "")),
        lambda x: x != "",
    )
    body = F.when(F.col("content").isNull(), F.array(F.lit(None).cast("string"))).otherwise(body)
    keep = [c for c in catalog.columns if c != "content"]
    files = catalog.withColumn("_names", F.split(header_text(F.col("content")), ",", -1))
    files = files.withColumns(
        {f"_i_{n}": F.array_position(F.col("_names"), F.lit(n)).cast("int") for n in DECLARED_NAMES}
    )
    undeclared = F.array_except("_names", F.array(*map(F.lit, [*DECLARED_NAMES, ""])))
    files = files.withColumn("_others", undeclared)
    idx = ["_others", *[f"_i_{n}" for n in DECLARED_NAMES]]
    return files.select(*keep, "_names", *idx, F.posexplode(body).alias("_pos", "line")).select(
        *keep, "_names", *idx, F.when(F.col("line").isNotNull(), F.col("_pos") + 1).cast("int").alias("line_no"), "line"
    )


_INT_NAMES = [n for n, k in DECLARED if k == "int"]
_NUMERIC_NAMES = [n for n, k in DECLARED if k in ("int", "double")]


def _bad_number(names: Column, fields: Column) -> Column:
    """True when a declared numeric field of the line is non-empty and does not parse."""

    def bad(z: Column) -> Column:
        name, text = z["_names"], z["_fields"]
        is_int = name.isin(_INT_NAMES)
        parses = F.when(is_int, text.rlike(INT_PATTERN) & text.try_cast("int").isNotNull()).otherwise(
            text.rlike(DOUBLE_PATTERN)
        )
        return name.isin(_NUMERIC_NAMES) & text.isNotNull() & (text != "") & ~parses

    return F.exists(F.arrays_zip(names.alias("_names"), fields.alias("_fields")), bad)


def parse_lines(catalog: DataFrame) -> DataFrame:
    """Bind every data line to the declared columns by header name and type it.

    Adds the declared columns, ``bob_text``/``eob_text``, ``extra`` (non-empty
    fields of undeclared columns as text, null if there are none) and
    ``reason``: ``unreadable_file`` for a file without readable content,
    ``bad_time`` when bob or eob is not ``yyyy-MM-dd HH:mm:ss+HH:MM`` with a
    real date and hour, else ``bad_number`` when a non-empty numeric field
    does not parse, else ``bad_field_count`` when the line's field count
    differs from the header's; null for a line that can be stored.
    """
    lines = data_lines(catalog).withColumn("_fields", F.split(F.col("line"), ",", -1))

    def text(name: str) -> Column:
        i = F.col(f"_i_{name}")
        return F.when(i > 0, F.try_element_at(F.col("_fields"), i))

    typed = {}
    for name, kind in DECLARED:
        t = text(name)
        if kind == "string":
            typed[name] = t
        elif kind == "timestamp":
            typed[f"{name}_text"] = t
            typed[name] = parse_offset_time(t)
        else:
            pattern = DOUBLE_PATTERN if kind == "double" else INT_PATTERN
            typed[name] = F.when(t.rlike(pattern), t.try_cast(kind))
    other = F.transform("_others", lambda n: F.struct(
        n, F.try_element_at(F.col("_fields"), F.array_position("_names", n).cast("int"))))
    filled = F.map_filter(F.map_from_entries(other), lambda _, v: v != "")
    typed["extra"] = F.when(F.size("_others") > 0, F.when(F.size(filled) > 0, filled))
    reason = (
        F.when(F.col("line").isNull(), F.lit("unreadable_file"))
        .when(parse_offset_time(text("bob")).isNull() | parse_offset_time(text("eob")).isNull(),
               F.lit("bad_time"))
        .when(_bad_number(F.col("_names"), F.col("_fields")), F.lit("bad_number"))
        .when(F.size("_fields") != F.size("_names"), F.lit("bad_field_count"))
    )
    out = lines.withColumns(typed).withColumn("reason", reason)
    return out.drop("_fields", "_others", *[f"_i_{n}" for n in DECLARED_NAMES])


def stored_rows(parsed: DataFrame) -> DataFrame:
    """Lines that can be stored, with the store's ``year`` (local year of bob) and path ``month``."""
    return parsed.where(F.col("reason").isNull()).withColumn("year", local_year("bob"))


def quarantined(parsed: DataFrame) -> DataFrame:
    """Lines that cannot be stored: path, line number, reason and the raw line."""
    return parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "reason", "line")


def stage_lines(catalog: DataFrame, staging: str) -> DataFrame:
    """Parse files once into the Parquet table ``staging`` and return it: every line, with the reason if it can't be stored."""
    columns = ["freq", "path", "month", "line_no", "reason", "line", *DECLARED_NAMES, "extra"]
    parse_lines(catalog).select(*columns).write.parquet(staging)
    return catalog.sparkSession.read.parquet(staging)


def add_to_quarantine(lines: DataFrame, quarantine: str) -> None:
    """Append the lines that can't be stored: path, line_no, reason, line and the time of the run, ``quarantined_at``."""
    quarantined(lines).withColumn("quarantined_at", F.current_timestamp()).write.mode("append").parquet(quarantine)


def storable_lines(catalog: DataFrame, staging: str, quarantine: str) -> DataFrame:
    """Parse files once into ``staging`` and return the lines that can be stored; the others go to ``quarantine``."""
    staged = stage_lines(catalog, staging)
    add_to_quarantine(staged, quarantine)
    return staged.where(F.col("reason").isNull()).drop("freq", "reason", "line")
