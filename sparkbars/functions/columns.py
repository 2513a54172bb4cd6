"""Bar schemas and the orderings every series operator agrees on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns of an intraday bar store row, in store order.
BAR_COLUMNS = [
    "symbol", "exchange", "bob", "eob", "open", "close", "high", "low",
    "volume", "amount", "type", "sequence", "src_path", "line_no", "year",
    "month", "received_at",
]

# The daily store has the same columns without ``month``.
DAILY_BAR_COLUMNS = [c for c in BAR_COLUMNS if c != "month"]

# The six OHLCV values carried by alignment features.
FEATURE_COLUMNS = ["open", "close", "high", "low", "volume", "amount"]

# Tie-break among rows of one symbol and time: a higher revision number wins,
# a missing one counts as the lowest, then later arrival, then file and line.
REVISION_ORDER = ["sequence", "received_at", "src_path", "line_no"]


def revision_order(prefix: str = "") -> list[Column]:
    """Ascending sort expressions for the revision tie-break (null sequence first)."""
    return [
        F.col(prefix + "sequence").asc_nulls_first(),
        F.col(prefix + "received_at").asc_nulls_first(),
        F.col(prefix + "src_path").asc_nulls_first(),
        F.col(prefix + "line_no").asc_nulls_first(),
    ]


def series_order(time_col: str = "bob") -> list[Column]:
    """Total order of a symbol's series: bar start, then the revision tie-break."""
    return [F.col(time_col).asc_nulls_first()] + revision_order()


def revision_rank(*leading: str, trailing: tuple[str, ...] = ()) -> Column:
    """A struct that compares like ``series_order`` for ``max_by``/``max``.

    Struct comparison puts a null field first, which is exactly the
    null-first rule for ``sequence``; the flag makes that explicit and keeps
    it independent of engine defaults.
    """
    fields = [F.col(c).alias(c) for c in leading]
    fields += [
        F.col("sequence").isNotNull().alias("_has_seq"),
        F.col("sequence").alias("_seq"),
        F.col("received_at").alias("_recv"),
        F.col("src_path").alias("_path"),
        F.col("line_no").alias("_line"),
    ]
    fields += [F.col(c).alias(f"_t{i}") for i, c in enumerate(trailing)]
    return F.struct(*fields)
