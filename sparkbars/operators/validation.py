"""Row rules for bars and load requests, reported as the first rule broken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOL_PATTERN = r"^[0-9]{6}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
REQUEST_FREQS = ["15m", "1d"]


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition is true, else null."""
    expr = None
    for name, broken in rules:
        cond = F.coalesce(broken, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def bar_rules() -> list[tuple[str, Column]]:
    """Bar rules in the order they are checked."""
    return [
        ("bad_symbol", ~F.coalesce(F.col("symbol").rlike(SYMBOL_PATTERN), F.lit(False))),
        ("null_price", F.col("open").isNull() | F.col("close").isNull() | F.col("high").isNull() | F.col("low").isNull()),
        ("high_below_low", F.col("high") < F.col("low")),
        ("bad_interval", F.col("eob") <= F.col("bob")),
        ("null_volume", F.col("volume").isNull() | F.col("amount").isNull()),
    ]


def validate_bars(df: DataFrame) -> DataFrame:
    """Append ``valid`` and ``reason`` (the first broken bar rule, null when valid)."""
    reason = first_failure(bar_rules())
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).select(
        *df.columns, "valid", "reason"
    )


def real_date(c: Column) -> Column:
    """True when the text is exactly ``YYYY-MM-DD`` and names a real calendar date."""
    return F.coalesce(c.rlike(DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(), F.lit(False))


def request_rules() -> list[tuple[str, Column]]:
    """Load-request checks in the order they are made."""
    return [
        ("null_symbol", F.col("symbol").isNull()),
        ("bad_freq", ~F.coalesce(F.col("freq").isin(REQUEST_FREQS), F.lit(False))),
        ("bad_date", ~(real_date(F.col("start_date")) & real_date(F.col("end_date")))),
    ]


def validate_requests(df: DataFrame) -> DataFrame:
    """Append ``valid`` and ``reason`` to load requests; a start after the end is valid."""
    reason = first_failure(request_rules())
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
