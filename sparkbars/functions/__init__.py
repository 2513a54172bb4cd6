"""Column-level helpers shared by the operators: schemas, orderings and time."""

from sparkbars.functions.columns import (
    BAR_COLUMNS,
    DAILY_BAR_COLUMNS,
    FEATURE_COLUMNS,
    REVISION_ORDER,
    revision_order,
    revision_rank,
    series_order,
)
from sparkbars.functions.time import (
    MARKET_OFFSET,
    local_date,
    local_month,
    local_time,
    local_year,
    local_midnight_utc,
    parse_offset_time,
)

__all__ = [
    "BAR_COLUMNS",
    "DAILY_BAR_COLUMNS",
    "FEATURE_COLUMNS",
    "REVISION_ORDER",
    "revision_order",
    "revision_rank",
    "series_order",
    "MARKET_OFFSET",
    "local_date",
    "local_month",
    "local_time",
    "local_year",
    "local_midnight_utc",
    "parse_offset_time",
]
