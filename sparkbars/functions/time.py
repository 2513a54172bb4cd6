"""Market-local time without depending on the Spark session time zone.

Bar times are stored as instants. Local dates, years and months are taken in
the market's fixed offset (UTC+08:00 by default) by shifting the instant's
epoch microseconds into a ``TIMESTAMP_NTZ`` value, whose fields do not move
with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset of the market's local clock from UTC; the exchange keeps no DST.
MARKET_OFFSET = "+08:00"

_OFFSET_RE = re.compile(r"^([+-])(\d{2}):(\d{2})$")

# Exact shape of a bar time in landing files: date, time and a +HH:MM offset.
OFFSET_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"


def offset_seconds(offset: str = MARKET_OFFSET) -> int:
    """Seconds east of UTC for an offset written ``+HH:MM`` or ``-HH:MM``."""
    m = _OFFSET_RE.match(offset)
    if not m:
        raise ValueError(f"offset must look like +08:00, got {offset!r}")
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3)) * 60)


def local_time(ts: Column | str, offset: str = MARKET_OFFSET) -> Column:
    """Market-local wall-clock time of an instant, as ``TIMESTAMP_NTZ``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    shift = offset_seconds(offset) * 1_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(c) + F.lit(shift), epoch)


def local_date(ts: Column | str, offset: str = MARKET_OFFSET) -> Column:
    return F.to_date(local_time(ts, offset))


def local_year(ts: Column | str, offset: str = MARKET_OFFSET) -> Column:
    return F.year(local_time(ts, offset))


def local_month(ts: Column | str, offset: str = MARKET_OFFSET) -> Column:
    """Local ``YYYYMM`` as an int."""
    lt = local_time(ts, offset)
    return F.year(lt) * 100 + F.month(lt)


def local_midnight_utc(date_text: str, offset: str = MARKET_OFFSET, days: int = 0) -> _dt.datetime:
    """UTC instant of local midnight of ``date_text`` (``YYYY-MM-DD``) plus ``days``.

    Computed on the driver so that filters on ``bob`` are literals that reach
    the Parquet scan as pushed filters.
    """
    d = _dt.date.fromisoformat(date_text)
    if days > (_dt.date.max - d).days:  # no later instant can be written
        return _dt.datetime.max.replace(tzinfo=_dt.timezone.utc)
    d += _dt.timedelta(days=days)
    tz = _dt.timezone(_dt.timedelta(seconds=offset_seconds(offset)))
    return _dt.datetime(d.year, d.month, d.day, tzinfo=tz).astimezone(_dt.timezone.utc)


def parse_offset_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss+HH:MM`` into an instant; anything else is null.

    The shape is checked with a pattern first (so ``/`` separators, a missing
    offset, ``+0800`` or ``Z`` give null) and the parse itself rejects
    impossible dates and hours such as 24.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(
        c.rlike(OFFSET_TIME_PATTERN),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )
