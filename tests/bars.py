"""Small bar frames built by the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

LOCAL = dt.timezone(dt.timedelta(hours=8))

BAR_SCHEMA = (
    "symbol string, exchange string, bob timestamp, eob timestamp, open double, close double, "
    "high double, low double, volume double, amount double, type int, sequence int, "
    "src_path string, line_no int, year int, month int, received_at timestamp"
)


def local(y, mo, d, h=0, mi=0):
    return dt.datetime(y, mo, d, h, mi, tzinfo=LOCAL)


def bar(symbol, bob, close, *, open_=None, high=None, low=None, volume=1000.0, amount=None,
        eob=None, sequence=None, received_at=None, src_path="t.csv", line_no=1, minutes=15):
    eob = eob or bob + dt.timedelta(minutes=minutes)
    o = close if open_ is None else open_
    h = (None if close is None else close + 0.5) if high is None else high
    lo = (None if close is None else close - 0.5) if low is None else low
    amt = (None if close is None else 1000.0 * close) if amount is None else amount
    f = (lambda v: None if v is None else float(v))
    return (symbol, "SHX", bob, eob, f(o), f(close), f(h), f(lo), f(volume), f(amt), 1, sequence, src_path,
            line_no, bob.year, bob.year * 100 + bob.month, received_at or eob)


def series(spark, closes, symbol="TEST", start=None, step_minutes=15):
    """15-minute bars from 2024-01-01 09:30 local, open = close, high/low = close +/- 0.5."""
    start = start or local(2024, 1, 1, 9, 30)
    rows = [bar(symbol, start + dt.timedelta(minutes=step_minutes * i), None if c is None else float(c),
                line_no=i + 1) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def daily_bar(symbol, day, open_, close, high, low, volume, amount, **kw):
    bob = local(day.year, day.month, day.day, 9, 30)
    eob = local(day.year, day.month, day.day, 15, 0)
    return bar(symbol, bob, close, open_=open_, high=high, low=low, volume=volume, amount=amount, eob=eob, **kw)


def frame(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


def ordered(df, *cols):
    return df.orderBy(*(cols or ("symbol", "bob"))).collect()
