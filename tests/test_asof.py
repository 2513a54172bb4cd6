"""As-of alignment of daily bars to intraday bars: no look-ahead, fall-back, isolation."""

import datetime as dt
from sparkbars.plans.alignment import align_daily, coverage, snapshot
from tests.bars import bar, daily_bar, frame, local, ordered

D1, D2 = dt.date(2024, 3, 7), dt.date(2024, 3, 8)

DAILY = [
    daily_bar("AAA", D1, 41, 43.5, 44.2, 40.5, 700, 30100),
    daily_bar("AAA", D2, 44, 42, 45.1, 41.6, 900, 38500),
    daily_bar("BBB", D1, 7.2, 7.9, 8.1, 7, 5200, 40100),
    daily_bar("BBB", D2, 8, 8.4, 8.6, 7.8, 6100, 50200),
]

INTRADAY = [
    bar("AAA", local(2024, 3, 7, 11, 0), 42.1),
    bar("AAA", local(2024, 3, 8, 9, 30), 44.3),
    bar("AAA", local(2024, 3, 8, 13, 15), 43.7),
    bar("BBB", local(2024, 3, 8, 10, 45), 8.2),
]


def prev_close(out):
    return [(r["symbol"], r["bob"].hour, r["prev_1d_close"]) for r in ordered(out)]


def test_previous_close_no_look_ahead(spark):
    out = align_daily(frame(spark, INTRADAY), frame(spark, DAILY))
    got = {(r["symbol"], r["bob"]): r for r in out.collect()}
    assert len(got) == 4
    first = [r for k, r in got.items() if k[0] == "AAA" and r["bob"].day == 7][0]
    assert first["prev_1d_close"] is None
    others = sorted((k[0], r["prev_1d_close"]) for k, r in got.items() if r["prev_1d_close"] is not None)
    assert others == [("AAA", 43.5), ("AAA", 43.5), ("BBB", 7.9)]
    row = [r for k, r in got.items() if k[0] == "AAA" and r["bob"].day == 8][0]
    assert (row["prev_1d_open"], row["prev_1d_high"], row["prev_1d_low"]) == (41.0, 44.2, 40.5)
    assert (row["prev_1d_volume"], row["prev_1d_amount"]) == (700.0, 30100.0)


def test_missing_day_falls_back(spark):
    gap = [r for r in DAILY if not (r[0] == "AAA" and r[2].day == 8)]
    out = align_daily(frame(spark, INTRADAY), frame(spark, gap))
    closes = sorted((r["symbol"], r["prev_1d_close"]) for r in out.collect() if r["prev_1d_close"] is not None)
    assert closes == [("AAA", 43.5), ("AAA", 43.5), ("BBB", 7.9)]


def test_long_suspension_falls_back_to_any_earlier_day(spark):
    days = [daily_bar("AAA", dt.date(2024, 1, 1), 1, 7, 8, 1, 1, 1), daily_bar("AAA", dt.date(2024, 1, 5), 1, 9, 9, 1, 1, 1)]
    left = [bar("AAA", local(2024, 1, 4, 10, 0), 3.0), bar("AAA", local(2024, 3, 4, 10, 0), 3.0)]
    out = ordered(align_daily(frame(spark, left), frame(spark, days)))
    assert [r["prev_1d_close"] for r in out] == [7.0, 9.0]


def test_inclusive_bound(spark):
    day = daily_bar("AAA", D1, 1, 7, 8, 1, 1, 1)
    at_close = bar("AAA", local(2024, 3, 7, 15, 0), 3.0)
    just_before = bar("AAA", local(2024, 3, 7, 14, 59), 3.0)
    out = ordered(align_daily(frame(spark, [at_close, just_before]), frame(spark, [day])))
    assert [r["prev_1d_close"] for r in out] == [None, 7.0]


def test_null_close_is_not_replaced_by_older_day(spark):
    days = [daily_bar("AAA", D1, 1, 7, 8, 1, 1, 1), daily_bar("AAA", D2, 1, None, 8, 1, None, None)]
    left = [bar("AAA", local(2024, 3, 11, 10, 0), 3.0)]
    r = align_daily(frame(spark, left), frame(spark, days)).collect()[0]
    assert r["prev_1d_close"] is None and r["prev_1d_open"] == 1.0


def test_symbol_without_daily_bars_is_kept(spark):
    left = [bar("LONE", local(2024, 3, 11, 10, 0), 3.0)] + INTRADAY
    out = align_daily(frame(spark, left), frame(spark, DAILY))
    assert out.count() == 5
    lone = [r for r in out.collect() if r["symbol"] == "LONE"][0]
    assert lone["prev_1d_close"] is None


def test_symbols_compare_exactly(spark):
    left = [bar(" AAA", local(2024, 3, 8, 10, 0), 3.0)]
    r = align_daily(frame(spark, left), frame(spark, DAILY)).collect()[0]
    assert r["prev_1d_close"] is None


def test_last_revision_wins_on_equal_close_time(spark):
    a = daily_bar("AAA", D1, 1, 7, 8, 1, 1, 1, sequence=1)
    b = daily_bar("AAA", D1, 1, 9, 9, 1, 1, 1, sequence=2)
    c = daily_bar("AAA", D1, 1, 5, 9, 1, 1, 1, sequence=None)
    left = [bar("AAA", local(2024, 3, 8, 10, 0), 3.0)]
    r = align_daily(frame(spark, left), frame(spark, [c, b, a])).collect()[0]
    assert r["prev_1d_close"] == 9.0


def test_point_in_time_waits_for_arrival(spark):
    late = daily_bar("AAA", D1, 1, 7, 8, 1, 1, 1, received_at=local(2024, 3, 8, 12, 0))
    early = daily_bar("AAA", dt.date(2023, 12, 29), 1, 6, 8, 1, 1, 1)
    left = [bar("AAA", local(2024, 3, 8, 10, 0), 3.0), bar("AAA", local(2024, 3, 8, 13, 0), 3.0)]
    out = ordered(align_daily(frame(spark, left), frame(spark, [late, early]), require_arrival=True))
    assert [r["prev_1d_close"] for r in out] == [6.0, 7.0]


def test_coverage_counts(spark):
    r = coverage(frame(spark, INTRADAY), frame(spark, DAILY)).collect()[0]
    assert (r["n_input"], r["n_aligned"], r["n_null_prev_close"]) == (4, 4, 1)


def test_snapshot_takes_last_closed_bar(spark):
    out = snapshot(frame(spark, DAILY), local(2024, 3, 8, 12, 0))
    assert sorted((r["symbol"], r["prev_1d_close"]) for r in out.collect()) == [("AAA", 43.5), ("BBB", 7.9)]
