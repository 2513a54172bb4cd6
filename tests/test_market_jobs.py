"""Reconciliation, gaps, larger bars, rank correlation and store upkeep on small made-up bars."""

import datetime as dt
import tempfile
from sparkbars.operators.ranks import rank_correlation
from sparkbars.plans import market_jobs
from sparkbars.sources.store import PARTITIONS, load_store, scan_bars, write_bars
from tests.bars import bar, daily_bar, frame, local

DAY = dt.date(2024, 3, 4)


def test_reconcile_names_fields_that_differ(spark):
    bars = frame(spark, [
        bar("A", local(2024, 3, 4, 9, 30), 10.0, open_=9.0, high=11, low=8, volume=5, amount=50),
        bar("A ", local(2024, 3, 4, 9, 45), 12.0, high=13, low=9, volume=7, amount=80),
        bar("B", local(2024, 3, 4, 9, 30), 10.0, volume=5),
        bar("C", local(2024, 3, 4, 9, 30), 10.0),
    ])
    days = frame(spark, [
        daily_bar("A", DAY, 9, 12, 13, 8, 12, 130),
        daily_bar("B", DAY, 10, 10, 10.5, 9, 6, 10000),
        daily_bar("D", DAY, 1, 1, 1, 1, 1, 1),
    ])
    rows = {r["symbol"]: tuple(r)[2:] for r in market_jobs.reconcile(bars, days).collect()}
    assert rows == {
        "A": (2, "equal", None),
        "B": (1, "different", "low,volume"),
        "C": (1, "only_intraday", None),
        "D": (0, "only_daily", None),
    }


def test_gaps_lie_between_a_symbols_first_and_last_bar(spark):
    slots = [local(2024, 3, d, 9, m) for d in (4, 5, 6) for m in (30, 45)]
    rows = [bar("ALL", t, 1.0) for t in slots]
    rows += [bar("GAP", slots[i], 1.0) for i in (1, 4, 4, 5)]
    rows += [bar("ONE", slots[i], 1.0) for i in (0, 2, 3)]
    found = [(r["symbol"], r["date"].day, r["n_expected"], r["n_missing"], r["suspended"],
              r["first_missing"] == r["last_missing"]) for r in market_jobs.gaps(frame(spark, rows)).collect()]
    assert sorted(found) == [("GAP", 5, 2, 2, True, False), ("ONE", 4, 2, 1, False, True)]


def test_larger_bars_count_once_their_window_has_closed(spark):
    times = [(9, 30), (10, 15), (10, 30), (13, 0), (14, 0)]
    bars = frame(spark, [bar("A", local(2024, 3, 4, *t), float(i), volume=1) for i, t in enumerate(times)])
    days = frame(spark, [daily_bar("A", dt.date(2024, 2, 29), 5, 6, 7, 4, 10, 10),
                         daily_bar("A", dt.date(2024, 3, 1), 6, 8, 9, 5, 10, 10), daily_bar("A", DAY, 1, 1, 1, 1, 1, 1)])
    rows = market_jobs.with_larger_bars(bars, days).orderBy("bob").collect()
    assert [(r["prev_60m_open"], r["prev_60m_close"], r["prev_60m_volume"]) for r in rows] == [
        (None, None, None), (None, None, None), (0.0, 1.0, 2.0), (2.0, 2.0, 1.0), (3.0, 3.0, 1.0)]
    assert {(r["prev_1w_open"], r["prev_1w_close"], r["prev_1w_volume"]) for r in rows} == {(5.0, 8.0, 20.0)}


def test_rank_correlation_shares_ranks_of_equal_values(spark):
    rows = [("up", 1.0, 10.0), ("up", 2.0, 20.0), ("up", 300.0, 21.0), ("up", None, 1.0), ("flat", 1.0, 1.0),
            ("flat", 1.0, 2.0), ("tied", -1.0, 1.0), ("tied", 0.0, 2.0), ("tied", 0.0, 3.0), ("none", None, 1.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    found = {r["g"]: (r["n"], r["ic"] and round(r["ic"], 6)) for r in rank_correlation(df, ["g"], "x", "y").collect()}
    assert found == {"up": (3, 1.0), "flat": (2, None), "tied": (3, 0.866025), "none": (0, None)}


def test_bars_are_dealt_out_once_for_both_larger_bars(spark, capsys):
    bars = frame(spark, [bar("A", local(2024, 3, d, 9, m), float(d + m)) for d in (4, 5, 11) for m in (30, 45)])
    days = frame(spark, [daily_bar("A", dt.date(2024, 3, d), 1, d, d, 1, 1, 1) for d in (4, 5)])
    out = market_jobs.with_larger_bars(bars, days)
    found = [(r["bob"].day, r["prev_60m_close"], r["prev_1w_close"]) for r in out.orderBy("bob").collect()]
    assert found == [(4, None, None)] * 2 + [(5, 49.0, None)] * 2 + [(11, 50.0, 5.0)] * 2
    # Both joins use the day by which the bars were dealt out.
    out.explain()
    plan = capsys.readouterr().out
    assert plan.count("REPARTITION_BY_COL") == 2
    assert "_l_day" not in plan
