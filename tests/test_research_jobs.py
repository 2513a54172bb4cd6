"""Bar versions, unusual volume, market beta and backtests on small made-up bars."""

import datetime as dt

import numpy as np

from sparkbars.plans import research_jobs
from sparkbars.plans.signal_jobs import predictors
from tests.bars import bar, daily_bar, frame, local

DAY = dt.date(2024, 3, 4)


def test_versions_follow_what_had_arrived(spark):
    at = local(2024, 3, 4, 9, 30)

    def row(close, sequence, hour):
        return bar("A", at, close, sequence=sequence, received_at=local(2024, 3, 4, hour))

    rows = [row(1.0, 1, 10), row(1.0, 2, 11), row(3.0, 4, 12), row(3.0, 4, 12), row(9.0, 3, 12), row(2.0, 3, 13), row(None, 5, 14), row(3.0, 6, 15)]
    found = research_jobs.versions(frame(spark, rows)).orderBy("version").collect()
    hours = [(r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour) for r in found]
    assert [(r["version"], r["close"]) for r in found] == [(1, 1.0), (2, 3.0), (3, None), (4, 3.0)]
    starts = [start for start, _ in hours]
    assert [end for _, end in hours] == [*starts[1:], None] and [(h - starts[0]) % 24 for h in starts] == [0, 2, 4, 5]


def test_volume_is_compared_with_the_same_time_of_day(spark):
    days = [local(2024, 3, 1, 9, 30) + dt.timedelta(days=i) for i in range(22)]
    rows = [bar("A", t, 1.0, volume=10.0 if i < 20 else 30.0) for i, t in enumerate(days)]
    rows += [bar("A", t + dt.timedelta(minutes=15), 1.0, volume=1000.0) for t in days]
    rows += [bar("B", t, 1.0, volume=0.0 if i < 20 else 5.0) for i, t in enumerate(days[:21])]
    found = research_jobs.volume_outliers(frame(spark, rows)).collect()
    assert [(r["symbol"], r["bob"].day, r["usual_volume"], r["ratio"]) for r in found] == [("A", 21, 10.0, 3.0)]


def test_beta_of_a_symbol_that_follows_the_market(spark):
    """A twice geared symbol with a suspension, over which the market's whole return counts."""
    market = [100.0]
    for i in range(24):
        market.append(market[-1] * (1.01 if i % 3 else 0.99))
    days = [DAY + dt.timedelta(days=i) for i in range(25)]
    kept, price = [i for i in range(25) if i != 7], 50.0
    rows = [daily_bar("899502", day, c, c, c, c, 1, 1) for day, c in zip(days, market)]
    for before, i in zip([None, *kept], kept):
        price *= 1 if before is None else 1 + 2 * (market[i] / market[before] - 1) + 0.001
        rows.append(daily_bar("A", days[i], price, price, price, price, 1, 1))
    found = research_jobs.betas(frame(spark, rows)).orderBy("bob").collect()
    assert len(found) == 23 and all(r["beta"] is None for r in found[:19])
    assert all(abs(r["beta"] - 2) + abs(r["alpha"] - 0.001) + abs(r["residual"]) < 1e-9 for r in found[19:])


def test_sweep_sells_within_the_day(spark):
    """The averages cross at the third bar; the last bar of a day is never held."""
    start = local(2024, 3, 4, 9, 30)
    closes = [10.0, 10.0, 11.0, 12.0, 9.0, 9.0]
    rows = [bar("A", start + dt.timedelta(minutes=15 * i), c) for i, c in enumerate(closes)]
    rows += [bar("A", start + dt.timedelta(days=1, minutes=15 * i), c) for i, c in enumerate([20.0, 30.0])]
    found = research_jobs.sweep(frame(spark, rows), (1,), (2,)).collect()
    earned = [9 * 0.999 / (11 * 1.001) - 1, 30 * 0.999 / (20 * 1.001) - 1]
    assert [(r["fast"], r["slow"], r["year"], r["n_trades"], r["win_rate"]) for r in found] == [(1, 2, 2024, 2, 0.5)]
    assert abs(found[0]["mean_return"] - sum(earned) / 2) < 1e-12


def test_days_without_trades_keep_the_equity(spark):
    rows = [bar("A", local(2024, 3, day, 9, 30), 1.0) for day in (4, 5)]
    found = research_jobs.backtest(frame(spark, rows), frame(spark, [daily_bar("A", DAY, 1, 1, 1, 1, 1, 1)])).orderBy("date").collect()
    assert [tuple(r)[1:] for r in found] == [(0, 0.0, 1.0, 0.0)] * 2


def test_forecasts_learn_from_the_past_alone(spark):
    draw = np.random.default_rng(3)
    prices = 20 * np.exp(np.cumsum(draw.normal(0, 0.02, (5, 130)), axis=1))
    days = [DAY + dt.timedelta(days=i) for i in range(130)]
    rows = [daily_bar(f"S{k}", day, c, c, c, c, 1, 1) for k, series in enumerate(prices.tolist()) for day, c in zip(days, series) if day.day != 9 + k]
    bars = frame(spark, rows)
    table = predictors(bars).dropna(subset=["rsi", "macd", "sma_gap"]).toPandas()
    x = np.column_stack([np.ones(len(table)), table.rsi / 100, table.macd, table.sma_gap])
    bob, following = (table[c].dt.tz_localize("UTC").dt.tz_convert("Asia/Shanghai").dt.tz_localize(None) for c in ("bob", "next_bob"))
    expected = {}
    for month in bob.dt.to_period("M").unique():
        past = (following < month.start_time) & table.next_return.notna()
        if past.sum() >= 100:
            fit = np.linalg.solve(x[past].T @ x[past] + np.diag([0, 0.001, 0.001, 0.001]), x[past].T @ table.next_return[past])
            for i in np.flatnonzero(bob.dt.to_period("M") == month):
                expected[table.symbol[i], table.bob[i]] = past.sum(), x[i] @ fit
    found = research_jobs.forecasts(bars).toPandas()
    assert len(found) == len(expected) > 200
    for row in found.itertuples():
        n_train, forecast = expected[row.symbol, row.bob]
        assert row.n_train == n_train and abs(row.forecast - forecast) < 1e-9
