"""Indicators: warm-up nulls, exact values, symbol isolation and invariance properties."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkbars.operators import indicators as ind
from sparkbars.operators import series
from sparkbars.operators.recurrence import (
    compose_summaries,
    ewm_array,
    ewm_segments,
    fold_summaries,
    run_ewm,
    summarize_array,
    summarize_ewm,
)
from tests.bars import frame, ordered, series as make_series

UP = [4.0, 4.5, 5.5, 5.75, 6.5, 8.0, 8.25, 9.0]
DOWN = [30.0, 28.0, 27.5, 25.0, 24.0, 21.0, 20.5, 18.0]


def values(df, col):
    return [r[col] for r in ordered(df)]


def n_null(vals):
    return sum(v is None for v in vals)


def rounded(df, col):
    return [None if v is None else round(v, 6) for v in values(df, col)]


def test_moving_averages(spark):
    df = make_series(spark, UP)
    assert rounded(ind.add_sma(df, "close", 3), "close_sma_3") == [
        None, None, 4.666667, 5.25, 5.916667, 6.75, 7.583333, 8.416667]
    assert rounded(ind.add_ema(df, "close", 3), "close_ema_3") == [
        None, None, 4.875, 5.3125, 5.90625, 6.953125, 7.601562, 8.300781]


def test_macd_columns_follow_the_input(spark):
    df = make_series(spark, UP)
    out = ind.add_macd(df, "close", 2, 4, 2)
    assert out.columns == df.columns + ["close_macd_diff", "close_macd_dea", "close_macd_bar"]
    diff = values(out, "close_macd_diff")
    assert n_null(diff) == 3 and all(v > 0 for v in diff[3:])


def test_rsi_is_at_its_ends_without_losses_or_gains(spark):
    both = make_series(spark, UP, "UP").unionByName(make_series(spark, DOWN, "DOWN"))
    assert rounded(ind.add_rsi(both, "close", 4), "close_rsi_4") == [None] * 4 + [0.0] * 4 + [None] * 4 + [100.0] * 4


def test_atr(spark):
    assert rounded(ind.add_atr(make_series(spark, UP), 2), "atr_2") == [
        None, 1.0, 1.25, 1.125, 1.1875, 1.59375, 1.296875, 1.273438]


def test_each_symbol_has_its_own_average(spark):
    both = make_series(spark, UP, "UP").unionByName(make_series(spark, DOWN, "DOWN"))
    sma = rounded(ind.add_sma(both, "close", 3), "close_sma_3")
    assert sma[:4] == [None, None, 28.5, 26.833333] and sma[8:12] == [None, None, 4.666667, 5.25]


# Exact values for closes 10, 12, 11, 14, 13, 13, 16, 12 (high/low = close +/- 0.5), to 6 decimals.
EXACT = [
    (None, None, None, None, None, None),
    (None, None, None, None, None, None),
    (11.0, None, None, None, None, 1.5),
    (12.5, None, None, None, 89.473684, 2.166667),
    (12.75, 0.515432, None, None, 72.340426, 1.944444),
    (12.875, 0.385288, None, None, 72.340426, 1.629630),
    (14.4375, 0.777692, 0.614026, 0.327332, 87.935035, 2.253086),
    (13.21875, 0.112211, 0.363119, -0.501815, 41.330425, 3.002058),
]
EXACT_TR = [1.0, 2.5, 1.5, 3.5, 1.5, 1.0, 3.5, 4.5]


@pytest.mark.parametrize("chunk_rows", [1_000_000, 2, 3])
def test_exact_values(spark, chunk_rows):
    df = make_series(spark, [10, 12, 11, 14, 13, 13, 16, 12])
    out = ind.compute(df, ema=[("close", 3)], macd=[("close", 3, 5, 3)], rsi=[("close", 3)], atr=[3],
                      chunk_rows=chunk_rows)
    cols = ["close_ema_3", "close_macd_diff", "close_macd_dea", "close_macd_bar", "close_rsi_3", "atr_3"]
    got = [tuple(None if r[c] is None else round(r[c], 6) for c in cols) for r in ordered(out)]
    assert got == EXACT
    tr = values(series.add_true_range(df, chunk_rows=chunk_rows), "true_range")
    assert [round(v, 6) for v in tr] == EXACT_TR


def test_last_row_equals_pandas(spark):
    out = ind.compute(make_series(spark, DOWN), ema=[("close", 3), ("close", 5)], macd=[("close", 3, 5, 3)])
    close = pd.Series(DOWN)
    fast, slow = (close.ewm(span=n, adjust=False).mean() for n in (3, 5))
    last = ordered(out)[-1]
    assert last["close_ema_3"] == pytest.approx(fast.iloc[-1])
    assert last["close_ema_5"] == pytest.approx(slow.iloc[-1])
    assert last["close_macd_diff"] == pytest.approx((fast - slow).iloc[-1])


def test_flat_series(spark):
    out = ind.compute(make_series(spark, [10] * 40), rsi=[("close", 14)], macd=[("close", 12, 26, 9)])
    rows = ordered(out)
    assert [r["close_rsi_14"] for r in rows[14:]] == [100.0] * 26
    assert all(abs(r["close_macd_diff"]) < 1e-9 for r in rows[25:])


def test_series_shorter_than_period(spark):
    df = make_series(spark, [10, 11, 12])
    out = ind.with_indicators(df)
    rows = ordered(out)
    assert len(rows) == 3
    for c in ["close_sma_20", "close_ema_20", "close_macd_diff", "close_rsi_14", "atr_14"]:
        assert all(r[c] is None for r in rows)


def test_null_inside_series():
    out, _ = run_ewm([10.0, 11.0, None, 13.0, 14.0], 1 / 3, 1)
    assert [None if v is None else round(v, 6) for v in out] == [10.0, 10.333333, None, 11.476190, 12.317460]


def test_chunk_summaries_compose_exactly():
    xs = [10.0, None, 12.0, 11.0, None, None, 15.0, 14.0, None, 9.0, 8.0, 20.0]
    alpha = 2 / 7
    whole, _ = run_ewm(xs, alpha, 3)
    for cut in range(1, len(xs)):
        parts = [xs[:cut], xs[cut:]]
        states = fold_summaries([summarize_ewm(p, alpha) for p in parts], alpha)
        out = []
        for p, st in zip(parts, states):
            vals, _ = run_ewm(p, alpha, 3, st)
            out += vals
        assert [None if v is None else round(v, 12) for v in out] == [
            None if v is None else round(v, 12) for v in whole
        ]


def test_nulls_are_not_nan(spark):
    out = ind.with_indicators(make_series(spark, [10, None, 12, 13] * 10))
    for r in out.collect():
        for c in ["close_sma_20", "close_ema_20", "close_macd_dea", "close_rsi_14", "atr_14"]:
            assert r[c] is None or not math.isnan(r[c])


def test_period_below_one_is_rejected(spark):
    with pytest.raises(ValueError):
        ind.add_sma(make_series(spark, UP), "close", 0)


def test_colliding_macd_names_are_rejected(spark):
    with pytest.raises(ValueError):
        ind.compute(make_series(spark, UP), macd=[("close", 12, 26, 9), ("close", 6, 13, 5)])


def test_two_macds_in_one_pass_equal_separate_calls(spark, sf0001):
    bars = spark.read.parquet(f"{sf0001}/bars_15m.parquet")
    both = ind.compute(bars, macd=[("close", 12, 26, 9), ("close", 6, 13, 5, "fast_")])
    separate = ind.add_macd(ind.add_macd(bars), "close", 6, 13, 5, prefix="fast_")
    cols = bars.columns + [f"{p}close_macd_{k}" for p in ("", "fast_") for k in ("diff", "dea", "bar")]
    assert _rounded(both, cols) == _rounded(separate, cols)


def _rounded(df, cols):
    rows = [tuple(None if r[c] is None else (round(r[c], 6) if isinstance(r[c], float) else r[c])
                  for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def test_split_series_equal_single_pass(spark, sf001):
    """A hot symbol cut into many chunks gives the same values as one task per symbol."""
    bars = spark.read.parquet(f"{sf001}/bars_15m.parquet")
    cols = bars.columns + ["close_sma_20", "close_ema_20", "close_macd_diff", "close_macd_dea",
                           "close_macd_bar", "close_rsi_14", "atr_14"]
    single = ind.with_indicators(bars)
    split = ind.with_indicators(bars, chunk_rows=400)
    assert _rounded(single, cols) == _rounded(split, cols)


def test_row_order_and_partitioning_do_not_matter(spark, sf0001):
    bars = spark.read.parquet(f"{sf0001}/bars_15m.parquet")
    cols = bars.columns + ["close_sma_20", "close_ema_20", "close_rsi_14", "atr_14"]
    a = ind.compute(bars, sma=[("close", 20)], ema=[("close", 20)], rsi=[("close", 14)], atr=[14])
    shuffled = bars.repartition(7, F.rand(seed=3))
    b = ind.compute(shuffled, sma=[("close", 20)], ema=[("close", 20)], rsi=[("close", 14)], atr=[14])
    assert _rounded(a, cols) == _rounded(b, cols)


def test_small_arrow_batches_change_nothing(spark, sf0001):
    bars = spark.read.parquet(f"{sf0001}/bars_15m.parquet")
    cols = bars.columns + ["close_ema_20"]
    base = _rounded(ind.add_ema(bars), cols)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert _rounded(ind.add_ema(bars), cols) == base
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_split_series_across_small_batches_equal_single_pass(spark, sf0001):
    """Chunks that span many Arrow batches carry their state from batch to batch."""
    bars = spark.read.parquet(f"{sf0001}/bars_15m.parquet")
    cols = bars.columns + ["close_ema_20", "close_macd_dea", "close_rsi_14", "atr_14"]

    def run(**kw):
        out = ind.compute(bars, ema=[("close", 20)], macd=[("close", 12, 26, 9)], rsi=[("close", 14)],
                          atr=[14], **kw)
        return _rounded(out, cols)

    single = run()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert run(chunk_rows=50) == single
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_appending_future_rows_keeps_past_values(spark):
    closes = [10, 12, 11, 14, 13, 13, 16, 12, 15, 17, 14, 13, 12, 18, 19, 20, 16, 15, 14, 13]
    short = ind.with_indicators(make_series(spark, closes[:12]))
    long = ind.with_indicators(make_series(spark, closes))
    cols = [c for c in short.columns if c not in ("received_at",)]
    a = [tuple(r[c] for c in cols) for r in ordered(short)]
    b = [tuple(r[c] for c in cols) for r in ordered(long)][:12]
    assert a == b


def test_repeated_rows_are_separate_rows(spark):
    from tests.bars import bar, local

    rows = [bar("TEST", local(2024, 1, 2, 9, 30), 10.0), bar("TEST", local(2024, 1, 2, 9, 45), 11.0)]
    rows.append(rows[-1])
    out = ordered(series.add_prev_close(frame(spark, rows)), "bob", "prev_close")
    assert [r["prev_close"] for r in out] == [None, 10.0, 11.0]


def _sequential(xs, alpha, m, state=(0.0, 0, 0, False)):
    y, k, n, seeded = state
    out = []
    for x in xs:
        if x is None:
            k += 1
            out.append(None)
            continue
        if seeded:
            u = (1 - alpha) ** (k + 1)
            y = (u * y + alpha * x) / (u + alpha)
        else:
            y, seeded = x, True
        k = 0
        n += 1
        out.append(y if n >= m else None)
    return out, (y, k, n, seeded)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_vectorised_kernel_matches_sequential_form():
    import random

    rng = random.Random(7)
    for trial in range(200):
        size = rng.randint(0, 60)
        xs = [None if rng.random() < 0.25 else rng.uniform(5, 50) for _ in range(size)]
        if trial % 10 == 0 and size:
            xs[rng.randrange(size)] = float("nan")
        alpha, m = rng.choice([(2 / 21, 20), (1 / 14, 14), (1 / 3, 1), (2 / 7, 3)])
        state = rng.choice([(0.0, 0, 0, False), (17.5, rng.randint(0, 5), rng.randint(1, 30), True)])
        got, got_state = run_ewm(xs, alpha, m, state)
        want, want_state = _sequential(xs, alpha, m, state)
        assert all(_same(a, b) for a, b in zip(got, want)), (xs, alpha, m, state)
        assert got_state[1:] == want_state[1:] and _same(got_state[0], want_state[0])
        cut = rng.randint(0, size)
        parts = [xs[:cut], xs[cut:]]
        states = fold_summaries([summarize_ewm(p, alpha) for p in parts], alpha)
        joined = run_ewm(parts[0], alpha, m, states[0])[0] + run_ewm(parts[1], alpha, m, states[1])[0]
        whole = _sequential(xs, alpha, m)[0]
        assert all(_same(a, b) for a, b in zip(joined, whole)), (xs, alpha, cut)


def test_many_series_at_once_match_one_by_one():
    """The grouped kernel equals the single-series kernel on every series, NaN values and all-null series included."""
    import numpy as np

    rng = np.random.default_rng(7)
    for _ in range(200):
        lens = rng.integers(1, 60, size=rng.integers(1, 8))
        size = int(lens.sum())
        x = rng.normal(10.0, 2.0, size=size)
        null = rng.random(size) < rng.choice([0.0, 0.1, 0.5, 1.0])
        x[(rng.random(size) < 0.02) & ~null] = np.nan
        starts = np.concatenate([[0], np.cumsum(lens)[:-1]])
        alpha, m = float(rng.choice([2 / 21, 1 / 14, 0.5])), int(rng.integers(1, 30))
        vals, out_null = ewm_segments(x, null, starts, alpha, m)
        for s, n in zip(starts, lens):
            one, one_null, _ = ewm_array(x[s:s + n], null[s:s + n], alpha, m)
            assert (out_null[s:s + n] == one_null).all()
            shown = ~one_null
            np.testing.assert_allclose(vals[s:s + n][shown], one[shown], rtol=0, atol=1e-12)


def test_summaries_of_two_pieces_compose_to_the_whole():
    import numpy as np

    rng = np.random.default_rng(3)
    for _ in range(300):
        n = int(rng.integers(2, 80))
        x = rng.normal(5.0, 1.0, n)
        null = rng.random(n) < rng.choice([0.0, 0.2, 0.6, 1.0])
        alpha = float(rng.choice([2 / 21, 1 / 14, 0.5]))
        cut = int(rng.integers(1, n))
        whole = summarize_array(x, null, alpha)
        parts = compose_summaries(summarize_array(x[:cut], null[:cut], alpha),
                                  summarize_array(x[cut:], null[cut:], alpha), alpha)
        assert (whole[0], whole[4], whole[5]) == (parts[0], parts[4], parts[5])
        assert whole[1] == parts[1]
        assert abs(whole[2] - parts[2]) < 1e-12 and abs(whole[3] - parts[3]) < 1e-12
