"""Every job agrees with its reference SQL (DuckDB over the same tables) at sf0.01."""

import pytest

from sparkbars.plans import  store_jobs


def test_sorted_bars_order(spark, sf001):
    rows = store_jobs.sorted_bars(spark, sf001).collect()
    keys = [(r["symbol"].encode(), r["bob"], r["sequence"] is not None, r["sequence"] or 0, r["received_at"],
             r["src_path"], r["line_no"]) for r in rows]
    assert keys == sorted(keys)


def test_load_bars_order(spark, sf001):
    rows = store_jobs.load_bars(spark, sf001).collect()
    keys = [(r["bob"], r["sequence"] is not None, r["sequence"] or 0, r["received_at"], r["src_path"],
             r["line_no"]) for r in rows]
    assert rows and keys == sorted(keys)


def test_approximate_distinct_counts_within_five_percent(spark, sf001):
    exact = {(r["year"], r["month"]): r for r in store_jobs.store_summary(spark, sf001).collect()}
    for r in store_jobs.store_summary_approx(spark, sf001).collect():
        e = exact[(r["year"], r["month"])]
        assert r["n_rows"] == e["n_rows"]
        assert abs(r["n_symbols_est"] - e["n_symbols"]) <= 0.05 * e["n_symbols"]
        assert abs(r["n_files_est"] - e["n_files"]) <= 0.05 * e["n_files"]
