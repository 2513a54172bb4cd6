"""Bar store: loads, time zones, partitioned writes, validation and revisions."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from sparkbars.functions.time import local_month, local_year
from sparkbars.operators import revisions
from sparkbars.operators.validation import validate_bars, validate_requests
from sparkbars.sources import store
from tests.bars import bar, frame, local


def test_unknown_frequency_raises_before_reading(spark):
    called = []

    def reader():
        called.append(1)
        return None

    with pytest.raises(ValueError):
        store.load_bars({"15m": reader, "1d": reader}, "TEST", "2024-01-01", "2024-01-31", "5m")
    assert called == []


def test_end_date_is_inclusive_to_midnight(spark):
    rows = [bar("TEST", local(2024, 1, 31, 23, 45), 1.0), bar("TEST", local(2024, 2, 1, 0, 0), 2.0),
            bar("TEST", local(2024, 1, 1, 0, 0), 3.0), bar("TEST", local(2023, 12, 31, 23, 45), 4.0)]
    df = frame(spark, rows)
    out = store.load_bars({"15m": lambda: df}, "TEST", "2024-01-01", "2024-01-31")
    assert sorted(r["close"] for r in out.collect()) == [1.0, 3.0]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Shanghai"])
def test_local_year_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = frame(spark, [bar("TEST", local(2024, 1, 1, 0, 0), 1.0)])
        r = df.select(local_year("bob").alias("y"), local_month("bob").alias("m")).collect()[0]
        assert (r["y"], r["m"]) == (2024, 202401)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_load_pushes_time_filter_to_scan(spark, sf001):
    bars = spark.read.parquet(f"{sf001}/bars_15m.parquet")
    out = store.load_bars({"15m": lambda: bars}, "899502", "2024-12-01", "2024-12-31")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "bob" in plan.split("PushedFilters")[1][:400]


def test_partitioned_write_leaves_other_partitions(spark):
    root = tempfile.mkdtemp(prefix="sparkbars-store-test-") + "/15m"
    jan = [bar("TEST", local(2024, 1, 2, 10, 0), 1.0)]
    feb = [bar("TEST", local(2024, 2, 2, 10, 0), 2.0)]
    store.write_bars(frame(spark, jan + feb), root, ["year", "month"])
    store.write_bars(frame(spark, [bar("TEST", local(2024, 2, 5, 10, 0), 3.0)]), root, ["year", "month"])
    back = store.scan_bars(spark, root)
    assert sorted(r["close"] for r in back.collect()) == [1.0, 3.0]
    assert dict(back.dtypes)["year"] == "int" and dict(back.dtypes)["month"] == "int"


def test_bar_rules_in_order(spark):
    good = bar("000001", local(2024, 1, 2, 10, 0), 10.0)
    rows = [
        good,
        bar("00001", local(2024, 1, 2, 10, 0), 10.0),
        bar("000001", local(2024, 1, 2, 10, 0), None),
        bar("000001", local(2024, 1, 2, 10, 0), 10.0, high=9.0, low=11.0),
        bar("000001", local(2024, 1, 2, 10, 0), 10.0, eob=local(2024, 1, 2, 10, 0)),
        bar("000001", local(2024, 1, 2, 10, 0), 10.0, volume=None),
    ]
    out = validate_bars(frame(spark, rows)).collect()
    assert [r["reason"] for r in out] == [None, "bad_symbol", "null_price", "high_below_low", "bad_interval",
                                          "null_volume"]
    assert [r["valid"] for r in out] == [True] + [False] * 5


def test_request_checks(spark):
    # Made-up requests covering each rule.
    rows = [(1, "000001", "2024-01-01", "2024-01-31", "15m"), (2, None, "2024-01-01", "2024-01-31", "15m"),
            (3, "000001", "2024-01-01", "2024-01-31", "15M"), (4, "000001", "2024-02-30", "2024-03-01", "1d"),
            (5, "000001", "2024/01/01", "2024-01-31", "1d"), (6, "000001", "2024-03-01", "2024-01-01", "1d")]
    df = spark.createDataFrame(rows, "request_id long, symbol string, start_date string, end_date string, freq string")
    got = {r["request_id"]: r["reason"] for r in validate_requests(df).collect()}
    assert got == {1: None, 2: "null_symbol", 3: "bad_freq", 4: "bad_date", 5: "bad_date", 6: None}


def test_final_bars_and_merge(spark):
    t = local(2024, 1, 2, 10, 0)
    r1 = bar("TEST", t, 1.0, sequence=1, received_at=local(2024, 1, 2, 10, 15))
    r2 = bar("TEST", t, 2.0, sequence=2, received_at=local(2024, 1, 3, 9, 0), src_path="t_r1.csv")
    r0 = bar("TEST", t, 0.5, sequence=None, received_at=local(2024, 1, 5, 9, 0))
    other = bar("TEST", local(2024, 1, 2, 10, 15), 5.0)
    df = frame(spark, [r1, r2, r0, other, other])
    final = {r["bob"]: r["close"] for r in revisions.final_bars(df).collect()}
    assert list(sorted(final.values())) == [2.0, 5.0]
    day1 = frame(spark, [r1, other])
    day2 = frame(spark, [r2])
    day3 = frame(spark, [r0])
    table = revisions.upsert(revisions.upsert(revisions.final_bars(day1), day2), day3)
    again = revisions.upsert(table, day2)

    def as_set(d):
        return sorted((r["bob"], r["close"]) for r in d.collect())

    assert as_set(table) == as_set(revisions.final_bars(df)) == as_set(again)


def test_duplicate_report(spark):
    t = local(2024, 1, 2, 10, 0)
    a = bar("TEST", t, 1.0)
    b = bar("TEST", t, 1.0, line_no=2)
    c = bar("TEST", local(2024, 1, 2, 10, 15), 1.0)
    rep = revisions.duplicate_report(frame(spark, [a, a, b, c])).collect()
    assert len(rep) == 1
    assert (rep[0]["n_rows"], rep[0]["n_distinct"], rep[0]["conflict"]) == (3, 2, False)
    rep2 = revisions.duplicate_report(frame(spark, [a, bar("TEST", t, 2.0)])).collect()
    assert rep2[0]["conflict"] is True


def test_load_opens_only_files_in_range(spark, tmp_path):
    """A January bar in the partition of March is found; files of other times are left closed, new ones are read."""
    root = str(tmp_path)

    def add(month, *days):
        rows = [bar("TEST", local(2024, m, day, 10, 0), float(10 * m + day)) for m, day in days]
        placed = frame(spark, rows).withColumn("month", F.lit(202400 + month))
        store.write_bars(placed.coalesce(1), f"{root}/15m", ["year", "month"], mode="append")

    add(1, (1, 1), (1, 2))
    add(2, (2, 1), (2, 2))
    add(3, (3, 1), (1, 9))
    store.index_ranges(spark, root, "15m")
    january = store.load_store(spark, root, "TEST", "2024-01-01", "2024-01-31")
    assert [r["close"] for r in january.collect()] == [11.0, 12.0, 19.0]
    assert not any("month=202402" in file for file in january.inputFiles())
    assert store.load_store(spark, root, None, "2025-01-01").collect() == []
    add(2, (1, 5))
    assert [r["close"] for r in store.load_store(spark, root, "TEST", "2024-01-01", "2024-01-31").collect()] == [11.0, 12.0, 15.0, 19.0]
