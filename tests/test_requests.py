"""Batches of load requests: ranges far apart, open ends and the quarantine."""

import datetime as dt

from pyspark.sql import functions as F

from sparkbars.operators import indicators
from sparkbars.operators.request_indicators import serve_with_indicators
from sparkbars.operators.requests import serve_requests
from sparkbars.operators.validation import validate_requests
from sparkbars.plans import store_jobs
from tests.bars import BAR_SCHEMA, bar, frame, local

REQUESTS = "request_id long, symbol string, start_date string, end_date string, freq string, requested_at timestamp"


def test_batch_serves_valid_requests_and_quarantines_others(spark, tmp_path):
    bars = [bar("000001", local(y, m, d, 9, 30), y - 2000 + m / 100) for y, m, d in
            [(2021, 1, 4), (2021, 1, 29), (2021, 2, 1), (2022, 6, 1), (2023, 12, 29), (2024, 1, 2)]]
    frame(spark, [*bars, bar("000002", local(2024, 1, 2, 9, 30), 5.0)]).write.parquet(str(tmp_path / "bars_15m.parquet"))
    spark.createDataFrame([], BAR_SCHEMA).write.parquet(str(tmp_path / "bars_1d.parquet"))
    rows = [
        (1, "000001", "2021-01-29", "2021-02-01", "15m", None),
        (2, "000001", "2023-12-30", "9999-12-31", "15m", None),
        (3, "000001", "2024-01-03", "2024-01-01", "15m", None),
        (4, "000002", "0001-01-01", "2024-01-02", "15m", None),
        (5, "000001", "2021-02-30", "2021-03-01", "15m", None),
        (6, None, "2021-01-01", "2021-03-01", "15m", None),
        (7, "000001", "2021-01-01", "2021-03-01", "1d", None),
    ]
    spark.createDataFrame(rows, REQUESTS).write.parquet(str(tmp_path / "load_requests.parquet"))
    served = store_jobs.load_requests_batch(spark, str(tmp_path), quarantine=str(tmp_path / "quarantine"))
    assert sorted((r.request_id, r.close) for r in served.collect()) == [(1, 21.01), (1, 21.02), (2, 24.01), (4, 5.0)]
    bad = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert sorted((r.request_id, r.reason) for r in bad) == [(5, "bad_date"), (6, "null_symbol")]


def test_popular_day_is_served_by_several_tasks(spark):
    start = local(2024, 1, 2, 9, 30)
    popular = [bar("000001", start, float(i), sequence=i, line_no=i) for i in range(200)]
    bars = frame(spark, [*popular, bar("000002", start + dt.timedelta(days=1), 5.0)])
    asked = [(i, "000001", "2024-01-01", "2024-01-02", "15m", None) for i in range(20)]
    requests = validate_requests(spark.createDataFrame([*asked, (20, "000002", "2024-01-03", "2024-01-03", "15m", None)], REQUESTS))
    served = serve_requests(requests, bars, "15m", rows_per_task=400)
    assert sorted((r.request_id, r.close) for r in served.collect()) == [
        *[(i, float(k)) for i in range(20) for k in range(200)], (20, 5.0)]
    by_task = [r["count"] for r in served.groupBy(F.spark_partition_id()).count().collect()]
    assert max(by_task) < 2400


def test_request_indicators_start_anew_without_moving_rows_by_request(spark, tmp_path):
    # Days of one to thirty bars with missing and repeated values; one symbol's series is cut into chunks.
    rows = []
    for symbol, seed in (("000001", 3), ("000002", 5)):
        for day in range(1, 25):
            for k in range(1 + (day * seed * 7) % 30 if day % 6 else 1):
                close = None if (day * k + seed) % 11 == 4 else 10.0 + (day * 31 + k * k * seed) % 17 / 4
                rows.append(bar(symbol, local(2024, 1, day, 9, 30) + dt.timedelta(minutes=5 * k), close, line_no=k))
    bars = frame(spark, [*rows, *rows[40:60]])
    asked = [(a * 100 + b, f"00000{1 + a % 2}", f"2024-01-{a:02d}", f"2024-01-{b:02d}", "15m", None)
             for a in range(1, 25, 3) for b in range(a, 28, 5)]
    requests = validate_requests(spark.createDataFrame(asked, REQUESTS))
    found = serve_with_indicators(requests, bars, "15m", str(tmp_path / "scratch"), rows_per_task=500, chunk_rows=200)
    assert "hashpartitioning(request_id" not in found._jdf.queryExecution().toString()
    expected = indicators.compute(serve_requests(requests, bars, "15m"), sma=[("close", 20)], rsi=[("close", 14)], by="request_id")

    def values(df):
        got = df.select("request_id", "bob", "close_sma_20", "close_rsi_14").collect()
        return sorted((r[0], r[1], *[-1.0 if v is None else round(v, 8) for v in r[2:]]) for r in got)

    assert values(found) == values(expected) and any(r[3] > 0 for r in values(found))
