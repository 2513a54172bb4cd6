"""Serving many bar load requests in one job.

A request names a symbol and an inclusive local date range. Joining requests
to bars on the symbol alone would compare every request of a popular symbol
with every bar of it; instead each request is exploded over the local days it
covers (as far as there are bars) and joined on ``(symbol, local day)``, so the
work is proportional to the rows returned. The months that the requests cover
are collected first and applied to the bar scan as literal bounds, so only the
row groups that they need are read.

The rows returned grow with the requests times the bars of a symbol, so a few
megabytes of a popular symbol's bars can yield most of them. They are therefore
counted first, and the bars are dealt out by what they yield: a symbol's day
that yields more than one task should write is cut into pieces.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.columns import REVISION_ORDER
from sparkbars.functions.time import MARKET_OFFSET, local_date, local_midnight_utc

# Rows returned above which the work is spread over more tasks.
ROWS_PER_TASK = 2_000_000


def local_midnight(date_text: Column, days: int = 0, offset: str = MARKET_OFFSET) -> Column:
    """Instant of local midnight of a ``YYYY-MM-DD`` text column plus ``days``."""
    d = F.date_add(F.to_date(date_text, "yyyy-MM-dd"), days)
    return F.to_timestamp(F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(f" 00:00:00{offset}")),
                          "yyyy-MM-dd HH:mm:ssXXX")


def request_ranges(requests: DataFrame, freq: str) -> DataFrame:
    """Valid requests of one frequency with their UTC bounds ``[_lo, _hi)``."""
    return (
        requests.where(F.col("valid") & (F.col("freq") == F.lit(freq)))
        .select("request_id", "freq", F.col("symbol").alias("_req_symbol"),
                local_midnight(F.col("start_date")).alias("_lo"),
                local_midnight(F.col("end_date"), 1).alias("_hi"))
        .where(F.col("_lo") < F.col("_hi"))
    )


def _covered(days: DataFrame) -> list[tuple[_dt.datetime, _dt.datetime]]:
    """UTC bounds of the runs of neighbouring local months that hold a day of ``days``."""
    month = F.year("_day") * 12 + F.month("_day") - 1
    runs: list[list[int]] = []
    for (m,) in sorted(days.select(month.alias("m")).distinct().collect()):
        if runs and m == runs[-1][1]:
            runs[-1][1] = m + 1
        else:
            runs.append([m, m + 1])
    return [tuple(local_midnight_utc(f"{m // 12:04d}-{m % 12 + 1:02d}-01") for m in run) for run in runs]


def _dealt_out(bars: DataFrame, days: DataFrame, rows_per_task: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of the join with ``_piece``, in as many partitions as the rows they yield call for."""
    asked = days.groupBy(F.col("_req_symbol").alias("symbol"), "_day").agg(F.count(F.lit(1)).alias("_asked"))
    yields = bars.groupBy("symbol", "_day").agg(F.count(F.lit(1)).alias("_n")).join(asked, ["symbol", "_day"]).select(
        "symbol", "_day", (F.col("_n") * F.col("_asked")).alias("_rows")
    ).persist()
    total = yields.agg(F.sum("_rows")).first()[0] or 0
    # At most one entry for every ``rows_per_task`` rows returned.
    large = yields.where(F.col("_rows") > rows_per_task).select(
        "symbol", "_day", F.ceil(F.col("_rows") / rows_per_task).cast("int").alias("_pieces")
    )
    large = bars.sparkSession.createDataFrame(large.collect(), large.schema)
    yields.unpersist()
    if total <= rows_per_task:
        return bars.withColumn("_piece", F.lit(0)), days.withColumn("_piece", F.lit(0))
    n, pieces = -(-total // rows_per_task), F.coalesce("_pieces", F.lit(1))
    row = F.xxhash64("bob", *[c for c in REVISION_ORDER if c in bars.columns])
    cut = bars.join(F.broadcast(large), ["symbol", "_day"], "left").withColumn("_piece", F.pmod(row, pieces).cast("int"))
    large = large.withColumnRenamed("symbol", "_req_symbol")
    each = days.join(F.broadcast(large), ["_req_symbol", "_day"], "left").withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), pieces - 1))
    )
    return cut.repartition(n, "symbol", "_day", "_piece"), each.repartition(n, "_req_symbol", "_day", "_piece")


def asked_days(requests: DataFrame, bars: DataFrame, freq: str) -> tuple[DataFrame, DataFrame]:
    """The valid requests with a row for each local ``_day`` they cover, and the bars of the months asked for."""
    ranges = request_ranges(requests, freq)
    first, last = bars.agg(F.min("bob"), F.max("bob")).first()
    end = F.least(F.col("_hi") - F.expr("INTERVAL 1 MICROSECOND"), F.lit(last))
    days = ranges.withColumn("_from", F.greatest("_lo", F.lit(first))).where(F.col("_from") <= end).withColumn(
        "_day", F.explode(F.sequence(local_date("_from"), local_date(end)))
    )
    if first is None:
        days = days.limit(0)
    covered = _covered(days)
    inside = [(F.col("bob") >= F.lit(lo)) & (F.col("bob") < F.lit(hi)) for lo, hi in covered]
    pruned = bars.where(reduce(or_, inside)) if inside else bars.limit(0)
    return days, pruned.withColumn("_day", local_date(F.col("bob")))


def join_days(days: DataFrame, tagged: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Every bar of ``tagged`` with every request that asks for it, both tagged with their local ``_day``."""
    tagged, days = _dealt_out(tagged, days, rows_per_task)
    joined = tagged.join(
        days,
        (tagged["symbol"] == days["_req_symbol"])
        & (tagged["_day"] == days["_day"])
        & (tagged["_piece"] == days["_piece"])
        & (tagged["bob"] >= days["_lo"])
        & (tagged["bob"] < days["_hi"]),
    )
    return joined.drop(days["_day"]).drop("_piece")


def serve_requests(requests: DataFrame, bars: DataFrame, freq: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``request_id``, ``freq`` and all bar columns for every bar each request selects.

    ``requests`` must carry ``valid`` (see ``validate_requests``). Repeated
    requests each get their rows and repeated bars are kept.
    """
    return join_days(*asked_days(requests, bars, freq), rows_per_task).select("request_id", "freq", *bars.columns)
