"""sparkbars: market price-bar (OHLCV) analytics on Spark.

The package ingests CSV landing trees with drifting headers into partitioned
Parquet bar stores, loads bars by symbol and local date range, attaches the
last closed daily bar to intraday bars with as-of joins that never look ahead,
and computes per-symbol indicators (SMA, EMA, MACD, RSI, ATR and their
building blocks). Every public function is a lazy ``DataFrame -> DataFrame``
transformation; nothing is collected by the library except small plan-time
statistics.
"""

__version__ = "0.1.0"
