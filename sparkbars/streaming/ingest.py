"""Continuous ingest of landing files into the bar stores of the batch ingest.

The input is a stream of landing rows (one per file, as produced by
``sources.landing.read_landing_tree`` or a file source over landing tables).
Each batch is an ordinary ingest run that takes in the files which the ledger
lacks, whatever their year. A batch that is repeated after a stop therefore
completes what is missing and stores nothing twice, and batch and streaming
runs can share a store, as long as one runs at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sparkbars.plans.ingest import ingest


def start_stream_ingest(files: DataFrame, store_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start to ingest a stream of files; by default it ends when all files that are there have been taken in."""

    def take_in(batch: DataFrame, _: int) -> None:
        ingest(batch.sparkSession, batch, store_root, mode="new_files")

    writer = files.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
