"""Intermediate tables in the folder that all executors share, and names of intermediate columns."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new path below `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder; on a cluster the setting is required, because
    executors don't see each other's disks.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="corpus-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}"


def stored(frame: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back: it is computed once and survives lost executors."""
    path = shared_folder(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of the table has it in any case of letters."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name += "_"
    return name


def aside(docs: DataFrame, names: tuple[str, ...], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a step that adds columns called `names`, and drop those; the table's own columns of these names stay."""
    spare = {column: free_name(docs, column.lower()) for column in docs.columns if column.lower() in names}
    done = step(docs.withColumnsRenamed(spare)).drop(*names)
    return done.withColumnsRenamed({other: column for column, other in spare.items()})
