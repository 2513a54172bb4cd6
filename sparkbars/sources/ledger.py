"""The ledger of a bar store: every landing file that a run took in, and what became of its lines.

Entries are only ever appended, to ``<store root>/ledger``; the last one of a file counts. A run notes its files as
``started`` before it stores a line of them, and afterwards as ``stored``, ``rejected`` (all lines quarantined) or ``empty``.
So the files of a run that stopped are known, and nothing else has to be looked at again. Files whose rows an overwrite
removed are ``replaced``: they count as new if they turn up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY = (
    "path string, freq string, size_bytes bigint, modified_at timestamp, run int, state string, "
    "n_stored bigint, n_quarantined bigint"
)
# What a table of files may lack.
FACTS = {"size_bytes": "bigint", "modified_at": "timestamp"}
STARTED, REPLACED = "started", "replaced"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_ledger(spark: SparkSession, store_root: str) -> DataFrame:
    """The last entry of every file, as of now: entries added later don't show."""
    path = f"{store_root.rstrip('/')}/ledger"
    if not exists(spark, path):
        return spark.createDataFrame([], ENTRY)
    entries = spark.read.schema(ENTRY).parquet(path)
    entry = F.struct(*[c for c in entries.columns if c != "path"])
    last = entries.groupBy("path").agg(F.max_by(entry, F.struct("run", F.col("state") != STARTED)).alias("last"))
    return last.select("path", "last.*")


def add_entries(files: DataFrame, store_root: str, run: int, state: F.Column | str, counts: bool = False) -> None:
    """Append an entry for each file; with ``counts`` the files carry the numbers of their lines."""
    numbers = ["n_stored", "n_quarantined"] if counts else [F.lit(None).cast("bigint").alias(n) for n in ("n_stored", "n_quarantined")]
    state = F.lit(state) if isinstance(state, str) else state
    facts = [F.col(n) if n in files.columns else F.lit(None).cast(kind).alias(n) for n, kind in FACTS.items()]
    entries = files.select("path", "freq", *facts, F.lit(run).alias("run"), state.alias("state"), *numbers)
    entries.write.mode("append").parquet(f"{store_root.rstrip('/')}/ledger")
