"""Turn raw documents into token files: identify languages, drop near duplicates and benchmark passages, mix, tokenise.

Each stage takes (spark, docs, folder); `docs` has the columns of the documents table, and `folder` holds the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkbars.llm.decontamination import remove_contaminated
from sparkbars.llm.jobs import language_model, token_files
from sparkbars.llm.language import drop_unidentified
from sparkbars.llm.mixing import mix_sources
from sparkbars.llm.ngram_join import keep_one_of_each
from sparkbars.llm.shared_tables import aside, stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language can be told; those without a letter go."""
    return drop_unidentified(docs, language_model(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    return keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up 5 % or more."""
    return remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Read every source at least once and small ones up to twice; a document has a row for each reading."""
    return aside(docs, ("pass", "slot"), mix_sources)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files; return the place and checksum of each document in them."""
    return token_files(spark, docs)


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_passages", drop_benchmark_passages),
    ("mix_sources", mix),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
