"""Corpus jobs over the tables of a folder; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm import decontamination, simhash
from sparkbars.llm.conversation_repair import repair_conversations
from sparkbars.llm.html_text import extract_main_text
from sparkbars.llm.language import LanguageModel, identify_languages, learn_languages
from sparkbars.llm.licenses import find_licenses
from sparkbars.llm.mixing import mix_sources, word_count
from sparkbars.llm.neighbours import with_next
from sparkbars.llm.ngram_join import near_duplicates
from sparkbars.llm.repeats import remove_repeats
from sparkbars.llm.secret_scan import BASE_RULES, find_secrets
from sparkbars.llm.shared_tables import shared_folder, stored
from sparkbars.llm.token_counts import add_prefix_tokens, n_tokens
from sparkbars.llm.token_shards import read_documents, write_shards
from sparkbars.llm.whitening import fit_whitening, whiten


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading of a document in a mixture in which no source is read more than twice, or less than once."""
    mixed = mix_sources(_table(spark, folder, "documents").withColumn("n_words", word_count()), tokens=F.col("n_words"))
    return mixed.select("doc_id", "source", "n_words", "pass", "slot")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class, exact copies and number of similar texts of every document."""
    return near_duplicates(_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the documents, with their differences from the known wording."""
    return find_licenses(_table(spark, folder, "documents"))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Write documents as token shards to a new shared folder; return what the files hold of each document."""
    path = shared_folder(spark)
    write_shards(documents, path, tokenizer_file())
    return read_documents(spark, path)


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the shard files."""
    return token_files(spark, _table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and of which items."""
    found = decontamination.find_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), ["doc_id"])
    items = F.col("overlap.item_ids")
    return found.select(
        "doc_id",
        "overlap.n_words",
        decontamination.n_hit().alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last third comes from the next one, and how alike they are.

    `n_within` counts the near copies by fingerprint, itself included, for ids divisible by 50. Rows with equal ids are
    told apart by their texts; rows that are equal in both give one row. Rows without an id come last.
    """
    pairs = with_next(_table(spark, folder, "documents").withColumn("text", F.coalesce("text", F.lit(""))), "text")
    n_chars = F.length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - third), F.substring("next_value", F.lit(1), third))
    row = ["doc_id", "version"]
    facts = pairs.select(*row, "next_id", "next_version", n_chars.cast("long").alias("n_chars"), F.sha2(edited.cast("binary"), 256).alias("edited_sha256"))
    versions = F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), "text"), F.struct(F.lit(True).alias("is_edited"), edited.alias("text"))))
    prints = simhash.fingerprints(pairs.select(*row, versions.alias("v")).select(*row, "v.*"), [*row, "is_edited"])
    versions = (
        F.max(F.when(F.col("is_edited") == is_edited, F.col(word))).alias(prefix + word)
        for is_edited, prefix in ((False, ""), (True, "edited_"))
        for word in simhash.WORDS
    )
    prints = prints.groupBy(F.col("doc_id").alias("of_id"), F.col("version").alias("of_version")).agg(*versions)
    own = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version"))
    of = stored(facts.join(prints, own).drop("of_id", "of_version"))  # read three times below
    following = of.select(
        F.col("doc_id").alias("of_id"), F.col("version").alias("of_version"), *(F.col(word).alias(f"next_{word}") for word in simhash.WORDS)
    )
    asked = F.col("doc_id") % 50 == 0
    within = simhash.count_within(of, of.filter(asked))
    follows = F.col("next_id").eqNullSafe(F.col("of_id")) & (F.col("next_version") == F.col("of_version"))
    joined = of.join(following, follows).join(within, list(simhash.WORDS), "left")

    def likeness(prefix: str):
        words = (*simhash.WORDS, *(prefix + word for word in simhash.WORDS))
        return 1 - simhash.distance(*map(F.col, words)) / 128

    return joined.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        simhash.as_text(F.col("high"), F.col("low")).alias("fingerprint"),
        simhash.as_text(F.col("edited_high"), F.col("edited_low")).alias("edited_fingerprint"),
        likeness("edited_").alias("near_edited"),
        likeness("next_").alias("near_next"),
        F.when(asked, F.col("n_within")).alias("n_within"),
    )


def _held_out():
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Learned from the labelled documents that are not held out for measuring."""
    return learn_languages(_table(spark, folder, "documents").filter(~_held_out()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    found = identify_languages(_table(spark, folder, "documents").select("doc_id", "text"), language_model(spark, folder), ["doc_id"])
    return found.select(
        "doc_id",
        _held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that occur earlier."""
    found = remove_repeats(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: numbers per basic kind, a digest of the basic spans, and all spans."""
    basic = F.filter("secrets", lambda x: x["place"] < len(BASE_RULES))

    def written(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        *(number(rule.kind) for rule in BASE_RULES),
        F.sha2(written(basic).cast("binary"), 256).alias("base_sha256"),
        written("secrets").alias("spans"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 1,024 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = add_prefix_tokens(docs, tokenizer_file("byte_bpe_50k.json"), ["doc_id", "n_bytes"])
    return counted.select("doc_id", "n_bytes", n_tokens().alias("n_tokens"), (n_tokens() > 1024).alias("over_limit"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the strongest components of all, a row for each component."""
    vectors = _table(spark, folder, "embeddings")
    model = fit_whitening(vectors)
    rows = whiten(vectors, model, keep=["vec_id"]).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def _conversation_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the lines of each conversation, whose turns follow each other in order; none is held whole."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, place, line in zip(*(column.to_pylist() for column in batch.columns)):
            if place == 0:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield _digest_rows(done, batch.schema.field(0).type)
    if digest:
        yield _digest_rows([(current, digest.hexdigest())], batch.schema.field(0).type)


def _digest_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x for x, _ in rows], kind), pa.array([x for _, x in rows], pa.string())], ["of", "sha256"])


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults and best repair of every conversation, with a digest of its repaired turns as `role:text` lines."""
    conversations, repaired = repair_conversations(turns)
    lines = repaired.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    digests = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_conversation_digests, f"of {kind}, sha256 string")
    found = conversations.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    return found.withColumn("repaired_sha256", F.coalesce("sha256", F.sha2(F.lit(b""), 256))).drop("sha256")
