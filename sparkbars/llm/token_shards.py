"""Tokenise documents into shard files, each shard a wavelet matrix, and read them back."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkbars.llm.text_bytes import DIGIT, LETTER, LOWER, RangeHash, pieces, ragged, runs, text_bytes
from sparkbars.llm.wavelet import WaveletMatrix

SHARD = (
    "part long, shard long, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
    "planes array<binary>, ranks array<binary>, zeros array<long>"
)
SPACE = np.isin(np.arange(256), [9, 10, 13, 32])
#: Known pieces a task keeps before it starts afresh.
MOST_PIECES = 400_000

#: Punctuation that may be cut from letters: not the apostrophe of 's, nor what special tokens are written with.
_PLAIN = (np.arange(256) < 0x80) & ~LETTER & ~DIGIT & ~SPACE & ~np.isin(np.arange(256), [ord(c) for c in "'<|>"])
#: Kind of each byte: 1 letter, 2 digit, 3 plain punctuation, 0 anything else.
_KIND = (LETTER + 2 * DIGIT + 3 * _PLAIN).astype(np.uint8)
#: Whether text may be cut between two bytes, by 4 times the kind of the left one plus that of the right one.
_CUT = np.isin(np.arange(16), [4 * left + right for left, right in ((1, 2), (1, 3), (2, 1), (2, 2), (2, 3), (3, 1), (3, 2))])


class PieceEncoder:
    """Encodes many texts by encoding each distinct piece of them once.

    Text is cut at white space, around ASCII digits and between ASCII letters and plain punctuation. The tokenizer
    must cut there too, treat A-Z as a-z and drop white space.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.bits = max(self.tokenizer.get_vocab(with_added_tokens=True).values()).bit_length()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.start, self.length, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, keys: list[int], texts: list[str]) -> None:
        """Encode new pieces, each by itself."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        length = np.fromiter(map(len, found), np.int64, len(found))
        self.known.update(zip(keys, range(len(self.start), len(self.start) + len(keys))))
        self.start = np.append(self.start, len(self.pool) + np.cumsum(length) - length)
        self.length = np.append(self.length, length)
        self.pool = np.append(self.pool, np.fromiter(chain.from_iterable(found), np.uint32, length.sum()))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by `end_id`, and the number of ids of each text."""
        data, offsets = text_bytes(texts)
        raw = data.tobytes()
        if b"<|" not in raw:  # special tokens are written in one case only
            data = LOWER[data]
            raw = data.tobytes()
        kind = _KIND[data]
        cut = np.zeros(len(data), bool)
        cut[1:] = _CUT[4 * kind[:-1] + kind[1:]]
        spans = runs(~SPACE[data], offsets, cut)
        which, keys = pd.factorize(RangeHash(data)(spans.start, spans.end))
        sample = np.zeros(len(keys), np.int64)
        sample[which] = np.arange(len(which))
        if len(self.known) > MOST_PIECES:
            self._forget()
        keys = keys.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            cuts = zip(spans.start[sample[new]].tolist(), spans.end[sample[new]].tolist())
            self._learn([keys[i] for i in new], [raw[a:b].decode() for a, b in cuts])
        piece = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[which]
        # a text's end id is one more piece after its last
        start = np.insert(self.start[piece], spans.first[1:], len(self.pool))
        length = np.insert(self.length[piece], spans.first[1:], 1)
        ids = np.append(self.pool, np.uint32(end_id))[ragged(start, length)]
        ends = np.cumsum(length)[spans.first[1:] + np.arange(len(texts))]
        return ids, np.diff(ends, prepend=0)


@lru_cache(1)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, shard_tokens: int = 1 << 20) -> None:
    """Tokenise `text` (null: empty) in ascending `doc_id` order and write Parquet files of shards to `path`.

    Each document gets `end_id` after its ids. A row of a file is one shard: whole documents with about
    `shard_tokens` ids, more only for a longer document. Rows with equal or null ids are all written. Of `docs`,
    only `doc_id` and `text` are read. `tokenizer` is a tokenizers file that every executor can open, for a
    tokenizer as PieceEncoder describes.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        n_shards = n_held = 0

        def flush() -> pa.RecordBatch:
            nonlocal held, n_held, n_shards
            ids = np.concatenate([x[1] for x in held])
            matrix = WaveletMatrix.build(ids.astype(np.uint16) if encoder.bits <= 16 else ids, encoder.bits)
            row = {
                "part": part, "shard": n_shards, "n_tokens": len(ids),
                "doc_ids": pa.concat_arrays([x[0] for x in held]).to_pylist(),
                "doc_ends": np.cumsum(np.concatenate([x[2] for x in held])),
                "planes": [x.tobytes() for x in matrix.planes], "ranks": [x.tobytes() for x in matrix.ranks],
                "zeros": matrix.zeros,
            }
            held, n_held, n_shards = [], 0, n_shards + 1
            return pa.RecordBatch.from_pylist([row], SHARD_ARROW)

        for batch in batches:
            for piece in pieces(batch, "text"):
                held.append((piece.column("doc_id"), *encoder.encode(piece.column("text"), end_id)))
                n_held += len(held[-1][1])
                if n_held >= shard_tokens:
                    yield flush()
        if held:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SHARD).write.option("compression", "zstd").parquet(path)


SHARD_ARROW = pa.schema(
    [("part", pa.int64()), ("shard", pa.int64()), ("n_tokens", pa.int64())]
    + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "doc_ends")]
    + [(name, pa.list_(pa.binary())) for name in ("planes", "ranks")]
    + [("zeros", pa.list_(pa.int64()))]
)


def read_shard(row) -> WaveletMatrix:
    """The wavelet matrix of one shard row."""
    return WaveletMatrix(row["n_tokens"], row["planes"], row["ranks"], row["zeros"])


def shard_starts(shards: DataFrame) -> DataFrame:
    """`part`, `shard` and `start`, the number of ids in all shards before it."""
    sizes = shards.groupBy("part", "shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.sum("n").over(before).alias("part_start"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce("part_start", F.lit(0)) + F.coalesce(F.sum("n").over(within), F.lit(0))
    return sizes.join(parts, "part").select("part", "shard", start.alias("start"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    The checksum is taken over the ids as little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                raw = read_shard(row).tokens().astype("<u4").tobytes()
                ends = row["doc_ends"]
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_pydict({
                    "part": [row["part"]] * len(ends), "shard": [row["shard"]] * len(ends), "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "offset": starts, "n_tokens": [b - a for a, b in zip(starts, ends)],
                    "ids_crc32": [zlib.crc32(memoryview(raw)[4 * a : 4 * b]) for a, b in zip(starts, ends)],
                })

    shards = spark.read.schema(SHARD).parquet(path)
    found = shards.mapInArrow(decode, "part long, shard long, doc_id long, offset long, n_tokens long, ids_crc32 long")
    joined = found.join(shard_starts(shards), ["part", "shard"])
    return joined.select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
