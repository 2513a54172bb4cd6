"""Join documents whose word n-grams are alike, with MinHash labels in several tables and exact verification."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.components import connected_components
from sparkbars.llm.shared_tables import stored
from sparkbars.llm.text_bytes import mix, pieces, ragged, text_bytes, words

#: A signature has this many tables (trees) with labels of up to this many hashes.
TREES, DEEPEST = 10, 8
#: Documents of a bucket that are compared at once with each other or with as many others.
BLOCK = 512

_FACTORS = np.random.default_rng(7).integers(1, 2**63, (TREES * DEEPEST, 2), np.uint64) | np.uint64(1)


def prefix_depth(threshold: float, recall: float) -> int:
    """The most hashes a label can have so that pairs at the threshold have an equal one often enough."""
    for depth in range(DEEPEST, 1, -1):
        if 1 - (1 - threshold**depth) ** TREES >= recall:
            return depth
    return 1


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of `n` words (of all words, if fewer) of each text, and where each text's begin."""
    spans, keys = words(*text_bytes(texts))
    counts = np.diff(spans.first)
    taken = np.where(counts, np.maximum(counts - n + 1, 1), 0)
    at = ragged(spans.first[:-1], taken)
    hashes = np.zeros(len(at), np.uint64)
    last = np.repeat(spans.first[1:], taken)
    for k in range(n):
        word = keys[np.minimum(at + k, len(keys) - 1)] if len(keys) else hashes
        hashes = np.where(at + k < last, hashes * np.uint64(0x9E3779B97F4A7C15) + word, hashes)
    return mix(hashes), np.concatenate(([0], np.cumsum(taken)))


def _signatures(depth: int, n: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                hashes, first = shingles(part.column("text"), n)
                full = np.flatnonzero(np.diff(first))
                prefixes = np.zeros((len(full), TREES), np.uint64)
                for tree in range(TREES if len(full) else 0):
                    for factor, shift in _FACTORS[tree * DEEPEST : tree * DEEPEST + depth]:
                        least = np.minimum.reduceat(hashes * factor + shift, first[full])
                        prefixes[:, tree] = mix(prefixes[:, tree] * np.uint64(31) + least)
                texts = part.column("text").to_pylist()
                digests = [None if x is None else hashlib.blake2b(x.encode(), digest_size=16).digest() for x in texts]
                # a text without words has no labels, so it meets no other
                ends = np.cumsum(np.where(np.diff(first), TREES, 0))
                labels = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(prefixes.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(digests, pa.binary()), labels], ["doc_id", "digest", "labels"]
                )

    return sign


def _links(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a `left` and a later `right` member whose sets are at least `threshold` alike."""
    sizes = np.array([len(x) for x in sets])
    member = np.repeat(np.arange(len(sets)), sizes)
    codes, values = pd.factorize(np.concatenate(sets))
    shared = np.bincount(codes, minlength=len(values)) > 1
    column = np.cumsum(shared) - 1
    kept = shared[codes]
    member, codes = member[kept], column[codes[kept]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = max(1, (4 << 20) // len(sets))
    order = np.argsort(codes, kind="stable")
    member, codes = member[order], codes[order]
    for low in range(0, int(codes[-1]) + 1 if len(codes) else 0, step):
        a, b = np.searchsorted(codes, [low, low + step])
        holds = np.zeros((len(sets), min(step, int(codes[-1]) + 1 - low)), np.float32)
        holds[member[a:b], codes[a:b] - low] = 1
        common += holds @ holds.T
    union = sizes[:, None] + sizes[None, :] - common
    alike = (common >= threshold * union - 1e-6) & left[:, None] & right[None, :]
    return np.nonzero(np.triu(alike | alike.T, 1))


def _verify(threshold: float, n: int):
    """Compare the texts of each bucket part; rows come sorted by tree, prefix and the two blocks."""

    def settle(rows: list[tuple], sets: list[np.ndarray]) -> pa.RecordBatch | None:
        tree, block, other = rows[0][0], rows[0][2], rows[0][3]
        own = np.array([row[4] for row in rows])
        a, b = _links(sets, own == block, own == other, threshold)
        labels = np.array([row[6][:tree] for row in rows]).reshape(len(rows), tree)
        first = ~(labels[a] == labels[b]).any(axis=1)  # pairs that meet in an earlier tree are counted there
        a, b = a[first], b[first]
        if not len(a):
            return None
        root = np.arange(len(rows))
        while True:
            low = np.minimum(root[a], root[b])
            if (low == root[a]).all() and (low == root[b]).all():
                break
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
        count = np.bincount(np.concatenate((a, b)), minlength=len(rows))
        linked = np.flatnonzero(count)
        ids = np.array([row[5] for row in rows])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[linked]), pa.array(ids[root[linked]]), pa.array(count[linked])], ["doc_id", "root", "n_links"]
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        sets: list[np.ndarray] = []
        for batch in batches:
            for part in pieces(batch, "text"):
                hashes, first = shingles(part.column("text"), n)
                columns = [part.column(c).to_pylist() for c in ("tree", "prefix", "block", "other", "own", "doc_id", "labels")]
                for i, row in enumerate(zip(*columns)):
                    if rows and rows[0][:4] != row[:4]:
                        if len(rows) > 1 and (found := settle(rows, sets)):
                            yield found
                        rows, sets = [], []
                    rows.append(row)
                    sets.append(np.unique(hashes[first[i] : first[i + 1]]))
        if len(rows) > 1 and (found := settle(rows, sets)):
            yield found

    return compare


def near_duplicates(docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.999) -> DataFrame:
    """Classes of documents linked by n-gram sets with a Jaccard similarity of `threshold` or more.

    Returns one row per document: doc_id, class_id (the smallest id of its class), n_copies (rows with exactly its
    text, itself included) and n_links (other texts that are alike). Sets hold runs of `n` lower-cased words; a text of
    fewer words has one run. A text without words is in a class with its exact copies only, a null text in one of its
    own. Rows without an id are not returned. Only `doc_id` and `text` are read.

    Exact copies are represented by the one with the smallest id. Pairs of texts at the threshold meet in one of the
    tables with probability `recall`, more similar ones more often, and each pair that meets is verified exactly. Large
    buckets are split into blocks that are compared two by two; no pair is ever a row.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    depth = prefix_depth(threshold, recall)
    signed = stored(docs.mapInArrow(_signatures(depth, n), "doc_id long, digest binary, labels array<long>"))
    copies = signed.filter("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"), F.first("labels").alias("labels")
    )
    members = copies.select(F.col("first_id").alias("doc_id"), "labels", F.posexplode("labels").alias("tree", "prefix"))
    sizes = members.groupBy("tree", "prefix").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = members.join(sizes, ["tree", "prefix"]).withColumn("n_blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    blocks = blocks.withColumn("own", F.pmod(F.xxhash64("doc_id"), "n_blocks").cast("int")).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    key = ["tree", "prefix", "block", "other"]
    blocks = blocks.select(
        "doc_id", "tree", "prefix", F.least("own", "with").alias("block"), F.greatest("own", "with").alias("other"), "own", "labels"
    )
    ordered = docs.join(blocks, "doc_id").repartition(*key).sortWithinPartitions(*key)
    links = stored(ordered.mapInArrow(_verify(threshold, n), "doc_id long, root long, n_links long"))
    classes = connected_components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    found = (
        copies.select(F.col("first_id").alias("node"), "digest", "n_copies")
        .join(classes, "node", "left")
        .join(counts.withColumnRenamed("doc_id", "node"), "node", "left")
        .select("digest", F.coalesce("component", "node").alias("class_id"), "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
    alone = signed.filter("digest is null").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("n_copies"), F.lit(0).cast("long").alias("n_links")
    )
    return signed.select("doc_id", "digest").join(found, "digest").drop("digest").unionByName(alone)


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Drop all near duplicates but the one with the smallest id of each class.

    Rows without an id or with a null text stay; rows that share an id stay or go together.
    """
    return docs.join(near_duplicates(docs, threshold).filter("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti")
