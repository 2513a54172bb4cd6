"""Remove long byte strings that already occur earlier in the corpus.

All `LENGTH`-byte windows are sorted into buckets by a q-gram, as in suffix sorting by bucket-pointer refinement, and
only buckets with several members are refined. The q-gram of a window is the one with the smallest hash in it (the
leftmost of equals), so that equal windows get the same q-gram at the same place and a run of neighbouring windows
needs one bucket entry. A bucket is first refined by the identifier of everything its run of windows covers, then,
where runs with the same q-gram differ, by the identifiers of the single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.shared_tables import stored
from sparkbars.llm.text_bytes import RangeHash, pieces, ragged, text_bytes

GRAM = 32
PLACE = np.uint64((1 << 32) - 1)
RUN = ["anchor", "content", "doc_id", "start", "n"]
#: Bytes of differing runs that are compared at once, besides those of one bucket.
COMPARED = 4 << 20


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` neighbouring keys."""
    done = 1
    while 2 * done <= width:
        keys, done = np.minimum(keys[:-done], keys[done:]), 2 * done
    return np.minimum(keys[: len(keys) - width + done], keys[width - done :]) if done < width else keys


def window_runs(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same anchor: text number, anchor hash, content hash, start, windows."""
    data, offsets = text_bytes(texts)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    ranges = RangeHash(data)
    at = np.arange(len(data) - GRAM + 1)
    keys = ranges(at, at + GRAM) & ~PLACE | at.astype(np.uint64)
    anchor = (_smallest(keys, length - GRAM + 1) & PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[: len(anchor)]
    inside = at[: len(anchor)] + length <= offsets[text + 1]
    starts = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0) | ~inside)
    n = np.diff(starts, append=len(anchor))
    starts, n = starts[inside[starts]], n[inside[starts]]
    gram = ranges(anchor[starts], anchor[starts] + GRAM)
    content = ranges(starts, starts + n + length - 1)
    return text[starts], gram.view(np.int64), content.view(np.int64), starts - offsets[text[starts]], n


def _compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From runs sorted by RUN: those that repeat an earlier run, and the first ones of a bucket with differing runs.

    A bucket may go on in the next partition, so the first runs of a partition's outermost buckets are returned too.
    """
    held = pd.DataFrame({name: np.zeros(0, np.int64) for name in RUN})  # the last bucket's first runs
    outermost, before = True, (None, None)
    out = lambda rows, repeated: pa.RecordBatch.from_pandas(
        rows[["anchor", "doc_id", "start", "n"]].assign(repeated=repeated), preserve_index=False
    )
    for batch in batches:
        rows = batch.to_pandas()
        if not len(rows):
            continue
        same = (rows.anchor == rows.anchor.shift()) & (rows.content == rows.content.shift())
        same.iloc[0] = (rows.anchor.iloc[0], rows.content.iloc[0]) == before
        before = rows.anchor.iloc[-1], rows.content.iloc[-1]
        yield out(rows[same], True)
        held = pd.concat([held, rows[~same]], ignore_index=True)
        bucket = (held.anchor != held.anchor.shift()).cumsum().to_numpy()
        open_ended = bucket == bucket[-1] if len(bucket) else np.zeros(0, bool)
        differing = np.bincount(bucket)[bucket] > 1 if len(bucket) else open_ended
        if outermost and len(bucket):
            differing |= bucket == 1
            outermost = bucket[-1] == 1
        yield out(held[differing & ~open_ended], False)
        held = held[open_ended]
    yield out(held, False)


def _contents(length: int):
    """Cut the bytes of differing runs out of their texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                lists = part.column("runs")
                runs = lists.flatten()
                if not len(runs):
                    continue
                of = np.repeat(np.arange(len(part)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                anchor, start, n = (runs.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                ends = np.minimum(offsets[of] + start + n + length - 1, offsets[of + 1])
                size = np.maximum(ends - offsets[of] - start, 0)
                content = data[ragged(offsets[of] + start, size)].tobytes()
                borders = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor), part.column("doc_id").take(pa.array(of)), pa.array(start),
                        pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(borders), pa.py_buffer(content)]),
                    ],
                    ["anchor", "doc_id", "start", "content"],
                )

    return cut


def _compare_windows(length: int):
    """From differing runs sorted by anchor, document and start: the windows that an earlier run of the bucket has."""

    def settle(table: pa.Table) -> pa.RecordBatch:
        data, offsets = text_bytes(table["content"].combine_chunks().cast(pa.large_binary()).view(pa.large_string()))
        n = np.maximum(np.diff(offsets) - length + 1, 0)
        at = ragged(offsets[:-1], n)
        ids = [RangeHash(data, variant=variant)(at, at + length) for variant in (0, 1)]
        seen = pd.DataFrame({"a": ids[0], "b": ids[1]}).duplicated().to_numpy()
        of = np.repeat(np.arange(len(n)), n)
        starts = np.flatnonzero(seen & ((np.diff(of, prepend=-1) != 0) | ~np.concatenate(([False], seen[:-1]))))
        ends = np.flatnonzero(seen & ((np.diff(of, append=-1) != 0) | ~np.concatenate((seen[1:], [False])))) + 1
        run = of[starts]
        start = table["start"].to_numpy()[run] + at[starts] - offsets[run]
        return pa.RecordBatch.from_arrays(
            [table["doc_id"].combine_chunks().take(pa.array(run)), pa.array(start), pa.array(ends - starts)],
            ["doc_id", "start", "n"],
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not len(batch):
                continue
            anchors = batch.column("anchor").to_numpy()
            others = np.flatnonzero(anchors != anchors[-1])
            last = int(others[-1]) + 1 if len(others) else 0  # where the last bucket begins
            if held and held[-1].column("anchor")[-1].as_py() != anchors[0] and size >= COMPARED:
                yield settle(pa.Table.from_batches(held))
                held, size = [], 0
            if last and size + batch.nbytes >= COMPARED:
                yield settle(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held, size, batch = [], 0, batch.slice(last)
            held.append(batch)
            size += batch.nbytes
        if held:
            yield settle(pa.Table.from_batches(held))

    return compare


def _keep(length: int):
    """Cut the repeated windows out of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                lists = part.column("windows")
                runs = lists.flatten()
                of = np.repeat(np.arange(len(part)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                start, n = (runs.field(i).to_numpy(zero_copy_only=False) for i in range(2))
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, np.minimum(offsets[of] + start, offsets[of + 1]), 1)
                np.add.at(change, np.minimum(offsets[of] + start + n + length - 1, offsets[of + 1]), -1)
                gone = np.cumsum(change[:-1]) > 0
                rows = []
                for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
                    edges = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)).tolist()
                    spans = [{"start": x, "end": y} for x, y in zip(edges[::2], edges[1::2])]
                    rows.append((b - a, spans, data[a:b][~gone[a:b]].tobytes() if spans else data[a:b].tobytes()))
                span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
                columns = zip(zip(*rows), (pa.int64(), pa.list_(span), pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(list(values), kind) for values, kind in columns)],
                    ["doc_id", "n_bytes", "removed", "kept"],
                )

    return cut


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove each byte covered by a `length`-byte string that also starts earlier in the corpus.

    Earlier means in a row with a smaller `doc_id`, or before it in the same text. Texts are UTF-8 bytes; overlapping
    occurrences count, matches never cross texts, and strings are judged on the input, not on what is left. Returns
    per row doc_id, n_bytes, removed (the maximal removed byte ranges) and kept (the other bytes; a cut may fall
    inside a character). A null text is empty. Ids should be unique: repeated rows count as one text, and rows
    without an id come first and are kept whole. Only `doc_id` and `text` are read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                text, *run = window_runs(part.column("text"), length)
                ids = part.column("doc_id").take(pa.array(text))
                yield pa.RecordBatch.from_arrays([*map(pa.array, run[:2]), ids, *map(pa.array, run[2:])], RUN)

    found = docs.mapInArrow(find, "anchor long, content long, doc_id long, start long, n long")
    # ranges of whole rows, so that a frequent string is spread over several tasks
    buckets = found.repartitionByRange(*RUN).sortWithinPartitions(*RUN)
    compared = stored(buckets.mapInArrow(_compare_buckets, "anchor long, doc_id long, start long, n long, repeated boolean"))
    runs = compared.filter("not repeated").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("runs"))
    contents = docs.join(runs, "doc_id", "left").mapInArrow(
        _contents(length), "anchor long, doc_id long, start long, content binary"
    )
    ordered = contents.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    windows = ordered.mapInArrow(_compare_windows(length), "doc_id long, start long, n long")
    windows = windows.union(compared.filter("repeated").select("doc_id", "start", "n"))
    windows = windows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("windows"))
    return docs.join(windows, "doc_id", "left").mapInArrow(
        _keep(length), "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )
