"""Find and remove benchmark passages in documents with a suffix automaton of the benchmark's words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sparkbars.llm.shared_tables import aside, stored
from sparkbars.llm.suffix_automaton import SuffixAutomaton
from sparkbars.llm.text_bytes import mix, pieces, text_bytes, words

OVERLAP = "n_words long, hits array<struct<start: long, end: long>>, item_ids array<string>"
PAIR_BITS = 22


class ItemAutomaton(SuffixAutomaton):
    """Suffix automaton of the word sequences of items.

    It knows for each `window` consecutive words which items hold them. An item of fewer words is one window.
    """

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        super().__init__(item for _, item in items)
        self.window = window
        self.holders: dict[int, set[str]] = {}
        self.whole: dict[int, dict[int, set[str]]] = {}
        for name, item in items:
            self._mark(name, item)
        self.shortest = min([window, *(len(item) for _, item in items if item)])
        pairs = np.array([pair for _, item in items for pair in zip(item, item[1:])], np.uint64).reshape(-1, 2)
        self.pairs = np.zeros(1 << PAIR_BITS, bool)
        self.pairs[_pair_slot(pairs[:, 0], pairs[:, 1])] = True

    def _mark(self, name: str, item: list[int]) -> None:
        state = 0
        for i, word in enumerate(item, 1):
            state = self.shorten(self.next[state][word], min(i, self.window))
            if i >= self.window:
                self.holders.setdefault(state, set()).add(name)
        if 0 < len(item) < self.window:
            self.whole.setdefault(state, {}).setdefault(len(item), set()).add(name)

    def scan(self, text: list[int], hit: np.ndarray) -> set[str]:
        """Mark in `hit` the words of `text` that lie in windows of items; return the items."""
        state = length = 0
        found: set[str] = set()
        for i, word in enumerate(text, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in self.next[state]:
                continue
            state, length = self.next[state][word], length + 1
            if length >= self.window:
                hit[i - length : i] = True
                found |= self.holders[self.shorten(state, self.window)]
            suffix = state if self.whole else 0
            while suffix:
                for size, names in self.whole.get(suffix, {}).items():
                    if size <= length:
                        hit[i - size : i] = True
                        found |= names
                suffix = self.link[suffix]
        return found

    def stretches(self, keys: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
        """Runs of words in which every neighbouring pair may stand in an item, if long enough for a window."""
        if self.shortest == 1:
            return [(a, b) for a, b in zip(first, first[1:]) if b > a]
        border = np.ones(len(keys) + 1, bool)
        border[1:-1] = ~self.pairs[_pair_slot(keys[:-1], keys[1:])]
        border[first] = True
        borders = np.flatnonzero(border)
        long = np.flatnonzero(np.diff(borders) >= self.shortest)
        return list(zip(borders[long].tolist(), borders[long + 1].tolist()))


def _pair_slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(3) + right) >> np.uint64(64 - PAIR_BITS)


def _item_words(rows: list) -> list[tuple[str, list[int]]]:
    data, offsets = text_bytes(pa.array([row.text for row in rows], pa.string()))
    spans, keys = words(data, offsets)
    keys = keys.tolist()
    return [(str(row.item_id), keys[a:b]) for row, a, b in zip(rows, spans.first, spans.first[1:])]


def _scan_batch(automaton: ItemAutomaton, texts: pa.Array, earlier: list | None) -> pa.Array:
    spans, keys = words(*text_bytes(texts))
    hit = np.zeros(len(keys) + 1, bool)
    found: dict[int, set[str]] = {}
    for start, end in automaton.stretches(keys, spans.first):
        if items := automaton.scan(keys[start:end].tolist(), hit[start:end]):
            found.setdefault(int(np.searchsorted(spans.first, start, "right")) - 1, set()).update(items)
    for i, row in enumerate(earlier or []):
        for run in row["hits"]:
            hit[spans.first[i] + run["start"] : spans.first[i] + run["end"]] = True
        if row["item_ids"]:
            found.setdefault(i, set()).update(row["item_ids"])
    rows = [{"n_words": n, "hits": [], "item_ids": []} for n in np.diff(spans.first).tolist()]
    for i, items in found.items():
        edges = np.flatnonzero(np.diff(hit[spans.first[i] : spans.first[i + 1]], prepend=False, append=False)).tolist()
        rows[i] |= {"hits": [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])], "item_ids": sorted(items)}
    run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(run)), ("item_ids", pa.list_(pa.string()))]))


def find_overlap(
    docs: DataFrame, items: DataFrame, keep: list[str] | None = None, window: int = 13, block_chars: int = 20_000_000
) -> DataFrame:
    """Add the struct `overlap` to documents: their number of words, runs of words that stand in items, and the items.

    Words are lower-cased (A-Z) runs of letters, digits and non-ASCII characters. A word is hit if it lies in an
    occurrence of `window` consecutive words of an item; an item with fewer words must occur whole. Items without
    words and null texts match nothing. `keep` names the columns of `docs` to return (default: all); a column named
    `overlap` is replaced. Every row is judged by itself, so repeated rows and ids are kept.

    The automaton is broadcast for blocks of about `block_chars` characters of items. A larger benchmark takes one
    pass over the documents for each block, with the results so far kept in a table between passes.
    """
    keep = [c for c in keep or docs.columns if c != "overlap"]
    sized = items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    n_blocks = -(-(sized.agg(F.sum(F.length("text"))).first()[0] or 1) // block_chars)
    for block in range(n_blocks):
        rows = sized.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(_item_words(rows), window))
        last = block == n_blocks - 1
        names = keep if last else list(dict.fromkeys([*keep, "text"]))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared, names=names) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in pieces(batch, "text"):
                    earlier = part.column("overlap").to_pylist() if "overlap" in part.schema.names else None
                    overlap = _scan_batch(shared.value, part.column("text"), earlier)
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), overlap], [*names, "overlap"])

        source = docs.select(*dict.fromkeys([*keep, "text"]), *(["overlap"] if block else []))
        schema = StructType([*(docs.schema[c] for c in names), StructField("overlap", StructType.fromDDL(OVERLAP))])
        docs = source.mapInArrow(scan, schema)
        docs = docs if last else stored(docs)
    return docs


def n_hit() -> F.Column:
    """The number of words that lie in windows of items."""
    return F.aggregate("overlap.hits", F.lit(0).cast("long"), lambda n, run: n + run.end - run.start)


def contaminated(share: int = 20) -> F.Column:
    """Whether at least one word in `share` (and any at all) lies in windows of items."""
    return (n_hit() > 0) & (n_hit() * share >= F.col("overlap.n_words"))


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Drop the documents of which benchmark passages make up 5 % or more; the others stay as they are."""
    return aside(docs, ("overlap",), lambda rows: find_overlap(rows, items).filter(~contaminated()))


def cut_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Drop documents like `remove_contaminated`, and cut what benchmark passages the others hold out of their texts.

    A passage goes from its first word up to the next word that stays. Texts without passages, null ones too, and all
    other columns stay as they are.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                column = part.column("text")
                data, offsets = text_bytes(column)
                spans, _ = words(data, offsets)
                texts = column.to_pylist()
                for i, row in enumerate(part.column("overlap").to_pylist()):
                    if row["hits"]:
                        starts = np.append(spans.start[spans.first[i] : spans.first[i + 1]], offsets[i + 1])
                        kept = np.ones(offsets[i + 1] - offsets[i], bool)
                        for run in row["hits"]:
                            kept[starts[run["start"]] - offsets[i] : starts[run["end"]] - offsets[i]] = False
                        texts[i] = data[offsets[i] : offsets[i + 1]][kept].tobytes().decode()
                yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, column.type))

    def step(rows: DataFrame) -> DataFrame:
        found = find_overlap(rows, items).filter(~contaminated())
        return found.mapInArrow(cut, found.schema)

    return aside(docs, ("overlap",), step)
