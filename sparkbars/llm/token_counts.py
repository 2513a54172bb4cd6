"""The exact number of tokens of every prefix of a text, so that a text is encoded once for all questions of length.

A byte-level BPE tokenizer first cuts a text into pieces and then joins the bytes of each piece. For any prefix of a piece
the tokens are those of a shorter prefix and one more token: the only one that neither merges with the last token before it
nor is cut up again. So one pass over a piece finds the last token of each of its prefixes, and with it their numbers.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from tokenizers import Tokenizer

from sparkbars.llm.text_bytes import pieces

#: Unicode's white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters that make up most words in Latin script.
LATIN = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
#: A text is cut where a piece ends whatever comes before or after: at the ends of plain words, numbers and signs, or else
#: before white space. So what a cut-out part adds to the number of tokens depends on nothing but itself.
PART = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?(?:[{LATIN}]++|[0-9]++|[!-/:-@[-`{{-~]++)(?![^ -~\t-\r{LATIN}])|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"
)
LEADING = re.compile(f"[{SPACE}]*")
#: How byte-level tokenizers cut texts of ASCII characters and Latin letters.
PLAIN = re.compile(rf"[\0-\x7f{LATIN}]*")
PLAIN_PIECE = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{LATIN}]+| ?[0-9]+| ?[^\t-\r 0-9{LATIN}]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)
#: The rank of pairs that never merge.
NEVER = 1 << 30
#: Endings after an apostrophe that are pieces by themselves, but only when complete.
ENDINGS = ("'re", "'ve", "'ll")
#: The most characters of a part that a task remembers, and the most parts; then it starts anew.
REMEMBERED, MOST = 64, 1_000_000


class PrefixCounter:
    """Counts the tokens of all prefixes of texts with a byte-level BPE tokenizer file of the tokenizers library."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            rules = json.load(file)
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(rules["model"]["merges"])}
        self.tokens = sorted(rules["model"]["vocab"])
        self.tree: dict[str, list] = {}  # of tokens by their letters: the letters that can follow, and the token that ends here
        for place, token in enumerate(self.tokens):
            branch = self.tree
            for letter in token:
                node = branch.setdefault(letter, [{}, None])
                branch = node[0]
            node[1] = place
        whole = sorted((token["content"] for token in rules["added_tokens"]), key=len, reverse=True)
        self.whole = re.compile("|".join(map(re.escape, whole)) if whole else r"(?!)")
        self.cut = Tokenizer.from_file(tokenizer_file).pre_tokenizer.pre_tokenize_str
        self.letters = {byte: letter for x in map(chr, range(0x250)) for byte, letter in zip(x.encode(), self.cut(x)[0][0])}
        self.follows: defaultdict[int, dict[int, bool]] = defaultdict(dict)
        self.edges: dict[str, tuple | None] = {}
        self.steps = _Steps(self)

    def edges_of(self, token: str) -> tuple | None:
        """What stands at the left and at the right end of a token while it is built, each with the rank that ends it.

        None for a token that its own bytes don't merge into.
        """
        if token not in self.edges:
            parts, left, right = list(token), [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(pair, NEVER), i) for i, pair in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    break
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            whole = (token, NEVER)
            self.edges[token] = ([*left, whole], [*right, whole]) if len(parts) == 1 else None
        return self.edges[token]

    def stands(self, before: str, token: str) -> bool:
        """Whether `token` can follow the token `before` (or start a piece, after an empty one).

        It can't if two parts that meet at the border merge before either is merged into its own token. Ranks grow from
        part to whole, and of equal ranks the left pair merges first.
        """
        edges = self.edges_of(token)
        if not edges or not before:
            return bool(edges)
        ends, starts, i, j = self.edges_of(before)[1], edges[0], 0, 0
        while True:
            (left, left_until), (right, right_until) = ends[i], starts[j]
            rank = self.ranks.get((left, right), NEVER)
            if rank < left_until and rank <= right_until and rank < NEVER:
                return False
            if left_until <= right_until:
                if left_until == NEVER:
                    return True
                i += 1
            else:
                j += 1

    def piece(self, symbols: str) -> list[int]:
        """The number of tokens of each prefix of a piece, given as the tokenizer's letters for its bytes."""
        last, count = [-1] * (len(symbols) + 1), [0] * (len(symbols) + 1)
        for start in range(len(symbols)):
            before, n, branch = last[start], count[start] + 1, self.tree
            follows = self.follows[before]
            for end, letter in enumerate(symbols[start:], start + 1):
                node = branch.get(letter)
                if node is None:
                    break
                branch, token = node
                if token is not None and not count[end]:
                    fits = follows.get(token)
                    if fits is None:
                        fits = follows[token] = self.stands(self.tokens[before] if start else "", self.tokens[token])
                    if fits:
                        last[end], count[end] = token, n
        return count[1:]

    def split(self, text: str) -> list[str]:
        """The pieces of a part in the tokenizer's letters."""
        if PLAIN.fullmatch(text):
            return ["".join(map(self.letters.__getitem__, piece.encode())) for piece in PLAIN_PIECE.findall(text)]
        return [part for part, _ in self.cut(text)]

    def part(self, text: str) -> list[int]:
        """The number of tokens of each prefix of a part."""
        found: list[int] = []
        for symbols in self.split(text):
            before = found[-1] if found else 0
            own = self.piece(symbols)
            if symbols in ENDINGS:
                own[1] = 2
            found += [before + n for n in own] if before else own
        if not text.isascii():
            found = [n for n, byte in zip(found, text.encode()[1:] + b" ") if byte & 0xC0 != 0x80]
        space = LEADING.match(text).end()
        if 1 < space < len(text):  # at the end of a prefix white space is one piece; before a word its last character isn't
            found[:space] = self.part(text[:space])
        return found

    def ordinary(self, text: str) -> np.ndarray:
        """The number of tokens of each prefix of a text in which added tokens don't count as such."""
        return np.cumsum(np.frombuffer(b"".join(map(self.steps.__getitem__, PART.findall(text))), np.int32))

    def count(self, text: str) -> np.ndarray:
        """The number of tokens of each prefix of a text, by code points from 1 on."""
        found, at, before = [], 0, 0
        for match in self.whole.finditer(text):
            part = self.ordinary(text[at : match.end() - 1]) + before
            before = (part[match.start() - at - 1] if match.start() > at else before) + 1
            found += [part, [before]]
            at = match.end()
        return np.concatenate([*found, self.ordinary(text[at:]) + before]).astype(np.int32)


class _Steps(dict):
    """By how much the number of tokens grows with each character of a part, as bytes."""

    def __init__(self, counter: PrefixCounter):
        self.counter = counter
        self.equal: dict[bytes, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        counts = self.counter.part(text)
        steps = array("i", map(sub, counts, [0, *counts])).tobytes()
        if len(text) <= REMEMBERED:
            if len(self) >= MOST:
                self.clear()
                self.equal.clear()
                self.counter.follows.clear()
            self[text] = steps = self.equal.setdefault(steps, steps)
        return steps


@lru_cache(1)
def prefix_counter(tokenizer_file: str) -> PrefixCounter:
    """One counter for all tasks of a Python worker."""
    return PrefixCounter(tokenizer_file)


def add_prefix_tokens(docs: DataFrame, tokenizer_file: str, keep: list[str] | None = None) -> DataFrame:
    """Add `prefix_tokens`: its n-th entry is the number of tokens of the first n characters (code points) of `text`.

    The numbers are those of the tokenizers library for each prefix, without special tokens around it; the strings of added
    tokens count as one token where they are complete. An empty or null text has an empty array. `keep` names the columns
    of `docs` to return (default: all); a column named `prefix_tokens` is replaced. Rows are counted one by one, so
    repeated rows and ids are kept. Workers read `tokenizer_file` from their own disk.
    """
    keep = [c for c in keep or docs.columns if c.lower() != "prefix_tokens"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer_file)
        for batch in batches:
            for part in pieces(batch, "text"):
                counts = [counter.count(text) for text in pc.fill_null(part.column("text"), "").to_pylist()]
                offsets = np.cumsum([0, *map(len, counts)]).astype(np.int32)
                column = pa.ListArray.from_arrays(offsets, np.concatenate(counts))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), column], [*keep, "prefix_tokens"])

    schema = StructType([docs.schema[c] for c in keep]).add("prefix_tokens", ArrayType(IntegerType()))
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(scan, schema)


def n_tokens(n_chars: F.Column | None = None) -> F.Column:
    """The number of tokens of the first `n_chars` characters, or of the whole text."""
    n = F.size("prefix_tokens") if n_chars is None else F.least(n_chars, F.size("prefix_tokens"))
    return F.when(n > 0, F.get("prefix_tokens", n - 1)).otherwise(0).cast("long")


def chars_within(budget: int) -> F.Column:
    """The length of the longest prefix that has at most `budget` tokens.

    A longer prefix can have fewer tokens than a shorter one, so the last that fits counts.
    """
    fits = F.transform("prefix_tokens", lambda n, i: F.when(n <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0)).cast("long")
