"""SimHash fingerprints of texts, and search for fingerprints within a Hamming radius."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A sum holds the votes on two bits, one in each half.
PAIR = (1 << 32) + 1
WORDS = ("high", "low")
#: Of texts whose five-word runs are 0.8 alike, 99 % differ in at most so many bits; unrelated texts nearly always differ in 40 or more.
NEAR = 22
#: Bits in a block. Wider blocks hold fewer fingerprints each, but more of their bits must be changed to find all within a radius.
WIDTH = 16
#: Word and lowest bit of the blocks that lead in the permuted tables.
BLOCKS = [(word, shift) for word in WORDS for shift in range(0, 64, WIDTH)]
#: Fingerprints in one array.
GROUP = 1024


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """`keys`, and the 128-bit fingerprint of `text` as the longs `high` and `low`.

    Terms are pairs of neighbouring lower-cased words (the last word also stands alone). Each occurrence votes with
    its number of characters on every bit of its hash, for or against; a bit is set if the votes for it prevail. Null
    texts and texts without words have the fingerprint 0. Rows with equal keys count as one text.
    """
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), lambda word: word != "")
    paired = texts.select(*keys, words.alias("words")).select(
        *keys, F.explode_outer(F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, 1 << 30).alias("b"))).alias("term")
    )
    weight = F.length("term.a") + F.coalesce(F.length("term.b"), F.lit(0))
    terms = paired.select(
        *keys,
        F.coalesce(weight, F.lit(0)).cast("long").alias("weight"),
        F.xxhash64("term.a", "term.b").alias("high"),
        F.xxhash64("term.b", "term.a", F.lit(1)).alias("low"),
    )
    votes = [
        F.sum(F.shiftrightunsigned(word, bit).bitwiseAND(F.lit(PAIR)) * F.col("weight")).alias(f"{word}_{bit}")
        for word in WORDS
        for bit in range(32)
    ]
    counted = terms.groupBy(*keys).agg(F.sum("weight").alias("weight"), *votes)

    def bit(votes: Column, place: int) -> Column:
        value = (1 << place) - (1 << 64 if place == 63 else 0)
        return F.when(votes * 2 > F.col("weight"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long"))

    def word(name: str) -> Column:
        lower = [bit(F.col(f"{name}_{i}").bitwiseAND(F.lit((1 << 32) - 1)), i) for i in range(32)]
        upper = [bit(F.shiftrightunsigned(f"{name}_{i}", 32), i + 32) for i in range(32)]
        return reduce(add, lower + upper).alias(name)

    return counted.select(*keys, *map(word, WORDS))


def distance(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """Number of differing bits."""
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def as_text(high: Column, low: Column) -> Column:
    """32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def _most_changes(radius: int) -> list[int]:
    """Per block, how many of its bits may differ (-1: the block isn't needed).

    If every block differed in more bits than that, the fingerprints would differ in more than `radius`.
    """
    each, more = divmod(radius, len(BLOCKS))
    return [each - (k > more) for k in range(len(BLOCKS))]


def _tables(prints: DataFrame) -> DataFrame:
    """Each fingerprint once per table; `key` is the table's number and the block of bits that leads in it."""
    keys = [
        F.shiftrightunsigned(word, shift).bitwiseAND(F.lit((1 << WIDTH) - 1)).bitwiseOR(F.lit(k << WIDTH))
        for k, (word, shift) in enumerate(BLOCKS)
    ]
    return prints.select("*", F.posexplode(F.array(*keys)).alias("table", "key"))


def _groups(prints: DataFrame) -> DataFrame:
    """The distinct fingerprints under each key with their numbers of rows, in arrays of about GROUP."""
    tables = _tables(prints.groupBy(*WORDS).agg(F.count("*").alias("n")))
    # at most one row for each value of each block, whatever the number of fingerprints
    large = tables.groupBy("key").agg(F.ceil(F.count("*") / GROUP).alias("parts")).filter("parts > 1")
    part = F.pmod(F.xxhash64(*WORDS), F.coalesce("parts", F.lit(1)))
    split = tables.join(F.broadcast(large), "key", "left").groupBy("key", part.alias("part"))
    return split.agg(F.collect_list(F.struct(*WORDS, "n")).alias("group")).drop("part")


def _near(prints: DataFrame, queries: DataFrame, radius: int) -> DataFrame:
    """Distinct fingerprints of `queries` as `q_high` and `q_low`, with arrays `near` of all distinct ones within `radius`.

    A query meets each array of fingerprints under the keys it tries, so rows don't grow with the pairs found. Two
    fingerprints can meet in several tables; the first one counts.
    """
    most = _most_changes(radius)
    changes = [[sum(1 << i for i in places) for n in range(m + 1) for places in combinations(range(WIDTH), n)] for m in most]
    tried = F.element_at(F.array(*(F.array(*map(F.lit, of)).cast("array<long>") for of in changes)), F.col("table") + 1)
    asked = _tables(queries.select(*WORDS).distinct()).select(
        F.col("high").alias("q_high"), F.col("low").alias("q_low"), "table", "key", F.explode(tried).alias("change")
    )
    asked = asked.select("q_high", "q_low", "table", F.col("key").bitwiseXOR(F.col("change")).alias("key"))

    def counts_here(found: Column) -> Column:
        first = F.lit(len(BLOCKS))
        for k, (word, shift) in reversed(list(enumerate(BLOCKS))):
            differing = F.shiftrightunsigned(F.col(f"q_{word}").bitwiseXOR(found[word]), shift).bitwiseAND(F.lit((1 << WIDTH) - 1))
            first = F.when(F.bit_count(differing) <= most[k], k).otherwise(first)
        return (distance(F.col("q_high"), F.col("q_low"), found["high"], found["low"]) <= radius) & (first == F.col("table"))

    # Spark takes the tried keys for a small table, but there are nearly a thousand for each query
    met = asked.hint("merge").join(_groups(prints), "key")
    return met.select("q_high", "q_low", F.filter("group", counts_here).alias("near"))


def find_within(prints: DataFrame, queries: DataFrame, radius: int = NEAR) -> DataFrame:
    """All rows of `prints` within `radius` bits of each distinct fingerprint of `queries`.

    Returns `high` and `low` of the query and the `doc_id` found: a row for each link. `count_within` only counts them.
    """
    found = _near(prints, queries, radius).select("q_high", "q_low", F.explode("near").alias("near"))
    found = found.select(F.col("q_high"), F.col("q_low"), *(F.col("near")[word].alias(word) for word in WORDS))
    return found.join(prints.select(*WORDS, "doc_id"), list(WORDS)).select(F.col("q_high").alias("high"), F.col("q_low").alias("low"), "doc_id")


def count_within(prints: DataFrame, queries: DataFrame, radius: int = NEAR) -> DataFrame:
    """For each distinct fingerprint of `queries`: `high`, `low` and `n_within`, the number of rows `find_within` finds.

    Equal fingerprints are compared once, whatever their number, and no pair of fingerprints becomes a row.
    """
    n_near = F.aggregate("near", F.lit(0).cast("long"), lambda total, found: total + found["n"])
    found = _near(prints, queries, radius).select("q_high", "q_low", n_near.alias("n"))
    return found.groupBy(F.col("q_high").alias("high"), F.col("q_low").alias("low")).agg(F.sum("n").alias("n_within"))
