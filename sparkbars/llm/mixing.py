"""Mix sources to target weights by temperature, and lay the mixture out as block permutations."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.llm.shared_tables import free_name, stored

#: Blocks of a source; a document's block follows from the hash of its id.
BLOCKS = 256
#: Exponents tried in one job: those that the next six halvings could visit.
TRIED = 64


def word_count() -> Column:
    """Number of white-space separated words of `text`, at least 1 so that every document has a share."""
    text = F.coalesce("text", F.lit(""))
    return F.length(text) - F.length(F.translate(text, " \n\t\r", "")) + 1


def find_exponent(
    sizes: DataFrame, entropy: float | None = None, most_passes: float | None = None, budget: float | None = None
) -> float:
    """Bisect the exponent between 0 (equal weights) and 1 (weights in proportion to size).

    Of the exponents with an entropy of at least `entropy` (in nats) the largest is taken; of those at which no source
    is read more than `most_passes` times, the smallest. With both, the limit on passes wins. `sizes` has one row per
    source with its `tokens`. A target out of reach gives the nearest end, 0 or 1.
    """
    if entropy is None and most_passes is None:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(4):
        steps = [low + (high - low) * k / TRIED for k in range(TRIED + 1)]
        size = F.log("tokens")
        tried = sizes.select("tokens", F.explode(F.array(*map(F.lit, steps))).alias("exponent"))
        power = F.exp(F.col("exponent") * size)
        sums = tried.groupBy("exponent").agg(
            F.sum(power).alias("total"), F.sum(power * size).alias("weighted"), F.min("tokens"), F.max("tokens")
        )
        below = []
        for exponent, total, weighted, least, most in sorted(sums.collect()):
            tokens = budget or most ** (1 - exponent) * total
            repeated = most_passes is not None and tokens * least ** (exponent - 1) / total > most_passes * (1 + 1e-9)
            varied = entropy is not None and log(total) - exponent * weighted / total >= entropy
            below.append(repeated or varied)
        if not below:
            return 1.0
        at = below.index(False) if False in below else TRIED
        low, high = steps[max(at - 1, 0)], steps[at]
    return high if most_passes is not None else low


def mix_sources(
    docs: DataFrame,
    entropy: float | None = None,
    most_passes: float | None = 2.0,
    budget: float | None = None,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeat documents so that their sources have tempered weights.

    A source's weight is its share of all `tokens` (a column; default: words) to the power of an exponent, normalised;
    `find_exponent` tells how `entropy` and `most_passes` set it. `budget` is the number of tokens of the mixture;
    by default it is just large enough that every source is read whole at least once, so no document is lost.

    Each source is read in passes. A pass is a new permutation of the source's blocks; the last pass ends with the
    block that fills the source's part of the budget. Returns a row per reading of a document: its columns, `pass`
    (from 0) and `slot` (0 to 1), which orders the readings so that any stretch has about the target weights. Columns of those
    names are replaced. Rows without a source are a source of their own; repeated rows are read like any others.
    """
    docs = docs.drop("pass", "slot")
    of, within, readings, reading = (free_name(docs, name) for name in ("of", "in", "readings", "reading"))
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int")
    size = word_count() if tokens is None else tokens
    blocks = stored(docs.groupBy("source", block.alias("block")).agg(F.sum(size).cast("double").alias("n")))
    sizes = blocks.groupBy("source").agg(F.sum("n").alias("tokens"))
    exponent = find_exponent(sizes, entropy, most_passes, budget)
    power = F.pow("tokens", F.lit(exponent))
    total, most = sizes.agg(F.sum(power), F.max("tokens")).first()
    total_tokens = budget or (most or 1) ** (1 - exponent) * (total or 1)
    passes = F.lit(total_tokens / (total or 1)) * F.pow("tokens", F.lit(exponent - 1))
    sizes = sizes.select(F.col("source").alias("of"), "tokens", passes.alias("passes"))

    planned = blocks.join(sizes, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "pass", F.explode(F.sequence(F.lit(0), F.ceil(F.col("passes") - 1e-9).cast("int") - 1))
    )
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64("block", "pass", F.lit(seed)), "block")
    before = F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    planned = planned.withColumn("before", before).filter(F.col("before") < (F.col("passes") - F.col("pass")) * F.col("tokens"))
    read = F.sum("n").over(Window.partitionBy("source"))
    slot = (F.col("pass") * F.col("tokens") + F.col("before")) / read
    planned = planned.select("source", "block", F.struct("pass", slot.alias("slot"), (F.col("n") / read).alias("width")).alias("reading"))
    planned = planned.groupBy(F.col("source").alias(of), F.col("block").alias(within)).agg(F.collect_list("reading").alias(readings))
    place = F.pmod(F.xxhash64("doc_id", f"{reading}.pass", F.lit(seed + 1)), F.lit(1 << 20)) / F.lit(1 << 20)
    joined = docs.join(planned, docs["source"].eqNullSafe(F.col(of)) & (block == F.col(within)))
    return joined.select(*docs.columns, F.explode(readings).alias(reading)).select(
        *docs.columns, f"{reading}.pass", (F.col(f"{reading}.slot") + F.col(f"{reading}.width") * place).alias("slot")
    )
