"""Pair every row with the next one in descending order of its id, without sorting the table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.llm.shared_tables import stored

#: Borders taken from the ids' distribution; between two of them, ranges are equally wide.
BORDERS = 64
#: Rows in a range, on average.
ROWS = 1000


def with_next(docs: DataFrame, column: str) -> DataFrame:
    """Each row with the next one in descending order of `doc_id`; the last row is followed by the first.

    Returns `doc_id`, `version` and `column`, and those of the next row as `next_id`, `next_version` and `next_value`.
    `version` is a hash of `column`: rows with equal ids follow each other in its order, and rows that are equal in both
    count as one. Rows without an id come last.

    Ids are cut into ranges of about ROWS rows, so their number grows with the table; the first row of each range is also
    sent to the range above it, as its last row. Those rows' ids are broadcast: 24 bytes for every ROWS rows.
    """
    docs = docs.select("doc_id", F.xxhash64(column).alias("version"), column)
    shares = [k / BORDERS for k in range(BORDERS + 1)]
    borders, n_rows = docs.agg(F.percentile_approx("doc_id", shares, 10_000), F.count("*")).first()
    borders = sorted(set(borders or [0]))
    finer = -(-n_rows // (len(borders) * ROWS)) or 1
    values = F.array(*(F.lit(border).cast("long") for border in [*borders, borders[-1] + 1]))
    coarse = F.greatest(F.size(F.filter(F.array(*map(F.lit, borders)), lambda border: border <= F.col("doc_id"))), F.lit(1))
    low, high = F.element_at(values, coarse), F.element_at(values, coarse + 1)
    part = F.coalesce(F.floor((F.col("doc_id") - low) / (high - low) * finer), F.lit(0))
    at = coarse * finer + F.least(F.greatest(part, F.lit(0)), F.lit(finer - 1))

    row = F.struct("doc_id", "version")
    tops = stored(docs.groupBy(coarse.alias("coarse"), at.alias("range")).agg(F.max(row).alias("top")))
    lowest = sorted(tops.groupBy("coarse").agg(F.min("range")).collect())  # a row for each border at most
    if not lowest:
        nothing = [F.col("doc_id").alias("next_id"), F.col("version").alias("next_version"), F.col(column).alias("next_value")]
        return docs.select("*", *nothing)
    after = F.create_map(*(F.lit(x) for i, (place, _) in enumerate(lowest) for x in (place, lowest[(i + 1) % len(lowest)][1])))
    above = F.coalesce(F.lead("range").over(Window.partitionBy("coarse").orderBy("range")), after[F.col("coarse")])
    guests = F.broadcast(tops.select("top", above.alias("above")))
    own = F.struct(at.alias("range"), F.lit(False).alias("guest"))
    places = F.array(own, F.struct(F.col("above").alias("range"), F.lit(True).alias("guest")))
    placed = docs.join(guests, row.eqNullSafe(F.col("top")), "left").select(*docs.columns, F.explode(places).alias("at"))
    order = Window.partitionBy("at.range").orderBy("at.guest", F.desc("doc_id"), F.desc("version"))
    following = placed.filter("at.range is not null").select(
        *docs.columns,
        F.lead("doc_id").over(order).alias("next_id"),
        F.lead("version").over(order).alias("next_version"),
        F.lead(column).over(order).alias("next_value"),
        "at.guest",
        F.lead("at.guest").over(order).alias("next_guest"),
    )
    repeated = F.col("doc_id").eqNullSafe(F.col("next_id")) & (F.col("version") == F.col("next_version")) & ~F.col("next_guest")
    return following.filter(~F.col("guest") & ~repeated).drop("guest", "next_guest")
