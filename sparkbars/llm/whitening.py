"""Whitening of embeddings with a covariance that is exact to the last digit, whatever the order of rows and tasks.

Entries are put on a grid of whole numbers. Each task packs one bit of an entry for 64 rows into a word; the bits that two
words share, counted and weighted, add up to the products of two dimensions over all rows. Whole numbers have no rounding,
so the sums of all tasks are centred exactly before the first division.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructType

#: Steps of the grid in a unit of an entry.
STEPS = 64
#: Doubles hold whole numbers up to here, so no entry on the grid is larger.
LARGEST = 2**53
#: Components that are returned, at most.
COMPONENTS = 16


class Whitening(NamedTuple):
    """What was learned from `n` different vectors; a column of `components` for each of the eigenvalues `variances`."""

    n: int
    sums: np.ndarray  # of the grid's whole numbers, as Python integers
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray  # shares of the whole variance
    identity_error: float  # largest difference of the whitened vectors' covariance from the identity


def on_grid(column: str) -> Column:
    """The entries of a vector, multiplied by STEPS and rounded down; null if one is null, not finite or above LARGEST."""
    scaled = F.transform(column, lambda x: x.cast("double") * STEPS)
    usable = F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    return F.when(usable, F.transform(scaled, lambda x: F.floor(x)))


def cross_products(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of all columns, and of the products of all pairs of columns, as Python integers.

    `values` holds 64-bit integers, a row for each vector. Only products of a column with itself and later ones are filled.
    """
    n, width = values.shape
    low = values.min(axis=0)
    shifted = (values - low).astype(np.uint64).T
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.zeros((width, bits, -(-n // 64) * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits(shifted >> np.uint64(bit) & np.uint64(1) != 0, axis=1)
        planes[:, bit, : packed.shape[1]] = packed
    planes = planes.view(np.uint64)
    by_weight = np.zeros((2 * bits - 1, width, width), np.int64)
    for i in range(width):
        for bit in range(bits):
            shared = np.bitwise_count(planes[i:] & planes[i, bit]).sum(axis=2, dtype=np.int64)
            by_weight[bit : bit + bits, i, i:] += shared.T
    products = sum(by_weight[weight].astype(object) << weight for weight in range(2 * bits - 1))
    ones = np.bitwise_count(planes).sum(axis=2, dtype=np.int64).astype(object)
    above = sum(ones[:, bit] << bit for bit in range(bits))
    low = low.astype(object)
    products += np.triu(np.outer(above, low) + np.outer(low, above) + n * np.outer(low, low))
    return above + n * low, products


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn from all different vectors; equal ones on the grid count once.

    Vectors that `on_grid` can't place are left out, and so are those whose length isn't the most frequent one (of equally
    frequent lengths, the largest counts). Directions in which nothing varies have no component, so a table without two
    different vectors gives none. What comes to one place is a number for each pair of dimensions.
    """
    placed = vectors.select(on_grid(column).alias("x")).filter("x is not null")
    lengths = placed.groupBy(F.size("x").alias("width")).count()
    top = lengths.agg(F.max(F.struct("count", "width"))["width"]).first()[0] or 0

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, 0, 0
        for batch in batches:
            if batch.num_rows:
                more = cross_products(_matrix(batch.column(0), top))
                n, sums, products = n + batch.num_rows, sums + more[0], products + more[1]
        if n:
            first, second = np.triu_indices(top)
            i, j = [-1, *[-1] * top, *first.tolist()], [-1, *range(top), *second.tolist()]
            total = [Decimal(x) for x in (n, *sums, *products[first, second])]
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total, pa.decimal128(38, 0))], ["i", "j", "total"])

    different = placed.filter((F.size("x") == top) & (F.size("x") > 0)).distinct()
    parts = different.mapInArrow(scatter, "i int, j int, total decimal(38, 0)")
    found = {(row.i, row.j): int(row.total) for row in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    n = found.get((-1, -1), 0)
    width = top if n else 0
    sums = np.array([found[-1, j] for j in range(width)], object)
    products = np.array([[found[min(i, j), max(i, j)] for j in range(width)] for i in range(width)], object).reshape(width, width)
    return _solve(n, sums, products, components)


def _solve(n: int, sums: np.ndarray, products: np.ndarray, most: int) -> Whitening:
    if not n:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    covariance = ((n * products - np.outer(sums, sums)) / n**2).astype(float)
    variances, vectors = np.linalg.eigh(covariance)
    varied = int((variances > variances[-1] * len(sums) * np.finfo(float).eps).sum())
    chosen = np.arange(len(sums))[::-1][: min(most, varied)]
    components, variances = vectors[:, chosen], variances[chosen]
    scaled = components / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(chosen))).max(initial=0.0)
    return Whitening(n, sums, components, variances, variances / np.trace(covariance), float(error))


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding", keep: list[str] | None = None) -> DataFrame:
    """Add `whitened`, the vector's place along each component in standard deviations, and `deviation`.

    `deviation` is the exact sum of squares of (n * x - sums) over the grid's entries x: the squared distance from the mean,
    times n squared; null if it has over 38 digits. Vectors that the fit left out for their entries or length have no row;
    all others keep theirs, repeated rows and ids too. `keep` names the columns of `vectors` to return (default: all);
    columns named `whitened` or `deviation` are replaced.
    """
    added = {"whitened": ArrayType(DoubleType()), "deviation": DecimalType(38, 0)}
    keep = [c for c in keep or vectors.columns if c.lower() not in added]
    width, scaled = len(model.sums), model.components / np.sqrt(model.variances)
    mean = (model.sums / max(model.n, 1)).astype(float)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(batch.num_columns - 1), width)
            places = (x - mean) @ scaled
            offsets = np.arange(len(x) + 1, dtype=np.int32) * scaled.shape[1]
            squares = ((x.astype(object) * model.n - model.sums) ** 2).sum(axis=1)
            exact = pa.array([Decimal(n) if n < 10**38 else None for n in squares], pa.decimal128(38, 0))
            own = [batch.column(i) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*own, pa.ListArray.from_arrays(offsets, places.ravel()), exact], [*keep, *added])

    schema = StructType([vectors.schema[c] for c in keep])
    for name, kind in added.items():
        schema = schema.add(name, kind)
    placed = vectors.select(*keep, on_grid(column).alias("_on_grid")).filter((F.size("_on_grid") == width) & (F.size("_on_grid") > 0))
    return placed.mapInArrow(project, schema)
