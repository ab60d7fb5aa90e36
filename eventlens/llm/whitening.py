"""Whitening of embeddings: uncorrelated components of unit variance.

Entries become whole numbers, so all sums are exact and neither their order
nor a large common offset costs digits.  The covariance comes from variances
alone: besides each dimension, every sum of two dimensions has its centred
values squared and added up, and

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

Tasks add up their own rows; what reaches the driver has the size of the
covariance matrix, whatever the number of vectors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 64                # steps per unit of an embedding entry
OFFSET = 1_000_000        # keeps the whole numbers positive
BLOCK = 1 << 20           # entries worked on together
LIMIT = 1 << 62

SUMS = "row int, col int, total decimal(38,0)"
WHITENED = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector and all of its entries are there and finite.

    Vectors must have one length to share a covariance: the commonest (of
    equally common ones the longest); rows of other lengths are left out.
    """
    entry = "x is not null and not isnan(x) and abs(x) < double('Infinity')"
    rows = vectors.where(f"size(`{column}`) > 0 and forall(`{column}`, x -> {entry})")
    width = (rows.groupBy(F.size(column).alias("width")).count()
             .orderBy(F.desc("count"), F.desc("width")).select("width").first())
    return rows.where(F.size(column) == (width[0] if width else 0))


def blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows and their vectors as whole numbers, some at a time."""
    for batch in batches:
        rows = batch.num_rows
        if not rows:
            continue
        step = max(1, BLOCK * rows // max(1, len(batch.column(column).flatten())))
        for first in range(0, rows, step):
            part = batch.slice(first, step)
            entries = part.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            whole = np.floor(SCALE * entries.reshape(part.num_rows, -1))
            if len(whole) and np.abs(whole).max() >= LIMIT:
                raise OverflowError("an embedding entry is too large for whole numbers of 64 bits")
            yield part, whole.astype(np.int64) + OFFSET


def exactly(values: np.ndarray, terms: int) -> np.ndarray:
    """``values``, as Python integers if the squares of so many would not fit 64 bits."""
    largest = int(np.abs(values).max(initial=0))
    return values if 4 * largest * largest * terms < LIMIT else values.astype(object)


def summed(rows: DataFrame, add_up) -> dict[tuple[int, int], int]:
    """Totals over all tasks of what ``add_up`` finds in the batches of each."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = add_up(batches)
        keys = list(found)
        yield pa.record_batch([
            pa.array([row for row, _ in keys], pa.int32()), pa.array([col for _, col in keys], pa.int32()),
            pa.array([Decimal(int(found[key])) for key in keys], pa.decimal128(38, 0))], ["row", "col", "total"])

    totals = rows.mapInArrow(totals, SUMS).groupBy("row", "col").agg(F.sum("total").alias("total"))
    return {(row, col): int(total) for row, col, total in totals.collect()}


def covariance(rows: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sums by dimension, and the covariance matrix."""
    def plain_sums(batches):
        found = {}
        for part, whole in blocks(batches, column):
            found[-1, -1] = found.get((-1, -1), 0) + part.num_rows
            for dim, total in enumerate(exactly(whole, len(whole)).sum(axis=0)):
                found[dim, dim] = found.get((dim, dim), 0) + int(total)
        return found

    sums = summed(rows, plain_sums)
    n = sums.pop((-1, -1), 0)
    if not n:
        return 0, np.zeros(0, object), np.zeros((0, 0))
    width = len(sums)
    totals = np.array([sums[dim, dim] for dim in range(width)], object)
    middle = (totals // n).astype(np.int64)

    def pair_squares(batches):
        squares = np.zeros((width, width), object)
        for _, whole in blocks(batches, column):
            near = exactly(whole - middle, len(whole))
            for dim in range(width):
                pair = near[:, dim:] + near[:, dim:dim + 1]
                squares[dim, dim:] += (pair * pair).sum(axis=0)
        return {(a, b): squares[a, b] for a in range(width) for b in range(a, width)}

    squares = summed(rows, pair_squares)
    # values were centred at whole numbers; what the mean lies beside them comes off here
    beside = totals - n * middle.astype(object)
    pairs = np.zeros((width, width), object)
    for (a, b), total in squares.items():
        pairs[a, b] = pairs[b, a] = n * total - (beside[a] + beside[b]) ** 2
    single = pairs.diagonal() // 4  # a dimension added to itself has four times its variance
    return n, totals, ((pairs - single[:, None] - single[None, :]) / (2 * n * n)).astype(np.float64)


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 32) -> DataFrame:
    """All columns but the vector, and one row per vector and component:

    ``component`` from 1 by falling variance, ``n`` vectors in the fit,
    ``deviation`` the vector's exact squared distance from the mean, in units
    of 1/n, ``whitened`` its value on the component, ``explained`` the
    component's share of all variance, ``identity_error`` how far the whitened
    values' covariance is from the identity matrix at most.

    Null vectors and those with null, infinite or NaN entries give no rows.
    Repeated rows count and return each.  Directions without variance cannot
    be whitened and are no components, so a table of equal vectors, like an
    empty one, gives no rows.  Columns of ``vectors`` named like a result are
    replaced by it.
    """
    results = [field.split()[0] for field in WHITENED.split(", ")]
    rows = usable(vectors, column)
    kept = [name for name in vectors.columns if name != column and name not in results]
    rows = rows.select(*[F.col(f"`{name}`") for name in kept], F.col(f"`{column}`"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != column] + [WHITENED])
    n, totals, matrix = covariance(rows, column)
    width = len(totals)
    if not n:
        return rows.sparkSession.createDataFrame([], schema)
    variances, axes = np.linalg.eigh(matrix)
    order = np.argsort(-variances, kind="stable")
    order = order[variances[order] > variances.max() * width * np.finfo(float).eps][:components]
    explained = variances[order] / np.trace(matrix)
    project = axes[:, order] / np.sqrt(variances[order])
    middle = (totals // n).astype(np.int64)
    beside = (totals - n * middle.astype(object))
    fraction = (beside / n).astype(np.float64)
    count = len(order)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((count, count))
        for _, whole in blocks(batches, column):
            values = (whole - middle - fraction) @ project
            found += values.T @ values
        row, col = np.indices(found.shape)
        yield pa.record_batch([row.ravel(), col.ravel(), found.ravel()], ["row", "col", "total"])

    found = rows.mapInArrow(products, "row bigint, col bigint, total double").groupBy("row", "col").agg(F.sum("total"))
    error = max((abs(total / n - (row == col)) for row, col, total in found.collect()), default=0.0)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, whole in blocks(batches, column):
            near = whole - middle
            values = (near - fraction) @ project
            largest = int(np.abs(near).max(initial=0)) + 1
            far = n * (near if 2 * (largest * n) ** 2 * width < LIMIT else near.astype(object)) - beside
            if 2 * (largest * n) ** 2 * width < LIMIT:
                far = far.astype(np.int64)
            deviation = (far * far).sum(axis=1)
            repeated = np.repeat(np.arange(part.num_rows), count)
            columns = [part.column(name).take(pa.array(repeated)) for name in kept]
            size = len(repeated)
            yield pa.record_batch(
                [*columns, pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), part.num_rows)),
                 pa.array(np.full(size, n, np.int64)), pa.array(deviation[repeated].tolist(), pa.int64()),
                 pa.array(values.ravel()), pa.array(np.tile(explained, part.num_rows)),
                 pa.array(np.full(size, error))], [*kept, *results])

    return rows.mapInArrow(whitened, schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
