"""Whiten vectors of whole numbers: uncorrelated components of unit variance, largest variance first.

The directions come from the singular vectors of the centred distinct vectors, never from a product of
the data with itself, which would lose half the digits.  Each task reduces its rows to one triangle by
QR, block after block; triangles are stacked and reduced the same way until one is left.

Vectors that are null, hold a null or differ in length from most take no part.  Equal vectors count once
in the fit.  Directions without variance are left out, so equal vectors alone, or none, give no components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesolens.llm.fixed_point import matrix, of_common_length
from pesolens.llm.singular import right_singular
from pesolens.llm.storage import written

# Tasks that share the second reduction; the driver stacks their triangles.
MERGES = 16
BLOCK_ROWS = 4096


@dataclass
class Whitening:
    """What the distinct vectors teach: their number, sums, and directions with variances."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    total_variance: float
    directions: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``count * x - sums`` in whole numbers: ``count`` times the distance from the mean."""
        return vectors * self.count - self.sums

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) / self.count @ (self.directions / np.sqrt(self.variances))


def _blocks(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            yield matrix(batch.column(0).slice(at, BLOCK_ROWS), length)


def _sums(vectors: DataFrame, length: int) -> np.ndarray:
    """The exact sum of each component."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, np.int64)
        for block in _blocks(batches, length):
            total += block.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), pa.array(total)], ["component", "total"])

    parts = vectors.mapInArrow(add, "component long, total long").groupBy("component").agg(F.sum("total").alias("total"))
    return np.array([r.total for r in parts.orderBy("component").collect()], np.int64)


def _triangle(blocks: Iterable[np.ndarray], length: int) -> np.ndarray:
    triangle = np.zeros((0, length))
    for block in blocks:
        triangle = np.linalg.qr(np.vstack([triangle, block]), mode="r")
    return triangle


def _reduced(vectors: DataFrame, length: int, centre: tuple[int, np.ndarray]) -> np.ndarray:
    """The triangle of all centred vectors."""
    count, sums = centre

    def rows_of(triangle: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(triangle), pa.list_(pa.float64()))], ["row"])

    def first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield rows_of(_triangle(((b * count - sums) / count for b in _blocks(batches, length)), length))

    def again(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stacked = (b.column(0).flatten().to_numpy().reshape(-1, length) for b in batches)
        yield rows_of(_triangle(stacked, length))

    triangles = vectors.mapInArrow(first, "row array<double>").repartition(MERGES).mapInArrow(again, "row array<double>")
    return _triangle([np.array([r.row for r in triangles.collect()]).reshape(-1, length)], length)


def fit(vectors: DataFrame, vector_col: str, components: int = 16) -> tuple[Whitening, DataFrame]:
    """Learn the whitening of up to ``components`` directions; also returns the distinct vectors it is fitted on."""
    known, length = of_common_length(vectors.filter(F.forall(vector_col, lambda x: x.isNotNull())), vector_col)
    distinct = written(known.select(F.col(vector_col).alias("vector")).distinct(), "distinct-vectors")
    count = distinct.count()
    if not count or not length:
        return Whitening(0, np.zeros(length, np.int64), np.zeros(0), 0.0, np.zeros((length, 0))), distinct
    sums = _sums(distinct, length)
    triangle = _reduced(distinct, length, (count, sums))
    squares, directions = right_singular(triangle, components)
    return Whitening(count, sums, squares / count, float((triangle**2).sum()) / count, directions), distinct


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``distinct`` vectors is from the identity, at most."""
    length, k = model.directions.shape

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for block in _blocks(batches, length):
            white = model.apply(block)
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total.ravel())], ["cell", "total"])

    if not k:
        return 0.0
    cells = distinct.mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    covariance = np.array([r.total for r in cells.orderBy("cell").collect()]).reshape(k, k) / model.count
    return float(np.abs(covariance - np.eye(k)).max())


def whiten(vectors: DataFrame, vector_col: str, model: Whitening) -> DataFrame:
    """Rows that take part, with ``whitened`` (an array, first component first) and ``deviation``.

    ``deviation`` is the squared distance from the mean times ``count`` squared, a whole number.  A row
    for which it passes 64 bits is an error.
    """
    length = len(model.sums)
    taking_part = (F.size(vector_col) == length) & F.forall(vector_col, lambda x: x.isNotNull())
    rows = vectors.filter(taking_part if len(model.variances) else F.lit(False))
    rows = rows.select(F.col(vector_col).alias("vector"), F.struct(*vectors.columns).alias("row"))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                block = matrix(part.column(0), length)
                away = model.centred(block)
                if float(np.abs(away).max(initial=0)) ** 2 * length >= 2.0**63:
                    away = away.astype(object)
                white = pa.array(list(model.apply(block)), pa.list_(pa.float64()))
                deviation = pa.array((away * away).sum(axis=1).tolist(), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(1), white, deviation], ["row", "whitened", "deviation"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(apply, f"row {kind}, whitened array<double>, deviation long").select(
        *[F.col("row")[c].alias(c) for c in vectors.columns if c not in ("whitened", "deviation")], "whitened", "deviation"
    )
