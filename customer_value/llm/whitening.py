"""Whitening of embeddings by shifted CholeskyQR.

The centred rows ``X`` are made orthonormal without a decomposition of their
covariance, whose rounding errors would grow with the square of the condition
number.  Each pass over the rows sums the Gram matrix of ``X R^-1``; its
Cholesky factor, a triangular matrix as small as the vectors are long, is
multiplied onto ``R``.  The first pass adds a small shift, so that it doesn't
fail where the rows are close to singular.  Then ``X = QR`` with ``Q``
orthonormal, and the singular values of ``R`` are those of ``X``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from customer_value.llm.tables import keep

#: Vectors are read on a grid of whole numbers: ``floor(STEPS * entry) + ORIGIN``.
STEPS = 64
ORIGIN = 1_000_000

#: Entries beyond this don't fit the grid; a vector with one is left out.
LARGEST = 2.0**40

#: The first pass's shift, and the least variance of a direction that counts as
#: varying, as shares of the total variance and of the largest one.
SHIFT = 1e-9
VARYING = 1e-12

#: Gram passes end when the largest entry of ``Q'Q - I`` is below this.
ORTHOGONAL = 1e-13
MOST_PASSES = 6

CELLS = "cell int, value double"


@dataclass(frozen=True)
class Whitening:
    """What turns a grid vector ``x`` into its whitened components.

    ``sums`` are the exact sums of all ``n`` grid vectors, ``variances`` the
    components' variances in falling order, ``axes`` their unit vectors as
    columns, ``total`` the variance of all dimensions together.  A direction
    in which no vector differs isn't a component.
    """

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total: float


def grid_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, x)`` with whole-number vectors, without those that aren't usable.

    A vector is left out if it is null or empty or holds an entry that is
    null, not finite or beyond the grid.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = (F.size(vector) > 0) & F.forall(
        vector, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False))
    )
    return embeddings.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).alias("vec_id"),
        F.transform(vector, lambda c: F.floor(c * STEPS) + ORIGIN).alias("x"),
    )


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """The grid vectors of each batch as a matrix of whole numbers."""
    for batch in batches:
        if batch.num_rows:
            yield batch.column("x").flatten().to_numpy().reshape(-1, width)


def _sums(width: int):
    """A task's sum of each dimension, less the grid's origin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, object)
        for block in _blocks(batches, width):
            total += (block - ORIGIN).sum(axis=0).astype(object)
        values = pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), values], names=["cell", "value"])

    return run


def _centred(x: np.ndarray, n: int, sums: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """``x`` less the whole part of each mean, exactly, and what is left of the means."""
    whole = np.array([s // n for s in sums], np.int64)
    return x - whole, np.array([s % n for s in sums], np.int64)


def _gram(n: int, sums: tuple[int, ...], inverse: np.ndarray):
    """A task's Gram matrix of the centred rows times ``inverse``, cell by cell."""
    width = inverse.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for block in _blocks(batches, len(sums)):
            offset, rest = _centred(block, n, sums)
            rows = (offset - rest / n) @ inverse
            total += rows.T @ rows
        upper = np.flatnonzero(np.triu(np.ones((width, width), bool)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(upper, pa.int32()), pa.array(total.ravel()[upper])], names=["cell", "value"]
        )

    return run


def _gathered(vectors: DataFrame, task: Callable, schema: str, size: int) -> list:
    """The tasks' cells added up by a shuffle; only ``size`` numbers reach the driver."""
    found = vectors.select("x").mapInArrow(task, schema).groupBy("cell").agg(F.sum("value")).collect()
    values = [0] * size
    for cell, value in found:
        values[cell] = value
    return values


def _sum_of_grams(vectors: DataFrame, n: int, sums: tuple[int, ...], inverse: np.ndarray) -> np.ndarray:
    width = inverse.shape[1]
    upper = np.array(_gathered(vectors, _gram(n, sums, inverse), CELLS, width**2), float).reshape(width, width)
    return upper + np.triu(upper, 1).T


def _varying(gram: np.ndarray) -> np.ndarray:
    """Columns that span the directions in which the rows differ."""
    variances, directions = np.linalg.eigh(gram)
    varying = variances > VARYING * max(variances[-1], 0)
    return np.eye(len(gram)) if varying.all() else directions[:, varying]


def fit(vectors: DataFrame) -> Whitening | None:
    """Learn the components of all grid vectors; None if there are none.

    Raises ValueError if the vectors have different lengths.
    """
    n, width, longest = vectors.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if not n:
        return None
    if width != longest:
        raise ValueError(f"vectors have different lengths, from {width} to {longest}")
    offsets = _gathered(vectors, _sums(width), "cell int, value decimal(38,0)", width)
    sums = tuple(int(s) + n * ORIGIN for s in offsets)
    gram = _sum_of_grams(vectors, n, sums, np.eye(width))
    total = np.trace(gram)
    basis = _varying(gram)
    gram = basis.T @ gram @ basis
    shift = SHIFT * total
    identity = triangle = np.eye(basis.shape[1])
    for _ in range(MOST_PASSES if len(identity) else 0):
        triangle = np.linalg.cholesky(gram + shift * identity).T @ triangle
        shift = 0.0
        gram = _sum_of_grams(vectors, n, sums, basis @ np.linalg.inv(triangle))
        if np.abs(gram - identity).max() < ORTHOGONAL:
            break
    _, sizes, directions = np.linalg.svd(triangle)
    return Whitening(n, sums, basis @ directions.T, sizes**2 / n, total / n)


def identity_error(vectors: DataFrame, model: Whitening, components: int) -> float:
    """The largest entry of the whitened vectors' covariance less the identity."""
    scaled = (model.axes / np.sqrt(model.variances))[:, :components]
    covariance = _sum_of_grams(vectors, model.n, model.sums, scaled) / model.n
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _deviations(offset: np.ndarray, rest: np.ndarray, n: int) -> pa.Array:
    """Each vector's exact sum of ``(n x - sums)^2``; null where a long can't hold it."""
    roughly = ((float(n) * offset - rest) ** 2).sum(axis=1)
    exact = ((n * offset - rest) ** 2).sum(axis=1)
    return pa.array(exact, mask=roughly >= 2.0**63 * (1 - 1e-9))


def _whitened(model: Whitening, components: int):
    """One row per vector and component."""
    scaled = (model.axes / np.sqrt(model.variances))[:, :components]
    width = scaled.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks([batch], len(model.sums)):
                offset, rest = _centred(block, model.n, model.sums)
                rows = pa.array(np.repeat(np.arange(len(block)), width))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id").cast(pa.int64()).take(rows),
                        pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(block))),
                        _deviations(offset, rest, model.n).take(rows),
                        pa.array(((offset - rest / model.n) @ scaled).ravel()),
                    ],
                    names=["vec_id", "component", "deviation", "whitened"],
                )

    return run


def whiten(
    embeddings: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per usable vector and component, the strongest ``components`` at most.

    Returns ``vec_id, component, n, deviation, whitened, explained,
    identity_error``.  ``n`` counts the vectors that the components were
    learnt from: all usable ones, repeated rows included.  ``deviation`` is a
    vector's exact squared distance from the mean times ``n`` squared, null if
    it exceeds a long.  ``explained`` is a component's share of the variance.
    ``identity_error`` tells how far the whitened values' covariance is from
    the identity.  Vectors that don't differ have no components, and an empty
    table has no rows.
    """
    vectors = keep(grid_vectors(embeddings, id_col, vector_col))
    schema = "vec_id long, component int, deviation long, whitened double"
    model = fit(vectors)
    if model is None or not len(model.variances):
        rows = vectors.sparkSession.createDataFrame([], schema)
        n, explained, error = 0, [0.0], 0.0
    else:
        rows = vectors.mapInArrow(_whitened(model, components), schema)
        n, explained = model.n, (model.variances / model.total)[:components].tolist()
        error = identity_error(vectors, model, components)
    shares = F.array(*[F.lit(share) for share in explained])
    return rows.select(
        "vec_id",
        "component",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(shares, F.col("component")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
