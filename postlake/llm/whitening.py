"""Whitening of embeddings: uncorrelated components of variance one.

Entries are rounded to whole numbers, so that the scatter matrix is exact and
does not depend on the order of rows. Tasks sum up products of all pairs of
dimensions bit by bit: the k-th bits of a dimension's values, one row after the
other, are packed into words. The ones in the AND of two such planes, times the
powers of two that their bits stand for, add up to the sum of products. Means
are taken off in whole numbers too, before the matrix is divided and decomposed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.batches import map_batches

#: Steps in one unit of an embedding, and what is added so that usual values are positive.
STEPS = 64
SHIFT = 1_000_000
#: Larger numbers of steps count as this many, so that all sums have at most 38 digits.
MOST_STEPS = 1 << 40
COMPONENTS = 32


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    steps = np.clip(np.floor(STEPS * values), -MOST_STEPS, MOST_STEPS)
    return steps.astype(np.int64).reshape(len(vectors), -1) + SHIFT


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, as Python numbers."""
    rows, size = values.shape
    low = values.min(axis=0)
    shifted = (values - low).T
    bits = max(1, int(shifted.max()).bit_length())
    planes = ((shifted >> np.arange(bits)[:, None, None]) & 1).astype(np.uint8).reshape(bits * size, rows)
    packed = np.packbits(np.pad(planes, ((0, 0), (0, -rows % 64))), axis=1)
    words = np.ascontiguousarray(packed).view(np.uint64)
    ones = np.stack([np.bitwise_count(words & plane).sum(axis=1, dtype=np.int64) for plane in words])
    kind = np.int64 if 2 * bits + rows.bit_length() < 63 else object
    powers = np.array([1 << k for k in range(2 * bits)], dtype=kind)
    ones = ones.reshape(bits, size, bits, size).astype(kind)
    products = sum(ones[a, :, b, :] * powers[a + b] for a in range(bits) for b in range(bits)).astype(object)
    low, sums = low.astype(object), shifted.sum(axis=1).astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def scatter(vectors: DataFrame) -> DataFrame:
    """Exact sums over all vectors of each length (``size``): products of
    dimensions ``a`` <= ``b``, sums of a dimension (``b`` = -1) and the number
    of vectors (both -1). One set of rows per task is summed up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            lengths = batch.column(1).to_numpy()
            for size in np.unique(lengths).tolist():
                values = whole_numbers(batch.column(0).filter(pa.array(lengths == size)))
                found = len(values), values.sum(axis=0).astype(object), cross_products(values)
                sums[size] = [a + b for a, b in zip(sums[size], found)] if size in sums else list(found)
        for size, (count, totals, products) in sums.items():
            a, b = np.triu_indices(size)
            every = np.arange(size)
            columns = np.full(len(a) + size + 1, size), np.concatenate([a, every, [-1]]), np.concatenate([b, every * 0 - 1, [-1]])
            values = pa.array([*products[a, b], *totals, count], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int32()) for c in columns], values], names=["size", "a", "b", "value"])

    parts = map_batches(vectors.select("vector", F.size("vector")), run, "size int, a int, b int, value decimal(38,0)")
    return parts.groupBy("size", "a", "b").agg(F.sum("value").alias("value"))


@dataclass
class Fit:
    """Means and components of all vectors of one length."""

    count: int
    sums: np.ndarray
    #: A column per component, by falling variance; without variance, of nan.
    components: np.ndarray
    explained: np.ndarray
    identity_error: float | None


def decompose(count: int, sums: np.ndarray, products: np.ndarray, components: int) -> Fit:
    """``sums`` and ``products`` are Python numbers: only the finished
    covariances are rounded."""
    covariance = ((count * products - np.outer(sums, sums)) / (count * count)).astype(np.float64)
    variances, vectors = np.linalg.eigh(covariance)
    variances, vectors = variances[::-1][:components], vectors[:, ::-1][:, :components]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])
    total = np.trace(covariance)
    real = variances > max(total, 1e-300) * len(sums) * np.finfo(float).eps
    scaled = vectors / np.sqrt(np.where(real, variances, np.nan))
    known = scaled[:, real]
    error = float(np.abs(known.T @ covariance @ known - np.eye(known.shape[1])).max()) if real.any() else None
    return Fit(count, sums, scaled, np.where(real, variances, 0) / total if total else np.full(len(variances), np.nan), error)


def fit(vectors: DataFrame, components: int) -> dict[int, Fit]:
    """Fits by length. The driver gets one number per pair of dimensions."""
    rows = scatter(vectors).toArrow().to_pydict()
    found: dict[int, dict] = {}
    for size, a, b, value in zip(*(rows[name] for name in ("size", "a", "b", "value"))):
        found.setdefault(size, {})[a, b] = int(value)
    fits = {}
    for size, values in found.items():
        products = np.array([[values[min(a, b), max(a, b)] for b in range(size)] for a in range(size)], dtype=object)
        sums = np.array([values[a, -1] for a in range(size)], dtype=object)
        fits[size] = decompose(values[-1, -1], sums, products, components)
    return fits


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The first ``components`` whitened components of every vector.

    Vectors that are null, empty or hold null or non-finite entries are left
    out. With x, the entries in steps of 1/64, and S, their sums over all ``n``
    vectors, there is a row for each vector and component (from 1, by falling
    variance): ``key``, ``component``, ``n``, ``deviation`` (the exact sum of
    (n x - S)^2 over the vector's dimensions; null beyond 38 digits),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``, how far the covariances of the whitened components are
    from the identity matrix at most. A component without variance is null in
    ``whitened``. A repeated row counts as a vector of its own. Vectors of
    different lengths are whitened apart. Other columns are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where((F.size(vector) > 0) & finite).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    fits = fit(usable, components)

    def rows_of(keys: pa.Array, values: np.ndarray, own: Fit) -> pa.RecordBatch:
        (count, size), times = values.shape, own.components.shape[1]
        # Numbers of 64 bits where they are long enough.
        largest = own.count * (int(np.abs(values).max()) + 1) * 2
        kind = np.int64 if largest < 1 << 62 else object
        centred = values.astype(kind) * own.count - own.sums.astype(kind)
        squared = centred if int(np.abs(centred).max()) ** 2 * size < 1 << 62 else centred.astype(object)
        deviation = (squared * squared).sum(axis=1).tolist()
        whitened = (centred / own.count).astype(np.float64) @ own.components
        every = np.repeat(np.arange(count), times)
        exact = pa.array([d if d < 10**38 else None for d in deviation], pa.decimal128(38, 0))
        columns = [
            keys.take(pa.array(every)), pa.array(np.tile(np.arange(1, times + 1, dtype=np.int32), count)),
            pa.array(np.full(count * times, own.count, np.int64)), exact.take(pa.array(every)),
            pa.array(whitened.ravel(), from_pandas=True), pa.array(np.tile(own.explained, count), from_pandas=True),
            pa.array([own.identity_error] * (count * times), pa.float64()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=names)

    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).to_numpy()
            for size in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == size))
                yield rows_of(own.column(0), whole_numbers(own.column(1)), fits[size])

    kind = vectors.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    return map_batches(usable.select("key", "vector", F.size("vector")), run, schema)
