"""Whiten vectors: centre them, turn them to their principal components and scale each to variance one.

The rows A (centred) are factored as Q R without ever moving them, by shifted
Cholesky QR: each task adds up the products of its rows (their Gram matrix),
the driver factors the sum, and the next pass sees the rows through a solve
with the triangular factors found so far. Two or three passes make Q orthogonal
to rounding error, however unlike the columns are, which a single covariance
matrix can't promise. The singular vectors of the small factor R are the
components, its singular values their spread.

Vectors are held as whole numbers on a grid, so that their sums, and with them
the centring, are exact. Only sums over all rows reach the driver: their size
depends on the number of dimensions alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 32
GRID = 64
"""Grid steps per unit of a vector's entries."""
OFFSET = 1_000_000
"""Added to every grid number."""
LARGEST = 2.0**40
"""Vectors with an entry beyond it can't be held on the grid and are left out, as those that aren't finite."""
BLOCK_ROWS = 4096

_EPSILON = np.finfo(float).eps


def grid_vectors(vectors: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a usable vector (of that size, if given), and those vectors' grid numbers row by row.

    Without a size, all usable vectors must have the same.
    """
    vectors = vectors.cast(pa.large_list(pa.float64()))
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    flat = pc.fill_null(pc.list_flatten(vectors), np.nan).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    bad = np.concatenate([[0], np.cumsum(~(np.abs(flat) < LARGEST))])
    usable = (bad[ends] == bad[ends - lengths]) & (lengths > 0 if size is None else lengths == size)
    x = np.floor(GRID * flat[np.repeat(usable, lengths)]).astype(np.int64) + OFFSET
    return usable, x.reshape(int(usable.sum()), -1 if usable.any() else 0)


def _summed(vectors: DataFrame, add: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """Sum add(grid numbers) over all rows: one array per task, added up by place on the cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                _, x = grid_vectors(batch.column("vector").slice(at, BLOCK_ROWS), size)
                if len(x):
                    total = total + add(x)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "part"])

    rows = vectors.mapInArrow(run, f"place long, part {kind}").groupBy("place").agg(F.sum("part").alias("part")).toArrow()
    found = np.zeros(rows.num_rows, np.int64 if kind == "long" else float)
    found[rows.column("place").to_numpy()] = rows.column("part").to_numpy()
    return found


def _size(vectors: DataFrame) -> int:
    """The number of entries that most usable vectors have; 0 without any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
            for size in np.unique(lengths[lengths > 0]).astype(int).tolist():
                usable, _ = grid_vectors(batch.column("vector"), size)
                yield pa.RecordBatch.from_arrays([pa.array([size]), pa.array([int(usable.sum())])], ["size", "rows"])

    most = vectors.mapInArrow(run, "size long, rows long").groupBy("size").agg(F.sum("rows").alias("rows")).where("rows > 0").orderBy(F.desc("rows"), "size").first()
    return most["size"] if most else 0


def triangular_factor(gram: np.ndarray, rows: int, shift: bool) -> np.ndarray:
    """R with RᵀR equal to the Gram matrix, shifted on its diagonal if asked for.

    Without a shift, a matrix that isn't positive definite (some columns depend
    on others) gets a factor from its eigenvectors, which is not triangular but
    of the same product.
    """
    d = len(gram)
    if shift:
        return np.linalg.cholesky(gram + np.eye(d) * (11 * (rows * d + d * (d + 1)) * _EPSILON * np.trace(gram))).T
    try:
        return np.linalg.cholesky(gram).T
    except np.linalg.LinAlgError:
        values, basis = np.linalg.eigh(gram)
        return np.sqrt(np.maximum(values, 0))[:, None] * basis.T


def orthogonal_factor(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The small factor R of the centred rows, by shifted Cholesky QR in three passes.

    The rows of the first two passes are solved with invertible factors; only
    the last factor may be singular.
    """
    d = len(sums)
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        rows = ((n * x - sums) / n).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows @ rows.T

    for step in range(3):
        total = _summed(vectors, gram, d, "double").reshape(d, d)
        if not step and not total.any():
            return total
        factors.append(triangular_factor(total, n if step == 0 else 1, shift=step < 2))
    r = factors[0]
    for factor in factors[1:]:
        r = factor @ r
    return r


def whiten(table: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: key, component, n, deviation, whitened, explained, identity_error.

    n vectors were fitted; deviation is n squared times the vector's squared
    distance from their mean, in grid steps (decimal, exact). whitened is the
    vector's place on the component in standard deviations, explained the
    component's share of all variance. identity_error is the largest entry by
    which the covariance of all whitened vectors differs from the identity.

    Vectors that are null or empty, hold a null or non-finite entry or differ in
    size from most are left out. Directions without variance are no components,
    so equal vectors, a single one or an empty table give no rows. Repeated rows
    count as often as they come; other columns are dropped.
    """
    vectors = table.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    schema = f"`{key}` {vectors.schema['key'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    nothing = table.sparkSession.createDataFrame([], schema)
    values = vectors.select("vector")
    size = _size(values)
    if not size:
        return nothing
    counted = _summed(values, lambda x: np.append(x.sum(0), len(x)), size, "long")
    sums, n = counted[:-1], int(counted[-1])
    _, spread, turned = np.linalg.svd(orthogonal_factor(values, n, sums))
    variance = spread**2 / n
    kept = min(components, int((spread > spread[0] * size * _EPSILON * 8).sum()))
    if not kept:
        return nothing
    basis = turned[:kept].T * np.sqrt(n) / spread[:kept]

    def whitened(x: np.ndarray) -> np.ndarray:
        return ((n * x - sums) / n) @ basis

    def moments(x: np.ndarray) -> np.ndarray:
        rows = np.column_stack([whitened(x), np.ones(len(x))])
        return rows.T @ rows

    second = _summed(values, moments, size, "double").reshape(kept + 1, kept + 1) / n
    error = float(np.abs(second[:-1, :-1] - np.outer(second[-1, :-1], second[-1, :-1]) - np.eye(kept)).max())
    explained = variance[:kept] / variance.sum()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                usable, x = grid_vectors(part.column("vector"), size)
                if not len(x):
                    continue
                apart = n * x - sums
                if float(np.abs(apart).max()) ** 2 * size < 2.0**62:
                    deviation = (apart**2).sum(1).tolist()
                else:
                    deviation = [sum(v * v for v in row) for row in apart.tolist()]
                each = lambda column: column.take(pa.array(np.repeat(np.arange(len(x)), kept)))
                rows = len(x) * kept
                yield pa.RecordBatch.from_arrays(
                    [
                        each(part.column("key").filter(pa.array(usable))),
                        pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(rows, n)),
                        each(pa.array(deviation, pa.decimal128(38, 0))),
                        pa.array(whitened(x).ravel()),
                        pa.array(np.tile(explained, len(x))),
                        pa.array(np.full(rows, error)),
                    ],
                    [key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return vectors.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 32 strongest components; a deviation beyond 64 bits is null."""
    found = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))
