"""Compute the leading right singular vectors of a sparse matrix by block power iteration.

Each matrix row is a DataFrame row with the arrays ``columns`` and ``values``. Tasks multiply their
rows by a thin basis, so the full Gram matrix is never materialized.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Extra basis vectors, which make the requested ones converge much faster.
_OVERSAMPLING = 15
_MAX_ITERATIONS = 30
_CONVERGENCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Basis:
    """Orthonormal ``vectors``, each with one entry per index in the sorted ``columns``."""

    columns: np.ndarray
    vectors: np.ndarray

    def _cells(self, columns: pa.Array, values: pa.Array) -> tuple[np.ndarray, ...]:
        row_idx = np.repeat(np.arange(len(columns)), columns.value_lengths().to_numpy())
        col_idx = np.searchsorted(self.columns, columns.flatten().to_numpy())
        return row_idx, col_idx, values.flatten().to_numpy()

    def coordinates(self) -> Column:
        """Return the dot product of a matrix row with each basis vector."""

        def project(columns: pa.Array, values: pa.Array) -> pa.Array:
            row_idx, col_idx, data = self._cells(columns, values)
            dot_products = [
                np.bincount(row_idx, data * vector[col_idx], len(columns))
                for vector in self.vectors
            ]
            return pa.array(np.transpose(dot_products).tolist(), pa.list_(pa.float64()))

        return F.arrow_udf(project, "array<double>")("columns", "values")

    def stretched_by(self, matrix: DataFrame) -> np.ndarray:
        """Compute ``X.T @ X @ v`` for each basis vector ``v`` by adding up per-partition sums."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(self.vectors.shape)
            for batch in batches:
                row_idx, col_idx, data = self._cells(batch["columns"], batch["values"])
                for total, vector in zip(sums, self.vectors):
                    dot_products = np.bincount(row_idx, data * vector[col_idx])
                    total += np.bincount(
                        col_idx, data * dot_products[row_idx], len(total)
                    )
            yield pa.record_batch(
                [np.arange(sums.size), sums.ravel()], ["entry", "value"]
            )

        matrix = matrix.select("columns", "values")
        partial_sums = matrix.mapInArrow(sum_partition, "entry BIGINT, value DOUBLE")
        entries = (
            partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
        )
        return entries.sort_by("entry")["value"].to_numpy().reshape(self.vectors.shape)


def compute_top_singular_vectors(
    matrix: DataFrame, count: int
) -> tuple[Basis, np.ndarray]:
    """Return up to ``count`` leading right singular vectors and their squared singular values.

    The matrix must not be empty. A singular vector's sign is arbitrary, so it is normalized to make
    the entry with the largest magnitude positive.
    """
    distinct_columns = matrix.select(F.explode("columns")).distinct().toArrow()[0]
    columns = np.sort(distinct_columns.to_numpy())
    block_size = min(count + _OVERSAMPLING, len(columns))
    block = np.random.default_rng(0).standard_normal((block_size, len(columns)))
    top_eigenvalues = 0.0
    for _ in range(_MAX_ITERATIONS):
        basis = Basis(columns, np.linalg.qr(block.T).Q.T)
        prev_eigenvalues = top_eigenvalues
        block = basis.stretched_by(matrix)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.vectors @ block.T)
        top_eigenvalues = eigenvalues[::-1][:count].clip(0)
        if np.allclose(
            top_eigenvalues, prev_eigenvalues, rtol=_CONVERGENCE_TOLERANCE
        ) or block_size == len(columns):
            break
    vectors = eigenvectors.T[::-1][:count] @ basis.vectors
    signs = np.sign(
        np.take_along_axis(vectors, np.abs(vectors).argmax(axis=1)[:, None], axis=1)
    )
    return Basis(columns, vectors * signs), top_eigenvalues
