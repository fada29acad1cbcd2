"""Whitening of embeddings by shifted CholeskyQR (Fukaya, Kannan, Nakatsukasa, Yamamoto and Yanagisawa, 2020).

Forming the covariance matrix squares the condition number, losing precision in the low-variance directions that
whitening amplifies most. The centred rows A are therefore factored as QR instead. Each pass solves the rows against the
triangular factors found so far and accumulates their Gram matrix, whose Cholesky factor becomes the next factor. The
first Gram matrix is shifted so that it can be factored even when ill-conditioned. Once Q is orthonormal, the product R
of the factors has the singular values and right singular vectors of A. Q is never materialized, and tasks only emit
width x width matrices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, fields
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.arrays import to_list_array
from txnrisk.functions.values import quote_identifier
from txnrisk.llm.words import concat_ranges
from txnrisk.sources import files

EMBEDDING = "embedding"

# Each shifted pass reduces the condition number by a factor of about 1e6, so this is enough for double precision.
MAX_PASSES = 4
# Each task emits half a square matrix regardless of row count, so coalesce partitions to this many rows per dimension.
TASK_ROWS_PER_DIMENSION = 64

_EPSILON = np.finfo(np.float64).eps
# Gram matrix condition number thresholds: skip the shift below the first, and stop iterating below the second.
_SAFE_CONDITION, _FINAL_CONDITION = 1e10, 4.0


def is_valid_vector(vector: str = EMBEDDING) -> Column:
    """Return whether the vector is non-null and contains no null, NaN or infinite values."""
    is_finite = F.forall(
        quote_identifier(vector), lambda x: F.abs(x.cast("double")) < math.inf
    )
    return F.coalesce(is_finite, F.lit(False))


@dataclass(frozen=True, eq=False)
class Whitening:
    """PCA whitening model fitted on `n_rows` vectors.

    `components` holds one unit-norm principal component per row, sorted by descending `variances` (with divisor n).
    Each component's largest-magnitude entry is positive. Zero-variance directions cannot be whitened and are dropped,
    so fewer than two distinct vectors yield no components. The mean is `origin + offset`: one input vector plus the
    mean difference from it. Storing them separately preserves precision when the vectors are far from zero.
    """

    n_rows: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, vector: str = EMBEDDING) -> Whitening:
        """Fit on all valid vectors, including duplicates. Shorter vectors are zero-padded.

        The column is scanned four to six times, so pass a materialized table. Each task holds one batch and a few
        square matrices in memory.
        """
        valid_df = _select_valid_vectors(df, vector)
        n_rows, width, min_vector = valid_df.agg(
            F.count("*"), F.max(F.size("vector")), F.min("vector")
        ).first()
        if not width:
            return cls(n_rows, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0))
        valid_df = _coalesce_for_gram(valid_df, n_rows, width)
        origin = np.pad(np.array(min_vector, np.float64), (0, width - len(min_vector)))
        offset = (
            _total(valid_df, width, lambda matrix: (matrix - origin).sum(0)) / n_rows
        )

        factors: list[np.ndarray] = []
        for pass_idx in range(MAX_PASSES):
            gram = _compute_gram_matrix(
                valid_df,
                width,
                lambda matrix: reduce(
                    solve_triangular, factors, matrix - origin - offset
                ),
            )
            min_eigenvalue, max_eigenvalue = np.linalg.eigvalsh(gram)[[0, -1]]
            if pass_idx and max_eigenvalue < _SAFE_CONDITION * min_eigenvalue:
                factors.append(np.linalg.cholesky(gram, upper=True))
            elif max_eigenvalue > 0 and pass_idx + 1 < MAX_PASSES:
                shift = 11 * (math.sqrt(n_rows) + width + 1) * _EPSILON * gram.trace()
                factors.append(
                    np.linalg.cholesky(gram + shift * np.eye(width), upper=True)
                )
            else:
                factors.append(_semidefinite_factor(gram))
            if max_eigenvalue == 0 or (
                pass_idx and max_eigenvalue < _FINAL_CONDITION * min_eigenvalue
            ):
                break
        singular_values, components = _compute_principal_axes(factors, n_rows)
        return cls(n_rows, origin, offset, components, singular_values**2 / n_rows)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        saved = files.read_json(spark, path)
        origin, offset, components, variances = (
            np.array(saved[field.name], np.float64) for field in fields(cls)[1:]
        )
        return cls(
            saved["n_rows"],
            origin,
            offset,
            components.reshape(len(variances), len(origin)),
            variances,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(
            spark,
            path,
            {name: np.asarray(value).tolist() for name, value in vars(self).items()},
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.variances.sum()

    def transform(
        self, df: DataFrame, n_components: int | None = None, vector: str = EMBEDDING
    ) -> DataFrame:
        """Add or replace `whitened`: the projection onto the first `n_components` (default all), at unit variance.

        All rows are preserved, and invalid vectors yield null. A vector longer than the fitted width fails the job.
        """
        project = self._projection(n_components)
        width = len(self.origin)

        @F.arrow_udf("array<double>")
        def whiten(values: pa.Array) -> pa.Array:
            return to_list_array(project(_to_padded_matrix(values, width)))

        valid_vector = F.when(
            is_valid_vector(vector),
            F.col(quote_identifier(vector)).cast("array<double>"),
        )
        return df.withColumn(
            "whitened", F.when(is_valid_vector(vector), whiten(valid_vector))
        )

    def identity_error(
        self, df: DataFrame, n_components: int | None = None, vector: str = EMBEDDING
    ) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity, or 0 if empty.

        This measures rounding error on the training vectors and embedding drift on new ones.
        """
        project = self._projection(n_components)
        valid_df = _select_valid_vectors(df, vector)
        moments = _compute_gram_matrix(
            valid_df,
            len(self.origin),
            lambda matrix: np.c_[np.ones(len(matrix)), project(matrix)],
        )
        if len(moments) < 2:
            return 0.0
        means = moments[0, 1:] / moments[0, 0]
        second_moments = moments[1:, 1:] / moments[0, 0]
        return float(
            np.abs(second_moments - np.outer(means, means) - np.eye(len(means))).max()
        )

    def _projection(
        self, n_components: int | None
    ) -> Callable[[np.ndarray], np.ndarray]:
        origin, offset = self.origin, self.offset
        whitening_matrix = (self.components.T / np.sqrt(self.variances))[
            :, :n_components
        ].copy()
        return lambda matrix: (matrix - origin - offset) @ whitening_matrix


def solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve X @ upper = rows by recursive block forward substitution, so most of the work is matrix multiplication."""
    if len(upper) == 1:
        return rows / upper
    half = len(upper) // 2
    left = solve_triangular(rows[:, :half], upper[:half, :half])
    return np.hstack(
        [
            left,
            solve_triangular(
                rows[:, half:] - left @ upper[:half, half:], upper[half:, half:]
            ),
        ]
    )


def _semidefinite_factor(gram: np.ndarray) -> np.ndarray:
    """Return a triangular factor of a Gram matrix that remains singular because the input is rank-deficient."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return np.linalg.qr(
        np.sqrt(eigenvalues.clip(0))[:, None] * eigenvectors.T, mode="r"
    )


def _compute_principal_axes(
    factors: Sequence[np.ndarray], n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the numerically nonzero singular values of the factors' product and their right singular vectors."""
    _, singular_values, axes = np.linalg.svd(
        reduce(lambda product, factor: factor @ product, factors)
    )
    is_nonzero = singular_values > singular_values[0] * _EPSILON * (
        len(singular_values) + math.sqrt(n_rows)
    )
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(1)])
    return singular_values[is_nonzero], (axes * signs[:, None])[is_nonzero]


def _select_valid_vectors(df: DataFrame, vector: str) -> DataFrame:
    return df.filter(is_valid_vector(vector)).select(
        F.col(quote_identifier(vector)).cast("array<double>").alias("vector")
    )


def _coalesce_for_gram(rows: DataFrame, n_rows: int, width: int) -> DataFrame:
    """Coalesce partitions so each Gram matrix is small relative to its input, without shuffling or idling cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(parallelism, n_rows // (TASK_ROWS_PER_DIMENSION * width)))


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    if lengths.max(initial=0) > width:
        raise ValueError(
            f"a vector has {lengths.max()} entries, but the whitening was fitted to {width}"
        )
    values = vectors.flatten().to_numpy()
    if len(values) == len(vectors) * width:
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width))
    matrix.ravel()[concat_ranges(np.arange(len(vectors)) * width, lengths)] = values
    return matrix


def _compute_gram_matrix(
    rows: DataFrame, width: int, transform_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the Gram matrix of all rows after applying `transform_fn`. Only the upper triangle is shuffled."""

    def compute_batch_gram(matrix: np.ndarray) -> np.ndarray:
        transformed = transform_fn(matrix)
        return (transformed.T @ transformed)[_upper_triangle_mask(transformed.shape[1])]

    upper_entries = _total(rows, width, compute_batch_gram)
    size = math.isqrt(2 * len(upper_entries))
    gram = np.zeros((size, size))
    gram[_upper_triangle_mask(size)] = upper_entries
    return gram + np.triu(gram, 1).T


def _upper_triangle_mask(size: int) -> np.ndarray:
    return ~np.tri(size, k=-1, dtype=bool)


def _total(
    rows: DataFrame, width: int, summary: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the flattened `summary` of every batch, first within each partition and then element-wise in a shuffle."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            summary(_to_padded_matrix(batch["vector"], width)) for batch in batches
        )
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"cells": to_list_array(total.reshape(1, -1))})

    partials_df = rows.mapInArrow(sum_partition, "cells array<double>").select(
        F.posexplode("cells").alias("no", "value")
    )
    return (
        partials_df.groupBy("no")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("no")["value"]
        .to_numpy()
    )
