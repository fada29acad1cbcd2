"""Numeric feature selection that filters out sparse, constant and highly correlated columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.arrays import pack_matrix, unpack_matrix
from txnrisk.functions.values import quote_identifier
from txnrisk.operators.reshape import unpivot_as_double

SCREENING_RESULT_SCHEMA = (
    "column_name string, missing_count bigint, distinct_count bigint, status string, covered_by string, "
    "correlation double"
)

# Below this ratio of variance to mean square, catastrophic cancellation makes the variance unreliable.
_MIN_RELIABLE_RATIO = 1e-4


@dataclass(frozen=True)
class ScreeningLimits:
    """Upper limits on a column's fraction of missing values and its absolute correlation with any selected column."""

    max_missing: float = 0.85
    max_correlation: float = 0.75


class ScreeningResult(NamedTuple):
    """Result for one column. `status` is 'sparse', 'constant', 'kept' or 'redundant' (correlated with `covered_by`)."""

    column_name: str
    missing_count: int
    distinct_count: int
    status: str
    covered_by: str | None = None
    correlation: float | None = None


class _ColumnProfile(NamedTuple):
    filled: int = 0
    distinct: int = 0
    mode: float = 0.0
    magnitude: float = 0.0


def screen_columns(
    df: DataFrame, columns: Sequence[str], limits: ScreeningLimits = ScreeningLimits()
) -> list[ScreeningResult]:
    """Screen columns greedily in descending order of distinct count, breaking ties by input order.

    NaN and infinities count as missing. A redundant column references the first selected column with which it exceeds
    the correlation limit. The input is scanned two or three times, so pass a materialized table.
    """
    row_count = df.count()
    profiles = _compute_column_profiles(df, columns)
    sorted_columns = sorted(columns, key=lambda name: -profiles[name].distinct)
    sparse_columns = {
        name
        for name in columns
        if row_count - profiles[name].filled
        > Fraction(str(limits.max_missing)) * row_count
    }
    candidates = [
        name
        for name in sorted_columns
        if name not in sparse_columns and profiles[name].distinct > 1
    ]
    correlations = _compute_correlations(
        df, {name: profiles[name] for name in candidates}
    ).round(9)

    selected_indices: list[int] = []
    outcomes = {
        name: ("sparse",) if name in sparse_columns else ("constant",)
        for name in sorted_columns
    }
    for i, name in enumerate(candidates):
        correlated_index = next(
            (
                j
                for j in selected_indices
                if abs(correlations[i, j]) > limits.max_correlation
            ),
            None,
        )
        if correlated_index is None:
            outcomes[name] = ("kept",)
            selected_indices.append(i)
        else:
            outcomes[name] = (
                "redundant",
                candidates[correlated_index],
                float(correlations[i, correlated_index]),
            )
    return [
        ScreeningResult(
            name,
            row_count - profiles[name].filled,
            profiles[name].distinct,
            *outcomes[name],
        )
        for name in sorted_columns
    ]


def _compute_column_profiles(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, _ColumnProfile]:
    counts_df = (
        unpivot_as_double(df, columns)
        .filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .count()
    )
    agg_exprs = (
        "sum(count)",
        "count(*)",
        "max_by(value, struct(count, value))",
        "max(abs(value))",
    )
    profiles = {
        index: _ColumnProfile(*stats)
        for index, *stats in counts_df.groupBy("column_no")
        .agg(*map(F.expr, agg_exprs))
        .collect()
    }
    return {
        name: profiles.get(index, _ColumnProfile())
        for index, name in enumerate(columns)
    }


def _compute_correlations(
    df: DataFrame, profiles: dict[str, _ColumnProfile]
) -> np.ndarray:
    """Compute Pearson correlations over pairwise-complete rows; NaN if either column is constant over those rows.

    The moments for all pairs come from four matrix products per batch. Values are centered on the column's mode, so
    a column that equals its mode on all of a pair's rows has a variance of exactly 0. The few pairs whose variance is
    dominated by rounding error are recomputed in a second pass.
    """
    if not profiles:
        return np.zeros((0, 0))
    values_df = df.selectExpr(
        *(
            f"double({quote_identifier(name)}) AS c{index}"
            for index, name in enumerate(profiles)
        )
    )
    _, _, modes, magnitudes = np.array(list(profiles.values())).T
    counts, sums, sum_squares, sum_products = _compute_pairwise_moments(
        values_df, modes, np.exp2(np.floor(np.log2(magnitudes)))
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        centered_sum_squares = sum_squares - sums**2 / counts
        correlations = (
            (sum_products - sums * sums.T / counts)
            / np.sqrt(centered_sum_squares)
            / np.sqrt(centered_sum_squares.T)
        )
    has_variance = (counts > 1) & (sum_squares > 0) & (sum_squares.T > 0)
    correlations[~has_variance] = np.nan
    is_unstable = centered_sum_squares < _MIN_RELIABLE_RATIO * sum_squares
    for i, j, correlation in _compute_stable_correlations(
        values_df, np.argwhere(np.triu(has_variance & (is_unstable | is_unstable.T), 1))
    ):
        correlations[i, j] = correlations[j, i] = (
            np.nan if correlation is None else correlation
        )
    return correlations


def _compute_pairwise_moments(
    values_df: DataFrame, centers: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Return four matrices: the count and sums of x_i, x_i^2 and x_i x_j over rows where both i and j are finite."""

    def compute_batch_moments(batch: pa.RecordBatch) -> np.ndarray:
        matrix = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        ).T
        is_finite = np.isfinite(matrix)
        mask = is_finite.astype(float)
        centered = np.where(is_finite, matrix / scales - centers / scales, 0.0)
        return np.hstack(
            [
                mask.T @ mask,
                centered.T @ mask,
                (centered**2).T @ mask,
                centered.T @ centered,
            ]
        )

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if isinstance(total := sum(map(compute_batch_moments, batches)), np.ndarray):
            yield pa.record_batch(
                {"column_no": np.arange(len(total)), "moments": pack_matrix(total)}
            )

    def merge_moments(partials: pa.Table) -> pa.Table:
        return pa.table(
            {
                "column_no": partials["column_no"][:1],
                "moments": pack_matrix(unpack_matrix(partials["moments"]).sum(0)[None]),
            }
        )

    schema = "column_no bigint, moments binary"
    partials_df = values_df.mapInArrow(compute_partition_moments, schema).withColumn(
        "team", (F.spark_partition_id() / 1024).cast("int")
    )
    subtotals_df = partials_df.groupBy("column_no", "team").applyInArrow(
        merge_moments, schema
    )
    totals = (
        subtotals_df.groupBy("column_no")
        .applyInArrow(merge_moments, schema)
        .toArrow()
        .sort_by("column_no")
    )
    return np.array(np.hsplit(unpack_matrix(totals["moments"]), 4))


def _compute_stable_correlations(
    values_df: DataFrame, pairs: np.ndarray
) -> list[tuple[int, int, float | None]]:
    """Compute each pair's correlation using numerically stable running means; null if either column is constant."""
    if not len(pairs):
        return []
    pairs_array = F.from_json(F.lit(str(pairs.tolist())), "array<array<int>>")
    correlation = F.expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))")
    return (
        values_df.select(
            F.array("*").alias("row"), F.explode(pairs_array).alias("pair")
        )
        .selectExpr(
            "pair[0] AS one",
            "pair[1] AS other",
            "row[pair[0]] AS x",
            "row[pair[1]] AS y",
        )
        .filter("abs(x) < double('inf') AND abs(y) < double('inf')")
        .groupBy("one", "other")
        .agg(F.when(F.expr("min(x) < max(x) AND min(y) < max(y)"), correlation))
        .collect()
    )
