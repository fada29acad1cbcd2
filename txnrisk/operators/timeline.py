"""Time-based operators for transactions: chronological splits, equal-frequency bins and recent subsets."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.ordering import with_row_index
from txnrisk.operators.quantiles import (
    Distribution,
    RankedValue,
    compute_distributions,
    percentile_ranks,
)
from txnrisk.schema import ID, LABEL, SECONDS_PER_DAY, TIME, require_columns

SPLITS = ("train", "val", "test")
TEST_FRACTION = 0.2
VAL_FRACTION = 0.15
# Rows to skip at the start of the history when selecting a recent subset.
SKIPPED_ROWS = 13_000


@dataclass(frozen=True, eq=False)
class TimeSplit:
    """A chronological train/val/test split, defined by two predicates that can be pushed down to the file scan."""

    before_val: Column
    before_test: Column

    @classmethod
    def of(
        cls,
        transactions: DataFrame,
        test_fraction: float = TEST_FRACTION,
        val_fraction: float = VAL_FRACTION,
    ) -> TimeSplit:
        """Split by time, then id: the last rows are 'test' and the preceding rows 'val', with sizes rounded down.

        Looks up only the two boundary rows to avoid a sort. Raises ValueError if a split would be empty.
        """
        require_columns(transactions, [ID, TIME])
        time_dist = _compute_integer_distribution(
            transactions,
            TIME,
            lambda size: _split_boundary_ranks(size, test_fraction, val_fraction),
        )
        ranks = _split_boundary_ranks(time_dist.size, test_fraction, val_fraction)
        return cls(
            *(
                _is_before_rank(transactions, rank, time_dist.at_rank[rank])
                for rank in ranks
            )
        )

    @classmethod
    def without_test(
        cls, transactions: DataFrame, val_fraction: float = VAL_FRACTION
    ) -> TimeSplit:
        """Use the last rows for 'val' and the rest for 'train', for a model that will be tested on live data."""
        return cls(
            cls.of(
                transactions, test_fraction=val_fraction, val_fraction=val_fraction
            ).before_test,
            F.lit(True),
        )

    def assign(self, rows: DataFrame, column: str = "split") -> DataFrame:
        """Add a column with the name of each row's split."""
        return rows.withColumn(
            column,
            F.when(self.before_val, "train")
            .when(self.before_test, "val")
            .otherwise("test"),
        )

    def only(self, rows: DataFrame, split: str) -> DataFrame:
        """Filter `rows` to the given split."""
        predicates = {
            "train": self.before_val,
            "val": self.before_test & ~self.before_val,
            "test": ~self.before_test,
        }
        return rows.filter(predicates[split])


def assign_splits_by_rank(
    transactions: DataFrame,
    test_fraction: float = TEST_FRACTION,
    val_fraction: float = VAL_FRACTION,
) -> DataFrame:
    """Add `time_rank` and `split` columns using one distributed sort. The assignment matches `TimeSplit`."""
    boundaries = _split_boundary_ranks(
        transactions.count(), test_fraction, val_fraction
    )
    rank_split = TimeSplit(*(F.col("time_rank") < rank for rank in boundaries))
    return rank_split.assign(with_time_rank(transactions, "time_rank"))


def summarize_splits(rows: DataFrame) -> DataFrame:
    """Return the row count, fraud count, id range and time range of each split."""
    return rows.groupBy("split").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(LABEL) == 1).alias("fraud_rows"),
        F.min(ID).alias("min_id"),
        F.max(ID).alias("max_id"),
        F.min(TIME).alias("first_dt"),
        F.max(TIME).alias("last_dt"),
    )


def time_bin_columns(
    transactions: DataFrame, bins: int = 10, time_column: str = TIME
) -> dict[str, Column]:
    """Build column expressions for `elapsed_days` and the equal-frequency `time_bin` of these transactions.

    Bins are right-closed and duplicate edges are dropped, so equal timestamps share a bin.
    """
    fractions = [Fraction(k, bins) for k in range(bins + 1)]
    time_dist = _compute_integer_distribution(
        transactions, time_column, percentile_ranks(fractions)
    )
    edges = (
        sorted({time_dist.percentile(fraction) for fraction in fractions})
        if time_dist.size
        else []
    )
    return {
        "elapsed_days": (F.col(time_column) - time_dist.low) / SECONDS_PER_DAY,
        "time_bin": count_edges_below(
            [math.floor(edge) for edge in edges[1:]], time_column
        ),
    }


def count_edges_below(edges: list[int], time_column: str = TIME) -> Column:
    """Count the bin edges strictly below each transaction's timestamp."""
    return F.expr(
        " + ".join(["0", *(f"int({time_column} > {edge})" for edge in edges)])
    )


def select_recent_transactions(
    transactions: DataFrame, rows: int | None, skip: int = SKIPPED_ROWS
) -> DataFrame:
    """Return the latest `rows` of the first `skip + rows` transactions by id, or all rows if `rows` is None."""
    if rows is None:
        return transactions
    if rows < 1 or skip < 0:
        raise ValueError("rows must be positive, and skip must not be negative")
    cutoff_id = _compute_integer_distribution(
        transactions, ID, lambda _: [skip + rows]
    ).at_rank.get(skip + rows)
    candidates = (
        transactions.filter(F.col(ID) < cutoff_id.value) if cutoff_id else transactions
    )
    time_dist = _compute_integer_distribution(
        candidates, TIME, lambda size: [size - rows]
    )
    drop_count = time_dist.size - rows
    return (
        candidates.filter(
            ~_is_before_rank(candidates, drop_count, time_dist.at_rank[drop_count])
        )
        if drop_count > 0
        else candidates
    )


def with_time_rank(transactions: DataFrame, column: str) -> DataFrame:
    """Add a zero-based row index ordered by time, then id."""
    return with_row_index(transactions, [TIME, ID], column)


def _split_boundary_ranks(
    row_count: int, test_fraction: float, val_fraction: float
) -> list[int]:
    """Return the time ranks of the first val row and the first test row."""
    test_start = row_count - math.floor(row_count * test_fraction)
    val_start = test_start - math.floor(row_count * val_fraction)
    if not 0 < val_start < test_start < row_count:
        raise ValueError(
            f"the fractions {test_fraction} (test) and {val_fraction} (val) of {row_count} rows leave a split empty"
        )
    return [val_start, test_start]


def _compute_integer_distribution(
    rows: DataFrame, column: str, ranks_fn: Callable[[int], list[int]]
) -> Distribution:
    empty_dist = Distribution(size=0, mean=0.0, variance=0.0, low=0, high=0, at_rank={})
    return compute_distributions(rows, [column], ranks_fn, value_type="bigint").get(
        (column,), empty_dist
    )


def _is_before_rank(
    transactions: DataFrame, rank: int, boundary_time: RankedValue
) -> Column:
    """Build a predicate for the first `rank` rows by time, then id. `boundary_time` is the timestamp at that rank."""
    preceding_ties = rank - boundary_time.smaller
    if preceding_ties == 0:
        return F.col(TIME) < boundary_time.value
    is_tied = F.col(TIME) == boundary_time.value
    boundary_id = _compute_integer_distribution(
        transactions.filter(is_tied), ID, lambda _: [preceding_ties]
    ).at_rank[preceding_ties]
    return (F.col(TIME) < boundary_time.value) | (
        is_tied & (F.col(ID) < boundary_id.value)
    )
