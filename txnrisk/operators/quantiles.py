"""Exact moments and order statistics for many columns and groups at once, without sorting or shuffling the rows.

The first pass builds a log-scale histogram and locates the bin (cell) containing each requested rank. Later passes
subdivide only those bins until each contains a single distinct value; two or three passes are usually enough.
Histogram size depends on the number of bins rather than rows, and duplicate values only speed up convergence.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.values import double_sql, is_present_sql, quote_identifier
from txnrisk.operators.reshape import unpivot
from txnrisk.runtime import create_small_dataframe

HALF = Fraction(1, 2)

INITIAL_BINS_PER_LOG_UNIT = 200
# Bin budget per refinement pass, split across its searches. Each search gets at least MIN_REFINED_CELLS.
REFINED_CELLS = 131_072
MIN_REFINED_CELLS = 1_024
MAX_PUSHDOWN_RANGES = 32


class RankedValue(NamedTuple):
    """The value at a given rank and the count of smaller values."""

    value: float | int
    smaller: int


class Distribution(NamedTuple):
    """A group's count, mean, population variance, min, max and values at the requested ranks."""

    size: int
    mean: float
    variance: float
    low: float | int
    high: float | int
    at_rank: dict[int, RankedValue]

    def percentile(self, fraction: Fraction) -> Fraction:
        """Return the value at position fraction * (size - 1), linearly interpolated in exact arithmetic."""
        rank, remainder = divmod(fraction * (self.size - 1), 1)
        lower = Fraction(self.at_rank[rank].value)
        return (
            lower + remainder * (Fraction(self.at_rank[rank + 1].value) - lower)
            if remainder
            else lower
        )


class _RankSearch(NamedTuple):
    """Search state for a group's ranks among the `size` values in [low, high], with `smaller` values below `low`."""

    group: tuple
    ranks: list[int]
    low: float | int
    high: float | int
    size: int
    smaller: int


def compute_distributions(
    rows: DataFrame,
    columns: Sequence[str],
    get_ranks: Callable[[int], Iterable[int]] = lambda size: (),
    by: Sequence[str] = (),
    value_type: str = "double",
    rank_error: float = 0.0,
) -> dict[tuple, Distribution]:
    """Summarize the n finite values per column and `by` group, and find those at the zero-based `get_ranks(n)`.

    The result is keyed by (column name, *group values) and omits groups without values and out-of-range ranks.
    `by` is intended for non-null, low-cardinality grouping keys, such as splits or time bins.

    If `rank_error` is set, a search stops once its bin contains at most that fraction of the values, and the bin's
    minimum is used as an approximation.
    """
    if not columns:
        return {}
    distributions, searches = {}, []
    log_bin_sql = f"floor(signum(value) * log1p(abs(double(value))) * {INITIAL_BINS_PER_LOG_UNIT})"
    values = _unpivot_valid_values(rows, columns, by, value_type)
    moment_exprs = ["avg(value) AS mean", "var_pop(value) AS variance"]
    for (column_index, *key), cells in _collect_histograms(
        values, ["column_no", *by], log_bin_sql, moment_exprs
    ):
        group = (columns[column_index], *key)
        distributions[group] = _merge_bin_stats(cells)
        size = distributions[group].size
        searches += _assign_ranks_to_bins(
            group,
            [rank for rank in set(get_ranks(size)) if 0 <= rank < size],
            cells,
            smaller=0,
        )

    while True:
        pending_searches = []
        for search in searches:
            if (
                search.low == search.high
                or search.size <= rank_error * distributions[search.group].size
            ):
                distributions[search.group].at_rank.update(
                    dict.fromkeys(search.ranks, RankedValue(search.low, search.smaller))
                )
            else:
                pending_searches.append(search)
        if not pending_searches:
            return distributions
        searches = list(_refine_searches(rows, by, value_type, pending_searches))


def percentile_ranks(fractions: Sequence[Fraction]) -> Callable[[int], list[int]]:
    """Return a function mapping a group size to the ranks that `Distribution.percentile` needs for `fractions`."""
    return lambda size: [
        round_fn(fraction * (size - 1))
        for fraction in fractions
        for round_fn in (math.floor, math.ceil)
    ]


def _unpivot_valid_values(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str], value_type: str
) -> DataFrame:
    values = unpivot(
        rows,
        [f"CAST({quote_identifier(name)} AS {value_type})" for name in columns],
        by,
    )
    return values.where(is_present_sql("value", value_type))


def _refine_searches(
    rows: DataFrame, by: Sequence[str], value_type: str, searches: list[_RankSearch]
) -> Iterator[_RankSearch]:
    """Run one refinement pass, scanning only the columns with unresolved ranks."""
    columns = list(dict.fromkeys(search.group[0] for search in searches))
    if len(columns) == 1 and len(searches) <= MAX_PUSHDOWN_RANGES:
        # Predicate pushdown lets the scan skip most of a table that is roughly sorted by this column.
        rows = rows.where(
            " OR ".join(
                f"{quote_identifier(columns[0])} BETWEEN {_to_sql_literal(s.low)} AND {_to_sql_literal(s.high)}"
                for s in searches
            )
        )
    ranges_df = create_small_dataframe(
        rows.sparkSession,
        (
            (index, s.low, s.high, columns.index(s.group[0]), *s.group[1:])
            for index, s in enumerate(searches)
        ),
        f"search_no int, start {value_type}, stop {value_type}, column_no int"
        + "".join(
            f", {quote_identifier(name)} {rows.schema[name].dataType.simpleString()}"
            for name in by
        ),
    )
    in_range_df = (
        _unpivot_valid_values(rows, columns, by, value_type)
        .join(F.broadcast(ranges_df), ["column_no", *by])
        .where("value >= start AND value <= stop")
    )
    bin_sql = f"floor((value - start) / (stop - start) * {max(REFINED_CELLS // len(searches), MIN_REFINED_CELLS)})"
    for (index,), cells in _collect_histograms(in_range_df, ["search_no"], bin_sql):
        yield from _assign_ranks_to_bins(
            searches[index].group, searches[index].ranks, cells, searches[index].smaller
        )


def _to_sql_literal(value: float | int) -> str:
    return double_sql(value) if isinstance(value, float) else f"{value}L"


def _collect_histograms(
    values: DataFrame,
    group_columns: list[str],
    bin_sql: str,
    extra_agg_exprs: Sequence[str] = (),
) -> Iterable[tuple[tuple, pd.DataFrame]]:
    """Collect each group's non-empty bins in ascending order, with their row count, min and max."""
    agg_exprs = [
        "count(*) AS rows",
        "min(value) AS low",
        "max(value) AS high",
        *extra_agg_exprs,
    ]
    histogram_df = values.groupBy(*group_columns, F.expr(f"{bin_sql} AS cell")).agg(
        *map(F.expr, agg_exprs)
    )
    return histogram_df.toArrow().to_pandas().sort_values("cell").groupby(group_columns)


def _merge_bin_stats(cells: pd.DataFrame) -> Distribution:
    counts, means, variances = (
        cells[name].to_numpy() for name in ("rows", "mean", "variance")
    )
    low = cells["low"].iloc[0].item()
    high = cells["high"].iloc[-1].item()
    if low == high:
        return Distribution(int(counts.sum()), float(low), 0.0, low, high, {})
    mean = float(np.average(means, weights=counts))
    return Distribution(
        int(counts.sum()),
        mean,
        float(np.average(variances + (means - mean) ** 2, weights=counts)),
        low,
        high,
        {},
    )


def _assign_ranks_to_bins(
    group: tuple, ranks: list[int], cells: pd.DataFrame, smaller: int
) -> Iterator[_RankSearch]:
    """Yield one search for each bin that contains any of `ranks`."""
    counts, lows, highs = (cells[name].to_numpy() for name in ("rows", "low", "high"))
    cumulative_counts = counts.cumsum() + smaller
    bin_indices = cumulative_counts.searchsorted(ranks, side="right")
    for index in sorted(set(bin_indices)):
        bin_ranks = [
            rank
            for rank, bin_index in zip(ranks, bin_indices, strict=True)
            if bin_index == index
        ]
        yield _RankSearch(
            group,
            bin_ranks,
            lows[index].item(),
            highs[index].item(),
            int(counts[index]),
            int(cumulative_counts[index] - counts[index]),
        )
