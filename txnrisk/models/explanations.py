"""Exact Shapley values for boosted trees, decomposing a margin into per-feature contributions.

Excluded features are marginalized using the fraction of background rows that take each branch (Lundberg et al., 2020).
If each feature is included with probability t, a leaf's weight is a polynomial in t, and a Shapley value is the
integral over t of its partial derivative with respect to one feature's probability (Owen, 1972). Gauss-Legendre
quadrature evaluates this integral exactly from a few values of t, so a single tree traversal explains a whole batch of
rows (Yu et al., 2022).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.arrays import to_list_array
from txnrisk.models.forest import Forest, Node, subtree_totals
from txnrisk.operators.preprocessing import Preprocessor
from txnrisk.operators.reshape import column_name
from txnrisk.schema import ID

# Contributions below this magnitude are treated as rounding error and reported as 0.
ZERO_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Explainer:
    """Shapley value explainer holding a model and the background row count of each tree node."""

    forest: Forest
    state: Preprocessor
    trees: Sequence[_WeightedTree]

    @classmethod
    def fit(
        cls, background_df: DataFrame, forest: Forest, preprocessor: Preprocessor
    ) -> Explainer:
        """Count the rows of a tree view that reach each leaf. Only the per-leaf counts are collected to the driver."""
        leaf_counts_df = (
            background_df.select(F.posexplode(forest.leaves(preprocessor)))
            .groupBy("pos", "col")
            .count()
        )
        counts_by_tree = [{} for _ in forest.trees]
        for tree_idx, leaf, n_rows in leaf_counts_df.collect():
            counts_by_tree[tree_idx][leaf] = (n_rows,)
        pairs = zip(forest.trees.values(), counts_by_tree, strict=True)
        return cls(
            forest,
            preprocessor,
            [
                _WeightedTree(nodes, subtree_totals(nodes, counts, 1)[:, 0])
                for nodes, counts in pairs
            ],
        )

    @property
    def base_margin(self) -> float:
        """The expected margin when no feature values are known."""
        return float(sum(tree.expected_value(0) for tree in self.trees))

    def explain(self, df: DataFrame) -> DataFrame:
        """Return (id, feature, contribution, base_margin, score) for each tree view row and feature used in a split.

        A row's contributions and the base margin sum to the log odds of its score. No shuffle is required.
        """
        get_columns = self.forest.column_function(self.state)
        trees = self.trees
        features = self.forest.features

        @F.arrow_udf("array<double>")
        def compute_contributions(rows: pa.Array) -> pa.Array:
            columns = get_columns(rows)
            totals = np.zeros((len(features), len(rows)))
            for tree in trees:
                tree.add_contributions(
                    columns, dict(zip(features, totals, strict=True)), len(rows)
                )
            return to_list_array(
                np.where(np.abs(totals.T) < ZERO_TOLERANCE, 0.0, totals.T)
            )

        return (
            df.select(
                ID,
                self.forest.score(self.state),
                compute_contributions("features").alias("contributions"),
            )
            .select(
                ID,
                "score",
                F.posexplode("contributions").alias("column_no", "contribution"),
            )
            .withColumns(
                {
                    "feature": column_name(features),
                    "base_margin": F.lit(self.base_margin),
                }
            )
            .select(ID, "feature", "contribution", "base_margin", "score")
        )


class _TraversalState(NamedTuple):
    """Per-feature values and contributions for a batch, plus the quadrature points and weights.

    Passed explicitly because a recursive closure would keep processed batches in memory until garbage collection runs.
    """

    columns: Mapping[str, np.ndarray]
    totals: dict[str, np.ndarray]
    t: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True, eq=False)
class _WeightedTree:
    nodes: Sequence[Node]
    rows: np.ndarray

    def expected_value(self, node_idx: int) -> float:
        node = self.nodes[node_idx]
        if not node.children:
            return node.leaf_value
        return sum(
            self._share(node_idx, child) * self.expected_value(child)
            for child in node.children
        )

    def add_contributions(
        self,
        columns: Mapping[str, np.ndarray],
        totals: dict[str, np.ndarray],
        n_rows: int,
    ) -> None:
        """Add this tree's Shapley values for a batch of `n_rows` rows to each feature's totals."""
        points, weights = np.polynomial.legendre.leggauss(self._depth(0) // 2 + 1)
        self._visit(
            _TraversalState(columns, totals, (points + 1) / 2, weights / 2),
            0,
            np.ones((len(points), n_rows)),
            {},
        )

    def _visit(
        self,
        state: _TraversalState,
        node_idx: int,
        weight: np.ndarray,
        path: dict[str, tuple[np.ndarray, float]],
    ) -> np.ndarray:
        """Accumulate a subtree's contributions and return the weighted sum of its leaf values for each t and row.

        `path` maps each ancestor's feature to a mask of the rows that satisfy all its splits so far, and the fraction
        of background rows that do.
        """
        node, (columns, totals, t, weights) = self.nodes[node_idx], state
        if not node.children:
            return node.leaf_value * weight
        prev_mask, prev_fraction = path.get(node.feature) or (
            np.ones(weight.shape[1], bool),
            1.0,
        )
        prev_factor = prev_fraction + t * (1 - prev_fraction)
        left_mask = columns[node.feature] < node.threshold
        total = 0.0
        for child, branch_mask in zip(
            node.children, (left_mask, ~left_mask), strict=True
        ):
            branch_fraction = self._share(node_idx, child)
            mask = prev_mask & branch_mask
            fraction = prev_fraction * branch_fraction
            on_path_factor = fraction + t * (1 - fraction)
            off_path_factor = fraction * (1 - t)
            # Per row: 0 = left this feature's path at an ancestor, 1 = leaves it at this split, 2 = still on it.
            case = prev_mask.astype(np.intp) + mask
            factors = np.c_[
                np.full_like(t, branch_fraction),
                off_path_factor / prev_factor,
                on_path_factor / prev_factor,
            ]
            slopes = (
                np.c_[-1 / (1 - t), (1 - fraction) / on_path_factor]
                - ((1 - prev_fraction) / prev_factor)[:, None]
            )
            slopes = np.c_[np.zeros_like(t), slopes] * weights[:, None]
            subtree_sum = self._visit(
                state,
                child,
                weight * factors.take(case, 1),
                path | {node.feature: (mask, fraction)},
            )
            totals[node.feature] += np.einsum(
                "tr,tr->r", subtree_sum, slopes.take(case, 1)
            )
            total += subtree_sum
        return total

    def _share(self, node_idx: int, child: int) -> float:
        return self.rows[child] / self.rows[node_idx] if self.rows[node_idx] else 0.5

    def _depth(self, node_idx: int) -> int:
        return max(
            (1 + self._depth(child) for child in self.nodes[node_idx].children),
            default=0,
        )
