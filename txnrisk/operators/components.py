"""Connected components for graphs of any size and topology."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.joins import HotKeys
from txnrisk.runtime import materialize

_BATCHES_PER_STAR_SEARCH = 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `vertex` of the undirected edges (vertex, other) with a `component`, named after one of its vertices.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each vertex chooses the neighbour with the lowest
    hash as its representative, and vertices with the same representative merge. The graph shrinks geometrically, so
    even a long chain takes O(log n) iterations. On alternate iterations a vertex cannot choose itself, which contracts
    all the leaves of a star at once.
    """
    steps = []
    edges = _simplify_edges(edges)
    while not steps or not edges.isEmpty():
        representatives = _choose_representatives(
            edges, seed=len(steps), include_self=len(steps) % 2 == 1
        )
        hot_keys = HotKeys(representatives, ["vertex"])
        representatives = representatives.drop("count")
        half_relabelled = hot_keys.join(edges, representatives, row_id="other").toDF(
            "was", "vertex", "other"
        )
        relabelled = hot_keys.join(
            half_relabelled, representatives, row_id="was"
        ).selectExpr("pick AS vertex", "other")
        edges = _simplify_edges(relabelled)
        steps.append((hot_keys, representatives))

    labels = steps.pop()[1].toDF("vertex", "component")
    for hot_keys, representatives in reversed(steps):
        members = hot_keys.join(
            representatives.toDF("member", "vertex"), labels, "left", row_id="member"
        )
        labels = members.selectExpr(
            "member AS vertex", "coalesce(component, vertex) AS component"
        )
    return labels


def build_star_edges(src: pa.Array, dst: pa.Array) -> pa.RecordBatch:
    """Return a minimal edge set (vertex, other) with the same connectivity as the input: one star per component."""
    endpoints = pa.concat_arrays([src, dst]).dictionary_encode()
    edge_index = endpoints.indices.to_numpy().reshape(2, -1)
    parent = np.arange(len(endpoints.dictionary))
    while np.ptp(roots := parent[edge_index], axis=0).any():
        np.minimum.at(parent, roots.max(0), roots.min(0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    leaves = np.flatnonzero(parent != np.arange(len(parent)))
    return pa.record_batch(
        {
            "vertex": endpoints.dictionary.take(leaves),
            "other": endpoints.dictionary.take(parent[leaves]),
        }
    )


def _choose_representatives(
    edges: DataFrame, seed: int, include_self: bool
) -> DataFrame:
    """Return each vertex's representative (`pick`) and its number of candidates (`count`)."""
    pairs = [
        "vertex, other",
        "other, vertex",
        *(["vertex, vertex", "other, other"] if include_self else []),
    ]
    return materialize(
        edges.selectExpr(f"stack({len(pairs)}, {', '.join(pairs)}) AS (vertex, other)")
        .groupBy("vertex")
        .agg(
            F.expr(f"min_by(other, xxhash64({seed}, other)) AS pick"),
            F.expr("count(*) AS count"),
        )
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges and reduce task-local components to stars, preserving connectivity."""
    ordered = edges.selectExpr(
        "least(vertex, other) AS vertex", "greatest(vertex, other) AS other"
    )
    return materialize(
        ordered.filter("vertex != other")
        .distinct()
        .mapInArrow(_batches_to_star_edges, ordered.schema)
    )


def _batches_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_STAR_SEARCH):
        yield build_star_edges(*pa.concat_batches(chunk).columns)
