"""Forward and backward passes of a graph layer on a single block.

The mean-aggregation layers follow GraphSAGE (Hamilton et al., 2017) and R-GCN (Schlichtkrull et al., 2018).
Relation 2t runs from transactions to entity type t, and relation 2t + 1 is its reverse.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import iadd
from typing import NamedTuple

import numpy as np

from txnrisk.functions.keys import ENTITY_TYPES
from txnrisk.models.gnn.blocks import Block, sum_by_index
from txnrisk.models.gnn.dropout import Dropout

NODE_TYPE_COUNT = len(ENTITY_TYPES) + 1
RELATION_COUNT = 2 * len(ENTITY_TYPES)
BASIS_COUNT = 4
# Aggregate messages for this many transactions at a time, so that they stay in the CPU cache.
ROWS_AT_ONCE = 512

Tensors = Mapping[str, np.ndarray]
Shapes = dict[str, tuple[int, int]]


class Gradients(NamedTuple):
    weights: Tensors
    transactions: np.ndarray | None
    entities: np.ndarray | None


@dataclass
class Layer(ABC):
    """A layer applied to the vectors of a block's transactions and entities.

    Transactions receive messages from entities, which are all available locally. Entities receive messages from many
    blocks, so `share` computes partial aggregates, `merge` combines them, and `new_entities` consumes the totals.

    With `frozen_inputs`, `backward` may skip the gradients of the input vectors.
    """

    weights: Tensors
    block: Block
    transactions: np.ndarray
    entities: np.ndarray
    dropout: Dropout
    frozen_inputs: bool = False

    share_uses_weights = False

    @staticmethod
    def share_width(width: int, heads: int) -> int:
        """Return the length of a partial aggregate. An all-zero row means that the entity received no messages."""
        return width + 1

    @staticmethod
    def merge(
        shares: np.ndarray, index: np.ndarray, size: int, heads: int
    ) -> np.ndarray:
        return sum_by_index(shares, index, size)

    @staticmethod
    @abstractmethod
    def shapes(width: int, heads: int) -> Shapes: ...

    @abstractmethod
    def new_transactions(self) -> np.ndarray: ...

    @abstractmethod
    def share(self) -> np.ndarray: ...

    @abstractmethod
    def new_entities(self, totals: np.ndarray) -> np.ndarray: ...

    @abstractmethod
    def backward(
        self,
        d_output: np.ndarray,
        d_local: np.ndarray | None,
        d_total: np.ndarray | None,
    ) -> Gradients:
        """Backpropagate the output gradients of transactions (`d_output`) and entities (`d_local`, `d_total`).

        `d_local` is this block's contribution to `d_total`. The result is linear in these gradients, so summing it
        over all blocks gives the full-graph gradient.
        """


class SageLayer(Layer):
    """GraphSAGE layer that sums separate linear projections of a node's vector and the mean of its neighbors."""

    averages_relations = True

    @staticmethod
    def shapes(width: int, heads: int) -> Shapes:
        return {"self": (width, width), "neighbor": (width, width), "bias": (1, width)}

    def own(self, node_type: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the self-connection weight matrix and bias. Transactions are node type 0."""
        return self.weights["self"], self.weights["bias"]

    def relation(self, relation: int) -> np.ndarray:
        return self.weights["neighbor"]

    def fold(
        self, d_self: np.ndarray, d_bias: np.ndarray, d_relation: np.ndarray
    ) -> Tensors:
        """Reduce per-node-type and per-relation gradients to weight gradients."""
        return {
            "self": d_self.sum(0),
            "neighbor": d_relation.sum(0),
            "bias": d_bias.sum(0),
        }

    @cached_property
    def edge_weight(self) -> np.ndarray:
        """The inverse degree of each transaction, used to average over its edges."""
        degrees = sum(link.exists for link in self.block.links).astype(
            self.transactions.dtype
        )
        return 1 / np.maximum(degrees, 1)[:, None]

    def new_transactions(self) -> np.ndarray:
        messages = [
            (
                self.entities[link.rows]
                @ self.relation(2 * i + 1).T
                * self.block.real[link.rows],
                link.entity,
            )
            for i, link in enumerate(self.block.links)
        ]
        weight, bias = self.own(0)
        output = self.transactions @ weight.T
        for rows in make_chunk_slices(len(output)):
            message_sum = reduce(
                iadd,
                (message.take(entity_idx[rows], 0) for message, entity_idx in messages),
            )
            output[rows] += (
                message_sum * self.edge_weight[rows]
                if self.averages_relations
                else message_sum
            )
            output[rows] += bias
        return output

    def share(self) -> np.ndarray:
        partials = np.empty((len(self.entities), self.transactions.shape[1] + 1))
        for link in self.block.links:
            partials[link.rows, 0] = np.bincount(link.entity, link.heard, link.size)
            partials[link.rows, 1:] = link.scatter_heard(
                self.transactions, rounded=False
            )
        return partials

    def new_entities(self, totals: np.ndarray) -> np.ndarray:
        self.degrees = np.maximum(totals[:, :1], 1)
        self.means = totals[:, 1:] / self.degrees
        output = np.empty_like(self.entities)
        for i, link in enumerate(self.block.links):
            weight, bias = self.own(i + 1)
            messages = self.means[link.rows] @ self.relation(2 * i).T
            output[link.rows] = self.entities[link.rows] @ weight.T + messages + bias
        return output

    def backward(
        self,
        d_output: np.ndarray,
        d_local: np.ndarray | None,
        d_total: np.ndarray | None,
    ) -> Gradients:
        width = d_output.shape[1]
        d_self = np.zeros((NODE_TYPE_COUNT, width, width))
        d_bias = np.zeros((NODE_TYPE_COUNT, 1, width))
        d_relation = np.zeros((RELATION_COUNT, width, width))
        d_self[0], d_bias[0] = d_output.T @ self.transactions, d_output.sum(0)
        d_transactions = d_entities = None
        if not self.frozen_inputs:
            d_transactions = d_output @ self.own(0)[0]
            d_entities = np.empty_like(self.entities)
        d_edge = self.edge_weight * d_output if self.averages_relations else d_output
        for i, link in enumerate(self.block.links):
            entities = self.entities[link.rows]
            d_message = link.scatter(d_edge) * self.block.real[link.rows]
            d_relation[2 * i + 1] = d_message.T @ entities
            if d_local is not None:
                d_entity = d_local[link.rows]
                d_self[i + 1], d_bias[i + 1] = d_entity.T @ entities, d_entity.sum(0)
                d_relation[2 * i] = d_entity.T @ self.means[link.rows]
            if self.frozen_inputs:
                continue
            d_entities[link.rows] = d_message @ self.relation(2 * i + 1)
            if d_local is not None:
                d_entities[link.rows] += d_local[link.rows] @ self.own(i + 1)[0]
            if d_total is not None:
                d_sum = (
                    d_total[link.rows] @ self.relation(2 * i) / self.degrees[link.rows]
                )
                for rows in make_chunk_slices(len(d_transactions)):
                    d_transactions[rows] += link.heard[rows, None] * d_sum.take(
                        link.entity[rows], 0
                    )
        return Gradients(
            self.fold(d_self, d_bias, d_relation), d_transactions, d_entities
        )


class TypedSageLayer(SageLayer):
    """Heterogeneous GraphSAGE layer with separate weights per relation, summed over a node's incoming relations."""

    averages_relations = False
    targets = tuple(
        0 if relation % 2 else relation // 2 + 1 for relation in range(RELATION_COUNT)
    )

    @staticmethod
    def shapes(width: int, heads: int) -> Shapes:
        relation_shapes = SageLayer.shapes(width, heads)
        return {
            f"{name}{i}": shape
            for i in range(RELATION_COUNT)
            for name, shape in relation_shapes.items()
        }

    def own(self, node_type: int) -> tuple[np.ndarray, np.ndarray]:
        incoming = [i for i, target in enumerate(self.targets) if target == node_type]
        return sum(self.weights[f"self{i}"] for i in incoming), sum(
            self.weights[f"bias{i}"] for i in incoming
        )

    def relation(self, relation: int) -> np.ndarray:
        return self.weights[f"neighbor{relation}"]

    def fold(
        self, d_self: np.ndarray, d_bias: np.ndarray, d_relation: np.ndarray
    ) -> Tensors:
        gradients = {}
        for i, target in enumerate(self.targets):
            gradients |= {
                f"self{i}": d_self[target],
                f"neighbor{i}": d_relation[i],
                f"bias{i}": d_bias[target],
            }
        return gradients


class RelationalLayer(SageLayer):
    """R-GCN layer that projects each relation's neighbor mean with a linear combination of shared basis matrices."""

    averages_relations = False

    @staticmethod
    def shapes(width: int, heads: int) -> Shapes:
        bases = {f"basis{i}": (width, width) for i in range(BASIS_COUNT)}
        return {
            "self": (width, width),
            **bases,
            "mix": (RELATION_COUNT, BASIS_COUNT),
            "bias": (1, width),
        }

    @cached_property
    def bases(self) -> np.ndarray:
        return np.stack([self.weights[f"basis{i}"] for i in range(BASIS_COUNT)])

    def relation(self, relation: int) -> np.ndarray:
        return np.tensordot(self.weights["mix"][relation], self.bases, 1)

    def fold(
        self, d_self: np.ndarray, d_bias: np.ndarray, d_relation: np.ndarray
    ) -> Tensors:
        d_bases = {
            f"basis{i}": d
            for i, d in enumerate(np.tensordot(self.weights["mix"].T, d_relation, 1))
        }
        d_mix = np.tensordot(d_relation, self.bases, ([1, 2], [1, 2]))
        return {"self": d_self.sum(0), **d_bases, "mix": d_mix, "bias": d_bias.sum(0)}


def make_chunk_slices(num_items: int, rows_per_item: int = 1) -> list[slice]:
    """Return slices that split items of `rows_per_item` vectors into chunks that fit in the CPU cache."""
    step = max(ROWS_AT_ONCE // rows_per_item, 1)
    return [slice(start, start + step) for start in range(0, num_items, step)]
