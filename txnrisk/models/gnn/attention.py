"""Forward and backward passes of graph attention layers (Velickovic et al., 2018) on a single block."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from txnrisk.models.gnn.blocks import EntityEdges, sum_by_index
from txnrisk.models.gnn.layers import RELATION_COUNT, Gradients, Layer, Shapes

NEGATIVE_SLOPE = 0.2


@dataclass
class _NodeGradients:
    """Gradients of node embeddings and of their per-head source and target attention logits."""

    vectors: np.ndarray
    source: np.ndarray
    target: np.ndarray


@dataclass
class AttentionLayer(Layer):
    """Multi-head attention over each node and its neighbours, averaged across heads.

    Each head's projection is linear, so it is applied once to the weighted sum rather than to every neighbour. A
    partial aggregate (see `share`) holds, per head, the max logit, the sum of exp(logit - max), and the sum of the
    vectors weighted by those exponentials. Merging rescales the partial aggregates to the global max to avoid overflow.
    """

    share_uses_weights = True

    @staticmethod
    def shapes(width: int, heads: int) -> Shapes:
        matrices = {f"head{i}": (width, width) for i in range(heads)}
        return {
            **matrices,
            "att_src": (heads, width),
            "att_dst": (heads, width),
            "bias": (1, width),
        }

    @staticmethod
    def share_width(width: int, heads: int) -> int:
        return heads * (width + 2)

    @staticmethod
    def merge(
        partials: np.ndarray, index: np.ndarray, size: int, heads: int
    ) -> np.ndarray:
        partials = partials.reshape(len(partials), heads, -1)
        max_logits, weights = _shifted_exp(
            partials[:, :, 0], partials[:, :, 1] > 0, index, size
        )
        sums = sum_by_index(
            (weights[:, :, None] * partials[:, :, 1:]).reshape(len(partials), -1),
            index,
            size,
        )
        return np.dstack([max_logits, sums.reshape(size, heads, -1)]).reshape(size, -1)

    def __post_init__(self) -> None:
        self.heads, self.width = self.weights["att_src"].shape
        self.matrices = np.stack([self.weights[f"head{i}"] for i in range(self.heads)])
        self.combined = np.hstack(self.matrices) / self.heads
        self.as_source = np.einsum("ao,aoi->ai", self.weights["att_src"], self.matrices)
        self.as_target = np.einsum("ao,aoi->ai", self.weights["att_dst"], self.matrices)

    def new_transactions(self) -> np.ndarray:
        links = self.block.links
        self.heard = np.stack(
            [self.transactions, *(link.gather(self.entities) for link in links)], axis=1
        )
        scores = (
            np.tensordot(self.heard, self.as_source.T, 1)
            + (self.transactions @ self.as_target.T)[:, None]
        )
        self.slopes = _leaky_relu_slopes(scores)
        edge_mask = np.column_stack(
            [np.ones(len(scores), bool), *(link.exists for link in links)]
        )
        logits = np.where(edge_mask[:, :, None], scores * self.slopes, -np.inf)
        weights = np.exp(logits - logits.max(1, keepdims=True))
        self.attention = weights / weights.sum(1, keepdims=True)
        self.kept = (
            self.dropout.at(1)
            .factors(self.block.ids, scores[0].size)
            .reshape(scores.shape)
        )
        self.mixed = (
            (self.attention * self.kept).transpose(0, 2, 1) @ self.heard
        ).reshape(len(scores), -1)
        return self.mixed @ self.combined.T + self.weights["bias"]

    def share(self) -> np.ndarray:
        partials = []
        for type_idx, link in enumerate(self.block.links):
            logits, _, dropout_mask = self._towards_entities(type_idx, link)
            max_logits, weights = _shifted_exp(
                logits, link.heard[:, None], link.entity, link.size
            )
            sums = np.stack(
                [
                    link.scatter(weight[:, None] * self.transactions)
                    for weight in (weights * dropout_mask).T
                ],
                axis=1,
            )
            partials.append(
                np.dstack([max_logits, link.scatter(weights), sums]).reshape(
                    link.size, -1
                )
            )
        return np.concatenate(partials)

    def new_entities(self, totals: np.ndarray) -> np.ndarray:
        totals = totals.reshape(len(totals), self.heads, -1)
        max_logits = np.where(totals[:, :, 1] > 0, totals[:, :, 0], -np.inf)
        sum_exp = totals[:, :, 1]
        sums = totals[:, :, 2:]
        scores = self.entities @ (self.as_source + self.as_target).T
        self.loop_slopes = _leaky_relu_slopes(scores)
        loop_logits = scores * self.loop_slopes
        self.shift = np.maximum(max_logits, loop_logits)
        rescale = np.exp(max_logits - self.shift)
        loop_weight = np.exp(loop_logits - self.shift)
        self.mass = rescale * sum_exp + loop_weight
        self.loop_attention = loop_weight / self.mass
        self.loop_kept = self.dropout.at(2).factors(self.block.checksums, self.heads)
        self.entity_mixed = (rescale / self.mass)[:, :, None] * sums
        self.entity_mixed += (self.loop_attention * self.loop_kept)[
            :, :, None
        ] * self.entities[:, None]
        return (
            self.entity_mixed.reshape(len(totals), -1) @ self.combined.T
            + self.weights["bias"]
        )

    def backward(
        self,
        d_output: np.ndarray | None,
        d_local: np.ndarray | None,
        d_total: np.ndarray | None,
    ) -> Gradients:
        if d_output is None:
            d_combined = np.zeros_like(self.combined)
            d_bias = np.zeros((1, self.width))
            txn_grads, entity_grads = (
                _NodeGradients(
                    np.zeros_like(nodes),
                    *np.zeros((2, len(nodes), self.heads), nodes.dtype),
                )
                for nodes in (self.transactions, self.entities)
            )
        else:
            d_combined = d_output.T @ self.mixed
            d_bias = d_output.sum(0, keepdims=True)
            txn_grads, entity_grads = self._back_from_transactions(d_output)
        if d_local is not None:
            d_combined += d_local.T @ self.entity_mixed.reshape(len(d_local), -1)
            d_bias += d_local.sum(0)
            self._back_through_loops(d_local, entity_grads)
            self._back_from_entities(d_total, txn_grads, entity_grads)

        for grads in (txn_grads, entity_grads):
            grads.vectors += (
                grads.source @ self.as_source + grads.target @ self.as_target
            )
        d_attention_vectors = {
            "att_src": txn_grads.source.T @ self.transactions
            + entity_grads.source.T @ self.entities,
            "att_dst": txn_grads.target.T @ self.transactions
            + entity_grads.target.T @ self.entities,
        }
        d_weights, d_matrices = {"bias": d_bias}, np.stack(
            np.hsplit(d_combined, self.heads)
        ) / self.heads
        for name, d_vectors in d_attention_vectors.items():
            d_weights[name] = np.einsum("aoi,ai->ao", self.matrices, d_vectors)
            d_matrices += self.weights[name][:, :, None] * d_vectors[:, None]
        d_weights |= {f"head{i}": d_matrix for i, d_matrix in enumerate(d_matrices)}
        return Gradients(d_weights, txn_grads.vectors, entity_grads.vectors)

    def _back_from_transactions(
        self, d_output: np.ndarray
    ) -> tuple[_NodeGradients, _NodeGradients]:
        """Backpropagate through each transaction's attention to itself and its entities."""
        d_aggregated = self._per_head(d_output)
        d_attention = self.kept * (self.heard @ d_aggregated.transpose(0, 2, 1))
        d_scores = (
            self.slopes
            * self.attention
            * (d_attention - (self.attention * d_attention).sum(1, keepdims=True))
        )
        d_messages = (self.attention * self.kept) @ d_aggregated

        def sum_by_entity(edge_values: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [
                    link.scatter(edge_values[:, i])
                    for i, link in enumerate(self.block.links, 1)
                ]
            )

        d_source = sum_by_entity(d_scores)
        return (
            _NodeGradients(
                d_messages[:, 0].copy(), d_scores[:, 0].copy(), d_scores.sum(1)
            ),
            _NodeGradients(
                sum_by_entity(d_messages), d_source, np.zeros_like(d_source)
            ),
        )

    def _back_through_loops(
        self, d_local: np.ndarray, entity_grads: _NodeGradients
    ) -> None:
        """Backpropagate through entity self-loops. Blocks replicate these, so each adds only its local gradient."""
        d_aggregated = self._per_head(d_local)
        d_attention = self.loop_kept * _dot(
            d_aggregated, self.entities[:, None]
        ) - _dot(d_aggregated, self.entity_mixed)
        d_scores = self.loop_slopes * self.loop_attention * d_attention
        entity_grads.vectors += np.einsum(
            "na,nah->nh", self.loop_attention * self.loop_kept, d_aggregated
        )
        entity_grads.source += d_scores
        entity_grads.target += d_scores

    def _back_from_entities(
        self,
        d_total: np.ndarray,
        txn_grads: _NodeGradients,
        entity_grads: _NodeGradients,
    ) -> None:
        """Backpropagate through the entities' attention to local transactions. These edges exist only in this block."""
        d_aggregated = self._per_head(d_total)
        mean_d_attention = _dot(d_aggregated, self.entity_mixed)
        for type_idx, link in enumerate(self.block.links):
            logits, slopes, dropout_mask = self._towards_entities(type_idx, link)
            shifted_logits = np.where(
                link.heard[:, None], logits - link.gather(self.shift), -np.inf
            )
            attention = np.exp(shifted_logits) / link.gather(self.mass)
            d_edge = link.gather(d_aggregated)
            d_scores = (
                slopes
                * attention
                * (
                    dropout_mask * _dot(d_edge, self.transactions[:, None])
                    - link.gather(mean_d_attention)
                )
            )
            txn_grads.vectors += np.einsum(
                "na,nah->nh", attention * dropout_mask, d_edge
            )
            txn_grads.source += d_scores
            entity_grads.target[link.rows] += link.scatter(d_scores)

    def _towards_entities(
        self, type_idx: int, link: EntityEdges
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits, LeakyReLU slopes and dropout mask for edges from transactions to one entity type."""
        scores = (
            self.transactions @ self.as_source.T
            + (self.entities[link.rows] @ self.as_target.T)[link.entity]
        )
        slopes = _leaky_relu_slopes(scores)
        return (
            scores * slopes,
            slopes,
            self.dropout.at(3 + type_idx).factors(self.block.ids, self.heads),
        )

    def _per_head(self, d_output: np.ndarray) -> np.ndarray:
        return (d_output @ self.combined).reshape(len(d_output), self.heads, self.width)


@dataclass
class TypedAttentionLayer(Layer):
    """A separate attention layer per relation, with outputs summed over each node's incoming relations."""

    share_uses_weights = True
    share_width = staticmethod(AttentionLayer.share_width)
    merge = staticmethod(AttentionLayer.merge)

    @staticmethod
    def shapes(width: int, heads: int) -> Shapes:
        relation_shapes = AttentionLayer.shapes(width, heads)
        return {
            f"relation{i}.{name}": shape
            for i in range(RELATION_COUNT)
            for name, shape in relation_shapes.items()
        }

    def __post_init__(self) -> None:
        layers = []
        for relation_idx in range(RELATION_COUNT):
            prefix = f"relation{relation_idx}."
            weights = {
                name.removeprefix(prefix): w
                for name, w in self.weights.items()
                if name.startswith(prefix)
            }
            entities = self.entities[self.block.links[relation_idx // 2].rows]
            subgraph = self.block.of_type(relation_idx // 2)
            layers.append(
                AttentionLayer(
                    weights,
                    subgraph,
                    self.transactions,
                    entities,
                    self.dropout.at(relation_idx + 1),
                )
            )
        self.to_entities, self.to_transactions = layers[::2], layers[1::2]

    def new_transactions(self) -> np.ndarray:
        return sum(
            layer.new_transactions() * layer.block.links[0].exists[:, None]
            for layer in self.to_transactions
        )

    def share(self) -> np.ndarray:
        return np.concatenate([layer.share() for layer in self.to_entities])

    def new_entities(self, totals: np.ndarray) -> np.ndarray:
        layer_links = zip(self.to_entities, self.block.links, strict=True)
        return np.concatenate(
            [layer.new_entities(totals[link.rows]) for layer, link in layer_links]
        )

    def backward(
        self,
        d_output: np.ndarray,
        d_local: np.ndarray | None,
        d_total: np.ndarray | None,
    ) -> Gradients:
        d_weights = {}
        d_transactions = np.zeros_like(self.transactions)
        d_entities = np.zeros_like(self.entities)
        for type_idx, link in enumerate(self.block.links):
            d_entity_outputs = (
                (None, None)
                if d_local is None
                else (d_local[link.rows], d_total[link.rows])
            )
            to_entity_grads = self.to_entities[type_idx].backward(
                None, *d_entity_outputs
            )
            to_txn_grads = self.to_transactions[type_idx].backward(
                d_output * link.exists[:, None], None, None
            )
            for relation_idx, grads in enumerate(
                (to_entity_grads, to_txn_grads), 2 * type_idx
            ):
                d_weights |= {
                    f"relation{relation_idx}.{name}": gradient
                    for name, gradient in grads.weights.items()
                }
                d_transactions += grads.transactions
                d_entities[link.rows] += grads.entities
        return Gradients(d_weights, d_transactions, d_entities)


def _leaky_relu_slopes(scores: np.ndarray) -> np.ndarray:
    return np.where(scores > 0, 1.0, NEGATIVE_SLOPE).astype(scores.dtype)


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("...h,...h->...", left, right)


def _shifted_exp(
    logits: np.ndarray, mask: np.ndarray, index: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the max logit per index (0 if there is none) and exp(logit - max), for the logits where `mask` is true."""
    logits = np.where(mask, logits, -np.inf)
    max_logits = np.full((size, logits.shape[1]), -np.inf, logits.dtype)
    np.maximum.at(max_logits, index, logits)
    max_logits[np.isneginf(max_logits)] = 0
    return max_logits, np.exp(logits - max_logits[index])
