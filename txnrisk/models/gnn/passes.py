"""The network's forward and backward passes for a single block.

Each `yield` is an exchange: it sends Spark this block's per-entity partial aggregate and resumes with the total across
all blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Sequence
from functools import partial

import numpy as np

from txnrisk.functions.arrays import unpack_matrix
from txnrisk.functions.keys import ENTITY_TYPES
from txnrisk.models.gnn.blocks import Block, MergeFn, sum_by_index
from txnrisk.models.gnn.dropout import Dropout
from txnrisk.models.gnn.layers import Layer, Tensors
from txnrisk.models.gnn.network import Architecture, Network

Exchanges = Generator[Callable[[], np.ndarray], np.ndarray, None]


def get_forward_merges(
    architecture: Architecture, last_entities: bool = False, num_passes: int = 1
) -> list[MergeFn]:
    """Return one merge per exchange in `NetworkPass.forward`. Scoring does not need the last layer's entity vectors."""
    merge = partial(
        architecture.layer_type.merge, heads=architecture.gat_heads * num_passes
    )
    return [merge] * (
        architecture.num_layers if last_entities else architecture.num_layers - 1
    )


def get_backward_merges(architecture: Architecture) -> list[MergeFn]:
    return [
        sum_by_index
        for i in range(architecture.num_layers - 1)
        if _partial_has_gradient(architecture, i)
    ]


def get_constant_merges(architecture: Architecture) -> list[MergeFn]:
    """Return the merges for exchanges that do not depend on trainable weights, so training runs them only once."""
    return (
        []
        if _partial_has_gradient(architecture, 0)
        else get_forward_merges(architecture)[:1]
    )


def fraud_probability(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, logits[:, 0] - logits[:, 1]))


class NetworkPass:
    """State of one pass over a block. `transactions` and `entities` hold the latest hidden vectors from `forward`.

    Passing `dropout` enables training mode, which saves the intermediate state that `backward` needs. Computation uses
    the dtype of the network's weights.
    """

    def __init__(
        self, network: Network, block: Block, dropout: Dropout | None = None
    ) -> None:
        self.network, self.block = network, block
        self.training = dropout is not None
        self.dropout = dropout or Dropout()
        self.precision = network.weights["output.weight"].dtype
        self.transactions = np.asarray(
            _get_initial_vectors(network, block), self.precision
        )
        typed_links = zip(ENTITY_TYPES, block.links, strict=True)
        self.entities = np.concatenate(
            [
                network.entity_vectors(t, block.checksums[link.rows])
                for t, link in typed_links
            ],
            dtype=self.precision,
        )
        self._layers: list[Layer] = []
        self._gates: list[tuple[np.ndarray, np.ndarray]] = []

    def forward(self, last_entities: bool = False) -> Exchanges:
        """Apply every layer, with ReLU and dropout between layers but not after the last."""
        architecture = self.network.architecture
        for i in range(architecture.num_layers):
            if i > 0:
                self._activate(self.dropout.at(i, 1))
            weights = self.network.layer_weights(i)
            layer = architecture.layer_type(
                weights,
                self.block,
                self.transactions,
                self.entities,
                self.dropout.at(i, 2),
                frozen_inputs=i == 0,
            )
            if self.training:
                self._layers.append(layer)
            if last_entities or i < architecture.num_layers - 1:
                self.entities = layer.new_entities(
                    np.asarray((yield layer.share), self.precision)
                )
            self.transactions = layer.new_transactions()

    def replay(self, totals: Sequence[np.ndarray]) -> Callable[[], np.ndarray] | None:
        """Replay `forward` with known totals. Return a callable for the next partial aggregate, or None if finished."""
        steps = self.forward()
        partial_fn = next(steps, None)
        for total in totals:
            partial_fn = _advance_generator(steps, total)
        return partial_fn

    def logits(self) -> np.ndarray:
        weights = self.network.weights
        return np.asarray(
            self.transactions @ weights["output.weight"].T + weights["output.bias"],
            np.float64,
        )

    def backward(
        self, d_logits: np.ndarray
    ) -> Generator[Callable[[], np.ndarray], np.ndarray, Tensors]:
        """Compute this block's contribution to the gradient of every trainable tensor."""
        d_logits = np.asarray(d_logits, self.precision)
        gradients = {
            "output.weight": d_logits.T @ self.transactions,
            "output.bias": d_logits.sum(0),
        }
        d_transactions = d_logits @ self.network.weights["output.weight"]
        d_entities = None
        for i in reversed(range(len(self._layers))):
            layer, d_total = self._layers.pop(), None
            if d_entities is not None and _partial_has_gradient(
                self.network.architecture, i
            ):
                d_total = np.asarray((yield d_entities.view), self.precision)
            d_weights, d_transactions, d_entities = layer.backward(
                d_transactions, d_entities, d_total
            )
            gradients |= {
                f"layer{i}.{name}": gradient for name, gradient in d_weights.items()
            }
            if i > 0:
                transaction_mask, entity_mask = self._gates[i - 1]
                d_transactions *= transaction_mask
                d_entities *= entity_mask
        return gradients

    def _activate(self, dropout: Dropout) -> None:
        if not self.training:
            np.maximum(self.transactions, 0, out=self.transactions)
            np.maximum(self.entities, 0, out=self.entities)
            return
        width = self.transactions.shape[1]
        transaction_mask = (self.transactions > 0) * dropout.at(1).factors(
            self.block.ids, width
        )
        entity_mask = (self.entities > 0) * dropout.at(2).factors(
            self.block.checksums, width
        )
        self.transactions *= transaction_mask
        self.entities *= entity_mask
        self._gates.append((transaction_mask, entity_mask))


def forward_with_eval_pass(
    train_pass: NetworkPass, num_shared_exchanges: int
) -> Generator[Callable[[], np.ndarray], np.ndarray, Callable[[], list[np.ndarray]]]:
    """Run a training pass whose exchanges also carry the partial aggregates of an evaluation pass (no dropout).

    Return a function that provides the totals needed to replay the evaluation pass. The first `num_shared_exchanges`
    are identical for both passes. The evaluation pass runs lazily, only when its partial aggregate or its totals are
    needed.
    """
    block, received = train_pass.block, []

    def get_eval_totals(include_next_partial: bool = False) -> list[np.ndarray]:
        if not include_next_partial and (
            len(received) <= num_shared_exchanges or block.exchanged.all()
        ):
            return received
        eval_steps = NetworkPass(train_pass.network, block).forward()
        totals = []
        total = None
        for i, exchanged in enumerate(received):
            eval_partial_fn = eval_steps.send(total)
            total = (
                exchanged
                if i < num_shared_exchanges
                else np.where(block.exchanged[:, None], exchanged, eval_partial_fn())
            )
            totals.append(total)
        return [*totals, eval_steps.send(total)()] if include_next_partial else totals

    def concat_partials() -> np.ndarray:
        train_partial = partial_fn()
        already_exchanged = len(received) < block.exchanges
        return np.hstack(
            [
                train_partial,
                (
                    np.zeros_like(train_partial)
                    if already_exchanged
                    else get_eval_totals(include_next_partial=True)[-1]
                ),
            ]
        )

    train_steps = train_pass.forward()
    partial_fn = next(train_steps, None)
    while partial_fn is not None:
        if len(received) < num_shared_exchanges:
            train_total = eval_total = yield partial_fn
        else:
            train_total, eval_total = np.hsplit((yield concat_partials), 2)
        received.append(eval_total)
        partial_fn = _advance_generator(train_steps, train_total)
    return get_eval_totals


def _get_initial_vectors(network: Network, block: Block) -> np.ndarray:
    """Return the initial transaction vectors, encoding them from the block's features if not precomputed."""
    if "vector" in block.nodes.column_names:
        return unpack_matrix(block.nodes["vector"])
    return network.transaction_encoder()(block.nodes["numbers"], block.nodes["codes"])


def _advance_generator(
    steps: Exchanges, totals: np.ndarray
) -> Callable[[], np.ndarray] | None:
    try:
        return steps.send(totals)
    except StopIteration:
        return None


def _partial_has_gradient(architecture: Architecture, layer_index: int) -> bool:
    """Return whether the layer's partial aggregate contributes to the gradient.

    The first layer's inputs are frozen, so its partial aggregate contributes only if it uses weights itself.
    """
    return layer_index > 0 or architecture.layer_type.share_uses_weights
