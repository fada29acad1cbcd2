"""Graph neural network inference.

Inputs are linked transactions: transaction_id, `numbers`, `codes`, and one key column per entity type.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.arrays import pack_matrix, to_list_array, unpack_matrix
from txnrisk.functions.keys import ENTITY_TYPES
from txnrisk.models.gnn.blocks import (
    Block,
    BlockGraph,
    BlockProgram,
    partition_by_block,
    plan_blocks,
    with_edge_columns,
)
from txnrisk.models.gnn.embeddings import checksum_sql
from txnrisk.models.gnn.network import Network
from txnrisk.models.gnn.parcels import serialize_blocks
from txnrisk.models.gnn.passes import NetworkPass, get_forward_merges, fraud_probability
from txnrisk.operators.graph import NODE_TYPES
from txnrisk.runtime import (
    cached,
    checkpoint,
    eager_shuffle_cleanup,
    materialize,
    temporarily_materialized,
)
from txnrisk.schema import ID
from txnrisk.sources.lookup import HashedLookup

# Feature values are repetitive and compress well, so about this many take the shuffle space of one vector component.
FEATURES_PER_COMPONENT = 4
# The vector width that the default block size is designed for.
REFERENCE_WIDTH = 128


def encode_nodes(
    linked: DataFrame, network: Network, carried: Sequence[str] = ()
) -> DataFrame:
    """Return each transaction's initial hidden vector and edges in the block input format."""
    return with_edge_columns(
        linked.select(
            ID,
            *carried,
            *ENTITY_TYPES,
            network.transaction_vectors(packed=True).alias("vector"),
        )
    )


def build_block_graph(
    linked: DataFrame,
    network: Network | None,
    carried: Sequence[str] = (),
    long_lived: bool = False,
    plan: tuple[Column, int] | None = None,
) -> BlockGraph:
    """Partition transactions into compressed blocks using `plan`, which defaults to `plan_blocks(linked)`.

    Transactions are encoded up front if that reduces their size. Otherwise, or without a `network`, blocks keep their
    input features and encode them on each pass, so the graph works with any network. `long_lived` forces encoding
    when there is a `network` and checkpoints the blocks, so a lost block is reloaded rather than recomputed.
    """
    block_id, num_blocks = plan or plan_blocks(linked)
    nodes = with_edge_columns(
        linked.select(
            ID, block_id.alias("block"), *carried, *ENTITY_TYPES, "numbers", "codes"
        )
    )
    if network is not None and (long_lived or _should_encode_first(network)):
        encoder = network.transaction_encoder()

        def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
            vectors = pack_matrix(encoder(batch["numbers"], batch["codes"]))
            return batch.drop_columns(["numbers", "codes"]).append_column(
                "vector", vectors
            )

        serialized = serialize_blocks(nodes, encode)
        dtypes = [*nodes.drop("numbers", "codes").dtypes, ("vector", "binary")]
    else:
        serialized = serialize_blocks(nodes)
        dtypes = nodes.dtypes
    return BlockGraph.of_parcels(
        checkpoint(serialized) if long_lived else serialized, num_blocks, dtypes
    )


@contextmanager
def cached_block_graph(
    linked: DataFrame,
    network: Network | None,
    carried: Sequence[str] = (),
    long_lived: bool = False,
) -> Iterator[BlockGraph]:
    """Yield the graph from `build_block_graph`, cached for the duration of the context."""
    graph = build_block_graph(linked, network, carried, long_lived)
    with cached(graph.parcels):
        yield graph


def make_forward_program(network: Network, last_entities: bool = False) -> BlockProgram:
    return lambda block: NetworkPass(network, block).forward(last_entities)


def score_blocks(
    graph: BlockGraph,
    network: Network,
    carried: Sequence[str] = (),
    split: str | None = None,
) -> DataFrame:
    """Return both logits and the fraud `score` for each transaction.

    `split` filters only the output; all transactions take part in message passing.
    """

    def program(block: Block):
        state = NetworkPass(network, block)
        yield from state.forward()
        logits = state.logits()
        scores = {
            "logit_clear": logits[:, 0],
            "logit_fraud": logits[:, 1],
            "score": fraud_probability(logits),
        }
        scored = pa.table({name: block.nodes[name] for name in (ID, *carried)} | scores)
        return (
            scored
            if split is None
            else scored.filter(pc.equal(block.nodes["split"], split))
        )

    graph = graph.exchange(
        program, get_forward_merges(network.architecture), shared_only=True
    )
    passthrough_dtypes = graph.nodes.select(ID, *carried).dtypes
    passthrough_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in passthrough_dtypes
    )
    return graph.run(
        program,
        f"{passthrough_schema}, logit_clear double, logit_fraud double, score double",
    )


def score_graph(
    linked: DataFrame,
    network: Network,
    carried: Sequence[str] = (),
    split: str | None = None,
) -> DataFrame:
    """Build a single graph from the linked transactions and score it with `score_blocks`."""
    with cached_block_graph(linked, network, carried) as graph, eager_shuffle_cleanup(
        linked.sparkSession
    ):
        return materialize(score_blocks(graph, network, carried, split))


def score_features_only(view: DataFrame, network: Network) -> DataFrame:
    """Score a graph view using only the encoder and the output layer. No graph is needed, but a network with
    message-passing layers was not trained to be used this way."""
    weight = network.weights["output.weight"]
    bias = network.weights["output.bias"]

    @F.arrow_udf("double")
    def predict_probability(vectors: pa.Array) -> pa.Array:
        return pa.array(fraud_probability(unpack_matrix(vectors) @ weight.T + bias))

    return view.select(
        ID, predict_probability(network.transaction_vectors(packed=True)).alias("score")
    )


def encode_entities(entities: DataFrame, network: Network) -> DataFrame:
    """Add a `vector` column with the initial hidden vector of each (entity_type, entity_key)."""

    @F.arrow_udf("array<double>")
    def encode(types: pa.Array, checksums: pa.Array) -> pa.Array:
        vectors = np.zeros((len(types), network.architecture.hidden_channels))
        for entity_type in ENTITY_TYPES:
            mask = pc.equal(types, entity_type).to_numpy(zero_copy_only=False)
            vectors[mask] = network.entity_vectors(
                entity_type, checksums.to_numpy()[mask]
            )
        return to_list_array(vectors)

    return entities.withColumn(
        "vector", encode("entity_type", F.expr(checksum_sql("entity_key")))
    )


def compute_node_vectors(linked: DataFrame, network: Network) -> DataFrame:
    """Return (node_type, node_key, vector) for every node after the network's last layer.

    Nothing is materialized or cached: the passes form one query plan and all reuse the same shuffle of the blocks.
    An entity is exchanged once per block that references it, so narrow vectors use fewer, larger blocks.
    """

    def program(block: Block):
        state = NetworkPass(network, block)
        yield from state.forward(last_entities=True)
        node_counts = [len(block.ids), *(link.size for link in block.links)]
        keys = [
            pa.array(block.ids).cast(pa.string()),
            pc.utf8_slice_codeunits(block.entities, 2),
        ]
        vectors = to_list_array(np.concatenate([state.transactions, state.entities]))
        nodes = pa.table(
            {
                "node_type": np.repeat(NODE_TYPES, node_counts),
                "node_key": pa.concat_arrays(keys),
                "vector": vectors,
            }
        )
        entity_mask = block.owned().to_numpy() & block.real.ravel()
        return nodes.filter(
            np.concatenate([np.ones(len(block.ids), bool), entity_mask])
        )

    merges = get_forward_merges(network.architecture, last_entities=True)
    scale = (
        max(REFERENCE_WIDTH // network.architecture.share_width, 1)
        if _should_encode_first(network)
        else 1
    )
    exchanged_graph = build_block_graph(
        linked, network, plan=plan_blocks(linked, scale)
    ).exchange(program, merges, shared_only=True)
    return exchanged_graph.run(
        program, "node_type string, node_key string, vector array<double>"
    )


def build_entity_message_lookup(
    linked: DataFrame, network: Network
) -> HashedLookup | None:
    """Build a lookup of each entity's aggregated messages at every layer but the last, or return None if the network
    is too shallow to need one. This is all that `score_against_frozen_graph` needs from the frozen graph.
    """
    merges = get_forward_merges(network.architecture)
    if not merges:
        return None
    total_cols = [f"total{i}" for i in range(len(merges))]

    def program(block: Block):
        steps = NetworkPass(network, block).forward()
        total = None
        columns = {"entity": block.entities}
        for name in total_cols:
            total = yield steps.send(total)
            columns[name] = pack_matrix(total)
        return pa.table(columns).filter(block.owned())

    schema = ", ".join(["entity string", *(f"{name} binary" for name in total_cols)])
    with eager_shuffle_cleanup(linked.sparkSession), ExitStack() as stack:
        # Free the storage used by the blocks and their exchanges before building the lookup.
        with cached_block_graph(linked, network) as graph:
            exchanged_graph = graph.exchange(program, merges, shared_only=True)
            messages = stack.enter_context(
                temporarily_materialized(exchanged_graph.run(program, schema))
            )
        return HashedLookup(messages, "entity")


def score_against_frozen_graph(
    graph: BlockGraph, network: Network, message_lookup: HashedLookup | None
) -> DataFrame:
    """Score transactions that receive messages from a frozen graph's entities without updating them.

    Entities missing from the frozen graph get all-zero totals. Each score is independent of the other transactions
    being scored.
    """
    if message_lookup is None:
        return score_blocks(graph, network)
    zero_total = F.lit(np.zeros(network.architecture.share_width).tobytes())
    entities = graph.known_entities()
    messages = message_lookup.join(entities)
    totals = messages.withColumns(
        {
            name: F.coalesce(name, zero_total)
            for name in messages.drop(*entities.columns).columns
        }
    )
    return score_blocks(
        replace(graph, totals=partition_by_block(totals, graph.blocks)), network
    )


def _should_encode_first(network: Network) -> bool:
    return network.architecture.hidden_channels * FEATURES_PER_COMPONENT <= len(
        network.features.columns
    )
