import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.brute_force import auc
from tests.support.compare import to_pandas
from tests.support.dense_network import DenseGraph
from txnrisk.functions.keys import ENTITY_TYPES
from txnrisk.models.gnn import blocks, scoring
from txnrisk.models.gnn.dropout import Dropout
from txnrisk.models.gnn.layers import SageLayer
from txnrisk.models.gnn.network import Architecture, Network, tensors_to_dataframe
from txnrisk.models.gnn.passes import NetworkPass
from txnrisk.models.gnn.scoring import (
    cached_block_graph,
    build_entity_message_lookup,
    score_graph,
    score_against_frozen_graph,
)
from txnrisk.operators.fitting import CategoryState, NumericState
from txnrisk.operators.preprocessing import Preprocessor
from txnrisk.runtime import create_small_dataframe
from txnrisk.sources.runs import RunStore

NUM_TRANSACTIONS = 60
RNG = np.random.default_rng(5)
NUMBERS = RNG.normal(size=(NUM_TRANSACTIONS, 3))
CODES = RNG.integers(-1, 5, (NUM_TRANSACTIONS, 1))
LABELS = (NUMBERS[:, 0] + RNG.normal(size=NUM_TRANSACTIONS) > 0.7).astype(int)
SPLITS = np.repeat(["train", "val", "test"], [36, 14, 10])
# Every entity type has a hub node, and some transactions have a null key and so lack that edge.
KEYS = [
    [RNG.choice(["hub", "hub", None, *"abcdefg", f"own{row}"]) for _ in ENTITY_TYPES]
    for row in range(NUM_TRANSACTIONS)
]
DENSE_GRAPH = DenseGraph(NUMBERS, CODES, KEYS, ["m1"])


@pytest.fixture(scope="module")
def linked(spark):
    rows = [
        (i, LABELS[i], SPLITS[i], NUMBERS[i], CODES[i].tolist(), *KEYS[i])
        for i in range(NUM_TRANSACTIONS)
    ]
    schema = "transaction_id bigint, is_fraud int, split string, numbers array<double>, codes array<int>"
    return create_small_dataframe(
        spark, rows, schema + "".join(f", {name} string" for name in ENTITY_TYPES)
    )


@pytest.fixture
def only_shared_entities_travel(monkeypatch):
    """Return a check that partial aggregates were shuffled for hubs but not for single-transaction entities."""
    original_merge = blocks._merge_across
    shuffled = set()

    def record_and_merge(partials_df, *args):
        shuffled.update(row.entity for row in partials_df.select("entity").collect())
        return original_merge(partials_df, *args)

    monkeypatch.setattr(blocks, "_merge_across", record_and_merge)
    return lambda: any("hub" in entity for entity in shuffled) and not any(
        "own" in entity for entity in shuffled
    )


def create_test_network(conv_type, num_layers, weight_std=0.5):
    numeric_states = [NumericState(name, 0, 0.0, 0.0, 1.0) for name in "xyz"]
    preprocessor = Preprocessor(
        numeric_states, [CategoryState("m1", 3, list("abc"), True, 2)], vocabulary=None
    )
    network = Network.seeded(
        Architecture(
            conv_type, 4, num_layers, 2, embedding_dim_other=3, entity_rows=256
        ),
        preprocessor,
    )
    return network.with_trained(
        np.random.default_rng(1).normal(0, weight_std, len(network.trained_vector()))
    )


def create_run_store(spark, folder, **networks_by_run_id):
    store = RunStore(spark, str(folder))
    for run_id, network in networks_by_run_id.items():
        settings = network.architecture.settings() | {
            "num_nodes_per_type": {"transaction": NUM_TRANSACTIONS}
        }
        store.save(
            run_id, settings, saved_weights=tensors_to_dataframe(spark, network.weights)
        )
    return store


def compute_dense_scores(network, graph=DENSE_GRAPH):
    return graph.scores(
        network.weights, network.architecture.conv_type, network.architecture.num_layers
    )


def compute_dense_loss(network, split):
    scores = compute_dense_scores(network)
    train_labels = LABELS[SPLITS == "train"]
    weights = np.where(
        LABELS == 1, 1 / train_labels.sum(), 1 / (1 - train_labels).sum()
    ) * (SPLITS == split)
    return np.average(
        -np.log(np.where(LABELS == 1, scores, 1 - scores)), weights=weights
    )


def slope(loss_fn, network, direction, step=1e-6):
    network_plus, network_minus = (
        network.with_trained(network.trained_vector() + sign * step * direction)
        for sign in (1, -1)
    )
    return (loss_fn(network_plus) - loss_fn(network_minus)) / (2 * step)


def collect_scores_by_id(scores_df):
    return to_pandas(scores_df).sort_values("transaction_id").score


def test_dropout_preserves_expected_value_and_differs_by_random_stream():
    nodes = np.arange(4000)
    factors = Dropout(0.25, (1,)).factors(nodes, 10)
    assert (factors.mean(), (factors == 0).mean()) == pytest.approx((1, 0.25), abs=0.01)
    assert (Dropout(0.25, (1,)).factors(nodes[::-1], 10)[::-1] == factors).all()
    assert (Dropout(0.25, (2,)).factors(nodes, 10) != factors).any()


@pytest.mark.parametrize("conv_type", ["SAGE", "GAT"])
def test_scores_match_reference_with_multiple_blocks_per_task_and_tree_aggregation(
    linked, monkeypatch, conv_type
):
    limits = {
        "BLOCK_ROWS": 5,
        "MIN_BLOCK_ROWS": 1,
        "MAX_PARTITIONS": 3,
        "MAX_SHARES_PER_MERGE": 3,
        "MAX_HOT_KEYS": 2,
    }
    for name, value in limits.items():
        monkeypatch.setattr(blocks, name, value)
    network = create_test_network(conv_type, 3)
    np.testing.assert_allclose(
        collect_scores_by_id(score_graph(linked, network)),
        compute_dense_scores(network),
    )


def test_attention_is_numerically_stable_with_large_logits(linked):
    network = create_test_network("GAT", 2)
    scaled = replace(
        network,
        weights={
            name: w * 1e4 if ".att_" in name else w
            for name, w in network.weights.items()
        },
    )
    np.testing.assert_allclose(
        collect_scores_by_id(score_graph(linked, scaled)), compute_dense_scores(scaled)
    )


@pytest.mark.parametrize(("conv_type", "layers"), [("GAT", 2), ("RGCN", 1)])
def test_new_transactions_receive_messages_only_from_frozen_graph(
    linked, conv_type, layers
):
    network = create_test_network(conv_type, layers)
    message_lookup = build_entity_message_lookup(
        linked.where("split != 'test'"), network
    )
    with cached_block_graph(linked.where("split = 'test'"), network) as graph:
        scores = collect_scores_by_id(
            score_against_frozen_graph(graph, network, message_lookup)
        )
    np.testing.assert_allclose(
        scores,
        compute_dense_scores(
            network, DenseGraph(NUMBERS, CODES, KEYS, ["m1"], range(50, 60))
        )[50:],
    )


def test_rejects_missing_tensors_and_shape_mismatches():
    network = create_test_network("SAGE", 1)
    with pytest.raises(ValueError, match="lack"):
        replace(network, architecture=replace(network.architecture, num_layers=2))
    with pytest.raises(ValueError, match="shape"):
        replace(network, weights={**network.weights, "embed.m1": np.zeros((4, 3))})


def test_scoring_does_not_shuffle_wide_vectors_or_block_local_entities(
    linked, only_shared_entities_travel
):
    network = create_test_network("SAGE", 3)
    np.testing.assert_allclose(
        collect_scores_by_id(score_graph(linked, network)),
        compute_dense_scores(network),
    )
    assert only_shared_entities_travel()
    with cached_block_graph(linked, network) as graph:
        assert "vector" not in graph.nodes.columns


def test_scores_block_with_no_shared_entities(linked):
    network = create_test_network("GAT", 3)
    single_txn_graph = DenseGraph(NUMBERS[:1], CODES[:1], KEYS[:1], ["m1"])
    scores_df = score_graph(linked.where("transaction_id = 0"), network)
    np.testing.assert_allclose(
        collect_scores_by_id(scores_df), compute_dense_scores(network, single_txn_graph)
    )


def test_new_transactions_use_history_without_shuffling_block_local_entities(
    linked, only_shared_entities_travel
):
    network = create_test_network("SAGE", 3)
    combined_df = linked.withColumn(
        "split", F.expr("if(transaction_id % 3 = 0, 'new', 'history')")
    )
    scores_df = score_graph(combined_df, network, ["split"], "new")
    np.testing.assert_allclose(
        collect_scores_by_id(scores_df), compute_dense_scores(network)[::3]
    )
    assert only_shared_entities_travel()


def test_frozen_graph_includes_block_local_entities(
    linked, only_shared_entities_travel
):
    network = create_test_network("SAGE", 3)
    frozen_graph = DenseGraph(NUMBERS, CODES, KEYS, ["m1"], range(50, 60))
    message_lookup = build_entity_message_lookup(
        linked.where("split != 'test'"), network
    )
    with cached_block_graph(linked.where("split = 'test'"), network) as graph:
        scores = collect_scores_by_id(
            score_against_frozen_graph(graph, network, message_lookup)
        )
    np.testing.assert_allclose(scores, compute_dense_scores(network, frozen_graph)[50:])
    assert only_shared_entities_travel()


@pytest.mark.parametrize("conv_type", ["GAT", "TYPED_GAT", "RGCN", "SAGE"])
def test_layer_outputs_all_nodes_but_shuffles_only_shared_entities(
    linked, only_shared_entities_travel, conv_type
):
    network = create_test_network(conv_type, 1)
    vectors = (
        to_pandas(scoring.compute_node_vectors(linked, network))
        .set_index(["node_type", "node_key"])
        .vector
    )
    transactions = [("transaction", str(i)) for i in range(NUM_TRANSACTIONS)]
    entities = {
        (name, key)
        for keys in KEYS
        for name, key in zip(ENTITY_TYPES, keys)
        if key is not None
    }
    assert sorted(vectors.index) == sorted([*transactions, *entities])
    logits = (
        np.stack(vectors[transactions]) @ network.weights["output.weight"].T
        + network.weights["output.bias"]
    )
    np.testing.assert_allclose(
        1 / (1 + np.exp(logits @ [1, -1])), compute_dense_scores(network)
    )
    assert only_shared_entities_travel()


def test_blocks_compress_features_losslessly(spark):
    key_exprs = (
        f"string(id % {50 + i}) AS {name}" for i, name in enumerate(ENTITY_TYPES)
    )
    features_expr = "transform(sequence(1, 80), no -> (pmod(hash(id, no), 3) - 1.1D) / 7) AS numbers"
    df = spark.range(4000).selectExpr(
        "id AS transaction_id", features_expr, "array(1, 2) AS codes", *key_exprs
    )
    with cached_block_graph(df, None) as graph:
        assert (
            graph.parcels.agg(F.sum(F.length("parcel"))).first()[0] < 4000 * 80 * 8 / 4
        )
        decoded_rows = graph.select("transaction_id", "numbers").collect()
    assert dict(decoded_rows) == dict(df.select("transaction_id", "numbers").collect())


def test_aggregate_shuffle_size_is_amortized_across_blocks_in_a_task(
    spark, monkeypatch, new_shuffles
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 100)
    monkeypatch.setattr(blocks, "MIN_BLOCK_ROWS", 1)
    key_exprs = (f"string(id % 5) AS {name}" for name in ENTITY_TYPES)
    df = spark.range(3200).selectExpr(
        "id AS transaction_id", "array(1D) AS numbers", "array(1) AS codes", *key_exprs
    )

    def generate_partials(block):
        yield lambda: np.random.default_rng(block.number).normal(
            size=(len(block.entities), 256)
        )

    with cached_block_graph(df, None) as graph:
        totals_df = graph.exchange(generate_partials, [blocks.sum_by_index]).totals
        received_bytes = sum(len(row.total0) for row in totals_df.collect())
        _, shuffle_bytes = max(new_shuffles().items())
    assert received_bytes == 32 * 20 * 256 * 8 and shuffle_bytes < received_bytes / 4


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_sum_by_index_adds_wide_rows_in_order_without_per_element_index(precision):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(5000, 128)).astype(precision)
    index = rng.zipf(1.3, 5000) % 400
    expected = np.zeros((410, 128))
    np.add.at(expected, index, values)
    tracemalloc.start()
    sums = blocks.sum_by_index(values, index, 410)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_array_equal(sums, expected.astype(precision), strict=True)
    assert peak_bytes < values.nbytes


@pytest.mark.parametrize("conv_type", ["TYPED_GAT", "RGCN", "SAGE"])
def test_layer_shuffles_blocks_once_without_materializing_vectors(
    linked, scratch_entries, capsys, conv_type
):
    entries_before = scratch_entries()
    nodes_df = scoring.compute_node_vectors(linked, create_test_network(conv_type, 1))
    assert (
        sum(row.node_type == "transaction" for row in nodes_df.collect())
        == NUM_TRANSACTIONS
    )
    nodes_df.explain()
    final_plan, _ = capsys.readouterr().out.split("== Initial Plan ==")
    assert final_plan.count("MapInArrow") == 1 and scratch_entries() == entries_before


@pytest.fixture(scope="module")
def one_block(linked):
    return blocks.Block(
        blocks.with_edge_columns(linked.withColumn("block", F.lit(0)))
        .toArrow()
        .sort_by("transaction_id")
    )


@pytest.mark.parametrize("conv_type", ["RGCN", "SAGE"])
def test_backward_pass_skips_gradients_for_frozen_input_vectors(
    one_block, monkeypatch, conv_type
):
    network = create_test_network(conv_type, 2)
    layer_grads = []
    layer_type = network.architecture.layer_type
    original_backward = layer_type.backward
    monkeypatch.setattr(
        layer_type,
        "backward",
        lambda *args: layer_grads.append(original_backward(*args)) or layer_grads[-1],
    )
    monkeypatch.setattr("txnrisk.models.gnn.layers.ROWS_AT_ONCE", 7)
    total = NetworkPass(network, one_block).replay([])()
    network_pass = NetworkPass(network, one_block, Dropout())
    network_pass.replay([total])
    np.testing.assert_allclose(
        1 / (1 + np.exp(network_pass.logits() @ [1, -1])), compute_dense_scores(network)
    )
    assert not list(network_pass.backward(np.ones((NUM_TRANSACTIONS, 2))))
    assert [grads.transactions is None for grads in layer_grads] == [False, True]


def test_partial_aggregate_accumulates_in_float64_without_upcast_copy(one_block):
    block = blocks.Block(one_block.nodes.take(np.arange(6000) % NUM_TRANSACTIONS))
    vectors = np.random.default_rng(4).normal(size=(6000, 128)).astype(np.float32)
    vectors_with_count = np.column_stack([np.ones(6000), vectors])
    tracemalloc.start()
    partial_agg = SageLayer(
        {}, block, vectors, vectors[: len(block.entities)], Dropout()
    ).share()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_array_equal(
        partial_agg,
        np.concatenate(
            [link.scatter_heard(vectors_with_count) for link in block.links]
        ),
    )
    assert peak_bytes < vectors.nbytes


def test_narrow_layer_merges_hub_across_fewer_blocks_with_same_result(
    linked, monkeypatch
):
    network = create_test_network("RGCN", 1)
    original_merge = blocks._merge_across
    block_counts = []
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 5)
    monkeypatch.setattr(blocks, "MIN_BLOCK_ROWS", 1)
    monkeypatch.setattr(
        blocks,
        "_merge_across",
        lambda *args: block_counts.append(args[2]) or original_merge(*args),
    )
    baseline = sorted(scoring.compute_node_vectors(linked, network).collect())
    monkeypatch.setattr(scoring, "FEATURES_PER_COMPONENT", 0)
    narrow = sorted(scoring.compute_node_vectors(linked, network).collect())
    assert block_counts == [12, 4] and [row[:2] for row in narrow] == [
        row[:2] for row in baseline
    ]
    np.testing.assert_allclose(
        [row.vector for row in narrow], [row.vector for row in baseline], atol=1e-12
    )
