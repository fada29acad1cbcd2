"""Graph neural network (GNN) queries: single-layer outputs, scoring with saved runs, and training."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.keys import (
    CARD,
    ENTITY_COLUMNS,
    KEY_SOURCE_COLUMNS,
    with_entity_keys,
)
from txnrisk.models.gnn import scoring
from txnrisk.models.gnn.batches import cluster_batch_size
from txnrisk.models.gnn.layers import RELATION_COUNT
from txnrisk.models.gnn.network import Architecture, Network
from txnrisk.models.gnn.training import TrainingSettings
from txnrisk.operators.graph import (
    count_known_entities,
    get_distinct_entities,
    build_entity_nodes,
    to_homogeneous_graph,
    with_node_index,
)
from txnrisk.operators.metrics import is_predicted_fraud
from txnrisk.operators.preprocessing import UNSEEN_CODE
from txnrisk.plans import networks
from txnrisk.plans.embeddings import EmbeddingModel, learn_and_predict
from txnrisk.queries import common
from txnrisk.runtime import run_concurrently, create_scratch_dir, write_and_read
from txnrisk.schema import (
    CATEGORICAL_FEATURES,
    ID,
    LABEL,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    TIME,
    Features,
)
from txnrisk.sources.runs import RunStore, list_runs
from txnrisk.sources.tables import SourceTables

# Saved runs used by the queries.
WIDE_RUN = "sage_wide"
WIDE_ARCHITECTURE = Architecture("SAGE", hidden_channels=128, num_layers=3)
SMALL_RUNS = {
    "SAGE": "sage_small",
    "GAT": "attention_small",
    "RGCN": "relational_small",
}
SMALL_WIDTH = 16

EMBEDDED_FEATURES = Features(
    NUMERIC_FEATURES,
    (*CATEGORICAL_FEATURES, "card_id", "device_info", "id_31", "p_emaildomain"),
)


def run_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each saved run into its own directory and list the runs with their settings and status."""
    tables = SourceTables(spark, data_dir)
    store = RunStore(spark, f"{create_scratch_dir(spark, 'registry')}/runs")
    store.import_runs(
        tables["saved_runs"], tables["saved_weights"], tables["saved_trees"]
    )
    return list_runs(store)


def learn_category_embeddings(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Learn embeddings for the default categorical features, cards, devices, browsers and email domains.

    Return each new transaction's score, card code and number of categories unseen in training.
    """
    tables = SourceTables(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "embeddings")
    columns = EMBEDDED_FEATURES.columns + CARD.source_columns
    history_df, feed_df = (
        with_entity_keys(df, [CARD])
        for df in (tables.history(columns), tables.feed(columns))
    )
    paths = f"{scratch_dir}/model", f"{scratch_dir}/predictions"
    scores_df = learn_and_predict(
        history_df, feed_df, EMBEDDED_FEATURES, *paths, settings=settings
    )
    return (
        EmbeddingModel(spark, paths[0])
        .state()
        .graph_view(feed_df, ID, LABEL)
        .join(scores_df, ID)
        .selectExpr(
            ID,
            LABEL,
            f"bigint(codes[{EMBEDDED_FEATURES.categorical.index('card_id')}]) AS card_code",
            f"size(codes) - size(array_remove(codes, {UNSEEN_CODE})) AS unseen_features",
            "score",
        )
    )


def init_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a new network's seeded embeddings, one row per category and per entity, and summarize each vector."""
    tables = SourceTables(spark, data_dir)
    preprocessor, entities_df = run_concurrently(
        spark,
        lambda: common.fit_preprocessor(
            tables, features=Features(categorical=CATEGORICAL_FEATURES)
        ),
        lambda: build_entity_nodes(common.load_keyed_history(tables)),
    )
    return networks.store_embeddings(
        preprocessor, entities_df, create_scratch_dir(spark, "embeddings")
    ).selectExpr(
        "embedding_name",
        "row_no",
        "member_key",
        "size(vector) AS width",
        "aggregate(vector, 0D, (total, x) -> total + x) AS component_sum",
        "aggregate(vector, 0D, (total, x) -> total + x * x) AS square_sum",
    )


def encode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's initial hidden state, one row per dimension."""
    tables = SourceTables(spark, data_dir)
    linked_df, network = _load_history_and_network(
        tables, SMALL_RUNS["SAGE"], Architecture("SAGE", SMALL_WIDTH, 0)
    )
    return linked_df.select(
        ID, F.posexplode(network.transaction_vectors()).alias("dim", "state")
    )


def encode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's initial hidden state, one row per dimension."""
    tables = SourceTables(spark, data_dir)
    network = Network.load(
        tables, SMALL_RUNS["SAGE"], MODEL_FEATURES, Architecture("SAGE", SMALL_WIDTH, 0)
    )
    encoded_df = scoring.encode_entities(
        get_distinct_entities(common.load_keyed_history(tables)), network
    )
    return encoded_df.select(
        *ENTITY_COLUMNS, F.posexplode("vector").alias("dim", "state")
    )


def stack_node_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's initial hidden state keyed by its homogeneous graph ID, one row per dimension."""
    tables = SourceTables(spark, data_dir)
    linked_df, network = _load_history_and_network(
        tables, SMALL_RUNS["SAGE"], Architecture("SAGE", SMALL_WIDTH, 0)
    )
    graph = common.build_history_graph_structure(tables)
    transactions_df = with_node_index(
        linked_df.select(ID, network.transaction_vectors().alias("vector")),
        graph.transactions,
    )
    encoded_graph = replace(
        graph,
        transactions=transactions_df,
        entities=scoring.encode_entities(graph.entities, network),
    )
    nodes_df, _ = to_homogeneous_graph(encoded_graph, ["vector"])
    return nodes_df.select(
        "node_id", "node_type", F.posexplode("vector").alias("dim", "state")
    )


def sage_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's hidden state after one GraphSAGE layer with mean aggregation."""
    return _compute_first_layer_states(SourceTables(spark, data_dir), "SAGE")


def attention_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's hidden state after one four-head graph attention (GAT) layer."""
    return _compute_first_layer_states(SourceTables(spark, data_dir), "GAT")


def relational_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's hidden state after one R-GCN layer with separate weights per edge type."""
    return _compute_first_layer_states(SourceTables(spark, data_dir), "RGCN")


def typed_attention_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's hidden state after one four-head GAT layer with separate weights per edge type.

    No saved run has this architecture, so each relation reuses a layer of the GAT run with its heads rotated.
    """
    gat_config = Architecture("GAT", SMALL_WIDTH, 2)
    linked_df, gat_network = _load_history_and_network(
        SourceTables(spark, data_dir), SMALL_RUNS["GAT"], gat_config
    )
    weights = dict(gat_network.weights)
    for relation in range(RELATION_COUNT):
        layer = gat_network.layer_weights(relation // gat_config.gat_heads)
        heads = {
            f"head{i}": layer[f"head{(i + relation) % gat_config.gat_heads}"]
            for i in range(gat_config.gat_heads)
        }
        weights |= {
            f"layer0.relation{relation}.{name}": tensor
            for name, tensor in (layer | heads).items()
        }
    return _node_states(
        linked_df,
        Network(
            Architecture("TYPED_GAT", SMALL_WIDTH, 1), gat_network.features, weights
        ),
    )


def gnn_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logits and a score for each historical transaction using the saved three-layer network."""
    linked_df, network = _load_history_and_network(
        SourceTables(spark, data_dir), WIDE_RUN, WIDE_ARCHITECTURE
    )
    return scoring.score_graph(linked_df, network, ["split"]).withColumn(
        "flagged", is_predicted_fraud(F.col("score"))
    )


def temporal_graph_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transaction's point-in-time graph score with its full-graph score."""
    tables = SourceTables(spark, data_dir)
    linked_df, network = _load_history_and_network(
        tables, SMALL_RUNS["SAGE"], Architecture("SAGE", SMALL_WIDTH, 2), TIME
    )
    return networks.temporal_backtest(
        linked_df, network, create_scratch_dir(spark, "backtest")
    )


def evaluate_gnn(
    spark: SparkSession, data_dir: str, run_id: str = WIDE_RUN
) -> DataFrame:
    """Compute a saved run's metrics on the test split."""
    tables = SourceTables(spark, data_dir)
    linked_df, preprocessor = common.load_linked_history(tables)
    return networks.evaluate_gnn(
        linked_df,
        preprocessor.features,
        tables,
        run_id,
        create_scratch_dir(spark, "evaluation"),
    )


def compare_saved_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation and test metrics for all usable saved GNN runs, scored on the same materialized graph."""
    tables = SourceTables(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "comparison")
    linked_df, preprocessor = common.load_linked_history(tables)
    return networks.compare_runs(
        write_and_read(linked_df, f"{scratch_dir}/graph"),
        preprocessor.features,
        tables,
        f"{scratch_dir}/comparison",
    )


def infer_gnn_features_only(
    spark: SparkSession, data_dir: str, run_id: str = WIDE_RUN
) -> DataFrame:
    """Write predictions for the new transactions using only a run's encoder and output layer."""
    tables = SourceTables(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "inference")
    feed_df = tables.feed(MODEL_FEATURES.columns)
    state_path = common.fit_and_save_preprocessor(tables, scratch_dir)
    return networks.infer_features_only(
        feed_df, state_path, tables, run_id, f"{scratch_dir}/predictions"
    )


def infer_gnn_with_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new transactions on a graph that includes the history, and count each one's previously seen entities."""
    tables = SourceTables(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "inference")

    def score_feed() -> DataFrame:
        linked_df, preprocessor = common.load_linked_history(tables)
        network = Network.load(
            tables, WIDE_RUN, preprocessor.features, WIDE_ARCHITECTURE
        )
        return networks.infer_with_graph(
            tables.feed(common.GRAPH_COLUMNS),
            linked_df,
            preprocessor,
            network,
            f"{scratch_dir}/predictions",
        )

    def count_known_feed_entities() -> DataFrame:
        keyed_feed_df = with_entity_keys(tables.feed(KEY_SOURCE_COLUMNS))
        return count_known_entities(
            keyed_feed_df, get_distinct_entities(common.load_keyed_history(tables))
        )

    scores_df, known_counts_df = run_concurrently(
        spark, score_feed, count_known_feed_entities
    )
    return known_counts_df.join(scores_df, ID)


def resume_sage_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a run for five epochs, save it as a new run, and return losses, gradient norm and validation AUC."""
    source_run_id = SMALL_RUNS["SAGE"]
    linked_df, network = _load_history_and_network(
        SourceTables(spark, data_dir),
        source_run_id,
        Architecture("SAGE", SMALL_WIDTH, 2),
    )
    store = RunStore(spark, f"{create_scratch_dir(spark, 'training')}/runs")
    return networks.continue_training(
        linked_df, network, store, f"{source_run_id}_continued"
    ).drop("learning_rate")


def train_sage(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train and save a GraphSAGE network, then score all transactions with the best epoch's weights."""
    return _train(SourceTables(spark, data_dir), Architecture("SAGE"), settings)


def train_attention(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Like `train_sage`, with four-head GAT layers."""
    return _train(SourceTables(spark, data_dir), Architecture("GAT"), settings)


def train_typed_attention(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Like `train_sage`, with separate four-head attention per edge type."""
    return _train(SourceTables(spark, data_dir), Architecture("TYPED_GAT"), settings)


def train_relational(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Like `train_sage`, with two R-GCN layers that have separate weights per edge type."""
    return _train(
        SourceTables(spark, data_dir), networks.CANDIDATES["relational"], settings
    )


def train_sage_sampled(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Like `train_sage`, with mini-batches and neighbor sampling. The default batch size depends on cluster size."""
    return _train(
        SourceTables(spark, data_dir), Architecture("SAGE"), settings, sampled=True
    )


def train_and_select_runs(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train three architectures and a features-only baseline on one graph, and flag the best by validation AUC."""
    scratch_dir = create_scratch_dir(spark, "training")
    processed, graph_store = common.build_and_store_graph(
        SourceTables(spark, data_dir), scratch_dir
    )
    paths = (
        processed.state_path,
        graph_store.path,
        f"{scratch_dir}/runs",
        f"{scratch_dir}/selection",
    )
    return networks.train_and_select(spark, *paths, settings=settings)


def _load_history_and_network(
    tables: SourceTables, run_id: str, architecture: Architecture, *extra_columns: str
) -> tuple[DataFrame, Network]:
    (linked_df, _), network = run_concurrently(
        tables.spark,
        lambda: common.load_linked_history(tables, *extra_columns),
        lambda: Network.load(tables, run_id, MODEL_FEATURES, architecture),
    )
    return linked_df, network


def _compute_first_layer_states(tables: SourceTables, conv_type: str) -> DataFrame:
    return _node_states(
        *_load_history_and_network(
            tables, SMALL_RUNS[conv_type], Architecture(conv_type, SMALL_WIDTH, 1)
        )
    )


def _node_states(linked_df: DataFrame, network: Network) -> DataFrame:
    return scoring.compute_node_vectors(linked_df, network).select(
        "node_type", "node_key", F.posexplode("vector").alias("dim", "state")
    )


def _train(
    tables: SourceTables,
    architecture: Architecture,
    settings: TrainingSettings,
    sampled: bool = False,
) -> DataFrame:
    scratch_dir = create_scratch_dir(tables.spark, "training")
    processed, graph_store = common.build_and_store_graph(tables, scratch_dir)
    if sampled and not settings.batch_size:
        train_count = processed.view("graph", "train").count()
        settings = replace(
            settings, batch_size=cluster_batch_size(tables.spark, train_count)
        )
    return networks.train_gnn(
        tables.spark,
        processed.state_path,
        graph_store.path,
        f"{scratch_dir}/runs",
        None,
        architecture,
        settings,
    )
