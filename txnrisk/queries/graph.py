"""Queries that build the transaction-entity graph and derive fraud signals from its structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.keys import (
    ENTITY_COLUMNS,
    KEY_SOURCE_COLUMNS,
    build_entity_links,
)
from txnrisk.operators import graph
from txnrisk.operators.entities import compute_cross_split_overlap
from txnrisk.operators.propagation import propagate_risk
from txnrisk.operators.rings import find_linked_groups
from txnrisk.plans import graphs
from txnrisk.queries import common
from txnrisk.runtime import run_concurrently, create_scratch_dir, write_and_read
from txnrisk.schema import ID, LABEL
from txnrisk.sources.tables import SourceTables


def build_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the graph, then return counts of its nodes, edges, masks and integrity violations."""
    _, store = common.build_and_store_graph(
        SourceTables(spark, data_dir), create_scratch_dir(spark, "graph")
    )
    return graphs.check_graph(store)


def transaction_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the indexed transaction nodes and return their masks, numeric feature L2 norms and category codes."""
    tables = SourceTables(spark, data_dir)
    ids_df = common.transactions(tables).select(ID)
    (linked_df, _), indexed_df = run_concurrently(
        spark,
        lambda: common.load_linked_history(tables),
        lambda: graph.index_transactions(ids_df),
    )
    nodes_df = write_and_read(
        graph.build_transaction_nodes(linked_df, indexed_df),
        f"{create_scratch_dir(spark, 'nodes')}/transactions",
    )
    norm = F.expr(
        "sqrt(aggregate(numbers, 0D, (total, number) -> total + number * number)) AS numeric_norm"
    )
    return nodes_df.select(
        ID,
        "node_index",
        LABEL,
        *graph.MASKS,
        norm,
        F.expr("array_join(CAST(codes AS array<string>), ',') AS codes"),
    )


def entity_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cards, devices, networks and localities as indexed graph nodes."""
    nodes_df = graph.build_entity_nodes(
        common.load_keyed_history(SourceTables(spark, data_dir))
    )
    return nodes_df.select(*ENTITY_COLUMNS, "node_index", "degree")


def graph_edges(
    spark: SparkSession, data_dir: str, drop_sentinels: bool = False
) -> DataFrame:
    """Return the edges between each transaction and its four entities, in both directions."""
    structure = common.build_history_graph_structure(
        SourceTables(spark, data_dir), drop_sentinels
    )
    return structure.edges.select("relation", ID, "src_index", "dst_index")


def homogeneous_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the graph with a single node ID space and return its edges with their types."""
    structure = common.build_history_graph_structure(SourceTables(spark, data_dir))
    return graphs.export_homogeneous(
        structure, create_scratch_dir(spark, "homogeneous")
    )[1]


def validate_new_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges from new transactions to entities missing from the historical graph."""
    tables = SourceTables(spark, data_dir)
    known_entities_df = graph.get_distinct_entities(common.load_keyed_history(tables))
    return graphs.validate_new_edges(
        tables.feed(KEY_SOURCE_COLUMNS),
        known_entities_df,
        f"{create_scratch_dir(spark, 'edges')}/dangling",
    )


def extend_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the new transactions to the saved graph and return each entity's index, old degree and added degree."""
    tables = SourceTables(spark, data_dir)
    processed, store = common.build_and_store_graph(
        tables, create_scratch_dir(spark, "graph")
    )
    old_degrees_df = store.load().entities.select(
        *ENTITY_COLUMNS, F.col("degree").alias("old_degree")
    )
    graphs.extend_graph(
        tables.feed(common.GRAPH_COLUMNS), processed.state_path, store.path
    )
    updated_df = (
        store.load()
        .entities.join(old_degrees_df, ENTITY_COLUMNS, "left")
        .fillna({"old_degree": 0})
    )
    return updated_df.select(
        *ENTITY_COLUMNS,
        "node_index",
        "old_degree",
        F.expr("degree - old_degree AS added_degree"),
    )


def cross_split_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the entity overlap of the validation and test splits with the training split."""
    tables = SourceTables(spark, data_dir)
    return compute_cross_split_overlap(
        build_entity_links(
            common.time_split(tables).assign(common.load_keyed_history(tables)),
            LABEL,
            "split",
        )
    )


def linked_transaction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction to a connected component based on shared cards, devices or networks."""
    return find_linked_groups(common.load_keyed_history(SourceTables(spark, data_dir)))


def propagate_fraud_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from training labels to validation and test transactions through shared entities."""
    tables = SourceTables(spark, data_dir)
    return propagate_risk(
        common.time_split(tables).assign(common.load_keyed_history(tables))
    )
