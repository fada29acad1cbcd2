"""Build and validate the heterogeneous graph of transactions and their shared entities."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.keys import (
    ENTITY_COLUMNS,
    ENTITY_TYPES,
    build_entity_links,
    is_sentinel,
)
from txnrisk.operators.joins import HotKeys, deduplicate_stored_records
from txnrisk.operators.ordering import with_row_index
from txnrisk.operators.reshape import union_all
from txnrisk.operators.timeline import SPLITS
from txnrisk.runtime import run_concurrently, materialize, create_small_dataframe
from txnrisk.schema import ID, LABEL

TRANSACTION = "transaction"
NODE_TYPES = (TRANSACTION, *ENTITY_TYPES)
TO_ENTITY = "linked_to_"
FROM_ENTITY = "linked_from_"
RELATIONS = tuple(
    prefix + name for name in ENTITY_TYPES for prefix in (TO_ENTITY, FROM_ENTITY)
)
MASKS = tuple(f"{split}_mask" for split in SPLITS)


@dataclass(frozen=True)
class Graph:
    """Node and edge tables. Node indexes are zero-based per node type, and every edge has a reverse edge.

    transactions: transaction_id, node_index, is_fraud, one mask per split, numbers, codes
    entities:     entity_type, entity_key, node_index, degree
    edges:        relation, transaction_id, entity_key, src_index, dst_index
    """

    transactions: DataFrame
    entities: DataFrame
    edges: DataFrame

    def node_counts(self) -> dict[str, int]:
        counts = dict(self.nodes().groupBy("node_type").count().collect())
        return {node_type: counts.get(node_type, 0) for node_type in NODE_TYPES}

    def nodes(self, *passthrough_cols: str) -> DataFrame:
        """Return `node_type`, `node_index` and `passthrough_cols` for every node."""
        transactions = self.transactions.select(
            F.lit(TRANSACTION).alias("node_type"), "node_index", *passthrough_cols
        )
        return transactions.union(
            self.entities.select("entity_type", "node_index", *passthrough_cols)
        )

    def linked_transactions(self) -> DataFrame:
        """Return transaction nodes in the GNN input format, with `split` and one key column per entity type."""
        entity_keys = (
            self.edges.filter(F.col("relation").startswith(TO_ENTITY))
            .groupBy(ID)
            .agg(
                *(
                    F.max(
                        F.when(F.col("relation") == TO_ENTITY + t, F.col("entity_key"))
                    ).alias(t)
                    for t in ENTITY_TYPES
                )
            )
        )
        split = F.coalesce(
            *(
                F.when(F.col(mask), name)
                for mask, name in zip(MASKS, SPLITS, strict=True)
            ),
            F.lit("new"),
        )
        return self.transactions.select(
            ID, LABEL, split.alias("split"), "numbers", "codes"
        ).join(entity_keys, ID, "left")


def build_graph(
    graph_view: DataFrame, key_snapshot: DataFrame, drop_sentinels: bool = False
) -> Graph:
    """Build a single graph over all splits of the graph view, deriving edges from the key snapshot.

    The graph is transductive: features of later rows propagate to training nodes, but their labels never do.
    """
    structure, deduplicated_df = run_concurrently(
        graph_view.sparkSession,
        lambda: build_graph_structure(key_snapshot, drop_sentinels),
        lambda: deduplicate_stored_records(graph_view),
    )
    return Graph(
        build_transaction_nodes(deduplicated_df, structure.transactions),
        structure.entities,
        structure.edges,
    )


def build_graph_structure(keyed_df: DataFrame, drop_sentinels: bool = False) -> Graph:
    """Build the graph structure only: transaction nodes have an id and an index, but no features.

    Unless `drop_sentinels` is set, a sentinel key becomes a regular node that connects all transactions missing
    that entity.
    """
    indexed_df, entities = run_concurrently(
        keyed_df.sparkSession,
        lambda: index_transactions(keyed_df),
        lambda: build_entity_nodes(keyed_df, drop_sentinels),
    )
    return Graph(
        indexed_df.select(ID, "node_index"),
        entities,
        build_graph_edges(indexed_df, entities),
    )


def index_transactions(df: DataFrame, start_index: int = 0) -> DataFrame:
    """Add a contiguous `node_index` ordered by transaction id."""
    return with_row_index(df, [ID], "node_index").withColumn(
        "node_index", F.col("node_index") + start_index
    )


def with_node_index(df: DataFrame, indexed_df: DataFrame) -> DataFrame:
    """Add each transaction's `node_index` using a shuffle hash join with the indexes as the build side.

    Without the hint, Spark misestimates the size of vectors and would broadcast them or all ids, or else sort them.
    """
    return df.join(indexed_df.select(ID, "node_index").hint("shuffle_hash"), ID)


def build_transaction_nodes(graph_view: DataFrame, indexed_df: DataFrame) -> DataFrame:
    """Return the graph view's rows with their node indexes and split masks."""
    masks = [
        (F.col("split") == split).alias(mask)
        for split, mask in zip(SPLITS, MASKS, strict=True)
    ]
    return with_node_index(graph_view, indexed_df).select(
        ID, "node_index", LABEL, *masks, "numbers", "codes"
    )


def get_distinct_entities(
    keyed_df: DataFrame, drop_sentinels: bool = False
) -> DataFrame:
    """Return each distinct (entity_type, entity_key) with its `degree`."""
    links = build_entity_links(keyed_df)
    filtered_links = links.filter(~is_sentinel()) if drop_sentinels else links
    return filtered_links.groupBy(*ENTITY_COLUMNS).agg(F.count("*").alias("degree"))


def build_entity_nodes(keyed_df: DataFrame, drop_sentinels: bool = False) -> DataFrame:
    """Index the distinct keys of each entity type in code point order."""
    return with_row_index(
        get_distinct_entities(keyed_df, drop_sentinels),
        ["entity_key"],
        "node_index",
        by=["entity_type"],
    )


def build_graph_edges(indexed_df: DataFrame, entities: DataFrame) -> DataFrame:
    """Build forward and reverse edges between indexed transactions and their matching nodes in `entities`."""
    entity_lookup = entities.select(
        *ENTITY_COLUMNS, F.col("node_index").alias("entity_index")
    )
    links = HotKeys(entities, ENTITY_COLUMNS, "degree").join(
        build_entity_links(indexed_df, ID, "node_index"), entity_lookup
    )
    bidirectional_edges_sql = (
        f"stack(2, '{TO_ENTITY}' || entity_type, node_index, entity_index, "
        f"'{FROM_ENTITY}' || entity_type, entity_index, node_index) AS (relation, src_index, dst_index)"
    )
    return links.selectExpr(ID, "entity_key", bidirectional_edges_sql)


def build_graph_increment(
    graph: Graph, graph_view: DataFrame, drop_sentinels: bool = False
) -> Graph | None:
    """Return the nodes and edges that a keyed graph view adds to `graph`, or None if it has no new transactions.

    New nodes continue their type's index sequence. `entities` lists every affected entity with its degree increment.
    """
    new_transactions = materialize(graph_view.join(graph.transactions, ID, "left_anti"))
    if new_transactions.isEmpty():
        return None
    next_index = dict(
        graph.nodes().groupBy("node_type").agg(F.max("node_index") + 1).collect()
    )

    def index_affected_entities() -> DataFrame:
        affected_entities = materialize(
            get_distinct_entities(new_transactions, drop_sentinels).join(
                graph.entities.drop("degree"), ENTITY_COLUMNS, "left"
            )
        )
        unmatched_entities = affected_entities.filter("node_index IS NULL").drop(
            "node_index"
        )
        shifted_index = F.col("node_index") + _map_lookup(
            F.col("entity_type"), {t: next_index.get(t, 0) for t in ENTITY_TYPES}
        )
        new_entities = with_row_index(
            unmatched_entities, ["entity_key"], "node_index", by=["entity_type"]
        )
        return affected_entities.filter("node_index IS NOT NULL").unionByName(
            new_entities.withColumn("node_index", shifted_index)
        )

    indexed_df, entities = run_concurrently(
        graph_view.sparkSession,
        lambda: index_transactions(
            new_transactions.select(ID, *ENTITY_TYPES), next_index.get(TRANSACTION, 0)
        ),
        index_affected_entities,
    )
    return Graph(
        build_transaction_nodes(new_transactions, indexed_df),
        entities,
        build_graph_edges(indexed_df, entities),
    )


def summarize_graph(graph: Graph) -> DataFrame:
    """Count nodes per type, edges per relation and transactions per mask, along with their integrity violations.

    Violations are nodes with a duplicate or out-of-range index, edges with a missing endpoint and transactions that
    are in more than one mask.
    """
    in_range = F.col("node_index").between(
        0, _map_lookup(F.col("node_type"), graph.node_counts()) - 1
    )
    index_counts = (
        graph.nodes()
        .groupBy("node_type", "node_index")
        .agg(F.count("*").alias("items"))
    )
    node_stats = index_counts.select(
        F.lit("node").alias("kind"),
        F.col("node_type").alias("name"),
        "items",
        F.when((F.col("items") == 1) & in_range, 0)
        .otherwise(F.col("items"))
        .alias("faults"),
    )

    # Check transaction endpoints per edge, but entity endpoints after aggregation, so hub nodes don't skew the join.
    is_outgoing = F.col("relation").startswith(TO_ENTITY)
    existing_nodes = index_counts.select(
        "node_type", "node_index", F.lit(True).alias("exists")
    )
    edge_stats = (
        graph.edges.select(
            "relation",
            F.lit(TRANSACTION).alias("node_type"),
            F.when(is_outgoing, F.col("src_index"))
            .otherwise(F.col("dst_index"))
            .alias("node_index"),
            F.when(is_outgoing, F.col("dst_index"))
            .otherwise(F.col("src_index"))
            .alias("entity_index"),
        )
        .join(existing_nodes, ["node_type", "node_index"], "left")
        .groupBy("relation", F.col("entity_index").alias("node_index"))
        .agg(
            F.count("*").alias("items"),
            F.count_if(F.col("exists").isNull()).alias("faults"),
        )
        .withColumn("node_type", _entity_type_of_relation())
        .join(existing_nodes, ["node_type", "node_index"], "left")
        .selectExpr(
            "'edge' AS kind",
            "relation AS name",
            "items",
            "if(exists, faults, items) AS faults",
        )
    )

    memberships = F.array_compact(
        F.array(
            *(F.when(F.col(m), split) for m, split in zip(MASKS, SPLITS, strict=True))
        )
    )
    mask_stats = graph.transactions.select(memberships.alias("splits")).selectExpr(
        "'mask' AS kind",
        "explode(splits) AS name",
        "1 AS items",
        "int(size(splits) > 1) AS faults",
    )
    return (
        union_all([node_stats, edge_stats, mask_stats])
        .groupBy("kind", "name")
        .agg(F.sum("items").alias("item_count"), F.sum("faults").alias("violations"))
    )


def to_homogeneous_graph(
    graph: Graph, passthrough_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return nodes and edges with global ids, offsetting each type's indexes by the node count of preceding types.

    The nodes retain `passthrough_cols`, which must exist in both node tables.
    """
    id_offsets = F.lit([0, *accumulate(graph.node_counts().values())]).cast(
        "array<bigint>"
    )
    node_type = _map_lookup(
        F.col("node_type"), {name: i for i, name in enumerate(NODE_TYPES)}
    )
    node_id = id_offsets[node_type] + F.col("node_index")
    nodes = graph.nodes(*passthrough_cols).select(
        node_id.alias("node_id"),
        node_type.alias("node_type"),
        "node_index",
        *passthrough_cols,
    )
    edges = (
        graph.edges.withColumn(
            "edge_type",
            _map_lookup(
                F.col("relation"), {name: i for i, name in enumerate(RELATIONS)}
            ),
        )
        .withColumn(
            "src_type", F.expr("int(if(edge_type % 2 = 0, 0, edge_type div 2 + 1))")
        )
        .withColumn(
            "dst_type", F.expr("int(if(edge_type % 2 = 0, edge_type div 2 + 1, 0))")
        )
        .select(
            (id_offsets[F.col("src_type")] + F.col("src_index")).alias("src"),
            (id_offsets[F.col("dst_type")] + F.col("dst_index")).alias("dst"),
            "src_type",
            "dst_type",
            "edge_type",
        )
    )
    return nodes, edges


def check_new_edges(
    keyed_df: DataFrame, known_entities: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return dangling edges, whose entity is not in `known_entities`, and summary counts per entity type."""
    flagged_entities = _flag_known_entities(keyed_df, known_entities)
    is_unknown = F.col("known").isNull()
    unknown_entities = flagged_entities.filter(is_unknown)
    dangling_edges = HotKeys(unknown_entities, ENTITY_COLUMNS, "degree").join(
        build_entity_links(keyed_df, ID), unknown_entities, "left_semi"
    )
    counts = flagged_entities.groupBy("entity_type").agg(
        F.sum("degree").alias("edge_count"),
        F.sum(F.when(is_unknown, F.col("degree")).otherwise(0)).alias("dangling_edges"),
        F.count_if(is_unknown).alias("unknown_entities"),
        F.sum(F.when(is_sentinel(), F.col("degree")).otherwise(0)).alias(
            "sentinel_edges"
        ),
    )
    entity_types_df = create_small_dataframe(
        keyed_df.sparkSession, zip(ENTITY_TYPES), "entity_type string"
    )
    return dangling_edges, entity_types_df.join(counts, "entity_type", "left").fillna(0)


def count_known_entities(keyed_df: DataFrame, known_entities: DataFrame) -> DataFrame:
    """Count how many of each transaction's entities are in `known_entities`."""
    flagged_entities = _flag_known_entities(keyed_df, known_entities)
    links = HotKeys(flagged_entities, ENTITY_COLUMNS, "degree").join(
        build_entity_links(keyed_df, ID), flagged_entities
    )
    return links.groupBy(ID).agg(F.count("known").cast("int").alias("known_entities"))


def _flag_known_entities(keyed_df: DataFrame, known_entities: DataFrame) -> DataFrame:
    """Return distinct entities with their degree and a `known` flag: true if in `known_entities`, otherwise null."""
    return materialize(
        get_distinct_entities(keyed_df).join(
            known_entities.select(*ENTITY_COLUMNS, F.lit(True).alias("known")),
            ENTITY_COLUMNS,
            "left",
        )
    )


def _entity_type_of_relation() -> Column:
    return F.regexp_replace("relation", f"^({TO_ENTITY}|{FROM_ENTITY})", "")


def _map_lookup(key: Column, mapping: Mapping[str, int]) -> Column:
    return F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))[
        key
    ]
