from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.brute_force import components
from txnrisk.operators import joins
from txnrisk.operators.components import connected_components
from txnrisk.operators.graph import summarize_graph
from txnrisk.queries import common
from txnrisk.runtime import create_small_dataframe
from txnrisk.sources.tables import SourceTables


@pytest.fixture(scope="module")
def built(spark, odd_dir, tmp_path_factory):
    return common.build_and_store_graph(
        SourceTables(spark, odd_dir), str(tmp_path_factory.mktemp("graph"))
    )


def collect_summary_counts(summary_df):
    return {row.name: (row.item_count, row.violations) for row in summary_df.collect()}


def test_violations_are_counted(built):
    graph = built[1].load()
    invalid_graph = replace(
        graph,
        transactions=graph.transactions.withColumns(
            {
                "node_index": F.expr("if(node_index = 1, 0, node_index)"),
                "val_mask": F.expr("NOT train_mask"),
            }
        ),
        entities=graph.entities.filter("entity_type != 'locality_id'"),
    )
    counts = collect_summary_counts(summarize_graph(invalid_graph))
    assert counts["transaction"] == (1000, 2)
    assert counts["linked_to_card_id"] == counts["linked_from_card_id"] == (1000, 1)
    assert counts["linked_to_locality_id"] == (1000, 1000)
    assert (counts["train"], counts["val"], counts["test"]) == (
        (650, 0),
        (350, 200),
        (200, 200),
    )


def test_connected_components_with_long_chain_hub_and_random_edges(
    spark, spark_conf, monkeypatch
):
    spark_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    edges = [(i, i + 1) for i in range(300)] + [
        (1000, leaf) for leaf in range(1001, 1300)
    ]
    edges += [
        (src, dst)
        for src, dst in np.random.default_rng(3).integers(2000, 2300, (150, 2)).tolist()
        if src != dst
    ]
    labels = dict(
        connected_components(
            create_small_dataframe(spark, edges, "vertex bigint, other bigint")
        ).collect()
    )
    expected = components(edges)
    assert labels.keys() == expected.keys()
    assert len(set(labels.values())) == len(set(expected.values()))
    assert all(
        labels[vertex] == labels[min_vertex] for vertex, min_vertex in expected.items()
    )


def test_connected_components_without_edges(spark):
    assert connected_components(
        create_small_dataframe(spark, [], "vertex string, other string")
    ).isEmpty()
