from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import to_pandas
from txnrisk.models.gnn.embeddings import build_embedding_tables
from txnrisk.models.gnn.network import Architecture, Network
from txnrisk.models.gnn.scoring import encode_entities
from txnrisk.operators.preprocessing import Preprocessor
from txnrisk.queries.networks import init_embeddings
from txnrisk.schema import Features

SMALL_ARCHITECTURE = Architecture("SAGE", hidden_channels=8, num_layers=1)


@pytest.fixture(scope="module")
def many_categories(spark):
    df = spark.range(20_000).selectExpr("id AS transaction_id", "string(id) AS m1")
    return df, Preprocessor.fit(df, Features(categorical=("m1",)))


def test_small_network_encodes_two_million_categories_without_collisions(
    spark, many_categories
):
    preprocessor = many_categories[1]
    high_cardinality = replace(
        preprocessor,
        categorical=[replace(preprocessor.categorical[0], category_count=2_000_000)],
    )
    network = Network.seeded(
        replace(SMALL_ARCHITECTURE, hidden_channels=2), high_cardinality
    )
    df = spark.range(-1, 2_000_000).selectExpr(
        "CAST(array() AS array<double>) AS numbers", "array(int(id)) AS codes"
    )
    assert (
        df.select(network.transaction_vectors(packed=True)).distinct().count()
        == 2_000_001
    )
    assert sum(tensor.size for tensor in network.weights.values()) < 1000


def test_on_the_fly_embeddings_match_lookup_table(many_categories, monkeypatch):
    df, preprocessor = many_categories
    on_the_fly = Network.seeded(SMALL_ARCHITECTURE, preprocessor)
    monkeypatch.setattr("txnrisk.models.gnn.network.MAX_TABULATED_CATEGORIES", 20_000)
    vector_cols = (
        network.transaction_vectors()
        for network in (on_the_fly, Network.seeded(SMALL_ARCHITECTURE, preprocessor))
    )
    vectors = np.array(preprocessor.graph_view(df).select(*vector_cols).collect())
    np.testing.assert_allclose(vectors[:, 0], vectors[:, 1], atol=1e-12)
    assert len(np.unique(vectors[:, 0], axis=0)) == 20_000


def test_embedding_tables_match_network_and_hold_distinct_standard_normal_values(
    spark, many_categories, monkeypatch
):
    monkeypatch.setattr("txnrisk.models.gnn.network.MAX_TABULATED_CATEGORIES", 20_000)
    preprocessor = many_categories[1]
    cards_df = spark.range(5000).selectExpr(
        "'card_id' AS entity_type", "string(id) AS entity_key", "id AS node_index"
    )
    network = Network.seeded(SMALL_ARCHITECTURE, preprocessor, seed=7)
    tables = to_pandas(build_embedding_tables(preprocessor, cards_df, 32, seed=7))
    vectors = {
        name: np.stack(group.sort_values("row_no").vector)
        for name, group in tables.groupby("embedding_name")
    }
    np.testing.assert_allclose(vectors["m1"], network.weights["embed.m1"])
    encoded = np.stack(
        to_pandas(encode_entities(cards_df.repartition(3), network))
        .sort_values("node_index")
        .vector
    )
    np.testing.assert_allclose(
        vectors["card_id"] @ network.weights["project.card_id.weight"].T, encoded
    )

    all_vectors = np.concatenate(list(vectors.values()))
    assert len(np.unique(all_vectors)) == all_vectors.size
    np.testing.assert_allclose(np.cov(all_vectors.T), np.eye(32), atol=0.04)
    assert (all_vectors**4).mean() == pytest.approx(3, abs=0.1)
