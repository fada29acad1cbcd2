"""Candidate fraud rings: connected components of transactions that share cards, devices or networks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.keys import (
    CARD,
    DEVICE,
    NETWORK,
    build_entity_links,
    is_sentinel,
)
from txnrisk.operators.components import connected_components
from txnrisk.operators.joins import HotKeys
from txnrisk.runtime import run_concurrently, materialize
from txnrisk.schema import ID, LABEL


def find_linked_groups(
    keyed_df: DataFrame, entity_types: Sequence[str] = (DEVICE.name, NETWORK.name)
) -> DataFrame:
    """Return each transaction's group ID (the group's minimum transaction ID), size, card count and fraud count.

    All of a card's transactions belong to the same group, so connected components are computed over cards and their
    linked entities of the given `entity_types`. Sentinel keys do not create edges.
    """
    transactions_df = materialize(
        keyed_df.select(
            ID,
            LABEL,
            F.concat(F.lit(f"{CARD.name}:"), CARD.name).alias("vertex"),
            *entity_types,
        )
    )
    links_df = build_entity_links(transactions_df, "vertex", types=entity_types).filter(
        ~is_sentinel()
    )
    card_stats_df = transactions_df.groupBy("vertex").agg(
        F.min(ID).alias("first_id"),
        F.count("*").alias("count"),
        F.count_if(F.col(LABEL) == 1).alias("fraud_rows"),
    )
    components_df = connected_components(
        links_df.select(
            "vertex", F.concat_ws(":", "entity_type", "entity_key").alias("other")
        )
    )
    cards_df = materialize(
        card_stats_df.join(components_df, "vertex", "left").withColumn(
            "component", F.coalesce("component", "vertex")
        )
    )
    groups_df = materialize(
        cards_df.groupBy("component").agg(
            F.min("first_id").alias("group_id"),
            F.sum("count").alias("group_size"),
            F.count("*").alias("group_cards"),
            F.sum("fraud_rows").alias("group_fraud_rows"),
        )
    )
    hot_groups, hot_cards = run_concurrently(
        keyed_df.sparkSession,
        lambda: HotKeys(groups_df, ["component"], "group_cards"),
        lambda: HotKeys(cards_df, ["vertex"]),
    )
    card_groups_df = hot_groups.join(
        cards_df.select("vertex", "component"), groups_df, row_id="vertex"
    )
    return hot_cards.join(transactions_df.select(ID, "vertex"), card_groups_df).drop(
        "vertex", "component"
    )
