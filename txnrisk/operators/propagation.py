"""Fraud label propagation through shared entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.keys import (
    ENTITY_COLUMNS,
    ENTITY_TYPES,
    build_entity_links,
    is_sentinel,
)
from txnrisk.operators.joins import HotKeys
from txnrisk.runtime import materialize
from txnrisk.schema import ID, LABEL

_CHECKPOINT_INTERVAL = 5


def propagate_risk(keyed_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute a risk score for each holdout (non-train) transaction using label propagation.

    Train transactions are fixed at their label and holdout transactions start at the train mean. Each iteration sets
    every entity to the mean risk of its transactions, then every holdout transaction to the mean of its entities.
    Sentinel keys are excluded. Train contributions are constant, so they are aggregated once and only holdout edges
    are iterated.
    """
    if iterations < 1:
        raise ValueError("at least one step is needed")
    is_train = F.col("split") == "train"
    transactions_df = materialize(
        keyed_df.select(
            ID,
            "split",
            (is_train & (F.col(LABEL) == 1)).alias("known_fraud"),
            *ENTITY_TYPES,
        )
    )
    prior = (
        transactions_df.filter(is_train)
        .agg(F.avg(F.col("known_fraud").cast("double")))
        .first()[0]
        or 0.0
    )
    links_df = build_entity_links(transactions_df, ID, "split", "known_fraud").filter(
        ~is_sentinel()
    )
    entities_df = materialize(
        links_df.groupBy(*ENTITY_COLUMNS)
        .agg(
            F.count("*").alias("degree"),
            F.count_if("known_fraud").alias("fraud"),
            F.count_if(~is_train).alias("later"),
        )
        .filter("later > 0")
        .withColumn("entity", F.monotonically_increasing_id())
    )
    holdout_links_df = HotKeys(entities_df, ENTITY_COLUMNS, "later").join(
        links_df.filter(~is_train), entities_df
    )
    edges_df = materialize(
        holdout_links_df.select(ID, "split", "entity", "fraud", "degree")
    )
    hot_entities = HotKeys(entities_df, ["entity"], "later")

    def compute_transaction_risks(entity_risks_df: DataFrame) -> DataFrame:
        linked_entities = F.collect_list(F.struct("entity", "fraud", "degree")).alias(
            "entities"
        )
        return (
            hot_entities.join(edges_df, entity_risks_df)
            .groupBy(ID, "split")
            .agg(F.avg("value").alias("risk"), linked_entities)
        )

    entity_risks_df = entities_df.select(
        "entity",
        ((F.col("fraud") + F.col("later") * prior) / F.col("degree")).alias("value"),
    )
    for iteration in range(1, iterations):
        entity_risks_df = (
            compute_transaction_risks(entity_risks_df)
            .select("risk", F.inline("entities"))
            .groupBy("entity")
            .agg(F.expr("(any_value(fraud) + sum(risk)) / any_value(degree) AS value"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            entity_risks_df = materialize(entity_risks_df)
    return compute_transaction_risks(entity_risks_df).select(ID, "split", "risk")
