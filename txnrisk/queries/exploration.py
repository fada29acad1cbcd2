"""Exploratory profiling queries for historical transactions and their entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.keys import (
    CARD,
    KEY_SOURCE_COLUMNS,
    build_entity_links,
    with_entity_keys,
)
from txnrisk.operators import entities, profiling, sketches
from txnrisk.plans import reports
from txnrisk.queries import common
from txnrisk.runtime import create_scratch_dir
from txnrisk.schema import CATEGORICAL_FEATURES, ID, LABEL, NUMERIC_FEATURES, TIME
from txnrisk.sources.tables import SourceTables


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploration tables and return the summary metrics."""
    history_df = SourceTables(spark, data_dir).history(flag="has_identity")
    return reports.write_exploration_report(
        history_df, create_scratch_dir(spark, "exploration")
    )


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and value count of each column in the joined history."""
    return profiling.profile_columns(SourceTables(spark, data_dir).history())


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics and seven percentiles for each numeric column."""
    return profiling.describe_numeric(SourceTables(spark, data_dir).history())


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the `describe_numeric` percentiles for the numeric features using histograms."""
    history_df = SourceTables(spark, data_dir).history(NUMERIC_FEATURES)
    return sketches.approx_percentiles(
        history_df, NUMERIC_FEATURES, profiling.DESCRIBED_PERCENTILES
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class imbalance and the class weights used to offset it in training."""
    tables = SourceTables(spark, data_dir)
    return profiling.compute_class_balance(
        common.time_split(tables).assign(common.transactions(tables))
    )


def volume_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions in 100 equal-width time buckets to show peaks and gaps."""
    return profiling.compute_volume_histogram(
        common.transactions(SourceTables(spark, data_dir))
    )


def key_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and selectivity of the entity key source columns."""
    return profiling.compute_column_selectivity(
        SourceTables(spark, data_dir).history(KEY_SOURCE_COLUMNS), KEY_SOURCE_COLUMNS
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each string column and numeric categorical feature."""
    history_df = SourceTables(spark, data_dir).history()
    features = [
        name
        for name, data_type in history_df.dtypes
        if data_type == "string" or name in CATEGORICAL_FEATURES
    ]
    counts_df = profiling.count_categories(history_df.select(*features), features)
    return profiling.get_top_categories(counts_df).select(
        "feature", "place", "category", "row_count"
    )


def entity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the entity count and transactions per entity for each key type."""
    return entities.profile_entities(
        _compute_degrees(common.load_keyed_history(SourceTables(spark, data_dir)))
    )


def entity_label_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entities linked to fraudulent transactions, legitimate transactions and both."""
    return entities.compute_label_overlap(
        _compute_degrees(common.load_keyed_history(SourceTables(spark, data_dir)))
    )


def card_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of transactions per card, overall and for fraud only."""
    return entities.compute_degree_histogram(
        _compute_degrees(_load_card_keyed_transactions(SourceTables(spark, data_dir))),
        "card_count",
    )


def mixed_card_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions for cards that have both fraudulent and legitimate transactions."""
    mixed_df = entities.join_mixed_label_entities(
        _load_card_keyed_transactions(SourceTables(spark, data_dir)), CARD.name
    )
    return mixed_df.selectExpr(
        ID,
        CARD.name,
        TIME,
        LABEL,
        "fraud_rows AS card_fraud_rows",
        "clear_rows AS card_clear_rows",
    )


def approx_entity_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct entity counts to size the graph before building it."""
    return sketches.approx_entity_growth(
        build_entity_links(
            common.load_keyed_history(SourceTables(spark, data_dir)), TIME
        )
    )


def approx_hub_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hub entities (heavy hitters) that account for at least 0.5% of all transactions."""
    return sketches.approx_hub_entities(
        build_entity_links(common.load_keyed_history(SourceTables(spark, data_dir)))
    )


def _load_card_keyed_transactions(tables: SourceTables) -> DataFrame:
    return with_entity_keys(common.transactions(tables, CARD.source_columns), [CARD])


def _compute_degrees(keyed_df: DataFrame) -> DataFrame:
    return entities.compute_entity_degrees(build_entity_links(keyed_df, LABEL))
