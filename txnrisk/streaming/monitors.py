"""Streaming monitors for the live feed. Each job maintains its corresponding result table under `output_path`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.keys import (
    CARD,
    DEVICE,
    ENTITY_COLUMNS,
    ENTITY_TYPES,
    LOCALITY,
    NETWORK,
    build_entity_links,
    with_entity_keys,
)
from txnrisk.functions.values import finite_or_null, parse_decimal
from txnrisk.operators.fitting import MISSING_CATEGORY
from txnrisk.operators.joins import broadcast_if_small
from txnrisk.operators.metrics import CONFUSION, confusion_counts
from txnrisk.runtime import materialize
from txnrisk.schema import AMOUNT, ID, LABEL, SECONDS_PER_DAY, TIME
from txnrisk.sources.keyed_table import KeyedTable
from txnrisk.sources.lookup import Lookup
from txnrisk.streaming.feed import (
    StreamConfig,
    deduplicate_stream,
    get_result_table,
    start_upsert_stream,
)


def get_identity_match_table(spark: SparkSession, output_path: str) -> KeyedTable:
    return get_result_table(spark, output_path, [ID])


def get_entity_activity_table(spark: SparkSession, output_path: str) -> KeyedTable:
    sum_aggs = dict.fromkeys(
        ["degree", "fraud_rows", "clear_rows", "total_amount"], "sum"
    )
    return get_result_table(
        spark,
        output_path,
        ENTITY_COLUMNS,
        {**sum_aggs, "first_dt": "min", "last_dt": "max"},
    )


def get_daily_drift_table(spark: SparkSession, output_path: str) -> KeyedTable:
    return get_result_table(spark, output_path, ["day_no"])


def get_confusion_matrix_table(spark: SparkSession, output_path: str) -> KeyedTable:
    sum_aggs = dict.fromkeys([*CONFUSION, "skipped_rows"], "sum")
    return get_result_table(spark, output_path, ["model_name", "day_no"], sum_aggs)


def stream_identity_match(
    transactions_df: DataFrame,
    identities_df: DataFrame,
    output_path: str,
    config: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Upsert each transaction's entity keys as the transaction and its identity record arrive, in either order.

    A stream-stream outer join would require a watermark and eventually evict unmatched records. Aggregating the union
    by id handles arbitrarily late data and also removes duplicates.
    """
    transaction_keys_df = with_entity_keys(transactions_df, [CARD, LOCALITY]).select(
        ID, CARD.name, LOCALITY.name
    )
    identity_keys_df = with_entity_keys(identities_df, [DEVICE, NETWORK]).select(
        ID, DEVICE.name, NETWORK.name
    )
    matched_df = (
        transaction_keys_df.unionByName(identity_keys_df, allowMissingColumns=True)
        .groupBy(ID)
        .agg(*(F.max(name).alias(name) for name in ENTITY_TYPES))
        .filter(F.col(CARD.name).isNotNull())
        .select(ID, F.col(DEVICE.name).isNotNull().alias("has_identity"), *ENTITY_TYPES)
        .fillna({key.name: key.sentinel for key in (DEVICE, NETWORK)})
    )
    return start_upsert_stream(
        matched_df,
        get_identity_match_table(matched_df.sparkSession, output_path),
        output_path,
        config,
    )


def stream_entity_activity(
    stream_df: DataFrame,
    identities_df: DataFrame,
    output_path: str,
    config: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Maintain running transaction, fraud and amount totals per entity."""
    identity_lookup = Lookup(identities_df)

    def aggregate_activity(batch_df: DataFrame) -> DataFrame:
        links_df = build_entity_links(
            with_entity_keys(identity_lookup.join(batch_df)), LABEL, TIME, AMOUNT
        )
        return links_df.groupBy(*ENTITY_COLUMNS).agg(
            F.count("*").alias("degree"),
            F.count_if(F.col(LABEL) == 1).alias("fraud_rows"),
            F.count_if(F.col(LABEL) == 0).alias("clear_rows"),
            F.coalesce(F.sum(finite_or_null(AMOUNT)), F.lit(0.0)).alias("total_amount"),
            F.min(TIME).alias("first_dt"),
            F.max(TIME).alias("last_dt"),
        )

    table = get_entity_activity_table(stream_df.sparkSession, output_path)
    return start_upsert_stream(
        deduplicate_stream(stream_df), table, output_path, config, aggregate_activity
    )


def stream_daily_drift(
    stream_df: DataFrame,
    baseline_df: DataFrame,
    output_path: str,
    config: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Maintain daily volume, fraud rate and unseen-product metrics, measuring drift against `baseline_df`."""
    product = F.coalesce("product_cd", F.lit(MISSING_CATEGORY)).alias("product")
    fraud_count = F.count_if(F.col(LABEL) == 1)
    product_stats_df = materialize(
        baseline_df.groupBy(product).agg(
            F.count("*").alias("known_rows"), fraud_count.alias("known_fraud")
        )
    )
    baseline_rate = (
        product_stats_df.agg(F.sum("known_fraud") / F.sum("known_rows")).first()[0]
        or 0.0
    )
    fraud_rate = F.try_divide(fraud_count, F.count(LABEL))
    daily_stats_df = (
        deduplicate_stream(stream_df.select(ID, LABEL, TIME, AMOUNT, product))
        .join(broadcast_if_small(product_stats_df), "product", "left")
        .groupBy(_day_number_column())
        .agg(
            F.count("*").alias("row_count"),
            F.count(LABEL).alias("labelled_rows"),
            fraud_rate.alias("fraud_rate"),
            F.try_divide(fraud_rate, F.lit(baseline_rate)).alias("rate_ratio"),
            F.avg(finite_or_null(AMOUNT)).alias("mean_amount"),
            F.count_if(F.col("known_rows").isNull()).alias("unseen_product_rows"),
        )
    )
    return start_upsert_stream(
        daily_stats_df,
        get_daily_drift_table(daily_stats_df.sparkSession, output_path),
        output_path,
        config,
    )


def stream_confusion_matrix(
    predictions_df: DataFrame,
    transactions_df: DataFrame,
    output_path: str,
    config: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Maintain a confusion matrix per model and day from a stream of (transaction_id, model_name, score_text) rows."""
    label_lookup = Lookup(transactions_df.select(ID, LABEL, TIME))
    skipped_count = F.count_if(F.col("score").isNull() | F.col(LABEL).isNull()).alias(
        "skipped_rows"
    )

    def compute_confusion_matrices(batch_df: DataFrame) -> DataFrame:
        return (
            label_lookup.join(batch_df, "inner")
            .groupBy("model_name", _day_number_column())
            .agg(*confusion_counts(), skipped_count)
        )

    scores_df = predictions_df.select(
        ID, "model_name", parse_decimal("score_text").alias("score")
    )
    table = get_confusion_matrix_table(predictions_df.sparkSession, output_path)
    return start_upsert_stream(
        deduplicate_stream(scores_df, [ID, "model_name"]),
        table,
        output_path,
        config,
        compute_confusion_matrices,
    )


def _day_number_column() -> Column:
    return F.floor(F.col(TIME) / SECONDS_PER_DAY).alias("day_no")
