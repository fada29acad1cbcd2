"""Report jobs. Each writes its tables to one directory and returns a summary read back from them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.keys import (
    CARD,
    KEY_SOURCE_COLUMNS,
    STANDARD_KEYS,
    KeyDefinition,
    build_entity_links,
    with_entity_keys,
)
from txnrisk.operators import drift, entities, profiling, review
from txnrisk.operators.metrics import (
    HEADLINE_METRICS,
    build_classification_report,
    evaluate,
)
from txnrisk.operators.timeline import TimeSplit, time_bin_columns
from txnrisk.runtime import checkpoint, run_concurrently, materialize, write_and_read
from txnrisk.schema import (
    AMOUNT,
    ID,
    LABEL,
    SECONDS_PER_DAY,
    TIME,
    MONITORED_FEATURES,
    Features,
)
from txnrisk.sources.raw_csv import write_csv
from txnrisk.sources.tables import prune_columns


def write_exploration_report(
    history: DataFrame, output_path: str, keys: Sequence[KeyDefinition] = STANDARD_KEYS
) -> DataFrame:
    """Write profiling tables for the joined history, which must have `has_identity`, and return summary statistics."""
    data_df = history.drop("has_identity")
    pruned_df = prune_columns(history, [ID, LABEL, "has_identity", *KEY_SOURCE_COLUMNS])
    degrees = materialize(
        entities.compute_entity_degrees(
            build_entity_links(with_entity_keys(pruned_df, keys), LABEL)
        )
    )
    is_card = F.col("entity_type") == CARD.name
    report_tables = _write_tables(
        history.sparkSession,
        output_path,
        describe_numeric=lambda: profiling.describe_numeric(data_df),
        table_info=lambda: profiling.profile_columns(data_df),
        class_balance=lambda: profiling.compute_class_balance(
            TimeSplit.of(pruned_df).assign(pruned_df)
        ),
        volume_histogram=lambda: profiling.compute_volume_histogram(pruned_df),
        key_source_profile=lambda: profiling.compute_column_selectivity(
            pruned_df, KEY_SOURCE_COLUMNS
        ),
        entity_profile=lambda: entities.profile_entities(degrees),
        card_degree_histogram=lambda: entities.compute_degree_histogram(
            degrees.filter(is_card), "card_count"
        ),
        entity_label_overlap=lambda: entities.compute_label_overlap(degrees),
        target_drift=lambda: drift.target_drift(
            pruned_df.withColumns(time_bin_columns(pruned_df))
        ),
    )
    card_profile = report_tables["entity_profile"].filter(is_card)
    totals = report_tables["target_drift"].agg(
        F.sum("row_count").alias("row_count"),
        F.sum("identity_rows").alias("identity_rows"),
        F.sum("fraud_rows").alias("fraud_rows"),
        ((F.max("last_dt") - F.min("first_dt")) / SECONDS_PER_DAY).alias("span_days"),
        F.count("*").cast("int").alias("bin_count"),
    )
    return totals.select(
        "row_count",
        "identity_rows",
        "fraud_rows",
        F.expr("100 * fraud_rows / row_count AS fraud_pct"),
        report_tables["table_info"]
        .selectExpr("sum(row_count - non_null_count)")
        .scalar()
        .alias("null_cells"),
        "span_days",
        "bin_count",
        card_profile.select("entity_count").scalar().alias("card_count"),
        card_profile.select("median_degree").scalar().alias("median_per_card"),
        card_profile.select("max_degree").scalar().alias("max_per_card"),
        report_tables["entity_label_overlap"]
        .filter(is_card)
        .select("mixed_entities")
        .scalar()
        .alias("mixed_cards"),
    )


def write_drift_report(
    history: DataFrame,
    output_path: str,
    features: Features = MONITORED_FEATURES,
    bins: int = 10,
) -> DataFrame:
    """Write label and feature drift tables over the same time bins, and return a drift summary per series."""
    features = features.present_in(history)
    df = prune_columns(history, [LABEL, TIME, "has_identity", *features.columns])
    df = materialize(df.withColumn("time_bin", time_bin_columns(df, bins)["time_bin"]))
    report_tables = _write_tables(
        history.sparkSession,
        output_path,
        density_drift=lambda: drift.compute_density_drift(df, features.numeric),
        numeric_drift=lambda: drift.numeric_drift(df, features.numeric),
        category_drift=lambda: drift.category_drift(df, features.categorical),
        target_drift=lambda: drift.target_drift(df),
    )
    return drift.summarize_drift(
        report_tables["target_drift"],
        report_tables["numeric_drift"],
        report_tables["category_drift"],
    )


def write_evaluation_report(
    scored_df: DataFrame, output_path: str, by: Sequence[str] = ()
) -> DataFrame:
    """Write the headline metrics and the classification report for labelled scores, and return the metrics."""
    metrics = write_and_read(
        evaluate(scored_df, by).select(*by, *HEADLINE_METRICS), f"{output_path}/metrics"
    )
    build_classification_report(metrics, by).write.parquet(
        f"{output_path}/class_report"
    )
    return metrics


def write_model_comparison(scored_df: DataFrame, output_path: str) -> DataFrame:
    """Return the headline metrics per `model_name`, and write a CSV copy rounded to four decimal places."""
    metrics = checkpoint(
        evaluate(scored_df, ["model_name"]).select("model_name", *HEADLINE_METRICS)
    )
    write_csv(_format_doubles(metrics, 4), output_path)
    return metrics


def write_review_queue(
    calibrated_df: DataFrame, output_path: str, size: int = 20
) -> DataFrame:
    """Return the analyst review queue, and write a CSV copy in time order with scores to three decimal places."""
    queue = checkpoint(review.build_review_queue(calibrated_df, size))
    write_csv(_format_doubles(queue, 3).orderBy("queue_no"), output_path)
    return queue


def write_review_report(
    transactions: DataFrame, predictions: DataFrame, output_path: str, size: int = 20
) -> DataFrame:
    """Write the tables that analysts use to compare the two models' predictions, and return the review queue."""
    scored_df = materialize(
        review.attach_scores(transactions.select(ID, LABEL, TIME, AMOUNT), predictions)
    )
    calibrated_df = review.calibrate(scored_df)
    _write_tables(
        transactions.sparkSession,
        output_path,
        scores=lambda: calibrated_df,
        agreement=lambda: review.summarize_agreement(calibrated_df),
        thresholds=lambda: review.sweep_thresholds(calibrated_df),
    )
    return write_review_queue(calibrated_df, f"{output_path}/queue", size)


def _write_tables(
    spark: SparkSession, folder: str, **builders: Callable[[], DataFrame]
) -> Mapping[str, DataFrame]:
    """Compute and write independent tables concurrently, and return the written tables by name."""
    jobs = (
        lambda name=name: write_and_read(builders[name](), f"{folder}/{name}")
        for name in builders
    )
    return dict(zip(builders, run_concurrently(spark, *jobs), strict=True))


def _format_doubles(df: DataFrame, decimal_places: int) -> DataFrame:
    pattern = "0." + "0" * decimal_places
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns(
        {name: F.expr(f"format_number({name}, '{pattern}')") for name in double_columns}
    )
