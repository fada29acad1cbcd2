"""Queries that compare tree and graph model predictions on new transactions for analyst review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import review
from txnrisk.operators.joins import deduplicate_records
from txnrisk.plans import reports
from txnrisk.runtime import materialize, create_scratch_dir
from txnrisk.schema import AMOUNT, ID, LABEL, TIME
from txnrisk.sources.tables import SourceTables


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both models' cleaned scores to each new transaction."""
    tables = SourceTables(spark, data_dir)
    return review.attach_scores(tables.feed(["device_type"]), tables["review_scores"])


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale graph scores to match the tree scores' mean and spread, and report where the models agree."""
    calibrated_df = _build_calibrated_scores(SourceTables(spark, data_dir))
    return calibrated_df.select(
        ID, "tree_score", "graph_score", "calibrated_score", "score_gap", "agreement"
    )


def summarize_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count, known fraud and transaction amount by agreement category."""
    return review.summarize_agreement(
        _build_calibrated_scores(SourceTables(spark, data_dir))
    )


def analyze_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' confusion matrices at each threshold from 0.01 to 0.99."""
    return review.sweep_thresholds(
        _build_calibrated_scores(SourceTables(spark, data_dir))
    )


def build_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 20 transactions with the highest graph model confidence, formatted for analyst review."""
    return reports.write_review_queue(
        _build_calibrated_scores(SourceTables(spark, data_dir)),
        f"{create_scratch_dir(spark, 'review')}/queue",
    )


def _build_calibrated_scores(tables: SourceTables) -> DataFrame:
    transactions_df = deduplicate_records(
        tables["new_txns"].select(ID, LABEL, TIME, AMOUNT)
    )
    return review.calibrate(
        materialize(review.attach_scores(transactions_df, tables["review_scores"]))
    )
