"""Per-model evaluation queries for the scores in `eval_scores`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import metrics, sketches
from txnrisk.operators.profiling import compute_class_weights
from txnrisk.plans import reports
from txnrisk.queries import common
from txnrisk.runtime import create_scratch_dir
from txnrisk.sources.tables import SourceTables

_MODEL = ["model_name"]


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models' ranking metrics and classification errors on the test split."""
    return reports.write_model_comparison(
        _load_test_scores(SourceTables(spark, data_dir)),
        f"{create_scratch_dir(spark, 'models')}/comparison",
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class on the test split, with averages and accuracy."""
    confusion_df = (
        _load_test_scores(SourceTables(spark, data_dir))
        .groupBy(*_MODEL)
        .agg(*metrics.confusion_counts())
    )
    return metrics.build_classification_report(confusion_df, _MODEL)


def ranking_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves on the test split."""
    return metrics.compute_ranking_curves(
        _load_test_scores(SourceTables(spark, data_dir)), _MODEL
    )


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss per split, both unweighted and with class weights from the train split."""
    tables = SourceTables(spark, data_dir)
    split = common.time_split(tables)
    transactions = common.transactions(tables)
    scored_df = metrics.label_scores(tables["eval_scores"], split.assign(transactions))
    return metrics.compute_log_loss(
        scored_df,
        compute_class_weights(split.only(transactions, "train")),
        [*_MODEL, "split"],
    )


def model_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics, mean score and fraud rate per time bin."""
    tables = SourceTables(spark, data_dir)
    group_columns = [*_MODEL, "time_bin"]
    scored_df = metrics.label_scores(
        tables["eval_scores"],
        common.with_time_bins(tables, common.transactions(tables)),
    )
    return metrics.evaluate(scored_df, group_columns).select(
        *group_columns,
        "row_count",
        "fraud_rate",
        "mean_score",
        "auc",
        "average_precision",
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC and average precision over all scored transactions without sorting them."""
    tables = SourceTables(spark, data_dir)
    return sketches.approx_ranking_metrics(
        metrics.label_scores(tables["eval_scores"], common.transactions(tables)), _MODEL
    )


def _load_test_scores(tables: SourceTables) -> DataFrame:
    return metrics.label_scores(
        tables["eval_scores"],
        common.time_split(tables).only(common.transactions(tables), "test"),
    )
