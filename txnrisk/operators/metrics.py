"""Exact model evaluation metrics for any table of labels and scores, grouped by the `by` columns.

Inputs must have `is_fraud` and `score` columns. Rows without a label or a finite score are excluded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.values import clamp, finite_or_null, ratio_or_zero
from txnrisk.operators.ordering import with_running_totals
from txnrisk.schema import ID, LABEL

THRESHOLD = 0.5
CONFUSION = ("tp", "fp", "fn", "tn")
HEADLINE_METRICS = (
    "row_count",
    "auc",
    "average_precision",
    "precision_fraud",
    "recall_fraud",
    "f1_fraud",
    "f1_macro",
    *CONFUSION,
)

# Approximate maximum number of rows per task, from either side, when joining scores to transactions.
ROWS_PER_JOIN_TASK = 500_000

_MIN_PROBABILITY = 1e-15
_BINS_PER_UNIT = 2**16


class RankingMetrics(NamedTuple):
    """Class counts and AUC. `auc` is None unless both classes are present."""

    fraud_rows: int
    clear_rows: int
    auc: float | None


def is_predicted_fraud(score: Column, threshold: float = THRESHOLD) -> Column:
    """Return whether the score is strictly above the fraud threshold."""
    return score > threshold


def label_scores(scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join long-format (transaction_id, model_name, score) rows to transactions, keeping one per transaction and model.

    Neither side is broadcast, because Spark mistakes a narrow projection of a wide, highly compressed table for a small
    table even if it has tens of millions of rows.

    Both sides are counted to scale the number of partitions rather than their size. Duplicates are dropped after the
    join's shuffle; doing so earlier would make each task hash all the scores in its input split.
    """
    max_row_count = max(scores.count(), transactions.count())
    num_partitions = max(
        scores.sparkSession.sparkContext.defaultParallelism,
        math.ceil(max_row_count / ROWS_PER_JOIN_TASK),
    )
    valid_scores = scores.filter(finite_or_null("score").isNotNull()).repartition(
        num_partitions, ID
    )
    return valid_scores.dropDuplicates([ID, "model_name"]).join(
        transactions.repartition(num_partitions, ID).hint("merge"), ID
    )


def confusion_counts(threshold: float = THRESHOLD) -> list[Column]:
    """Return aggregate expressions for the confusion matrix counts tp, fp, fn and tn."""
    is_fraud = F.col(LABEL) == 1
    is_flagged = is_predicted_fraud(finite_or_null("score"), threshold)
    conditions = (
        is_flagged & is_fraud,
        is_flagged & ~is_fraud,
        ~is_flagged & is_fraud,
        ~is_flagged & ~is_fraud,
    )
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(CONFUSION, conditions, strict=True)
    ]


def compute_cumulative_score_counts(
    scored_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count fraud and non-fraud (`clear`) rows per distinct score, with running totals in descending score order."""
    score_counts = _count_classes_by_score(scored_df, by).withColumn("level", F.lit(1))
    return with_running_totals(
        score_counts, by, [F.desc("score")], ["fraud", "clear", "level"]
    )


def ranking_metric_aggregates() -> list[Column]:
    """Return the `auc` and `average_precision` aggregates for the output of `compute_cumulative_score_counts`.

    Both are null unless both classes are present. AUC gives ties half credit. Average precision sums precision times
    the increase in recall without interpolation, unlike MLlib's area under the precision-recall curve.
    """
    metric_sql = {
        "auc": "sum(clear * (running_fraud - fraud / 2)) / (double(sum(fraud)) * sum(clear))",
        "average_precision": "sum(fraud * (running_fraud / (running_fraud + running_clear))) / sum(fraud)",
    }
    return [
        F.expr(f"if(sum(fraud) > 0 AND sum(clear) > 0, {sql}, NULL) AS {name}")
        for name, sql in metric_sql.items()
    ]


def collect_ranking_metrics(scored_df: DataFrame) -> RankingMetrics:
    """Compute the exact AUC of probabilities or margins in one job without persisting data, for repeated use in loops.

    Scores are assigned to a fixed number of narrow bins. Tasks count the concordant pairs within each bin; pairs across
    bins are derived from the per-bin class counts.
    """
    score_bin = F.floor(F.atan("score") * _BINS_PER_UNIT).alias("band")
    running_fraud = F.sum("fraud").over(
        Window.partitionBy("band").orderBy(F.desc("score"))
    )
    bin_totals = (
        _count_classes_by_score(scored_df, ())
        .withColumn("band", score_bin)
        .withColumn("wins", F.col("clear") * (running_fraud - F.col("fraud") / 2))
        .groupBy("band")
        .sum("fraud", "clear", "wins")
    )
    _, fraud_counts, clear_counts, concordant_pairs = (
        c.to_numpy().astype(float) for c in bin_totals.toArrow().sort_by("band").columns
    )
    total_pairs = fraud_counts.sum() * clear_counts.sum()
    auc = (
        float(
            (
                concordant_pairs.sum()
                + fraud_counts @ (clear_counts.cumsum() - clear_counts)
            )
            / total_pairs
        )
        if total_pairs
        else None
    )
    return RankingMetrics(int(fraud_counts.sum()), int(clear_counts.sum()), auc)


def compute_ranking_curves(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score, numbered by descending score."""
    return compute_cumulative_score_counts(scored_df, by).select(
        *by,
        F.col("running_level").alias("point_no"),
        F.col("score").alias("cutoff"),
        F.col("running_fraud").alias("tp"),
        F.col("running_clear").alias("fp"),
        F.expr("running_fraud / (running_fraud + running_clear) AS precision_value"),
        F.try_divide("running_fraud", "total_fraud").alias("recall_value"),
        F.try_divide("running_clear", "total_clear").alias("false_positive_rate"),
    )


def evaluate(
    scored_df: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Compute `HEADLINE_METRICS`, `fraud_rate` and `mean_score` per group."""
    is_flagged = is_predicted_fraud(F.col("score"), threshold)

    def sum_where(condition: Column, count_col: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(count_col))), F.lit(0))

    score_counts = compute_cumulative_score_counts(scored_df, by)
    totals = score_counts.groupBy(*by).agg(
        F.expr("coalesce(sum(fraud + clear), 0) AS row_count"),
        F.expr("sum(fraud) / sum(fraud + clear) AS fraud_rate"),
        F.expr("sum(score * (fraud + clear)) / sum(fraud + clear) AS mean_score"),
        *ranking_metric_aggregates(),
        sum_where(is_flagged, "fraud").alias("tp"),
        sum_where(is_flagged, "clear").alias("fp"),
        sum_where(~is_flagged, "fraud").alias("fn"),
        sum_where(~is_flagged, "clear").alias("tn"),
    )
    clear_metrics, fraud_metrics = _per_class_metrics()
    return totals.withColumns(
        {
            "precision_fraud": fraud_metrics["precision_value"],
            "recall_fraud": fraud_metrics["recall_value"],
            "f1_fraud": fraud_metrics["f1_value"],
            "f1_macro": (fraud_metrics["f1_value"] + clear_metrics["f1_value"]) / 2,
        }
    )


def build_classification_report(
    confusion_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support from confusion counts, with macro and weighted averages."""
    clear_metrics, fraud_metrics = _per_class_metrics()
    clear_support = F.col("tn") + F.col("fp")
    fraud_support = F.col("tp") + F.col("fn")
    total_support = clear_support + fraud_support
    macro_avg = {
        name: (clear_metrics[name] + fraud_metrics[name]) / 2 for name in fraud_metrics
    }
    weighted_avg = {
        name: ratio_or_zero(
            clear_metrics[name] * clear_support + fraud_metrics[name] * fraud_support,
            total_support,
        )
        for name in fraud_metrics
    }
    entries = [
        F.struct(
            F.lit(entry).alias("entry"),
            *(value.alias(name) for name, value in metrics.items()),
            support.alias("support"),
        )
        for entry, metrics, support in (
            ("clear", clear_metrics, clear_support),
            ("fraud", fraud_metrics, fraud_support),
            ("macro", macro_avg, total_support),
            ("weighted", weighted_avg, total_support),
        )
    ]
    accuracy = ratio_or_zero(F.col("tp") + F.col("tn"), total_support)
    return confusion_df.select(
        *by, F.inline(F.array(*entries)), accuracy.alias("accuracy")
    )


def compute_log_loss(
    scored_df: DataFrame, class_weights: tuple[float, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute unweighted and class-weighted cross-entropy per group. `class_weights` is ordered (clear, fraud)."""
    is_fraud = F.col(LABEL) == 1
    loss = -F.log(
        clamp(
            F.when(is_fraud, F.col("score")).otherwise(1 - F.col("score")),
            _MIN_PROBABILITY,
            1.0,
        )
    )
    weight = F.when(is_fraud, class_weights[1]).otherwise(class_weights[0])
    return (
        _filter_valid_scores(scored_df)
        .groupBy(*by)
        .agg(
            F.count("*").alias("row_count"),
            (F.sum(weight * loss) / F.sum(weight)).alias("weighted_loss"),
            F.avg(loss).alias("plain_loss"),
        )
    )


def _filter_valid_scores(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter(
        F.col(LABEL).isNotNull() & finite_or_null("score").isNotNull()
    )


def _count_classes_by_score(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = F.count_if(F.col(LABEL) == 1).alias("fraud"), F.count_if(
        F.col(LABEL) != 1
    ).alias("clear")
    return _filter_valid_scores(scored_df).groupBy(*by, "score").agg(*counts)


def _per_class_metrics() -> tuple[dict[str, Column], dict[str, Column]]:
    """Return precision, recall and F1 expressions for the clear and fraud classes. Undefined metrics evaluate to 0."""

    def build_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> dict[str, Column]:
        return {
            "precision_value": ratio_or_zero(true_pos, true_pos + false_pos),
            "recall_value": ratio_or_zero(true_pos, true_pos + false_neg),
            "f1_value": ratio_or_zero(
                2 * true_pos, 2 * true_pos + false_pos + false_neg
            ),
        }

    tp, fp, fn, tn = map(F.col, CONFUSION)
    return build_metrics(tn, fn, fp), build_metrics(tp, fp, fn)
