"""Comparison of tree and graph model scores for analyst review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.values import clamp, finite_or_null, parse_decimal
from txnrisk.operators.metrics import THRESHOLD, is_predicted_fraud
from txnrisk.runtime import create_small_dataframe
from txnrisk.schema import AMOUNT, ID, LABEL, TIME

MODELS = ("tree", "graph")
AGREEMENTS = ("unknown", "both_fraud", "graph_only", "tree_only", "both_clear")

# Transaction times are relative, so the earliest one is displayed at this arbitrary timestamp.
DISPLAY_START = "2024-03-15 08:00:00"


def attach_scores(transactions_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Add `tree_score` and `graph_score` from rows of (transaction_id, model_name, score_text).

    Scores that are missing or not a plain finite number become null. Duplicate predictions keep the highest score.
    """
    scores_df = (
        predictions_df.filter(F.col("model_name").isin(*MODELS))
        .withColumn("score", parse_decimal("score_text"))
        .groupBy(ID)
        .agg(
            *(
                F.max(F.when(F.col("model_name") == name, F.col("score"))).alias(
                    f"{name}_score"
                )
                for name in MODELS
            )
        )
    )
    return transactions_df.join(scores_df, ID, "left")


def calibrate(scored_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add `calibrated_score`, `score_gap` and `agreement`.

    The class-weighted graph model scores on a different scale, so its scores are rescaled to the tree model's mean
    and standard deviation. They are left unchanged unless both models' scores have nonzero variance.
    """

    def compute_moments(name: str) -> Column:
        stddev = F.when(F.min(name) < F.max(name), F.stddev_samp(name))
        return F.struct(F.avg(name).alias("mean"), stddev.alias("deviation"))

    tree_stats, graph_stats = scored_df.agg(
        compute_moments("tree_score"), compute_moments("graph_score")
    ).first()
    calibrated_score = F.col("graph_score")
    if tree_stats.deviation and graph_stats.deviation:
        calibrated_score = clamp(
            (calibrated_score - graph_stats.mean)
            / graph_stats.deviation
            * tree_stats.deviation
            + tree_stats.mean,
            0.0,
            1.0,
        )

    score_gap = F.abs(F.col("calibrated_score") - F.col("tree_score"))
    graph_predicts_fraud = is_predicted_fraud(F.col("calibrated_score"), threshold)
    tree_predicts_fraud = is_predicted_fraud(F.col("tree_score"), threshold)
    agreement = (
        F.when(score_gap.isNull(), "unknown")
        .when(graph_predicts_fraud & tree_predicts_fraud, "both_fraud")
        .when(graph_predicts_fraud, "graph_only")
        .when(tree_predicts_fraud, "tree_only")
        .otherwise("both_clear")
    )
    return scored_df.withColumn("calibrated_score", calibrated_score).withColumns(
        {"score_gap": score_gap, "agreement": agreement}
    )


def summarize_agreement(calibrated_df: DataFrame) -> DataFrame:
    """Return transaction counts, fraud counts and fraud amounts for all five agreement outcomes, even empty ones."""
    is_fraud = F.col(LABEL) == 1
    totals_df = calibrated_df.groupBy("agreement").agg(
        F.count("*").alias("row_count"),
        F.count(LABEL).alias("labelled_rows"),
        F.count_if(is_fraud).alias("fraud_rows"),
        F.sum(F.when(is_fraud, finite_or_null(AMOUNT))).alias("fraud_amount"),
        F.avg("score_gap").alias("mean_gap"),
    )
    outcomes_df = create_small_dataframe(
        calibrated_df.sparkSession, [(name,) for name in AGREEMENTS], "agreement string"
    )
    return outcomes_df.join(totals_df, "agreement", "left").fillna(
        0, ["row_count", "labelled_rows", "fraud_rows", "fraud_amount"]
    )


def sweep_thresholds(calibrated_df: DataFrame) -> DataFrame:
    """Compute both models' confusion matrices at thresholds from 0.01 to 0.99.

    Each score is binned once by the highest threshold it exceeds. Cumulative sums over the 100 bins then give the
    matrix at every threshold.
    """
    nearest_pct = F.rint(clamp(F.col("score"), 0.01, 0.99) * 100)
    highest_exceeded_pct = F.when(
        F.col("score") > nearest_pct / 100, nearest_pct
    ).otherwise(nearest_pct - 1)
    binned_df = (
        calibrated_df.selectExpr(
            LABEL,
            "stack(2, 'tree', tree_score, 'graph', calibrated_score) AS (model_name, score)",
        )
        .dropna()
        .select(
            "model_name", highest_exceeded_pct.cast("int").alias("threshold_pct"), LABEL
        )
    )
    all_thresholds_df = create_small_dataframe(
        calibrated_df.sparkSession,
        ((name, percent, None) for name in MODELS for percent in range(100)),
        f"model_name string, threshold_pct int, {LABEL} int",
    )
    model_window = Window.partitionBy("model_name")
    tp, fp = (
        F.sum(name).over(model_window.orderBy(F.desc("threshold_pct")))
        for name in ("fraud", "clear")
    )
    return (
        binned_df.unionByName(all_thresholds_df)
        .groupBy("model_name", "threshold_pct")
        .agg(
            F.count_if(F.col(LABEL) == 1).alias("fraud"),
            F.count_if(F.col(LABEL) != 1).alias("clear"),
        )
        .select(
            "model_name",
            "threshold_pct",
            tp.alias("tp"),
            fp.alias("fp"),
            (F.sum("fraud").over(model_window) - tp).alias("fn"),
            (F.sum("clear").over(model_window) - fp).alias("tn"),
        )
        .filter("threshold_pct > 0")
    )


def build_review_queue(calibrated_df: DataFrame, size: int = 20) -> DataFrame:
    """Return the `size` transactions with raw graph scores furthest from 0.5, in time order, formatted for display."""
    min_time = calibrated_df.agg(F.min(TIME)).first()[0] or 0
    most_confident_df = calibrated_df.orderBy(
        F.abs(F.col("graph_score") - 0.5).desc_nulls_last(), ID
    ).limit(size)
    display_time = F.expr(
        f"timestampadd(SECOND, {TIME} - {min_time}L, TIMESTAMP_NTZ '{DISPLAY_START}')"
    )
    sorted_df = most_confident_df.agg(
        F.sort_array(F.collect_list(F.struct(TIME, ID, F.struct("*").alias("row"))))[
            "row"
        ].alias("rows")
    )
    numbered_df = sorted_df.select(F.posexplode("rows")).select("pos", "col.*")
    return numbered_df.select(
        ID,
        (F.col("pos") + 1).alias("queue_no"),
        F.substring_index(display_time.cast("string"), ":", 2).alias("shown_time"),
        F.coalesce(
            F.concat(F.lit("$ "), F.format_number(finite_or_null(AMOUNT), 2)), F.lit("")
        ).alias("shown_amount"),
        F.when(F.col(LABEL) == 1, "fraud").otherwise("clear").alias("shown_label"),
        "tree_score",
        "calibrated_score",
        "score_gap",
        "agreement",
    )
