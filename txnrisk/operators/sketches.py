"""Approximate statistics from mergeable sketches, for exploratory analysis without a full shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.keys import is_sentinel
from txnrisk.operators.joins import broadcast_if_small
from txnrisk.operators.metrics import ranking_metric_aggregates
from txnrisk.operators.quantiles import compute_distributions
from txnrisk.operators.timeline import count_edges_below
from txnrisk.runtime import materialize, create_small_dataframe
from txnrisk.schema import LABEL, SECONDS_PER_DAY, TIME

# Quantile sketches have a relative rank error of at most 1 / accuracy.
QUANTILE_ACCURACY = 5_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Scores are binned using 2^11 - 1 quantiles of the fraud scores as edges.
SCORE_BIN_BITS = 11


def approx_percentiles(
    df: DataFrame,
    features: Sequence[str],
    percents: Sequence[int],
    rank_error: float = 0.0015,
) -> DataFrame:
    """Estimate each feature's percentiles from a histogram, with a relative rank error of at most `rank_error`."""

    def percentile_to_rank(percent: int, size: int) -> int:
        return percent * (size - 1) // 100

    distributions = compute_distributions(
        df,
        features,
        lambda size: [percentile_to_rank(pct, size) for pct in percents],
        rank_error=rank_error,
    )

    def estimate_percentile(feature: str, percent: int) -> tuple:
        dist = distributions.get((feature,))
        return (
            (dist.size, dist.at_rank[percentile_to_rank(percent, dist.size)].value)
            if dist
            else (0, None)
        )

    estimates = (
        (feature, pct, *estimate_percentile(feature, pct))
        for feature in features
        for pct in percents
    )
    return create_small_dataframe(
        df.sparkSession,
        estimates,
        "feature string, pct int, value_count bigint, estimate double",
    )


def approx_target_drift(transactions: DataFrame, bins: int = 10) -> DataFrame:
    """Compute volume and fraud rate per time bin. Upper edges are approximate quantiles; per-bin counts are exact."""
    fractions = [k / bins for k in range(1, bins + 1)]
    quantiles, max_time = transactions.agg(
        F.percentile_approx(TIME, fractions, QUANTILE_ACCURACY), F.max(TIME)
    ).first()
    edges = [*quantiles[:-1], max_time] if quantiles else []
    counts = transactions.groupBy(count_edges_below(edges).alias("time_bin")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(LABEL) == 1).alias("fraud_rows"),
    )
    return (
        create_small_dataframe(
            transactions.sparkSession, enumerate(edges), "time_bin int, upper_dt bigint"
        )
        .join(counts, "time_bin", "left")
        .fillna(0, ["row_count", "fraud_rows"])
        .withColumn("fraud_rate", F.try_divide("fraud_rows", "row_count"))
    )


def approx_entity_growth(links: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct entities per type. The cumulative count merges the weekly sketches."""
    cumulative_window = Window.partitionBy("entity_type").orderBy("week_no")
    return (
        links.groupBy(
            "entity_type", F.floor(F.col(TIME) / (7 * SECONDS_PER_DAY)).alias("week_no")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("entity_key", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .select(
            "entity_type",
            "week_no",
            "row_count",
            F.hll_sketch_estimate("sketch").alias("week_entities"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("total_entities"),
        )
    )


def approx_hub_entities(links: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all entities with at least `min_share` of their type's transactions, and none with less than half that.

    The frequent-items sketch's error is at most 3.5 / max_items_tracked of the rows, kept below `min_share` / 4.
    """
    max_items_tracked = round(20 / min_share)
    frequent_items = F.expr(
        f"approx_top_k(entity_key, {round(2 / min_share)}, {max_items_tracked})"
    )
    return (
        links.groupBy("entity_type")
        .agg(F.count("*").alias("links"), frequent_items.alias("frequent"))
        .select(
            "entity_type",
            "links",
            F.inline("frequent").alias("entity_key", "degree_estimate"),
        )
        .filter(F.col("degree_estimate") >= 0.75 * min_share * F.col("links"))
        .select(
            "entity_type",
            "entity_key",
            is_sentinel().alias("is_sentinel"),
            "degree_estimate",
        )
    )


def approx_ranking_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate AUC and average precision without sorting the scores.

    Scores are binned, with one bin per approximate quantile of the fraud scores and one per interval between quantiles.
    An interval holds under 0.1% of the fraud rows regardless of score skew, so treating its scores as tied changes AUC
    by less than 0.0005 and average precision by less than 0.01.
    """
    edge_count = 2**SCORE_BIN_BITS - 1
    fractions_sql = (
        f"array({', '.join(f'{k / (edge_count - 1)}D' for k in range(edge_count))})"
    )
    fraud_quantiles = F.expr(
        f"percentile_approx(if({LABEL} = 1, score, NULL), {fractions_sql}, {QUANTILE_ACCURACY})"
    )
    edges_df = materialize(scored_df.groupBy(*by).agg(fraud_quantiles.alias("edges")))

    binned_df = scored_df.join(
        broadcast_if_small(edges_df, max_rows=1_000), list(by)
    ).withColumn("below", F.lit(0))
    for bit in reversed(range(SCORE_BIN_BITS)):
        binned_df = binned_df.withColumn(
            "below",
            F.expr(f"below + if(edges[below + {2**bit - 1}] < score, {2**bit}, 0)"),
        )

    descending_window = Window.partitionBy(*by).orderBy(F.desc("band"))
    return (
        binned_df.groupBy(
            *by, F.expr("2 * below + int(get(edges, below) <=> score) AS band")
        )
        .agg(
            F.count_if(F.col(LABEL) == 1).alias("fraud"),
            F.count_if(F.col(LABEL) != 1).alias("clear"),
        )
        .withColumns(
            {
                f"running_{name}": F.sum(name).over(descending_window)
                for name in ("fraud", "clear")
            }
        )
        .groupBy(*by)
        .agg(
            F.expr("sum(fraud + clear) AS row_count"),
            F.expr("sum(fraud) AS fraud_rows"),
            *ranking_metric_aggregates(),
        )
        .withColumnsRenamed({"auc": "auc_estimate", "average_precision": "ap_estimate"})
    )
