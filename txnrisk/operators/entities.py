"""Profiling of card, device, network and locality entities: degrees, labels and overlap between splits.

Every statistic starts from one partial aggregation per entity, so hot keys do not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.keys import ENTITY_COLUMNS, is_sentinel
from txnrisk.operators.joins import HotKeys
from txnrisk.runtime import materialize
from txnrisk.schema import LABEL


def compute_entity_degrees(links: DataFrame) -> DataFrame:
    """Count total, fraud and non-fraud transactions per entity. `links` is the output of `build_entity_links`."""
    return links.groupBy(*ENTITY_COLUMNS).agg(
        F.count("*").alias("degree"),
        F.count_if(F.col(LABEL) == 1).alias("fraud_rows"),
        F.count_if(F.col(LABEL) == 0).alias("clear_rows"),
    )


def profile_entities(degrees: DataFrame) -> DataFrame:
    """Compute the entity count, sentinel percentage, and mean, median and maximum degree per entity type.

    The median uses frequency-weighted distinct degrees; n transactions produce at most sqrt(2n) of them.
    """
    transaction_count = F.sum(F.col("degree") * F.col("entities"))
    return (
        degrees.groupBy("entity_type", "degree")
        .agg(
            F.count("*").alias("entities"), F.count_if(is_sentinel()).alias("sentinels")
        )
        .groupBy("entity_type")
        .agg(
            F.sum("entities").alias("entity_count"),
            (
                100 * F.sum(F.col("degree") * F.col("sentinels")) / transaction_count
            ).alias("sentinel_pct"),
            (transaction_count / F.sum("entities")).alias("mean_degree"),
            F.percentile("degree", 0.5, F.col("entities")).alias("median_degree"),
            F.max("degree").alias("max_degree"),
        )
    )


def compute_degree_histogram(
    degrees: DataFrame,
    count_col: str = "entity_count",
    all_buckets: int = 50,
    fraud_buckets: int = 30,
) -> DataFrame:
    """Compute equal-width histograms of transactions per entity, for scopes 'all' and 'fraud' (fraudulent only)."""
    scopes_sql = f"stack(2, 'all', {all_buckets}, degree, 'fraud', {fraud_buckets}, fraud_rows) AS (scope, buckets, degree)"
    scope_window = Window.partitionBy("scope")
    bucket_counts = (
        degrees.selectExpr(scopes_sql)
        .filter("degree > 0")
        .groupBy("scope", "buckets", "degree")
        .count()
        .withColumns(
            {
                "low": F.min("degree").over(scope_window),
                "high": F.max("degree").over(scope_window),
            }
        )
        .withColumn(
            "bucket",
            F.expr(
                "if(low = high, buckets div 2, buckets * (degree - low) div (high - low))"
            ),
        )
        .groupBy(
            "scope",
            "buckets",
            "low",
            "high",
            F.expr("int(least(bucket, buckets - 1)) AS bucket"),
        )
        .agg(F.sum("count").alias("count"))
        .groupBy("scope", "buckets", "low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bucket", "count"))).alias(
                "counts"
            )
        )
    )
    return bucket_counts.selectExpr(
        "*",
        "explode(sequence(0, buckets - 1)) AS bucket",
        "if(low = high, low - 0.5D, low) AS start",
        "greatest(high - low, 1) / buckets AS width",
    ).selectExpr(
        "scope",
        "bucket",
        "start + bucket * width AS low_edge",
        "start + (bucket + 1) * width AS high_edge",
        f"coalesce(counts[bucket], 0) AS {count_col}",
    )


def compute_label_overlap(degrees: DataFrame) -> DataFrame:
    """Count the entities of each type that have fraud transactions, non-fraud transactions, and both."""
    has_fraud = F.col("fraud_rows") > 0
    has_non_fraud = F.col("clear_rows") > 0
    return degrees.groupBy("entity_type").agg(
        F.count_if(has_fraud).alias("fraud_entities"),
        F.count_if(has_non_fraud).alias("clear_entities"),
        F.count_if(has_fraud & has_non_fraud).alias("mixed_entities"),
    )


def join_mixed_label_entities(
    df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join the `fraud_rows` and `clear_rows` counts to transactions whose entity has both labels."""
    mixed_entities = materialize(
        df.groupBy(join_key)
        .agg(
            F.count_if(F.col(LABEL) == 1).alias("fraud_rows"),
            F.count_if(F.col(LABEL) == 0).alias("clear_rows"),
        )
        .filter("fraud_rows > 0 AND clear_rows > 0")
    )
    key_counts = mixed_entities.withColumn(
        "count", F.col("fraud_rows") + F.col("clear_rows")
    )
    return HotKeys(key_counts, [join_key]).join(df, mixed_entities, how)


def compute_cross_split_overlap(links: DataFrame) -> DataFrame:
    """Count val and test transactions linked to entities seen in train, and to entities with fraud in train."""
    is_fraud = F.col(LABEL) == 1
    split_counts = [
        F.count_if((F.col("split") == split) & ~is_sentinel() & condition).alias(
            f"{split}_{name}"
        )
        for split in ("train", "val", "test")
        for name, condition in (("rows", F.lit(True)), ("fraud", is_fraud))
    ]
    holdout_sql = "stack(2, 'val', val_rows, val_fraud, 'test', test_rows, test_fraud) AS (split, later_rows, later_fraud)"
    return (
        links.groupBy(*ENTITY_COLUMNS)
        .agg(*split_counts)
        .selectExpr("entity_type", "train_rows", "train_fraud", holdout_sql)
        .groupBy("entity_type", "split")
        .agg(
            F.expr("sum(later_rows) AS keyed_rows"),
            F.expr("count_if(later_rows > 0) AS entity_count"),
            F.expr("count_if(later_rows > 0 AND train_rows > 0) AS shared_entities"),
            F.expr("sum(if(train_rows > 0, later_rows, 0)) AS shared_rows"),
            F.expr("sum(if(train_fraud > 0, later_rows, 0)) AS exposed_rows"),
            F.expr("sum(if(train_fraud > 0, later_fraud, 0)) AS exposed_fraud_rows"),
        )
    )
