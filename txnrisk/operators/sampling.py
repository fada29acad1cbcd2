"""Class-balanced sampling for small demo datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.entities import join_mixed_label_entities
from txnrisk.runtime import materialize
from txnrisk.schema import ID, LABEL


def draw_balanced_sample(
    df: DataFrame, size: int = 50, seed: int = 42, card_column: str = "card_id"
) -> DataFrame:
    """Sample `size` transactions without replacement, half per class. Return no rows if either class is too small.

    Cards with both labels are the most informative, so their rows are sampled first. Rows missing a card or label
    are excluded. Sampling hashes the transaction ID, so it does not depend on row order.
    """
    if size < 2 or size % 2:
        raise ValueError(f"the sample size must be even and positive, not {size}")
    eligible_df = (
        df.dropna(subset=[card_column])
        .filter(F.col(LABEL).isin(0, 1))
        .select(ID, LABEL, card_column)
    )
    sample_window = Window.partitionBy(LABEL).orderBy(
        F.desc("mixed_card"), F.xxhash64(F.lit(seed), ID), ID
    )
    sample_df = materialize(
        join_mixed_label_entities(eligible_df, card_column, "left")
        .withColumn("mixed_card", F.col("fraud_rows").isNotNull())
        .select(
            LABEL,
            F.row_number().over(sample_window).alias("draw_no"),
            ID,
            card_column,
            "mixed_card",
        )
        .filter(F.col("draw_no") <= size // 2)
    )
    return sample_df.filter(F.lit(sample_df.count() == size))
