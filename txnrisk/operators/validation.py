"""Key uniqueness and referential integrity checks, run on the inputs before they are joined."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.runtime import create_small_dataframe
from txnrisk.schema import ID, require_columns

KEY_TYPES = {ID: "bigint", "model_name": "string"}


def count_keys(
    table_name: str,
    df: DataFrame,
    key_columns: Sequence[str],
    parent_df: DataFrame | None = None,
) -> DataFrame:
    """Count the rows per key (`copies`) and flag keys whose transaction id is missing from `parent_df` (`orphan`).

    Parent transactions with no match in `df` appear with `copies` set to 0. Without a parent table, `orphan` is null.
    """
    require_columns(df, key_columns, f"table {table_name}")
    dtypes = dict(df.dtypes)
    for column in key_columns:
        if dtypes[column] != KEY_TYPES[column]:
            raise TypeError(
                f"{table_name}.{column} is {dtypes[column]}, not {KEY_TYPES[column]}"
            )

    key_counts = df.groupBy(*key_columns).agg(F.count("*").alias("copies"))
    if parent_df is None:
        key_counts = key_counts.withColumn("orphan", F.lit(None).cast("boolean"))
    else:
        parent_ids = parent_df.select(ID).distinct().withColumn("orphan", F.lit(False))
        key_counts = key_counts.join(parent_ids, ID, "full").fillna(
            {"copies": 0, "orphan": True}
        )
    all_key_columns = [
        (F.col(c) if c in key_columns else F.lit(None).cast(t)).alias(c)
        for c, t in KEY_TYPES.items()
    ]
    return key_counts.select(
        F.lit(table_name).alias("table_name"), *all_key_columns, "copies", "orphan"
    )


def filter_invalid_keys(key_counts: DataFrame) -> DataFrame:
    return key_counts.filter((F.col("copies") > 1) | F.col("orphan"))


def summarize_key_counts(
    key_counts: DataFrame, has_parent: Mapping[str, bool]
) -> DataFrame:
    """Return one row of summary counts for each table in `has_parent`, including empty tables."""
    table_counts = key_counts.groupBy("table_name").agg(
        F.sum("copies").alias("row_count"),
        F.count_if(F.col("copies") > 0).alias("key_count"),
        F.count_if(F.col("copies") > 1).alias("repeated_keys"),
        F.count_if("orphan").alias("orphan_keys"),
        F.count_if(F.col("copies") == 0).alias("uncovered_txns"),
    )
    return (
        create_small_dataframe(
            key_counts.sparkSession,
            has_parent.items(),
            "table_name string, has_parent boolean",
        )
        .join(table_counts, "table_name", "left")
        .fillna(0)
        .withColumns(
            {
                name: F.when(F.col("has_parent"), F.col(name))
                for name in ("orphan_keys", "uncovered_txns")
            }
        )
        .drop("has_parent")
    )
