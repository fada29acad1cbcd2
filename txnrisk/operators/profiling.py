"""Data profiling: completeness, summary statistics, frequent values, class balance and transaction volume."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from txnrisk.functions.values import (
    FLOATING_TYPES,
    finite_or_null_sql,
    quote_identifier,
)
from txnrisk.operators.quantiles import compute_distributions, percentile_ranks
from txnrisk.operators.reshape import (
    COLUMNS_PER_SCAN,
    column_name,
    unpivot_as_string,
    union_all,
)
from txnrisk.runtime import create_small_dataframe
from txnrisk.schema import LABEL, SECONDS_PER_DAY, TIME

DESCRIBED_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def count_non_null_columns(columns: Sequence[str]) -> Column:
    """Count the non-null values across `columns` in each row."""
    return F.expr(
        f"size(array_remove(array({', '.join(f'isnull({quote_identifier(name)})' for name in columns)}), true))"
    )


def profile_columns(
    df: DataFrame, by: Sequence[str] = (), columnar: bool = True
) -> DataFrame:
    """Return each column's position, data type and non-null count. NaN and infinities count as null.

    `columnar` inputs are scanned in small column batches, as in `unpivot`; text files are parsed only once.
    """
    columns = [
        (index, *column)
        for index, column in enumerate(
            column for column in df.dtypes if column[0] not in by
        )
    ]

    def count_non_nulls(column_batch: Sequence[tuple[int, str, str]]) -> DataFrame:
        value_exprs = (
            (
                finite_or_null_sql(quote_identifier(name))
                if dtype in FLOATING_TYPES
                else quote_identifier(name)
            )
            for _, name, dtype in column_batch
        )
        counts_sql = ", ".join(f"count({expr})" for expr in value_exprs)
        agg_exprs = [
            F.expr(f"{column_batch[0][0]} AS first_no"),
            F.expr("count(*) AS row_count"),
            F.expr(f"array({counts_sql}) AS counts"),
        ]
        return df.groupBy(*by).agg(*agg_exprs)

    metadata_df = create_small_dataframe(
        df.sparkSession, columns, "column_no int, column_name string, data_type string"
    )
    return (
        union_all(
            map(
                count_non_nulls,
                batched(columns, COLUMNS_PER_SCAN) if columnar else [columns],
            )
        )
        .selectExpr("*", "posexplode(counts) AS (position, non_null_count)")
        .withColumn("column_no", F.expr("first_no + position"))
        .join(F.broadcast(metadata_df), "column_no")
        .select(
            *by, "column_name", "column_no", "data_type", "row_count", "non_null_count"
        )
    )


def describe_numeric(
    df: DataFrame, percents: Sequence[int] = DESCRIBED_PERCENTILES
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact percentiles of each numeric column."""
    columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    fractions = [Fraction(percent, 100) for percent in percents]
    distributions = compute_distributions(df, columns, percentile_ranks(fractions))
    stat_columns = [
        "mean_value",
        "std_value",
        "min_value",
        *(f"p{percent:02d}" for percent in percents),
        "max_value",
    ]

    def describe_column(name: str) -> tuple:
        stats = distributions.get((name,))
        if stats is None:
            return name, 0, *[None] * len(stat_columns)
        stddev = (
            math.sqrt(stats.variance * stats.size / (stats.size - 1))
            if stats.size > 1
            else None
        )
        percentiles = (float(stats.percentile(fraction)) for fraction in fractions)
        return name, stats.size, stats.mean, stddev, stats.low, *percentiles, stats.high

    schema = "column_name string, value_count bigint, " + ", ".join(
        f"{name} double" for name in stat_columns
    )
    return create_small_dataframe(
        df.sparkSession, map(describe_column, columns), schema
    )


def compute_column_selectivity(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's data type, percentage of missing values and exact distinct count."""
    dtypes = dict(df.dtypes)
    missing_count = F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0))
    return (
        unpivot_as_string(df, columns)
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            (100 * missing_count / F.sum("count")).alias("missing_pct"),
            F.count("value").alias("distinct_count"),
        )
        .select(
            column_name(columns).alias("column_name"),
            column_name([dtypes[name] for name in columns]).alias("data_type"),
            "missing_pct",
            "distinct_count",
        )
    )


def count_categories(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `row_count` per feature, non-null category and group."""
    return (
        unpivot_as_string(df, features, by)
        .filter("value IS NOT NULL")
        .groupBy("column_no", "value", *by)
        .agg(F.count("*").alias("row_count"))
        .select(
            column_name(features).alias("feature"),
            F.col("value").cast("string").alias("category"),
            *by,
            "row_count",
        )
    )


def get_top_categories(counts_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most frequent categories per feature from the output of `count_categories`.

    Ties are broken by category name. Each task shuffles only its local top N.
    """
    frequency_window = Window.partitionBy("feature").orderBy(
        F.desc("row_count"), "category"
    )
    return counts_df.withColumn("place", F.row_number().over(frequency_window)).filter(
        F.col("place") <= top_n
    )


def compute_class_weights(train_df: DataFrame) -> tuple[float, float]:
    """Return balanced (non-fraud, fraud) loss weights, or 1 for both if either class is absent."""
    row_count, fraud_count = train_df.agg(
        F.count("*"), F.count_if(F.col(LABEL) == 1)
    ).first()
    return (
        (row_count / (2 * (row_count - fraud_count)), row_count / (2 * fraud_count))
        if 0 < fraud_count < row_count
        else (1.0, 1.0)
    )


def compute_class_balance(df: DataFrame) -> DataFrame:
    """Return each label's share of all rows and its class weight, computed from the train split."""
    counts_df = df.groupBy(LABEL).agg(
        F.count("*"), F.count_if(F.col("split") == "train")
    )
    counts_df = counts_df.toDF(LABEL, "row_count", "train_rows")
    is_binary_label = F.col(LABEL).isin(0, 1)
    totals_df = counts_df.agg(
        F.collect_list(F.struct("*")).alias("labels"),
        F.sum("row_count").alias("all_rows"),
        F.sum("train_rows").alias("all_train_rows"),
        F.count_if(is_binary_label & (F.col("train_rows") > 0)).alias("train_classes"),
    )
    weight = F.when(
        F.col("train_classes") == 2, F.col("all_train_rows") / (2 * F.col("train_rows"))
    ).otherwise(1.0)
    return totals_df.select("*", F.inline("labels")).select(
        LABEL,
        "row_count",
        (100 * F.col("row_count") / F.col("all_rows")).alias("row_pct"),
        "train_rows",
        F.when(is_binary_label, weight).alias("class_weight"),
    )


def compute_volume_histogram(
    transactions_df: DataFrame, buckets: int = 100
) -> DataFrame:
    """Count transactions per equal-width time bucket, including empty ones. The last bucket includes the max time."""
    min_time, max_time = (
        time or 0 for time in transactions_df.agg(F.min(TIME), F.max(TIME)).first()
    )
    time_span = max_time - min_time
    overflow_safe_type = "bigint" if time_span * buckets < 2**63 else "decimal(25)"
    bucket_sql = f"int(least((CAST({TIME} AS {overflow_safe_type}) - {min_time}L) * {buckets} div {max(time_span, 1)}, {buckets - 1}))"
    all_buckets_df = transactions_df.sparkSession.range(0, buckets, 1, 1).selectExpr(
        "int(id) AS bucket", "0 AS row_count"
    )
    days_per_bucket = time_span / (buckets * SECONDS_PER_DAY)
    return (
        transactions_df.selectExpr(f"{bucket_sql} AS bucket", "1 AS row_count")
        .union(all_buckets_df)
        .groupBy("bucket")
        .agg(
            (F.col("bucket") * days_per_bucket).alias("start_day"),
            ((F.col("bucket") + 1) * days_per_bucket).alias("end_day"),
            F.sum("row_count").alias("row_count"),
        )
    )
