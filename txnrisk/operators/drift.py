"""Label and feature drift over time. Inputs include the `time_bin` column from `time_bin_columns`."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.ordering import with_running_totals
from txnrisk.operators.profiling import count_categories, get_top_categories
from txnrisk.operators.quantiles import HALF, compute_distributions, percentile_ranks
from txnrisk.operators.reshape import column_name, unpivot_as_double, union_all
from txnrisk.runtime import checkpoint, run_concurrently, create_small_dataframe
from txnrisk.schema import LABEL, TIME

# Beyond this many bandwidths the Gaussian kernel is exactly 0 in double precision.
_KERNEL_CUTOFF = 39
_GRID_MARGIN = 3
_MIN_DENSITY = 1e-12


def target_drift(df: DataFrame) -> DataFrame:
    """Compute volume, fraud rate, identity coverage and time range per bin. Requires a `has_identity` flag column."""
    fraud_rows = F.count_if(F.col(LABEL) == 1)
    return df.groupBy("time_bin").agg(
        F.count("*").alias("row_count"),
        fraud_rows.alias("fraud_rows"),
        (fraud_rows / F.count("*")).alias("fraud_rate"),
        F.count_if("has_identity").alias("identity_rows"),
        F.min(TIME).alias("first_dt"),
        F.max(TIME).alias("last_dt"),
    )


def numeric_drift(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the value count, missing count, mean and exact median per feature and bin."""
    distributions, bin_sizes = run_concurrently(
        df.sparkSession,
        lambda: compute_distributions(
            df, features, percentile_ranks([HALF]), ["time_bin"]
        ),
        df.groupBy("time_bin").count().collect,
    )

    def summarize_bin(feature: str, time_bin: int, bin_size: int) -> tuple:
        dist = distributions.get((feature, time_bin))
        if dist is None:
            return feature, time_bin, 0, bin_size, None, None
        return (
            feature,
            time_bin,
            dist.size,
            bin_size - dist.size,
            dist.mean,
            float(dist.percentile(HALF)),
        )

    return create_small_dataframe(
        df.sparkSession,
        (
            summarize_bin(feature, *bin_row)
            for feature in features
            for bin_row in bin_sizes
        ),
        "feature string, time_bin int, value_count bigint, missing_count bigint, "
        "mean_value double, median_value double",
    )


def compute_density_drift(
    df: DataFrame, features: Sequence[str], num_points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per feature and bin, using Scott's rule for the bandwidth.

    Curves are scaled by the bin's share of the feature's values; constant groups are omitted. Kernels are evaluated
    once per distinct value, and only at grid points within the kernel cutoff.
    """
    group_cols = ["column_no", "time_bin"]
    values = unpivot_as_double(df, features, ["time_bin"]).filter("value IS NOT NULL")
    grids = checkpoint(
        values.groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("stddev_samp(value) * pow(count(*), -0.2D) AS bandwidth"),
        )
        .withColumn("feature_size", F.sum("size").over(Window.partitionBy("column_no")))
        .filter("low < high AND bandwidth > 0")
        .selectExpr(
            *group_cols,
            "feature_size",
            "bandwidth",
            f"low - {_GRID_MARGIN} * bandwidth AS start",
            f"(high - low + {2 * _GRID_MARGIN} * bandwidth) / {num_points - 1} AS step",
        )
    )
    first_point = f"int(greatest(floor((value - start - {_KERNEL_CUTOFF} * bandwidth) / step), 0))"
    last_point = f"int(least(ceil((value - start + {_KERNEL_CUTOFF} * bandwidth) / step), {num_points - 1}))"
    kernel_sums = (
        values.groupBy(*group_cols, "value")
        .count()
        .join(F.broadcast(grids), group_cols)
        .selectExpr("*", f"explode(sequence({first_point}, {last_point})) AS point_no")
        .withColumn("distance", F.expr("(start + point_no * step - value) / bandwidth"))
        .groupBy(*group_cols, "point_no")
        .agg(F.expr("sum(count * exp(-distance * distance / 2)) AS height"))
    )
    density = F.col("height") / (
        F.col("feature_size") * F.col("bandwidth") * math.sqrt(2 * math.pi)
    )
    return (
        grids.selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS point_no")
        .join(F.broadcast(kernel_sums), [*group_cols, "point_no"], "left")
        .select(
            column_name(features).alias("feature"),
            "time_bin",
            "point_no",
            F.expr("start + point_no * step AS x"),
            F.when(density >= _MIN_DENSITY, density).otherwise(0.0).alias("density"),
        )
    )


def category_drift(
    df: DataFrame, features: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Compute the per-bin share of non-null values for each of a feature's `top_n` most frequent categories overall."""
    counts = count_categories(df, features, ["time_bin"])
    category_totals = counts.groupBy("feature", "category").agg(
        F.sum("row_count").alias("row_count"),
        F.map_from_entries(F.collect_list(F.struct("time_bin", "row_count"))).alias(
            "per_bin"
        ),
    )
    bin_totals = counts.groupBy("feature", "time_bin").agg(
        F.sum("row_count").alias("bin_rows")
    )
    row_count = F.coalesce(F.col("per_bin")[F.col("time_bin")], F.lit(0))
    return bin_totals.join(
        get_top_categories(category_totals, top_n), "feature"
    ).select(
        "feature",
        "category",
        "time_bin",
        row_count.alias("row_count"),
        (row_count / F.col("bin_rows")).alias("share"),
    )


def summarize_drift(
    target_drift: DataFrame, numeric_drift: DataFrame, category_drift: DataFrame
) -> DataFrame:
    """Return the first, last, minimum and maximum value of every series in the three drift tables."""
    series = union_all(
        [
            target_drift.selectExpr(
                "'fraud_rate' AS measure",
                f"'{LABEL}' AS feature",
                "'' AS category",
                "time_bin",
                "fraud_rate AS value",
            ),
            numeric_drift.selectExpr(
                "stack(2, 'mean', mean_value, 'median', median_value) AS (measure, value)",
                "feature",
                "'' AS category",
                "time_bin",
            ),
            category_drift.selectExpr(
                "'share' AS measure",
                "feature",
                "category",
                "time_bin",
                "share AS value",
            ),
        ]
    )
    return (
        series.filter("value IS NOT NULL")
        .groupBy("measure", "feature", "category")
        .agg(
            F.count("*").cast("int").alias("bin_count"),
            F.min_by("value", "time_bin").alias("first_value"),
            F.max_by("value", "time_bin").alias("last_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def compute_feature_shift(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's train and test means and the exact Kolmogorov-Smirnov distance between the two splits."""
    train_test = df.filter(F.col("split").isin("train", "test")).withColumn(
        "in_train", F.col("split") == "train"
    )
    counts = (
        unpivot_as_double(train_test, features, ["in_train"])
        .filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .agg(
            F.count_if("in_train").alias("train"),
            F.count_if(~F.col("in_train")).alias("test"),
        )
    )
    shift = (
        with_running_totals(counts, ["column_no"], ["value"], ["train", "test"])
        .groupBy("column_no")
        .agg(
            F.expr("sum(train) AS train_values"),
            F.expr("sum(test) AS test_values"),
            F.expr("try_divide(sum(train * value), sum(train)) AS train_mean"),
            F.expr("try_divide(sum(test * value), sum(test)) AS test_mean"),
            F.expr(
                "max(abs(try_divide(running_train, total_train) - try_divide(running_test, total_test))) AS max_gap"
            ),
        )
    )
    feature_names = create_small_dataframe(
        df.sparkSession, enumerate(features), "column_no int, feature string"
    )
    return (
        feature_names.join(shift, "column_no", "left")
        .drop("column_no")
        .fillna(0, ["train_values", "test_values"])
    )
