"""Fit imputation values, moments and category codes on the train split, in a few passes shared by all features."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from txnrisk.functions.values import double_sql, quote_identifier
from txnrisk.operators.ordering import with_row_index
from txnrisk.operators.quantiles import (
    HALF,
    Distribution,
    compute_distributions,
    percentile_ranks,
)
from txnrisk.operators.reshape import column_name, unpivot_as_double, unpivot_as_string
from txnrisk.runtime import run_concurrently, create_small_dataframe
from txnrisk.schema import TIME, require_columns

MISSING_CATEGORY = "missing"
IMPUTATION_STRATEGIES = ("median", "mean", "most_frequent", "constant")
VOCABULARY_SCHEMA = "feature string, category string, code int, train_rows bigint"

# Vocabularies up to MAX_INLINE_CATEGORIES are inlined in the query plan. Larger ones are also inlined while their
# combined size fits in MAX_INLINE_BYTES (about 40,000 short categories). The rest use a lookup table.
MAX_INLINE_CATEGORIES = 256
MAX_INLINE_BYTES = 2**20
_BYTES_PER_INLINE_ENTRY = 16


@dataclass(frozen=True)
class NumericState:
    """Fitted imputation and standardization parameters for a numeric feature."""

    feature: str
    missing_count: int
    fill_value: float
    mean_value: float
    scale_value: float

    def scaled_sql(self) -> str:
        value_sql = f"double({quote_identifier(self.feature)})"
        imputed_sql = f"if(abs({value_sql}) < double('inf'), {value_sql}, {double_sql(self.fill_value)})"
        return f"({imputed_sql} - {double_sql(self.mean_value)}) / {double_sql(self.scale_value)}"


@dataclass(frozen=True)
class CategoryState:
    """Fitted encoding for a categorical feature. `categories` is ordered by code, or None if too large to inline.

    `category_bytes` is the total byte length of all categories, or None if it was not recorded.
    """

    feature: str
    category_count: int
    categories: Sequence[str] | None
    one_hot: bool
    embedding_width: int
    category_bytes: int | None = None


def compute_fill_values(
    train: DataFrame, features: Sequence[str], strategies: Sequence[str]
) -> tuple[dict[tuple[str, str], float], dict[str, Distribution]]:
    """Return fill values by (feature, strategy) and the feature distributions. All-missing features are filled with 0."""
    if not set(strategies) <= set(IMPUTATION_STRATEGIES):
        raise ValueError(
            f"unknown strategy among {strategies}; choose from {IMPUTATION_STRATEGIES}"
        )
    distributions_by_key, modes = run_concurrently(
        train.sparkSession,
        lambda: compute_distributions(
            train, features, percentile_ranks([HALF] if "median" in strategies else [])
        ),
        lambda: (
            _compute_modes(train, features) if "most_frequent" in strategies else {}
        ),
    )
    distributions = {
        feature: distribution
        for (feature,), distribution in distributions_by_key.items()
    }
    imputers = {
        "median": lambda feature: float(distributions[feature].percentile(HALF)),
        "mean": lambda feature: distributions[feature].mean,
        "most_frequent": modes.get,
        "constant": lambda feature: 0.0,
    }
    fill_values = {
        (name, strategy): imputers[strategy](name) if name in distributions else 0.0
        for name in features
        for strategy in strategies
    }
    return fill_values, distributions


def fit_numeric(
    train: DataFrame, features: Sequence[str], strategy: str = "median"
) -> list[NumericState]:
    """Fit fill values and the post-imputation mean and population standard deviation. Constant features get scale 1."""
    if not features:
        return []
    require_numeric_features(train, features)
    (fill_values, distributions), row_count = run_concurrently(
        train.sparkSession,
        lambda: compute_fill_values(train, features, [strategy]),
        train.count,
    )
    if not row_count:
        raise ValueError("cannot fit on an empty table")
    return [
        _build_numeric_state(
            name, fill_values[name, strategy], distributions.get(name), row_count
        )
        for name in features
    ]


def compare_fill_strategies(
    train: DataFrame, rows: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return, per feature and strategy, the fill value fitted on `train` and the mean of `rows` after imputation."""
    fill_values, _ = compute_fill_values(train, features, IMPUTATION_STRATEGIES)
    fill_values_df = create_small_dataframe(
        rows.sparkSession,
        (
            (features.index(feature), feature, strategy, value)
            for (feature, strategy), value in fill_values.items()
        ),
        "column_no int, feature string, strategy string, fill_value double",
    )
    return (
        unpivot_as_double(rows, features)
        .groupBy("column_no")
        .agg(
            F.expr("count(*) AS cells"),
            F.expr("count(*) - count(value) AS gaps"),
            F.expr("sum(value) AS total"),
        )
        .join(F.broadcast(fill_values_df), "column_no")
        .selectExpr(
            "feature",
            "strategy",
            "fill_value",
            "gaps AS filled_cells",
            "(coalesce(total, 0) + gaps * fill_value) / cells AS mean_after",
        )
    )


def fit_vocabulary(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assign zero-based category codes per feature. Numbers sort by value with 'missing' last, strings by code point."""
    if not features:
        return create_small_dataframe(train.sparkSession, [], VOCABULARY_SCHEMA)
    numeric_indexes = [
        i
        for i, name in enumerate(features)
        if isinstance(train.schema[name].dataType, NumericType)
    ]
    counts = (
        _unpivot_categories(train, features)
        .groupBy("column_no", "category")
        .agg(F.count("*").alias("train_rows"))
        .withColumn(
            "number",
            F.when(
                F.col("column_no").isin(numeric_indexes),
                F.col("category").try_cast("double"),
            ),
        )
    )
    indexed_df = with_row_index(
        counts, [F.asc_nulls_last("number"), "category"], "code", by=["column_no"]
    )
    return indexed_df.select(
        column_name(features).alias("feature"),
        "category",
        F.col("code").cast("int"),
        "train_rows",
    )


def build_category_states(
    vocabulary: DataFrame,
    features: Sequence[str],
    max_one_hot: int,
    max_embedding_width: int,
) -> list[CategoryState]:
    inline_limit = max(MAX_INLINE_CATEGORIES, max_one_hot)
    first_categories = F.sort_array(
        F.collect_list(
            F.when(F.col("code") < inline_limit, F.struct("code", "category"))
        )
    )
    text_bytes = F.sum(F.octet_length("category"))
    summary = vocabulary.groupBy("feature").agg(
        F.count("*"), first_categories["category"], text_bytes
    )
    states = {
        feature: CategoryState(
            feature,
            category_count=count,
            categories=categories if count <= inline_limit else None,
            one_hot=count <= max_one_hot,
            embedding_width=min(max_embedding_width, max(2, count // 2)),
            category_bytes=size_bytes,
        )
        for feature, count, categories, size_bytes in summary.collect()
    }
    if features and not states:
        raise ValueError("cannot fit on an empty table")
    high_cardinality_states = [
        state for state in states.values() if state.categories is None
    ]
    for feature, categories in _collect_inline_categories(
        vocabulary, high_cardinality_states
    ).items():
        states[feature] = replace(states[feature], categories=categories)
    return [states[feature] for feature in features]


def select_within_budget(sizes: Mapping[str, int], budget: int) -> list[str]:
    """Select names in ascending size order while their cumulative size fits within `budget`."""
    sorted_names = sorted(sizes, key=lambda name: (sizes[name], name))
    return sorted_names[
        : sum(total <= budget for total in accumulate(map(sizes.get, sorted_names)))
    ]


def find_unseen_categories(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return categories absent from the train split, with their row count and first-seen time in each other split."""
    return (
        _unpivot_categories(rows, features, ["split", TIME])
        .groupBy("split", "column_no", "category")
        .agg(F.count("*").alias("row_count"), F.min(TIME).alias("first_dt"))
        .withColumn(
            "seen",
            F.bool_or(F.col("split") == "train").over(
                Window.partitionBy("column_no", "category")
            ),
        )
        .filter("NOT seen")
        .select(
            "split",
            column_name(features).alias("feature"),
            "category",
            "row_count",
            "first_dt",
        )
    )


def require_numeric_features(rows: DataFrame, features: Sequence[str]) -> None:
    require_columns(rows, features)
    column_types = {field.name: field.dataType for field in rows.schema}
    invalid_features = [
        name
        for name in features
        if not isinstance(column_types[name], NumericType | BooleanType)
    ]
    if invalid_features:
        raise TypeError(
            f"the numeric features {invalid_features} hold neither numbers nor booleans"
        )


def _unpivot_categories(
    rows: DataFrame, features: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    return unpivot_as_string(rows, features, passthrough_cols).withColumn(
        "category", F.coalesce("value", F.lit(MISSING_CATEGORY))
    )


def _collect_inline_categories(
    vocabulary: DataFrame, states: Sequence[CategoryState]
) -> dict[str, list[str]]:
    """Collect categories in code order, only for the features that together fit within `MAX_INLINE_BYTES`."""
    sizes = {
        state.feature: state.category_bytes
        + _BYTES_PER_INLINE_ENTRY * state.category_count
        for state in states
    }
    if not (features := select_within_budget(sizes, MAX_INLINE_BYTES)):
        return {}
    sorted_categories = F.sort_array(F.collect_list(F.struct("code", "category")))[
        "category"
    ]
    return dict(
        vocabulary.filter(F.col("feature").isin(features))
        .groupBy("feature")
        .agg(sorted_categories)
        .collect()
    )


def _compute_modes(train: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Return the mode of each feature, breaking ties by the smallest value."""
    counts = (
        unpivot_as_double(train, features)
        .filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .count()
    )
    modes = counts.groupBy("column_no").agg(
        F.expr("min_by(value, struct(-count, value))")
    )
    return {features[i]: mode for i, mode in modes.collect()}


def _build_numeric_state(
    feature: str, fill_value: float, values: Distribution | None, size: int
) -> NumericState:
    """Pool the moments of the observed and imputed values to avoid another pass over the data."""
    if values is None:
        return NumericState(feature, size, fill_value, fill_value, 1.0)
    missing_fraction = 1 - values.size / size
    delta = fill_value - values.mean
    variance = values.size / size * (values.variance + missing_fraction * delta * delta)
    return NumericState(
        feature,
        size - values.size,
        fill_value,
        values.mean + missing_fraction * delta,
        math.sqrt(variance) or 1.0,
    )
