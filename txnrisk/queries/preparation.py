"""Data preparation queries: entity keys, time splits and fitted preprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.keys import (
    KEY_SOURCE_COLUMNS,
    LENIENT_KEYS,
    build_key_snapshot,
    with_entity_keys,
)
from txnrisk.functions.values import nullify_non_finite
from txnrisk.operators import fitting, timeline
from txnrisk.operators import history as point_in_time
from txnrisk.operators.preprocessing import Preprocessor
from txnrisk.operators.reshape import column_name, union_all
from txnrisk.operators.screening import ScreeningLimits
from txnrisk.plans import preprocess
from txnrisk.queries import common
from txnrisk.runtime import materialize, create_scratch_dir, write_and_read
from txnrisk.schema import (
    AMOUNT,
    CATEGORICAL_FEATURES,
    ID,
    LABEL,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    TIME,
    Features,
)
from txnrisk.sources.tables import SourceTables

_ONLY_NUMERIC = Features(numeric=NUMERIC_FEATURES)
_ONLY_CATEGORICAL = Features(categorical=CATEGORICAL_FEATURES)


def entity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's card, device, network and locality keys."""
    return build_key_snapshot(SourceTables(spark, data_dir).history(KEY_SOURCE_COLUMNS))


def entity_keys_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's entity keys under the lenient definitions used in exploration."""
    return build_key_snapshot(
        SourceTables(spark, data_dir).history(KEY_SOURCE_COLUMNS), LENIENT_KEYS
    )


def entity_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write point-in-time features for the lifetime and recent prior activity of each transaction's entities."""
    keyed_df = with_entity_keys(
        SourceTables(spark, data_dir).history([AMOUNT, *KEY_SOURCE_COLUMNS])
    )
    return write_and_read(
        point_in_time.compute_entity_history_features(keyed_df),
        f"{create_scratch_dir(spark, 'history')}/features",
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ID, label and raw features in model order from the history, replacing NaN and infinity with null."""
    history_df = SourceTables(spark, data_dir).history(MODEL_FEATURES.columns)
    return nullify_non_finite(
        history_df.select(ID, LABEL, *MODEL_FEATURES.present_in(history_df).columns)
    )


def screen_features(
    spark: SparkSession, data_dir: str, limits: ScreeningLimits = ScreeningLimits()
) -> DataFrame:
    """Report which numeric columns to keep as features and which are sparse, constant or redundant."""
    tables = SourceTables(spark, data_dir)
    path = f"{create_scratch_dir(spark, 'screening')}/features.json"
    return preprocess.screen_features(
        tables.history(), path, common.time_split(tables), limits
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's chronological rank and assigned split."""
    ranked_df = timeline.assign_splits_by_rank(
        common.transactions(SourceTables(spark, data_dir))
    )
    return ranked_df.select(ID, "time_rank", "split", LABEL)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, fraud count, ID range and time range of each split."""
    tables = SourceTables(spark, data_dir)
    return timeline.summarize_splits(
        common.time_split(tables).assign(common.transactions(tables))
    )


def time_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's elapsed days and assign it to one of ten equal-frequency time bins."""
    tables = SourceTables(spark, data_dir)
    return common.with_time_bins(tables, common.transactions(tables)).select(
        ID, "elapsed_days", "time_bin"
    )


def fit_numeric_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each numeric feature's fill value, mean and scale on the training split, then save and reload them."""
    path = common.fit_and_save_preprocessor(
        SourceTables(spark, data_dir), create_scratch_dir(spark, "state"), _ONLY_NUMERIC
    )
    return Preprocessor.load(spark, path).numeric_table()


def imputation_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how imputation strategies fitted on the training split affect each numeric feature's mean."""
    tables = SourceTables(spark, data_dir)
    history_df = materialize(tables.history(NUMERIC_FEATURES))
    return fitting.compare_fill_strategies(
        common.time_split(tables).only(history_df, "train"),
        history_df,
        NUMERIC_FEATURES,
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each categorical feature's vocabulary on the training split, then save and reload it."""
    path = common.fit_and_save_preprocessor(
        SourceTables(spark, data_dir),
        create_scratch_dir(spark, "state"),
        _ONLY_CATEGORICAL,
    )
    return Preprocessor.load(spark, path).vocabulary


def build_encoding_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose each categorical feature's tree encoding and embedding dimension from its training cardinality."""
    return common.fit_preprocessor(
        SourceTables(spark, data_dir), features=_ONLY_CATEGORICAL
    ).encoding_table()


def build_tree_feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree view's category codes and nonzero one-hot indicators in long format."""
    tables = SourceTables(spark, data_dir)
    preprocessor = common.fit_preprocessor(tables, features=_ONLY_CATEGORICAL)
    encoded_df = preprocessor.sparse_tree_encodings(
        tables.history(CATEGORICAL_FEATURES), ID
    )
    return encoded_df.withColumn(
        "column_no", F.col("column_no") + len(NUMERIC_FEATURES)
    )


def build_graph_feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical transaction's split, label, scaled numeric features and category codes in wide format."""
    tables = SourceTables(spark, data_dir)
    split = common.time_split(tables)
    history_df = split.assign(tables.history(MODEL_FEATURES.columns)).select(
        ID, "split", LABEL, *MODEL_FEATURES.columns
    )
    return common.fit_preprocessor(tables, split).transform(history_df)


def apply_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, scale and encode the new transactions' features with the saved preprocessor fitted on the history."""
    tables = SourceTables(spark, data_dir)
    preprocessor = Preprocessor.load(
        spark,
        common.fit_and_save_preprocessor(tables, create_scratch_dir(spark, "state")),
    )
    return preprocessor.transform(
        tables.feed(MODEL_FEATURES.columns).select(
            ID, TIME, LABEL, *MODEL_FEATURES.columns
        )
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in the validation split, test split and new feed that are absent from the training split."""
    tables = SourceTables(spark, data_dir)
    history_df = common.time_split(tables).assign(tables.history(CATEGORICAL_FEATURES))
    combined_df = history_df.unionByName(
        tables.feed(CATEGORICAL_FEATURES).withColumn("split", F.lit("new"))
    )
    return fitting.find_unseen_categories(
        combined_df, CATEGORICAL_FEATURES
    ).withColumnRenamed("split", "period")


def preprocess_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full preprocessing job and return summary statistics for each saved feature by view and split."""
    processed = preprocess.preprocess_history(
        SourceTables(spark, data_dir).history(), create_scratch_dir(spark, "processed")
    )
    preprocessor = processed.state()
    views = {
        "graph": ("concat(numbers, codes)", preprocessor.features.columns),
        "tree": ("features", preprocessor.tree_columns),
    }
    return union_all(
        processed.view(view)
        .selectExpr("split", f"posexplode({array_expr}) AS (column_no, value)")
        .groupBy("split", "column_no")
        .agg(
            F.count("*").alias("row_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg(F.abs("value")).alias("mean_abs"),
        )
        .withColumns(
            {"view_name": F.lit(view), "column_name": column_name(feature_names)}
        )
        .select(
            "view_name",
            "split",
            "column_name",
            "column_no",
            "row_count",
            "min_value",
            "max_value",
            "mean_abs",
        )
        for view, (array_expr, feature_names) in views.items()
    )
