"""Preprocessing jobs that write splits, feature views, entity keys and fitted state from the joined history."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from txnrisk.functions.keys import KEY_SOURCE_COLUMNS, build_key_snapshot
from txnrisk.operators.preprocessing import Preprocessor
from txnrisk.operators.screening import (
    SCREENING_RESULT_SCHEMA,
    ScreeningLimits,
    screen_columns,
)
from txnrisk.operators.timeline import SPLITS, TimeSplit
from txnrisk.plans.ingest import export_demo_sample
from txnrisk.runtime import (
    ZSTD_WRITE_OPTIONS,
    run_concurrently,
    create_small_dataframe,
    repartition_small_input,
    temporarily_materialized,
    write_and_read,
)
from txnrisk.schema import ID, LABEL, MODEL_FEATURES, TIME, Features, require_columns
from txnrisk.sources import files
from txnrisk.sources.tables import prune_columns

log = logging.getLogger(__name__)

VIEWS = ("graph", "tree")


@dataclass(frozen=True)
class PreprocessedStore:
    """The output directory of `preprocess_history`. Readers raise FileNotFoundError if their artifact is missing."""

    spark: SparkSession
    path: str

    @property
    def state_path(self) -> str:
        return f"{self.path}/state"

    @property
    def snapshot_path(self) -> str:
        return f"{self.path}/key_snapshot"

    def view_path(self, name: str) -> str:
        return f"{self.path}/{name}_view"

    def state(self) -> Preprocessor:
        return Preprocessor.load(self.spark, self.state_path)

    def snapshot(self) -> DataFrame:
        return self.spark.read.parquet(
            files.require_path(self.spark, self.snapshot_path, "key snapshot")
        )

    def view(self, name: str, *splits: str) -> DataFrame:
        """Read a feature view with ids, labels and `split`. If `splits` are given, only those partitions are read."""
        path = files.require_path(self.spark, self.view_path(name), f"{name} view")
        for split in splits:
            files.require_path(self.spark, f"{path}/split={split}", f"{split} split")
        view = self.spark.read.parquet(path)
        return view.filter(F.col("split").isin(*splits)) if splits else view


def screen_features(
    history: DataFrame,
    feature_path: str,
    split: TimeSplit | None = None,
    limits: ScreeningLimits = ScreeningLimits(),
) -> DataFrame:
    """Screen the numeric columns of the joined history on the train split, and return the per-column results.

    The selected columns and the default categorical features are written as a feature list for `read_features`.
    Numeric columns that are used as categorical features remain categorical.
    """
    numeric_columns = [
        field.name
        for field in history.drop(ID, TIME, LABEL).schema
        if isinstance(field.dataType, NumericType)
    ]
    with temporarily_materialized(
        repartition_small_input(
            prune_columns(
                (split or TimeSplit.of(history)).only(history, "train"),
                [ID, *numeric_columns],
            )
        )
    ) as train_df:
        results = screen_columns(train_df, numeric_columns, limits)
    categorical_columns = MODEL_FEATURES.present_in(history).categorical
    selected_columns = {
        result.column_name for result in results if result.status == "kept"
    } - set(categorical_columns)
    features = Features(
        tuple(name for name in numeric_columns if name in selected_columns),
        categorical_columns,
    )
    files.write_json(history.sparkSession, feature_path, asdict(features))
    return create_small_dataframe(
        history.sparkSession, results, SCREENING_RESULT_SCHEMA
    )


def read_features(spark: SparkSession, path: str) -> Features:
    """Read the "numeric" and "categorical" feature lists from a JSON file."""
    return Features(
        **{
            feature_type: tuple(names)
            for feature_type, names in files.read_json(spark, path).items()
        }
    )


def preprocess_history(
    history: DataFrame,
    output_path: str,
    split: TimeSplit | None = None,
    features: Features = MODEL_FEATURES,
    strategy: str = "median",
    views: Collection[str] = VIEWS,
    output_splits: Collection[str] = SPLITS,
    sample_size: int | None = 50,
) -> PreprocessedStore:
    """Fit a preprocessor on the joined history's train split, and write its state and the requested views and splits.

    Features missing from the history are skipped. The key snapshot is written only with the graph view. The demo
    sample is best-effort, so a failure to write it is logged rather than raised.
    """
    require_columns(history, [ID, TIME, LABEL], "the history")
    spark, features = history.sparkSession, features.present_in(history)
    pruned_df = prune_columns(
        history, [ID, TIME, LABEL, *features.columns, *KEY_SOURCE_COLUMNS]
    )
    split = split or TimeSplit.of(pruned_df)
    store = PreprocessedStore(spark, output_path)

    def write_views(df: DataFrame, preprocessor: Preprocessor) -> None:
        selected_df = split.assign(df).filter(F.col("split").isin(*output_splits))
        view = preprocessor.graph_view(selected_df, ID, LABEL, "split")
        if "graph" in views:
            view = write_and_read(
                view, store.view_path("graph"), ["split"], ZSTD_WRITE_OPTIONS
            )
        if "tree" in views:
            tree_view = view.select(ID, LABEL, "split", preprocessor.tree_features())
            write_and_read(
                tree_view, store.view_path("tree"), ["split"], ZSTD_WRITE_OPTIONS
            )

    def fit_and_write(df: DataFrame) -> None:
        preprocessor = Preprocessor.fit(split.only(df, "train"), features, strategy)
        run_concurrently(
            spark,
            lambda: write_views(df, preprocessor),
            lambda: preprocessor.save(store.state_path),
        )

    def write_snapshot(df: DataFrame) -> None:
        if "graph" in views:
            build_key_snapshot(df).write.parquet(store.snapshot_path)

    # Fitting takes several passes, so materialize the history to avoid recomputing upstream joins.
    with temporarily_materialized(repartition_small_input(pruned_df)) as joined_df:
        run_concurrently(
            spark, lambda: fit_and_write(joined_df), lambda: write_snapshot(joined_df)
        )
    if sample_size is not None:
        try:
            export_demo_sample(
                split.only(history, "test"), f"{output_path}/demo_sample", sample_size
            )
        except Exception:
            log.exception("the demo sample could not be written")
    return store
