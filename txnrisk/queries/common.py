"""Shared helpers that derive query inputs from the source tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from txnrisk.functions.keys import ENTITY_TYPES, KEY_SOURCE_COLUMNS, with_entity_keys
from txnrisk.models.gnn.parcels import join_identity_compressed
from txnrisk.operators.graph import Graph, build_graph_structure
from txnrisk.operators.preprocessing import Preprocessor
from txnrisk.operators.timeline import TimeSplit, time_bin_columns
from txnrisk.plans.graphs import store_graph
from txnrisk.plans.preprocess import PreprocessedStore, preprocess_history
from txnrisk.runtime import (
    ZSTD_WRITE_OPTIONS,
    eager_shuffle_cleanup,
    materialize,
    repartition_small_input,
    temporarily_materialized,
)
from txnrisk.schema import ID, LABEL, MODEL_FEATURES, TIME, Features
from txnrisk.sources.graph_store import GraphStore
from txnrisk.sources.tables import SourceTables, prune_columns

GRAPH_COLUMNS = MODEL_FEATURES.columns + KEY_SOURCE_COLUMNS


def transactions(tables: SourceTables, columns: Iterable[str] = ()) -> DataFrame:
    """Select the id, label, time and `columns` from the transaction history, without joining identity records."""
    return prune_columns(tables["txns"], [ID, LABEL, TIME, *columns])


def time_split(tables: SourceTables) -> TimeSplit:
    return TimeSplit.of(transactions(tables))


def with_time_bins(tables: SourceTables, df: DataFrame) -> DataFrame:
    return df.withColumns(time_bin_columns(transactions(tables)))


def load_keyed_history(tables: SourceTables) -> DataFrame:
    return with_entity_keys(tables.history(KEY_SOURCE_COLUMNS)).select(
        ID, LABEL, TIME, *ENTITY_TYPES
    )


def fit_preprocessor(
    tables: SourceTables,
    split: TimeSplit | None = None,
    features: Features = MODEL_FEATURES,
) -> Preprocessor:
    with temporarily_materialized(
        repartition_small_input(
            (split or time_split(tables)).only(
                tables.history(features.columns), "train"
            )
        )
    ) as train_df:
        return Preprocessor.fit(train_df, features)


def fit_and_save_preprocessor(
    tables: SourceTables, folder: str, features: Features = MODEL_FEATURES
) -> str:
    """Fit a preprocessor on the train split, save its state under `folder` and return the state path."""
    fit_preprocessor(tables, features=features).save(f"{folder}/state")
    return f"{folder}/state"


def load_linked_history(
    tables: SourceTables, *passthrough_columns: str
) -> tuple[DataFrame, Preprocessor]:
    """Return the history encoded as GNN input, and the fitted preprocessor. The source tables are joined only once."""
    with eager_shuffle_cleanup(tables.spark):
        history = join_identity_compressed(*tables.history_sources(GRAPH_COLUMNS))
        split = time_split(tables)
        joined_df = materialize(repartition_small_input(history), ZSTD_WRITE_OPTIONS)
    preprocessor = Preprocessor.fit(split.only(joined_df, "train"))
    return (
        preprocessor.graph_view(
            with_entity_keys(split.assign(joined_df)),
            ID,
            LABEL,
            "split",
            *passthrough_columns,
            *ENTITY_TYPES,
        ),
        preprocessor,
    )


def build_history_graph_structure(
    tables: SourceTables, drop_sentinels: bool = False
) -> Graph:
    """Build the graph structure of the transaction history, without features."""
    return build_graph_structure(
        materialize(load_keyed_history(tables).select(ID, *ENTITY_TYPES)),
        drop_sentinels,
    )


def build_and_store_graph(
    tables: SourceTables, folder: str
) -> tuple[PreprocessedStore, GraphStore]:
    """Preprocess the history and build its graph, writing both outputs under `folder`."""
    history = tables.history(GRAPH_COLUMNS)
    preprocessed_store = preprocess_history(
        history, f"{folder}/processed", views=["graph"], sample_size=None
    )
    return preprocessed_store, store_graph(
        tables.spark, preprocessed_store.path, f"{folder}/graph"
    )
