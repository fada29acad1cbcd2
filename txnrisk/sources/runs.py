"""Storage for model runs: settings, weight matrices, trees and training history."""

from __future__ import annotations

import json
import time
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.values import string_array_sql
from txnrisk.runtime import run_concurrently, create_small_dataframe
from txnrisk.sources import files

_TENSOR_SCHEMA = "tensor string, n_rows int, n_cols int, weights array<double>"

TABLE_SCHEMAS = {
    "saved_runs": "config_json string",
    "saved_weights": _TENSOR_SCHEMA,
    "optimizer_state": _TENSOR_SCHEMA,
    "saved_trees": "round_no bigint, "
    "nodes array<struct<feature: string, threshold: double, yes_node: int, no_node: int, leaf_value: double>>",
    "round_history": "round_no bigint, train_auc double, val_auc double",
    "epoch_history": "epoch int, learning_rate double, train_loss double, gradient_norm double, "
    "val_loss double, val_auc double",
}

TREE_MODEL = "trees"

# Retain a run's current revision, plus the previous one for in-flight readers.
RETAINED_REVISIONS = 2


class RunTables(Protocol):
    """Provides the tables in `TABLE_SCHEMAS` by name. Implemented by `RunStore` and `SourceTables`."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass
class _Revision:
    """The table directories written by one save, with the settings directory listed first."""

    number: int
    folders: dict[str, files.ManagedDirectory]
    complete: bool = False


class RunStore:
    """Versioned storage for model runs, with one subdirectory per run.

    Each save creates a new revision. Settings are written last and readers use the latest revision that has settings,
    so an interrupted save leaves the previous revision usable.

    A store deletes a revision it wrote once `RETAINED_REVISIONS` newer ones are complete, so storage does not grow
    with the number of saves. Pre-existing revisions are never modified or deleted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._written: defaultdict[str, list[_Revision]] = defaultdict(list)

    def __getitem__(self, name: str) -> DataFrame:
        """Return the named table across all runs, filtered to each run's current revision."""
        current_revisions_df = (
            self._all_revisions("saved_runs")
            .groupBy("run_id")
            .agg(F.max("revision").alias("current"))
        )
        df = self._all_revisions(name).join(current_revisions_df, "run_id", "left")
        return df.filter("current IS NULL OR revision = current").drop(
            "revision", "current"
        )

    def save(
        self, run_id: str, settings: Mapping[str, Any], **tables: DataFrame
    ) -> None:
        """Save a new revision of a run. `tables` must be small (model-sized) and match `TABLE_SCHEMAS` by name and schema."""
        config_json = json.dumps(
            {**settings, "run_id": run_id}, indent=2, allow_nan=False
        )
        revision = self._new_revision(run_id, ["saved_runs", *tables])

        def write_table(name: str, df: DataFrame) -> None:
            df.withColumn("run_id", F.lit(run_id)).coalesce(1).write.parquet(
                revision.folders[name].path, "append"
            )

        run_concurrently(
            self.spark, *(partial(write_table, name, df) for name, df in tables.items())
        )
        write_table(
            "saved_runs",
            create_small_dataframe(
                self.spark, [(config_json,)], TABLE_SCHEMAS["saved_runs"]
            ),
        )
        revision.complete = True
        self._retire(self._written[run_id])

    def import_runs(
        self, saved_runs: DataFrame, saved_weights: DataFrame, saved_trees: DataFrame
    ) -> None:
        """Import all runs, including incomplete ones. Trees without a `run_id` are copied to every tree model run."""
        if "run_id" not in saved_trees.columns:
            tree_runs_df = saved_runs.filter(
                F.get_json_object("config_json", "$.model_type") == TREE_MODEL
            )
            run_ids_sql = string_array_sql(
                run.run_id for run in tree_runs_df.select("run_id").collect()
            )
            saved_trees = saved_trees.withColumn(
                "run_id", F.explode(F.expr(run_ids_sql))
            )
        partition_columns = {
            "revision": F.lit(time.time_ns()),
            "run": F.url_encode("run_id"),
        }
        for name, df in (
            ("saved_weights", saved_weights),
            ("saved_trees", saved_trees),
            ("saved_runs", saved_runs),
        ):
            output_df = df.withColumns({**partition_columns, "table": F.lit(name)})
            output_df.write.mode("append").partitionBy(
                "run", "table", "revision"
            ).parquet(self.path)

    def _new_revision(self, run_id: str, table_names: list[str]) -> _Revision:
        """Create a revision with a timestamp-based number.

        Numbers are kept strictly increasing; otherwise a clock rollback could cause the current revision to be deleted.
        """
        number = max(
            [
                time.time_ns(),
                *(previous.number + 1 for previous in self._written[run_id]),
            ]
        )
        paths = {
            name: f"{self.path}/run={quote(run_id, safe='')}/table={name}/revision={number}"
            for name in table_names
        }
        revision = _Revision(
            number,
            {
                name: files.ManagedDirectory(self.spark, path)
                for name, path in paths.items()
            },
        )
        self._written[run_id].append(revision)
        return revision

    @staticmethod
    def _retire(revisions: list[_Revision]) -> None:
        """Delete expired revisions, settings first, so an interruption never leaves settings without their tables."""
        while (
            sum(revision.complete for revision in revisions[1:]) >= RETAINED_REVISIONS
        ):
            for directory in revisions.pop(0).folders.values():
                directory.remove()

    def _all_revisions(self, name: str) -> DataFrame:
        schema = f"run_id string, {TABLE_SCHEMAS[name]}, revision bigint"
        if not files.exists(self.spark, self.path):
            return create_small_dataframe(self.spark, [], schema)
        # A concurrent job may delete its own superseded revisions during this read.
        reader = self.spark.read.schema(f"{schema}, run string, table string").option(
            "ignoreMissingFiles", True
        )
        return (
            reader.parquet(self.path)
            .filter(F.col("table") == name)
            .drop("run", "table")
        )


def read_run_table(tables: RunTables, name: str, run_id: str) -> DataFrame:
    """Return a table's rows for one run. A table without `run_id` holds a single model and is returned unfiltered."""
    df = tables[name]
    return (
        df.filter(F.col("run_id") == run_id).drop("run_id")
        if "run_id" in df.columns
        else df
    )


def find_settings(tables: RunTables, run_id: str) -> dict[str, Any] | None:
    """Return a run's settings, or None if it has none. Raise ValueError if they are not a valid JSON object."""
    row = read_run_table(tables, "saved_runs", run_id).first()
    if row is None:
        return None
    try:
        settings = json.loads(row.config_json)
    except json.JSONDecodeError as error:
        raise ValueError(
            f"the settings of run {run_id!r} are not valid JSON"
        ) from error
    if not isinstance(settings, dict):
        raise ValueError(f"the settings of run {run_id!r} are not a JSON object")
    return settings


def read_settings(tables: RunTables, run_id: str) -> dict[str, Any]:
    settings = find_settings(tables, run_id)
    if settings is None:
        raise ValueError(f"run {run_id!r} has no settings")
    return settings


def list_runs(tables: RunTables) -> DataFrame:
    """Return one row per run with its main settings and a status: 'ready', or the first failed check."""
    # Wrap the JSON in an array so that trailing text after the object is a syntax error rather than being ignored.
    config_array = F.try_parse_json(F.concat(F.lit("["), "config_json", F.lit("]")))
    is_single_object = (
        F.col("config_json").rlike(r"\A\s*\{")
        & F.try_variant_get(config_array, "$[1]", "variant").isNull()
    )
    configs_df = tables["saved_runs"].select(
        "run_id", "config_json", F.when(is_single_object, config_array).alias("config")
    )
    weight_counts_df = (
        tables["saved_weights"]
        .groupBy("run_id")
        .agg(F.sum(F.size("weights")).alias("weight_count"))
    )
    runs_df = configs_df.join(weight_counts_df, "run_id", "full")

    trees_df = tables["saved_trees"]
    if "run_id" in trees_df.columns:
        runs_df = runs_df.join(
            trees_df.groupBy("run_id").agg(F.count("*").alias("tree_count")),
            "run_id",
            "left",
        )
    else:
        runs_df = runs_df.withColumn(
            "tree_count", F.lit(trees_df.count() or None).cast("bigint")
        )

    def get_setting(name: str, data_type: str):
        return F.try_variant_get("config", f"$[0].{name}", data_type).alias(name)

    is_tree_model = get_setting("model_type", "string").eqNullSafe(TREE_MODEL)
    node_counts = get_setting("num_nodes_per_type", "map<string, bigint>")
    status = (
        F.when(F.col("config_json").isNull(), "no_config")
        .when(F.col("config").isNull(), "bad_config")
        .when(
            F.when(is_tree_model, F.col("tree_count"))
            .otherwise(F.col("weight_count"))
            .isNull(),
            "no_weights",
        )
        .when(
            ~is_tree_model & get_setting("num_nodes_per_type", "string").isNull(),
            "no_node_counts",
        )
        .otherwise("ready")
    )
    total_nodes = F.aggregate(
        F.array_compact(F.map_values(node_counts)),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
    return runs_df.select(
        "run_id",
        status.alias("status"),
        get_setting("model_type", "string"),
        get_setting("conv_type", "string"),
        get_setting("hidden_channels", "int"),
        get_setting("num_layers", "int"),
        get_setting("epochs_run", "int"),
        get_setting("best_val_auc", "double"),
        total_nodes.alias("total_nodes"),
        F.coalesce("weight_count", F.lit(0)).alias("weight_count"),
    )
