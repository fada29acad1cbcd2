"""Source tables for a deployment, stored as Parquet datasets in a single directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.values import quote_identifier
from txnrisk.operators.joins import deduplicate_records, join_identity
from txnrisk.schema import ID, LABEL, TIME
from txnrisk.sources import files


class SourceTables:
    """Reads `<folder>/<name>.parquet` and joins transactions to their identity records.

    `txns` and `txn_identities` hold the labelled history; `new_txns` and `new_identities` hold the feed to be scored.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(
                files.require_path(self.spark, self.path(name), f"table {name}")
            )
        return self._opened[name]

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def history(
        self, columns: Iterable[str] | None = None, flag: str | None = None
    ) -> DataFrame:
        """Return labelled transactions joined to their identity records.

        The result has the id, label and time columns plus `columns`, or all columns if `columns` is None.
        """
        return join_identity(*self.history_sources(columns), flag)

    def history_sources(
        self, columns: Iterable[str] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the transaction and identity DataFrames that `history` joins."""
        selected_columns = _with_required_columns(columns)
        return prune_columns(self["txns"], selected_columns), prune_columns(
            self["txn_identities"], selected_columns
        )

    def feed(
        self, columns: Iterable[str] | None = None, flag: str | None = None
    ) -> DataFrame:
        """Return deduplicated new transactions joined to their identity records, as in `history`."""
        selected_columns = _with_required_columns(columns)
        transactions_df = deduplicate_records(
            prune_columns(self["new_txns"], selected_columns)
        )
        return join_identity(
            transactions_df,
            prune_columns(self["new_identities"], selected_columns),
            flag,
        )


def prune_columns(df: DataFrame, columns: Iterable[str] | None) -> DataFrame:
    """Select the `columns` present in `df`. Spark would prune the rest anyway, but early pruning makes planning much faster."""
    if columns is None:
        return df
    selected_columns = set(columns)
    return df.select(
        *(quote_identifier(name) for name in df.columns if name in selected_columns)
    )


def _with_required_columns(columns: Iterable[str] | None) -> list[str] | None:
    return None if columns is None else [ID, LABEL, TIME, *columns]
