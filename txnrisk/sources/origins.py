"""Source lineage for each column of the joined table, stored in column metadata so that it persists in Parquet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.values import quote_identifier
from txnrisk.schema import HAS_IDENTITY, ID, IDENTITY_SCHEMA

TRANSACTION, IDENTITY = SOURCES = ("transaction", "identity")

# Metadata keys for a column's source and original name. The join key has both sources; a derived column has neither.
_SOURCE, _DELIVERED_AS = "source", "delivered_as"
_BOTH, _DERIVED = "both", "derived"


@dataclass(frozen=True)
class ColumnLineage:
    """For each of `SOURCES`, an ordered mapping from joined column names to original source column names."""

    columns: Mapping[str, Mapping[str, str]]

    @classmethod
    def of_sources(
        cls, transaction_columns: Sequence[str], identity_columns: Sequence[str]
    ) -> ColumnLineage:
        """Build lineage from source columns, resolving name collisions by prefixing the source name."""
        used_names = {HAS_IDENTITY}
        columns = {source: {} for source in SOURCES}
        for source, source_columns in zip(
            SOURCES, (transaction_columns, identity_columns), strict=True
        ):
            for original in source_columns:
                name = original
                while name != ID and name.lower() in used_names:
                    name = f"{source}_{name}"
                used_names.add(name.lower())
                columns[source][name] = original
        return cls(columns)

    @classmethod
    def of_joined(cls, joined_df: DataFrame) -> ColumnLineage:
        """Read lineage from the column metadata written by `mark`.

        Columns without metadata default to the transaction source, except for identity fields and `HAS_IDENTITY`.
        """
        default_sources = {
            HAS_IDENTITY: _DERIVED,
            **dict.fromkeys(IDENTITY_SCHEMA.names, IDENTITY),
        }
        columns = {source: {} for source in SOURCES}
        for field in joined_df.schema:
            field_source = field.metadata.get(
                _SOURCE, default_sources.get(field.name, TRANSACTION)
            )
            for source in SOURCES:
                if source == field_source or field.name == ID:
                    columns[source][field.name] = field.metadata.get(
                        _DELIVERED_AS, field.name
                    )
        return cls(columns)

    def as_joined(self, source_df: DataFrame, source: str) -> DataFrame:
        """Rename a source's columns to their names in the joined table."""
        return source_df.toDF(*self.columns[source])

    def as_delivered(
        self, joined_df: DataFrame, source: str, *passthrough_columns: str
    ) -> DataFrame:
        """Select a source's columns from the joined table, restoring their original names."""
        exprs = (
            f"{quote_identifier(name)} AS {quote_identifier(original)}"
            for name, original in self.columns[source].items()
        )
        return joined_df.selectExpr(*exprs, *passthrough_columns)

    def mark(self, joined_df: DataFrame) -> DataFrame:
        """Record each column's lineage in its metadata."""
        metadata = {
            name: {_SOURCE: _BOTH if name == ID else source, _DELIVERED_AS: original}
            for source, columns in self.columns.items()
            for name, original in columns.items()
        }
        derived_metadata = {_SOURCE: _DERIVED}
        return joined_df.select(
            *(
                F.col(quote_identifier(name)).alias(
                    name, metadata=metadata.get(name, derived_metadata)
                )
                for name in joined_df.columns
            )
        )
