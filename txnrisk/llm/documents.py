"""Shared helpers for document DataFrames: per-text results, temporary column names and labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.runtime import ddl_to_arrow_schema

ID = "doc_id"
TEXT = "text"

CHUNK_BYTES = 2 * 2**20

ChunkTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[Mapping[str, Any]]]


def sanitise_text(col_name: str = TEXT) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return F.coalesce(
        F.make_valid_utf8(F.col(col_name).cast("string")), F.lit("")
    ).alias(col_name)


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about `chunk_bytes` of text, to bound a task's memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch[TEXT]).to_numpy().astype(np.int64)
        _, starts, lengths = np.unique(
            (sizes.cumsum() - sizes) // chunk_bytes,
            return_index=True,
            return_counts=True,
        )
        for start, length in zip(starts, lengths, strict=True):
            yield batch.slice(start, length)


def with_text_results(
    docs_df: DataFrame,
    transform: ChunkTransform,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    """Apply `transform` to each task's text chunks and add the columns it yields, as declared in `schema`.

    Only the text column and `extra_cols` are sent to the Python workers; there is no shuffle.
    """
    fields = list(ddl_to_arrow_schema(schema))

    def apply_transform(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in transform(
            iter_chunks(map(pa.RecordBatch.from_struct_array, batches), chunk_bytes)
        ):
            yield pa.StructArray.from_arrays(
                [pa.array(columns[f.name], f.type) for f in fields], fields=fields
            )

    result_col = get_unused_column_name(docs_df, "result")
    results_df = docs_df.withColumn(
        result_col,
        F.arrow_udf(apply_transform, schema)(F.struct(sanitise_text(), *extra_cols)),
    )
    return results_df.withColumns(
        {field.name: F.col(result_col)[field.name] for field in fields}
    ).drop(result_col)


def filter_by_text(docs_df: DataFrame, predicate: ChunkTransform) -> DataFrame:
    """Return the documents for which `predicate` yields true under the key "keep", with all columns unchanged."""
    keep_col = get_unused_column_name(docs_df, "keep")

    def apply_predicate(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[Mapping[str, Any]]:
        return ({keep_col: columns["keep"]} for columns in predicate(chunks))

    return (
        with_text_results(docs_df, apply_predicate, f"{keep_col} boolean")
        .filter(keep_col)
        .drop(keep_col)
    )


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return (text, label) for at most `max_rows` labelled documents, sampled by a hash of their id.

    Null ids and labels are ignored. Identical texts are deduplicated and given their median label, so heavily
    duplicated texts cannot dominate a model.
    """
    sampled_labels_df = (
        labels_df.select(ID, F.col(label_col).cast("double").alias("label"))
        .dropna()
        .distinct()
        .orderBy(F.xxhash64(ID), ID, "label")
        .limit(max_rows)
    )
    return (
        docs_df.select(ID, sanitise_text())
        .join(F.broadcast(sampled_labels_df), ID)
        .groupBy(TEXT)
        .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY label) AS label"))
    )
