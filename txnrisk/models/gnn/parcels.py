"""Serialize transactions into compressed Arrow batches, each holding rows from a single block.

Feature vectors are highly repetitive, yet Spark caches them at eight bytes per value and transfers them to Python one
value at a time. A compressed batch (the `parcel` column) is shuffled, cached and transferred as a single binary value,
and is deserialized only by the task that processes its block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from txnrisk.functions.arrays import to_contiguous_array
from txnrisk.operators.joins import join_identity
from txnrisk.schema import ID

# Bytes a task buffers before grouping rows by block and serializing them. Larger batches compress better.
MAX_BUFFER_BYTES = 48 * 2**20
# Approximate number of transactions a join holds in memory. Consecutive ids are co-located to produce larger batches.
JOIN_BLOCK_ROWS = 65_536
JOIN_BLOCKS_PER_TASK = 8
IDS_PER_RANGE = 4_096

_CODEC = "zstd"


def serialize_blocks(
    df: DataFrame, transform: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None
) -> DataFrame:
    """Serialize rows by `block` into (block, parcel) rows, applying `transform` to each input batch first."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(
            map(transform, batches) if transform else batches
        ):
            block_ids = batch["block"].to_numpy()
            order = block_ids.argsort(kind="stable")
            unique_block_ids, offsets = np.unique(block_ids[order], return_index=True)
            payloads = [
                _serialize_batch(batch.take(indices))
                for indices in np.split(order, offsets[1:])
            ]
            yield pa.record_batch({"block": unique_block_ids, "parcel": payloads})

    return df.mapInArrow(serialize_partition, "block int, parcel binary")


def deserialize_batches(serialized: pa.Table) -> pa.Table:
    """Deserialize one or more batches, sorting by id so that floating-point sums do not depend on arrival order."""
    streams = (
        pa.input_stream(payload.as_buffer(), _CODEC) for payload in serialized["parcel"]
    )
    return pa.concat_tables(
        pa.ipc.open_stream(stream).read_all() for stream in streams
    ).sort_by(ID)


def join_identity_compressed(
    transactions: DataFrame, identities: DataFrame
) -> DataFrame:
    """Return the same rows as `join_identity` with a much smaller shuffle, for jobs that read every column.

    Both inputs are counted, so pass materialized DataFrames to avoid recomputation.
    """
    schema = join_identity(transactions, identities).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    cores = transactions.sparkSession.sparkContext.defaultParallelism
    num_blocks = cores * max(
        math.ceil(
            max(transactions.count(), identities.count()) / (cores * JOIN_BLOCK_ROWS)
        ),
        1,
    )
    num_tasks = cores * math.ceil(num_blocks / (cores * JOIN_BLOCKS_PER_TASK))
    empty_identities = to_arrow_schema(identities.schema).empty_table()

    def group_by_block(df: DataFrame) -> GroupedData:
        block_id = F.expr(
            f"int(pmod(xxhash64(bigint({ID}) div {IDS_PER_RANGE}), {num_blocks}))"
        )
        return (
            serialize_blocks(df.withColumn("block", block_id))
            .repartitionById(num_tasks, "block")
            .groupBy("block")
        )

    def join_block(left_batches: pa.Table, right_batches: pa.Table) -> pa.Table:
        if not len(left_batches):
            return arrow_schema.empty_table()
        left = deserialize_batches(left_batches)
        right = (
            deserialize_batches(right_batches)
            if len(right_batches)
            else empty_identities
        )
        matched = right.take(
            pc.index_in(left[ID], to_contiguous_array(right[ID]), skip_nulls=True)
        )
        return pa.table(
            [
                (left if name in left.column_names else matched)[name]
                for name in arrow_schema.names
            ],
            schema=arrow_schema,
        )

    return (
        group_by_block(transactions)
        .cogroup(group_by_block(identities))
        .applyInArrow(join_block, schema)
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= MAX_BUFFER_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return pa.compress(sink.getvalue(), _CODEC, asbytes=True)
