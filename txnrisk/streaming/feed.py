"""Streaming file sources and exactly-once table sinks.

Rows may be duplicated or arrive arbitrarily late, so no job uses a watermark: all previously seen ids remain in the
distributed state store. The store defaults to off-heap RocksDB unless the session configures another provider.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txnrisk.runtime import estimate_scan_parallelism, cached, session_settings
from txnrisk.schema import ID
from txnrisk.sources.keyed_table import KeyedTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Streaming query settings. The query triggers every `interval`, or uses `availableNow` if none is set.

    `state_partitions` defaults to the session's shuffle partitions and is fixed when the query first starts. Each
    partition adds overhead to every micro-batch. Result tables are compacted every `compact_every` micro-batches.
    """

    interval: str | None = None
    state_partitions: int | None = None
    compact_every: int = 100


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Iterable[str] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the given schema, optionally pruned to `columns`."""
    selected_columns = set(schema.names if columns is None else columns)
    reader = spark.readStream.schema(
        StructType([field for field in schema if field.name in selected_columns])
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def replay(
    dfs: Sequence[DataFrame], path: str, schema: StructType, batches_per_df: int = 1
) -> DataFrame:
    """Replay static DataFrames in order as a stream of micro-batches, for backfills and dry runs."""
    files_per_batch = max(1, estimate_scan_parallelism(dfs[0]))
    for df in dfs:
        df.repartition(batches_per_df * files_per_batch).write.mode("append").parquet(
            path
        )
    return read_parquet_stream(
        dfs[0].sparkSession, path, schema, dfs[0].columns, files_per_batch
    )


def deduplicate_stream(
    stream_df: DataFrame, key_columns: Sequence[str] = (ID,)
) -> DataFrame:
    """Deduplicate a stream by key.

    Tasks first deduplicate each Arrow batch locally to avoid shuffling every copy of a hot key. Only the key columns
    are sent to Python for this step.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        indexed_keys = pa.Table.from_struct_array(keys).append_column(
            "row", pa.array(np.arange(len(keys)))
        )
        first_indices = indexed_keys.group_by(
            list(key_columns), use_threads=False
        ).aggregate([("row", "min")])["row_min"]
        return pa.array(np.bincount(first_indices.to_numpy(), minlength=len(keys)) > 0)

    return stream_df.filter(
        is_first_occurrence.asNondeterministic()(F.struct(*key_columns))
    ).dropDuplicates(list(key_columns))


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_path: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each cached micro-batch, resuming from the checkpoint in `output_path`."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_cached_batch
    )
    writer = writer.trigger(
        **(
            {"processingTime": config.interval}
            if config.interval
            else {"availableNow": True}
        )
    )
    settings = (
        {}
        if stream_df.sparkSession.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        else dict(_ROCKSDB_SETTINGS)
    )
    if config.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(config.state_partitions)
    with session_settings(stream_df.sparkSession, settings):
        return writer.option("checkpointLocation", f"{output_path}/checkpoint").start()


def get_result_table(
    spark: SparkSession,
    output_path: str,
    key_columns: Sequence[str] = (ID,),
    aggregations: Mapping[str, str] | None = None,
) -> KeyedTable:
    """Return the result table maintained by `start_upsert_stream`."""
    return KeyedTable(
        spark, f"{output_path}/table", key_columns, "batch_no", aggregations
    )


def upsert_batch(
    table: KeyedTable, batch_df: DataFrame, batch_id: int, config: StreamConfig
) -> None:
    compact_if_due(table, batch_id, config)
    write_batch(table, batch_df, batch_id)


def compact_if_due(table: KeyedTable, batch_id: int, config: StreamConfig) -> None:
    """Compact the table every `config.compact_every` batches.

    Call this before the batch writes anything: compaction excludes output from earlier attempts at this batch.
    """
    if batch_id and batch_id % config.compact_every == 0 and table.exists():
        table.compact(before=batch_id)


def write_batch(table: KeyedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Upsert rows with the batch id as their version. A batch replayed after a restart writes the same version again."""
    table.upsert(batch_df.withColumn(table.version, F.lit(batch_id).cast("bigint")))


def start_upsert_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    output_path: str,
    config: StreamConfig,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start a query that applies `transform` to each micro-batch and upserts the result into `table`."""
    return start(
        stream_df,
        lambda df, batch_id: upsert_batch(table, transform(df), batch_id, config),
        output_path,
        config,
    )
