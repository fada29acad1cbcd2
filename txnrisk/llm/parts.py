"""Broadcast a query set in parts, so every task can read all of it without holding it all in memory."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.runtime import cached, get_shared_dir, write_and_read
from txnrisk.sources import files


@dataclass
class BroadcastParts:
    """An iterable of broadcast parts. Executors store broadcasts on disk, so a task loads one part at a time."""

    broadcasts: list[Broadcast]
    total_bytes: int

    def __iter__(self) -> Iterator[Any]:
        return (
            iter([self._only_part])
            if len(self.broadcasts) == 1
            else map(_load_broadcast, self.broadcasts)
        )

    @cached_property
    def _only_part(self) -> Any:
        return _load_broadcast(self.broadcasts[0])


def broadcast_in_parts(
    df: DataFrame,
    key_col: str,
    row_bytes: Column,
    part_bytes: int,
    prepare_part: Callable[[pa.Table], Any],
) -> BroadcastParts:
    """Hash-partition `df` on its unique key `key_col` into parts of about `part_bytes`, and broadcast each in turn.

    `row_bytes` gives the size of each row. `prepare_part` runs once per part, on the driver. Its result is serialised
    with cloudpickle, so its code is shipped in the same way as task functions.
    """
    with cached(df):
        total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
        parts = map(
            prepare_part,
            _iter_partition_tables(
                df, key_col, max(math.ceil(total_bytes / part_bytes), 1)
            ),
        )
        broadcasts = [
            df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(part))
            for part in parts
        ]
    return BroadcastParts(broadcasts, total_bytes)


def _load_broadcast(part: Broadcast) -> Any:
    """Load a part from disk, bypassing `Broadcast.value`, which would cache it in worker memory indefinitely."""
    return pickle.loads(part.load_from_path(part._path))


def _iter_partition_tables(
    df: DataFrame, key_col: str, n_parts: int
) -> Iterator[pa.Table]:
    if n_parts == 1:
        yield df.toArrow()
        return
    partitioned_df = df.withColumn(
        "part", F.pmod(F.xxhash64(key_col), F.lit(n_parts))
    ).repartition("part")
    with files.temporary_dir(
        df.sparkSession, get_shared_dir(df.sparkSession), "parts"
    ) as temp_dir:
        staged_df = write_and_read(partitioned_df, f"{temp_dir}/rows", ["part"])
        for part in range(n_parts):
            yield staged_df.filter(F.col("part") == part).drop("part").toArrow()
