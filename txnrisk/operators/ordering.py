"""Row numbers and running totals over a global sort order, without shuffling a whole group into one partition.

Rows are range-partitioned by the sort key. Each partition computes local values and adds the totals of the preceding
partitions as an offset. The partitioned rows are checkpointed first, so the offsets stay valid if executors are lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.runtime import checkpoint, create_small_dataframe


def with_row_index(
    df: DataFrame,
    order_by: Sequence[str | Column],
    index_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `index_col`, a zero-based row index ordered by `order_by` within each `by` group.

    `by` should be non-null and low-cardinality, such as node type, since one offset is broadcast per partition and group.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = partitioned_df.groupBy(*by, "_part").agg(
        F.count("*"), F.min("_serial")
    )
    next_index, offset_rows = Counter(), []
    for *group, partition_id, row_count, min_row_id in sorted(
        partition_stats.collect()
    ):
        offset_rows.append(
            (*group, partition_id, next_index[tuple(group)] - min_row_id)
        )
        next_index[tuple(group)] += row_count
    offsets = create_small_dataframe(
        df.sparkSession,
        offset_rows,
        f"{partition_stats.schema[:-2].toDDL()}, _offset bigint",
    )
    return partitioned_df.join(F.broadcast(offsets), [*by, "_part"]).select(
        *df.columns, (F.col("_serial") + F.col("_offset")).alias(index_col)
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    measures: Sequence[str],
) -> DataFrame:
    """Add `running_<measure>` (inclusive cumulative sum) and `total_<measure>` (group sum) for each count in `measures`.

    The rows are shuffled once. `order_by` must be unique within a group. `by` is intended for non-null groups such as
    models and features: one offset is broadcast per group and per partition boundary.
    """

    def append_cumulative_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(measures, 0)
        for batch in batches:
            for name in measures:
                counts = batch[name].to_numpy().astype(np.int64)
                batch = batch.append_column(
                    f"_sum_{name}", pa.array(running_totals[name] + counts.cumsum())
                )
                running_totals[name] += counts.sum()
            yield batch

    local_sums_df = checkpoint(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .mapInArrow(
            append_cumulative_sums,
            ", ".join(
                [df.schema.toDDL(), *(f"_sum_{name} bigint" for name in measures)]
            ),
        )
        .withColumns(
            {"_part": F.spark_partition_id(), "_group": F.struct(F.lit(0), *by)}
        )
    )
    partition_totals = local_sums_df.groupBy("_group", "_part").agg(
        *(F.sum(name).alias(name) for name in measures),
        *(F.max(f"_sum_{name}").alias(f"_end_{name}") for name in measures),
    )
    group_window = Window.partitionBy("_group")
    cumulative_window = group_window.orderBy("_part")
    offsets = partition_totals.select(
        "_group",
        "_part",
        *(
            (F.sum(name).over(cumulative_window) - F.col(f"_end_{name}")).alias(
                f"_offset_{name}"
            )
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in measures),
    )
    return local_sums_df.join(F.broadcast(offsets), ["_group", "_part"]).select(
        *df.columns,
        *(
            (F.col(f"_sum_{name}") + F.col(f"_offset_{name}")).alias(f"running_{name}")
            for name in measures
        ),
        *(f"total_{name}" for name in measures),
    )
