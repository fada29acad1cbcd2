"""Message passing implemented as Spark shuffles.

Transactions are hash-partitioned into fixed blocks of bounded size. Every edge joins a transaction to an entity, so
blocks only need to exchange per-entity totals. Each block first computes its partial aggregates ("shares"), which are
shuffled by entity, merged, and sent back to the blocks that reference the entity. Even a hub with a third of all
transactions therefore costs only one row per block, and transaction vectors are never shuffled.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Generator, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.arrays import (
    to_contiguous_array,
    pack_matrix,
    to_matrix,
    unpack_matrix,
)
from txnrisk.functions.keys import CARD, ENTITY_TYPES
from txnrisk.models.gnn.embeddings import checksum_sql
from txnrisk.models.gnn.parcels import deserialize_batches
from txnrisk.operators.joins import MAX_HOT_KEYS
from txnrisk.runtime import ddl_to_arrow_schema
from txnrisk.schema import ID

BLOCK_ROWS = 25_000
# Every block loads all weights and returns a full gradient, so avoid splitting small graphs into tiny blocks.
MIN_BLOCK_ROWS = 2_500
MIN_BLOCKS = 4
MAX_PARTITIONS = 16_384
# A task processes up to this many blocks sequentially. Data sent to all of them compresses to a single copy.
BLOCKS_PER_TASK = 8
# Maximum partial aggregates that a task merges per entity. With more blocks, merging uses tree aggregation.
MAX_SHARES_PER_MERGE = 4_096
# Rows up to this width are summed element by element, and wider ones row by row.
MAX_ELEMENTWISE_WIDTH = 24

# Merges partial aggregates: (one row per partial, each row's entity index, entity count) -> one row per entity.
MergeFn = Callable[[np.ndarray, np.ndarray, int], np.ndarray]
# A per-block generator. To get totals, it yields a function computing its partial aggregates and is sent the totals.
BlockProgram = Callable[
    ["Block"], Generator[Callable[[], np.ndarray], np.ndarray, pa.Table | None]
]


def sum_by_index(
    values: np.ndarray, index: np.ndarray, size: int, rounded: bool = True
) -> np.ndarray:
    """Sum the rows of `values` by index in float64. If `rounded`, sums of float32 input are cast back to float32."""
    width = values.shape[1]
    dtype = np.float32 if rounded and values.dtype == np.float32 else np.float64
    if width <= MAX_ELEMENTWISE_WIDTH or not len(index):
        flat_index = (index.astype(np.intp)[:, None] * width + np.arange(width)).ravel()
        return (
            np.bincount(flat_index, values.ravel(), size * width)
            .reshape(size, width)
            .astype(dtype, copy=False)
        )
    sums = np.zeros((size, width), dtype)
    for rows in _iter_groups_by_size(index):
        sums[index[rows[:, 0]]] = values[rows].sum(1, dtype=np.float64)
    return sums


def _iter_groups_by_size(index: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a matrix of positions per group size, one group per row. n rows have fewer than sqrt(2n) distinct sizes."""
    sizes = np.bincount(index)[index]
    order = np.lexsort((index, sizes))
    for rows in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        yield rows.reshape(-1, sizes[rows[0]])


class EntityEdges(NamedTuple):
    """A block's edges to the entities of one type."""

    rows: slice
    entity: np.ndarray
    exists: np.ndarray
    heard: np.ndarray

    @property
    def size(self) -> int:
        return self.rows.stop - self.rows.start

    def gather(self, per_entity: np.ndarray) -> np.ndarray:
        """Look up the entity row for each transaction."""
        return per_entity[self.rows][self.entity]

    def scatter(self, per_transaction: np.ndarray) -> np.ndarray:
        """Sum the transaction rows for each entity of this type."""
        return sum_by_index(per_transaction, self.entity, self.size)

    def scatter_heard(
        self, per_transaction: np.ndarray, rounded: bool = True
    ) -> np.ndarray:
        """Like `scatter`, but sum only the transactions that send a message to the entity."""
        return sum_by_index(
            per_transaction,
            np.where(self.heard, self.entity, self.size),
            self.size + 1,
            rounded,
        )[:-1]


class ExchangeParticipant:
    """A block's exchange state. The `exchanged` mask covers all `entities` except those absent from received totals."""

    def __init__(
        self, number: int, entities: pa.Array, totals: pa.Table | None = None
    ) -> None:
        self.number, self.entities = number, entities
        self.receive(totals)

    def receive(self, totals: pa.Table | None) -> None:
        self.totals = (
            None
            if totals is None
            else totals.take(
                pc.index_in(self.entities, to_contiguous_array(totals["entity"]))
            )
        )
        self.exchanged, self.exchanges = np.ones(len(self.entities), bool), 0
        if self.totals is not None:
            self.exchanges = len(_get_total_columns(self.totals.column_names))
            self.exchanged = self.totals["entity"].is_valid().to_numpy()

    def owned(self) -> pa.ChunkedArray:
        """Return a mask of the entities that this block owns. Available after the first exchange."""
        return pc.equal(self.totals["owner"], self.number).fill_null(True)

    def total(self, name: str, share: Callable[[], np.ndarray]) -> np.ndarray:
        """Return the entity totals of a completed exchange, using the local `share` for entities not exchanged."""
        if len(self.entities) and self.exchanged.all():
            return unpack_matrix(self.totals[name])
        total = np.array(share(), np.float64)
        if self.exchanged.any():
            total[self.exchanged] = unpack_matrix(self.totals[name].drop_null())
        return total


class Block(ExchangeParticipant):
    """One block's transactions and the distinct entities that they reference, grouped by entity type.

    For each type, `links` holds its `rows` in the entity list, each transaction's `entity` index within them, whether
    that edge `exists`, and whether the transaction sends a message to the entity (`heard`). Missing edges point to a
    placeholder entity, which is excluded from the `real` mask.
    """

    def __init__(self, nodes: pa.Table, totals: pa.Table | None = None) -> None:
        self.nodes = nodes
        self.ids = nodes[ID].to_numpy()
        checksums = to_matrix(nodes["checksums"])
        message_mask = to_matrix(nodes["heard"])
        self.links: list[EntityEdges] = []
        names, entity_checksums = [], []
        for i, entity_type in enumerate(ENTITY_TYPES):
            keys = to_contiguous_array(nodes[entity_type]).dictionary_encode()
            offset = sum(map(len, names))
            entity_idx = keys.indices.to_numpy().astype(np.intp)
            exists = checksums[:, i] >= 0
            self.links.append(
                EntityEdges(
                    slice(offset, offset + len(keys.dictionary)),
                    entity_idx,
                    exists,
                    exists & message_mask[:, i],
                )
            )
            names.append(keys.dictionary.cast(pa.string()))
            entity_checksums.append(np.zeros(len(keys.dictionary), np.int64))
            entity_checksums[-1][entity_idx] = checksums[:, i]
        self.checksums = np.concatenate(entity_checksums)
        self.real = self.checksums[:, None] >= 0
        super().__init__(nodes["block"][0].as_py(), pa.concat_arrays(names), totals)

    def of_type(self, type_idx: int) -> Block:
        """Return a shallow copy of the block restricted to one entity type."""
        link = self.links[type_idx]
        sub_block = copy.copy(self)
        sub_block.links, sub_block.totals = [
            link._replace(rows=slice(0, link.size))
        ], None
        sub_block.entities, sub_block.real = (
            self.entities[link.rows],
            self.real[link.rows],
        )
        sub_block.checksums = self.checksums[link.rows]
        return sub_block

    def of_split(self, split: str) -> tuple[Block, np.ndarray]:
        """Return a split's sub-block and its entities' indices in this block. Empty splits use the first row."""
        split_mask = self.in_split(split)
        sub_block = Block(
            self.nodes.filter(split_mask) if split_mask.any() else self.nodes[:1]
        )
        return sub_block, pc.index_in(sub_block.entities, self.entities).to_numpy()

    def in_split(self, split: str) -> np.ndarray:
        return pc.equal(self.nodes["split"], split).to_numpy()


def with_edge_columns(keyed_df: DataFrame) -> DataFrame:
    """Convert the key columns to `Block` inputs: entity names, key `checksums` and `heard` flags.

    Names have the form `<type index>:<key>`, so they are unique across types. A placeholder uses only the type index.
    """
    checksums = ", ".join(
        f"coalesce({checksum_sql(name)}, -1)" for name in ENTITY_TYPES
    )
    name_exprs = {
        name: f"concat_ws(':', '{i}', {name})" for i, name in enumerate(ENTITY_TYPES)
    }
    column_exprs = name_exprs | {
        "checksums": f"array({checksums})",
        "heard": f"array_repeat(true, {len(ENTITY_TYPES)})",
    }
    return keyed_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )


def explode_edges(nodes: DataFrame) -> DataFrame:
    """Return one (transaction_id, type_no, entity, heard) row per existing edge."""
    edges = nodes.select(
        "*", F.posexplode(F.array(*ENTITY_TYPES)).alias("type_no", "entity")
    )
    return edges.filter("checksums[type_no] >= 0").selectExpr(
        ID, "type_no", "entity", "heard[type_no] AS heard"
    )


def compute_block_count(spark: SparkSession, transactions: int, scale: int = 1) -> int:
    """Return a block count that keeps blocks near or under `scale * BLOCK_ROWS` rows, in full waves of tasks."""
    cores = spark.sparkContext.defaultParallelism
    aligned_count = cores * max(
        1, math.ceil(transactions / (cores * scale * BLOCK_ROWS))
    )
    return min(aligned_count, max(MIN_BLOCKS, transactions // MIN_BLOCK_ROWS))


def plan_blocks(keyed_df: DataFrame, scale: int = 1) -> tuple[Column, int]:
    """Return an expression that assigns each transaction to a block, and the number of blocks.

    A card's transactions share most of their entities, so co-locating them reduces shuffle volume severalfold.
    To limit skew, the hottest cards are salted across all blocks, and any other oversized cards across a few.
    """
    card = F.xxhash64(CARD.name)
    rollup_df = keyed_df.select(card.alias("card")).rollup("card").count()
    card_counts = dict(
        rollup_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS + 2).collect()
    )
    num_transactions = card_counts.pop(None, 0)
    num_blocks = compute_block_count(keyed_df.sparkSession, num_transactions, scale)
    skew_threshold = max(1, num_transactions // num_blocks // 16)
    skewed_cards = [
        (card_hash, count)
        for card_hash, count in card_counts.items()
        if count > skew_threshold
    ]
    hot_keys = [card_hash for card_hash, _ in skewed_cards[:MAX_HOT_KEYS]]
    num_salts = max(
        (math.ceil(count / skew_threshold) for _, count in skewed_cards[MAX_HOT_KEYS:]),
        default=1,
    )
    salt = F.when(card.isin(hot_keys), F.col(ID)).otherwise(
        F.pmod(F.xxhash64(ID), F.lit(num_salts))
    )
    return F.pmod(F.xxhash64(card, salt), F.lit(num_blocks)).cast("int"), num_blocks


def partition_by_block(rows: DataFrame, blocks: int, *sort_cols: str) -> DataFrame:
    """Partition and sort rows by `block`. Co-partitioned tables can be cogrouped without another shuffle."""
    return _repartition_groups(rows, "block", blocks).sortWithinPartitions(
        "block", *sort_cols
    )


@dataclass(frozen=True)
class BlockGraph:
    """Transaction `nodes` partitioned by block, and the entity totals that the blocks have received so far.

    `totals` has a row per block and entity, with one column per completed exchange. Its `owner` is the lowest-numbered
    block that references the entity. Entities local to a single block may be omitted.

    If `parcels` (serialized batches) is set, it is partitioned by block instead, and `nodes` deserializes it on each
    read. For batches that do not contain rows, `opener` builds a program's input block from its batches and totals.
    """

    nodes: DataFrame
    blocks: int
    totals: DataFrame | None = None
    parcels: DataFrame | None = None
    opener: Callable[[pa.Table, pa.Table], ExchangeParticipant] | None = None

    @classmethod
    def of_parcels(
        cls, parcels: DataFrame, blocks: int, columns: Sequence[tuple[str, str]]
    ) -> BlockGraph:
        """Build a graph from serialized node batches with the given column names and types."""
        parcels = partition_by_block(parcels, blocks)
        return cls(_opened(parcels, columns), blocks, parcels=parcels)

    @property
    def exchanges(self) -> int:
        return (
            0 if self.totals is None else len(_get_total_columns(self.totals.columns))
        )

    def select(self, *names: str) -> DataFrame:
        """Select node columns. For serialized batches, other columns are pruned inside the deserializing task."""
        selected_df = self.nodes.select(*names)
        return (
            selected_df
            if self.parcels is None
            else _opened(self.parcels, selected_df.dtypes)
        )

    def known_entities(self) -> DataFrame:
        """Return one (block, entity) row for each entity that a block references."""

        def program(block: Block):
            yield from ()
            return pa.table(
                {
                    "block": np.full(len(block.entities), block.number),
                    "entity": block.entities,
                }
            )

        return replace(self, totals=None).run(program, "block int, entity string")

    def node_counts(self) -> dict[str, int]:
        edges = explode_edges(self.select(ID, *ENTITY_TYPES, "checksums", "heard"))
        entity_counts = dict(
            edges.groupBy("type_no").agg(F.count_distinct("entity")).collect()
        )
        counts = {name: entity_counts.get(i, 0) for i, name in enumerate(ENTITY_TYPES)}
        return {"transaction": self.select(ID).count()} | counts

    def sharing(self) -> BlockGraph:
        """Return a graph that exchanges only entities spanning multiple blocks. No-op if totals already exist."""
        if self.totals is not None:
            return self
        return replace(
            self,
            totals=partition_by_block(
                _find_shared_entities(self.known_entities()), self.blocks
            ),
        )

    def exchange(
        self,
        program: BlockProgram,
        merges: Sequence[MergeFn],
        shared_only: bool = False,
    ) -> BlockGraph:
        """Run `program` through its first exchanges, one per merge function, skipping completed ones.

        With `shared_only`, entities local to one block (most cards) are not shuffled. The block recomputes their
        totals on each pass, so it must retain all its transactions through the final pass.
        """
        graph = self.sharing() if shared_only and merges else self
        for merge in merges[self.exchanges :]:
            totals_ddl = ", ".join(
                f"total{i} binary" for i in range(graph.exchanges + 1)
            )
            shares = graph.run(
                program, f"block int, entity string, owner int, {totals_ddl}"
            )
            graph = replace(
                graph,
                totals=partition_by_block(
                    _merge_across(shares, merge, self.blocks, self.blocks), self.blocks
                ),
            )
        return graph

    def run(self, program: BlockProgram, schema: str) -> DataFrame:
        """Run `program` on every block with the available totals, until it finishes or needs another exchange.

        Blocks are recomputed from their inputs each time. This is cheaper than storing a vector per transaction and
        layer, and lets Spark retry any task.
        """
        arrow_schema = ddl_to_arrow_schema(schema)
        is_serialized = self.parcels is not None
        opener = self.opener
        partitioned_df = self.parcels if is_serialized else self.nodes

        def run_block(rows: pa.Table, totals: pa.Table | None) -> pa.Table:
            if not len(rows):
                return arrow_schema.empty_table()
            block = (
                opener(rows, totals)
                if opener
                else Block(deserialize_batches(rows) if is_serialized else rows, totals)
            )
            return _resume_program(program, block).cast(arrow_schema)

        if self.totals is None:
            return partitioned_df.groupBy("block").applyInArrow(
                lambda rows: run_block(rows, None), schema
            )
        # Re-alias the columns, because Spark cannot disambiguate the two sides if they share lineage.
        nodes, totals = (
            df.toDF(*df.columns).groupBy("block")
            for df in (partitioned_df, self.totals)
        )
        return nodes.cogroup(totals).applyInArrow(run_block, schema)


def _repartition_groups(rows: DataFrame, group_col: str, groups: int) -> DataFrame:
    """Repartition by integer group ID, sizing the partition count for full waves of tasks."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    aligned_count = cores * math.ceil(groups / (cores * BLOCKS_PER_TASK))
    return rows.repartitionById(min(groups, aligned_count, MAX_PARTITIONS), group_col)


def _opened(parcels: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    schema = ", ".join(f"{name} {data_type}" for name, data_type in columns)
    arrow_schema = ddl_to_arrow_schema(schema)

    def deserialize_block(batches: pa.Table) -> pa.Table:
        return (
            deserialize_batches(batches).select(arrow_schema.names).cast(arrow_schema)
        )

    return parcels.groupBy("block").applyInArrow(deserialize_block, schema)


def _find_shared_entities(entities_df: DataFrame) -> DataFrame:
    """Return (block, entity, owner) rows for entities that span multiple blocks."""
    min_block, max_block = (
        agg_fn("block").over(Window.partitionBy("entity")) for agg_fn in (F.min, F.max)
    )
    return (
        entities_df.withColumns({"owner": min_block, "highest": max_block})
        .filter("owner < highest")
        .drop("highest")
    )


def _get_total_columns(names: Sequence[str]) -> list[str]:
    return [name for name in names if name.startswith("total")]


def _resume_program(program: BlockProgram, block: ExchangeParticipant) -> pa.Table:
    total_cols = (
        [] if block.totals is None else _get_total_columns(block.totals.column_names)
    )
    generator = program(block)
    try:
        share = next(generator)
        for name in total_cols:
            share = generator.send(block.total(name, share))
    except StopIteration as stop:
        return stop.value

    # The owner forwards earlier totals with its partial aggregates, so each exchange reads only the previous one.
    block_ids = np.full(len(block.entities), block.number, np.int32)
    prior_totals = {
        name: pc.if_else(block.owned(), block.totals[name].cast(pa.binary()), None)
        for name in total_cols
    }
    key_cols = {"block": block_ids, "entity": block.entities, "owner": block_ids}
    shares = pa.table(
        key_cols
        | prior_totals
        | {f"total{len(total_cols)}": pack_matrix(np.asarray(share(), np.float64))}
    )
    return shares if block.exchanged.all() else shares.filter(block.exchanged)


def _merge_across(
    shares: DataFrame, merge: MergeFn, senders: int, buckets: int
) -> DataFrame:
    """Replace each partial aggregate with its entity's total, merging `senders` blocks in `buckets` hash buckets."""
    if senders <= MAX_SHARES_PER_MERGE:
        return _merge_buckets(
            shares,
            F.pmod(F.xxhash64("entity"), F.lit(buckets)),
            buckets,
            merge,
            reply=True,
        )
    num_groups = math.ceil(senders / MAX_SHARES_PER_MERGE)
    group_id = F.col("block") % num_groups
    buckets_per_group = math.ceil(buckets / num_groups)
    group_bucket = F.col("block") * buckets_per_group + F.pmod(
        F.xxhash64("entity"), F.lit(buckets_per_group)
    )
    subtotals = _merge_buckets(
        shares.withColumn("block", group_id), group_bucket, buckets, merge, reply=False
    )
    totals = _merge_across(subtotals, merge, num_groups, buckets).withColumnRenamed(
        "block", "team"
    )
    return (
        shares.select("block", "entity", group_id.alias("team"))
        .join(totals, ["team", "entity"])
        .select(*shares.columns)
    )


def _merge_buckets(
    shares: DataFrame, bucket: Column, buckets: int, merge: MergeFn, reply: bool
) -> DataFrame:
    """Merge partial aggregates within each bucket. Return one row per entity, or one per input row if `reply`."""
    latest_col = shares.columns[-1]

    def merge_bucket(rows: pa.Table) -> pa.Table:
        rows = rows.drop_columns("bucket").sort_by("owner")
        entity_idx = (
            to_contiguous_array(rows["entity"]).dictionary_encode().indices.to_numpy()
        )
        _, owner_rows = np.unique(entity_idx, return_index=True)
        total = merge(unpack_matrix(rows[latest_col]), entity_idx, len(owner_rows))
        merged = (
            rows.drop_columns(latest_col)
            .take(owner_rows)
            .append_column(latest_col, pack_matrix(total))
        )
        if not reply:
            return merged
        # Sort by entity, because shuffle compression only detects duplicate totals when they are adjacent.
        order = entity_idx.argsort(kind="stable")
        return merged.take(entity_idx[order]).set_column(
            0, "block", rows["block"].take(order)
        )

    bucketed_df = _repartition_groups(
        shares.withColumn("bucket", bucket.cast("int")), "bucket", buckets
    )
    return bucketed_df.groupBy("bucket").applyInArrow(merge_bucket, shares.schema)
