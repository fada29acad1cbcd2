"""Exact top-k search by inner product on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

The index stores blocks of rows as bitmaps, one for each bit of each quantised component. A query's weighted sum is
computed for a whole block at once by adding bitmaps, with 64 rows per machine word. The top rows are then selected by
scanning the sum's slices from most to least significant, and ties at the cutoff are broken by id.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.parts import BroadcastParts, broadcast_in_parts
from txnrisk.llm.words import concat_ranges

BLOCK_COMPONENTS = 2**21
QUERY_PART_BYTES = 8 * 2**20

_MAX_ABS_COMPONENT = 2**61
_INDEX_SCHEMA = "ids binary, floors binary, slices binary"


def quantise(
    df: DataFrame,
    scale: float = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return (id, vector) with each component x quantised to the integer floor(scale * x).

    The job fails if a scaled component exceeds 2^61 in absolute value. Rows are dropped if their id or vector is null,
    or if any component is null, NaN or infinite. Other columns are ignored.
    """

    def quantise_component(x: Column) -> Column:
        overflow_error = F.raise_error(
            F.lit("a scaled component exceeds 2^61; choose a smaller scale")
        )
        return F.when(F.abs(x * scale) > _MAX_ABS_COMPONENT, overflow_error).otherwise(
            F.floor(x * scale)
        )

    typed_df = df.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vector_col).cast("array<double>").alias("x"),
    )
    valid_df = typed_df.filter(
        F.isnotnull("id") & F.forall("x", lambda x: F.abs(x) < math.inf)
    )
    return valid_df.select("id", F.transform("x", quantise_component).alias("vector"))


def build_index(df: DataFrame, block_components: int = BLOCK_COMPONENTS) -> DataFrame:
    """Build a bit-sliced index of quantised vectors, one row per block, that can be persisted and reused.

    Rows are split into blocks by position, without a shuffle, so duplicate vectors cannot cause skew.
    """
    total_components = (
        df.agg(F.sum(F.greatest(F.size("vector"), F.lit(1)))).first()[0] or 1
    )
    return df.coalesce(math.ceil(total_components / block_components)).mapInArrow(
        partial(_build_index_blocks, block_components=block_components), _INDEX_SCHEMA
    )


def search(
    index_df: DataFrame, queries_df: DataFrame, k: int, exclude_own_id: bool = True
) -> DataFrame:
    """Return (query_id, rank, id, score) for each quantised query's top `k` inner products, or all if there are fewer.

    Ranks start at 1, and ties are broken by ascending id. Shorter vectors are zero-padded, and the job fails if a score
    overflows a bigint. Duplicate rows are separate candidates; queries are deduplicated by id, keeping the smallest
    vector. The index is not shuffled: queries are broadcast in chunks, and each task returns up to k rows per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    deduped_df = queries_df.groupBy("id").agg(F.min("vector").alias("vector"))
    parts = broadcast_in_parts(
        deduped_df,
        "id",
        8 * F.size("vector") + 16,
        QUERY_PART_BYTES,
        pa.Table.combine_chunks,
    )
    search_partition = partial(
        _search_blocks, parts=parts, k=k, exclude_own_id=exclude_own_id
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        index_df.mapInArrow(search_partition, "query_id long, id long, score long")
        .select(
            "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
        )
        .filter(F.col("rank") <= k)
    )


@dataclass(frozen=True)
class _IndexBlock:
    """A block of rows sorted by id. Bit r of `slices[d, b]` is bit b of (row r's component d minus `floors[d]`)."""

    ids: np.ndarray
    floors: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _IndexBlock:
        batch = batch.sort_by("id")
        lengths = batch["vector"].value_lengths().to_numpy()
        n_dims = max(lengths.max(), 1)
        matrix = np.zeros((len(batch), n_dims), np.int64)
        matrix.ravel()[concat_ranges(np.arange(len(batch)) * n_dims, lengths)] = (
            batch["vector"].flatten().to_numpy()
        )
        floors = matrix.min(0)
        shifted = np.ascontiguousarray((matrix - floors).T)
        slices = [
            _pack_bitmaps(shifted >> bit & 1)
            for bit in range(max(int(shifted.max()).bit_length(), 1))
        ]
        return cls(batch["id"].to_numpy(), floors, np.stack(slices, 1))

    @classmethod
    def unpacked(cls, ids: bytes, floors: bytes, slices: bytes) -> _IndexBlock:
        row_ids = np.frombuffer(ids, np.int64)
        component_mins = np.frombuffer(floors, np.int64)
        shape = (len(component_mins), -1, math.ceil(len(row_ids) / 64))
        return cls(
            row_ids, component_mins, np.frombuffer(slices, np.uint64).reshape(shape)
        )

    def top(
        self, query: list[int], k: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (id, score) for the top `k` rows among those selected by `candidate_mask`."""
        sum_slices, offset = self._weighted_sum(query)
        selected = np.zeros(self.slices.shape[2], np.uint64)
        tied = _pack_bitmaps(candidate_mask)
        for bitmap in sum_slices[::-1]:
            higher = selected | tied & bitmap
            if np.bitwise_count(higher).sum() > k:
                tied &= bitmap
            else:
                selected, tied = higher, tied & ~bitmap
        for row_idx in np.r_[
            _get_set_bit_indices(selected), _get_set_bit_indices(tied)
        ][:k].tolist():
            bits = (
                sum_slices[:, row_idx // 64] >> np.uint64(row_idx % 64) & np.uint64(1)
            ).tolist()
            yield int(self.ids[row_idx]), offset + sum(
                bit << position for position, bit in enumerate(bits)
            )

    def _weighted_sum(self, query: list[int]) -> tuple[np.ndarray, int]:
        """Return every row's inner product with `query` as bit slices, plus a shared offset to add to each.

        Each set bit of a weight adds its component's slices, shifted by the bit position. Negative weights add the
        complemented slices.
        """
        _, depth, n_words = self.slices.shape
        weights = np.array(query[: len(self.floors)], np.int64)
        offset = sum(
            w * (low + (w < 0) * (2**depth - 1))
            for w, low in zip(query, self.floors.tolist(), strict=False)
        )
        components, shifts = np.nonzero(np.abs(weights)[:, None] >> np.arange(63) & 1)
        sign_masks = (weights[components] >> 63).view(np.uint64)[:, None]
        sum_slices = []
        carries = np.zeros((0, n_words), np.uint64)
        while len(sum_slices) < depth + shifts.max(initial=0) or len(carries):
            bit_positions = len(sum_slices) - shifts
            in_range = (bit_positions >= 0) & (bit_positions < depth)
            addends = (
                self.slices[components[in_range], bit_positions[in_range]]
                ^ sign_masks[in_range]
            )
            sum_bitmap, carries = _add_bitmaps(np.concatenate([addends, carries]))
            sum_slices.append(sum_bitmap)
        return np.stack(sum_slices), offset


def _add_bitmaps(addends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the bitmaps for one bit position in place using carry-save addition. Return the sum bitmap and carries."""
    carries = [addends[:0]]
    while n_adders := len(addends) // 3:
        a = addends[:n_adders]
        b = addends[n_adders : 2 * n_adders]
        c = addends[2 * n_adders : 3 * n_adders]
        carry = a & b
        b ^= a
        carry |= np.bitwise_and(b, c, out=a)
        c ^= b
        carries.append(carry)
        addends = addends[2 * n_adders :]
    if len(addends) == 2:
        carries.append(addends[:1] & addends[1:])
    return np.bitwise_xor.reduce(addends), np.concatenate(carries)


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    packed = np.zeros(
        (*flags.shape[:-1], math.ceil(flags.shape[-1] / 64) * 8), np.uint8
    )
    packed[..., : math.ceil(flags.shape[-1] / 8)] = np.packbits(
        flags.astype(bool), axis=-1, bitorder="little"
    )
    return packed.view("<u8")


def _get_set_bit_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )


def _build_index_blocks(
    batches: Iterator[pa.RecordBatch], block_components: int
) -> Iterator[pa.RecordBatch]:
    def serialize_block(rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                name: [values.tobytes()]
                for name, values in vars(_IndexBlock.of(rows)).items()
            }
        )

    pending_batches = []
    for batch in batches:
        rows = pa.concat_batches([*pending_batches, batch])
        rows_per_block = max(
            block_components
            // int(rows["vector"].value_lengths().to_numpy().max(initial=1)),
            1,
        )
        while len(rows) >= rows_per_block:
            yield serialize_block(rows[:rows_per_block])
            rows = rows[rows_per_block:]
        pending_batches = [rows]
    yield from (serialize_block(rows) for rows in pending_batches if len(rows))


def _search_blocks(
    batches: Iterator[pa.RecordBatch],
    parts: BroadcastParts,
    k: int,
    exclude_own_id: bool,
) -> Iterator[pa.RecordBatch]:
    blocks = [
        _IndexBlock.unpacked(**row) for batch in batches for row in batch.to_pylist()
    ]

    def find_top_k(query_id: int, vector: list[int]) -> list[tuple[int, int, int]]:
        hits = (
            hit
            for block in blocks
            for hit in block.top(
                vector, k, (block.ids != query_id) | (not exclude_own_id)
            )
        )
        return [
            (query_id, *hit)
            for hit in heapq.nsmallest(k, hits, key=lambda hit: (-hit[1], hit[0]))
        ]

    for part in parts if blocks else ():
        results = [
            hit
            for query in part.to_pylist()
            for hit in find_top_k(query["id"], query["vector"])
        ]
        if any(score.bit_length() > 63 for _, _, score in results):
            raise OverflowError(
                "an inner product exceeds a bigint; choose a smaller scale"
            )
        yield pa.record_batch(
            list(np.array(results, np.int64).reshape(-1, 3).T),
            ["query_id", "id", "score"],
        )
