"""Aggregate per-block counts into exact global totals and return them to each requesting block.

A block sends its distinct keys and their counts to shards, which are ranges of the key hash, and receives the totals in
request order. One request per block and shard would be quadratic in corpus size, so each sender is limited to
`MAX_FAN_OUT` requests. With more shards than that, blocks address coarser ranges, and relays merge the requests from a
group of senders for one range and forward them to finer ranges. Responses follow the same path in reverse.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from txnrisk.llm.packing import pack_integers, unpack_integers

MAX_FAN_OUT = 256
MAX_TASKS = 2**16

# `block` identifies the sender, which may be a relay, and `shard` is the destination hash range.
REQUEST_SCHEMA = (
    "shard int, block bigint, is_target boolean, keys binary, counts binary"
)
ADDRESS_SCHEMA = "block bigint, shard int, is_target boolean"


@dataclass(frozen=True)
class ShardRouter:
    """Routes keys to `fan_out` ** `levels` shards. Keys are hashed by multiplying them by `mixer`."""

    fan_out: int
    levels: int
    mixer: int

    @classmethod
    def to(cls, min_shards: int, mixer: int) -> ShardRouter:
        """Create a router with the fewest levels needed to reach at least `min_shards` shards."""
        levels = next(
            levels for levels in count(1) if MAX_FAN_OUT**levels >= min_shards
        )
        return cls(
            min(math.ceil(min_shards ** (1 / levels)), MAX_FAN_OUT), levels, mixer
        )

    @property
    def shards(self) -> int:
        return self.fan_out**self.levels

    def mailing_order(self, keys: np.ndarray, level: int = 0) -> np.ndarray:
        """Return the indices that stably sort keys by hash range, the order used in requests and responses."""
        return np.argsort(self._ranges(keys, level), kind="stable")

    def requests(
        self,
        block: int,
        is_target: bool,
        keys: np.ndarray,
        counts: np.ndarray,
        level: int = 0,
    ) -> pa.Table:
        """Build one request per non-empty hash range."""
        sort_order = self.mailing_order(keys, level)
        ranges, starts = np.unique(
            self._ranges(keys[sort_order], level), return_index=True
        )
        partitions = np.split(sort_order, starts)[1:]
        return pa.table(
            {
                "shard": ranges.astype(np.int32),
                "block": pa.repeat(block, len(ranges)),
                "is_target": pa.repeat(is_target, len(ranges)),
                "keys": pa.array(
                    [
                        pack_integers(np.diff(keys[part], prepend=0))
                        for part in partitions
                    ],
                    pa.binary(),
                ),
                "counts": pa.array(
                    [pack_integers(counts[part]) for part in partitions], pa.binary()
                ),
            }
        )

    def deliver(
        self, requests: DataFrame
    ) -> tuple[DataFrame, Callable[[DataFrame, Sequence[str]], DataFrame]]:
        """Return the shard-level requests and a function that routes the given response columns back to the blocks."""
        hops = []
        for level in range(1, self.levels):
            n_groups = self.fan_out ** (self.levels - level)
            group_id = F.col("shard").cast("bigint") * n_groups + F.pmod(
                F.xxhash64("block"), F.lit(n_groups)
            )
            relay, relay_df = _ShuffleRelay(self, level), requests.withColumn(
                "relay", 2 * group_id + F.col("is_target").cast("int")
            )
            hops.append((relay, relay_df))
            requests = relay_df.groupBy("relay").applyInArrow(
                relay.forward(), REQUEST_SCHEMA
            )

        def route_responses(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
            schema = ", ".join(
                [ADDRESS_SCHEMA, *(f"{name} binary" for name in columns)]
            )
            responses = responses.select("block", "shard", "is_target", *columns)
            for relay, relay_df in reversed(hops):
                cogrouped = relay_df.groupBy("relay").cogroup(
                    responses.groupBy("block")
                )
                responses = cogrouped.applyInArrow(relay.backward(columns), schema)
            return responses

        return requests, route_responses

    def _ranges(self, keys: np.ndarray, level: int) -> np.ndarray:
        n_ranges = self.fan_out ** (level + 1)
        return ((keys.view(np.uint64) * self.mixer >> 32) * n_ranges >> 32).astype(
            np.min_scalar_type(n_ranges)
        )


class KeyCounts:
    """The distinct `keys` in a batch of requests, with their total `target` and `background` counts."""

    def __init__(self, requests: pa.Table) -> None:
        self._requests = requests
        self.is_target = requests["is_target"].to_numpy()
        self.sent_counts = [
            unpack_integers(counts) for counts in requests["counts"].to_pylist()
        ]
        sizes = [len(counts) for counts in self.sent_counts]
        requested_keys = np.concatenate(
            [
                unpack_integers(deltas).cumsum()
                for deltas in requests["keys"].to_pylist()
            ]
        )
        self.keys, inverse_indices = np.unique_inverse(requested_keys)
        self.asked = np.split(inverse_indices, np.cumsum(sizes)[:-1])
        self.target, self.background = np.zeros((2, len(self.keys)), np.int64)
        for is_target, key_indices, counts in zip(
            self.is_target, self.asked, self.sent_counts, strict=True
        ):
            (self.target if is_target else self.background)[key_indices] += counts

    def answer(
        self, values: Mapping[str, np.ndarray], background_only: bool = False
    ) -> pa.Table:
        """Build one response per request, with the `values` for its keys in request order."""
        request_indices = np.flatnonzero(~(self.is_target & background_only))
        responses = self._requests.select(["block", "shard", "is_target"]).take(
            request_indices
        )
        for name, values_by_key in values.items():
            packed = [
                pack_integers(values_by_key[self.asked[index]])
                for index in request_indices
            ]
            responses = responses.append_column(name, pa.array(packed, pa.binary()))
        return responses

    def totals(self) -> dict[str, np.ndarray]:
        return {"target": self.target, "background": self.background}


def group_round_robin(rows: DataFrame, number: str, groups: int) -> GroupedData:
    """Group by a column of roughly consecutive IDs, assigning groups to partitions round-robin.

    Hash partitioning would cause skew, giving some tasks several groups and others none.
    """
    keyed_df = rows.withColumn(number, F.col(number).cast("int"))
    return keyed_df.repartitionById(min(max(groups, 1), MAX_TASKS), number).groupBy(
        number
    )


def answered(responses: pa.Table, name: str) -> np.ndarray:
    """Unpack column `name` from a block's responses, in the order its keys were sent."""
    return np.concatenate(
        [
            np.zeros(0, np.int64),
            *map(unpack_integers, responses.sort_by("shard")[name].to_pylist()),
        ]
    )


@dataclass(frozen=True)
class _ShuffleRelay:
    route: ShardRouter
    level: int

    def forward(self) -> Callable[[pa.Table], pa.Table]:
        def merge_requests(requests: pa.Table) -> pa.Table:
            key_counts = KeyCounts(requests)
            relay_id = requests["relay"][0].as_py()
            counts = key_counts.target + key_counts.background
            return self.route.requests(
                relay_id,
                bool(key_counts.is_target[0]),
                key_counts.keys,
                counts,
                self.level,
            )

        return merge_requests

    def backward(
        self, columns: Sequence[str]
    ) -> Callable[[pa.Table, pa.Table], pa.Table]:
        """Return a function that scatters responses to their requesters. A target relay with no responses emits none."""

        def scatter_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            key_counts = KeyCounts(requests)
            indices = (
                np.argsort(self.route.mailing_order(key_counts.keys, self.level))
                if len(responses)
                else []
            )
            return key_counts.answer(
                {name: answered(responses, name)[indices] for name in columns},
                not len(responses),
            )

        return scatter_responses
