"""Near-duplicate detection using 64-bit SimHash (Charikar, 2002) and an exact, tiled Hamming distance search.

Fingerprints are deduplicated first, so exact copies add no comparisons. Distinct fingerprints are packed into tiles by
popcount, and two tiles are compared with XOR and bit count unless their popcounts differ by more than the radius. A
single popcount over all 64 bits would prune only two thirds of the tile pairs, so the bits are split into segments.
The sum of the per-segment popcount differences is also a lower bound on the Hamming distance. Larger corpora use more
segments, which keeps the comparisons per fingerprint nearly constant without changing the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.documents import ID, TEXT, get_unused_column_name, with_text_results
from txnrisk.operators.components import connected_components, build_star_edges
from txnrisk.operators.joins import HotKeys
from txnrisk.runtime import materialize

FINGERPRINT_BITS = 64
SEED = 42
TILE_SIZE = 512

# Shuffling a fingerprint to another tile takes about as long as this many comparisons.
_SHUFFLE_COST = 500
_MAX_SEGMENTS = 24
_VOTE_BATCH_SIZE = 65_535


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add `fingerprint`, a bigint whose bits are those set in over half of the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle; a
    text without words has fingerprint 0. Texts are never truncated; hashing uses about 100 bytes of memory per word.
    """

    def compute_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            encoded = batch[TEXT].cast(pa.large_binary()).to_pylist()
            yield {
                "fingerprint": np.frombuffer(
                    b"".join(
                        _compute_fingerprint(text, shingle_words) for text in encoded
                    ),
                    "<i8",
                )
            }

    return with_text_results(docs, compute_fingerprints, "fingerprint bigint")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, group_size) for every row.

    Groups are the connected components formed by linking fingerprints within Hamming distance `radius`. `component_id`
    is the group's smallest doc_id, and is null only if all its ids are null. Null and empty texts form a regular
    group, and duplicate rows each count towards `group_size`. Other columns are ignored.
    """
    fingerprints, members, groups = _compute_components(docs, shingle_words, radius)
    groups = materialize(groups)
    memberships = members.select("fingerprint", "component")
    labels = HotKeys(groups, ["component"]).join(
        memberships, groups, row_id="fingerprint"
    )
    labelled = HotKeys(members, ["fingerprint"]).join(
        fingerprints, labels, row_id="row"
    )
    return labelled.selectExpr(
        f"identity.id AS {ID}", "fingerprint", "first.id AS component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Deduplicate to exactly one row per `find_near_duplicate_groups` group, keeping the row with the smallest id."""
    key_col = get_unused_column_name(docs, "identity")
    row_number_col = get_unused_column_name(docs, "copy")
    _, _, groups = _compute_components(docs, shingle_words, radius)
    # Cast to the materialized key's exact type so the window and the join share one shuffle of the texts.
    return (
        docs.withColumn(key_col, _build_row_key().cast(groups.schema["first"].dataType))
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(F.col(row_number_col) == 1)
        .join(groups, F.col(key_col) == groups["first"], "left_semi")
        .drop(key_col, row_number_col)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int,
    num_segments: int | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (vertex, other) that transitively connect distinct `fingerprint`s within Hamming distance `radius`.

    Each task reduces its matches to a spanning forest, so a dense cluster never emits all its pairs. The input is
    scanned several times, so pass a materialized DataFrame.
    """
    grid = (
        _PopcountGrid(num_segments)
        if num_segments
        else _PopcountGrid.cheapest(fingerprints.count(), radius)
    )
    cell_assignments = fingerprints.select(
        "fingerprint", grid.cell(F.col("fingerprint")).alias("cell")
    )
    cell_sizes = materialize(cell_assignments.groupBy("cell").count())
    cells = cell_sizes.select("cell", F.ceil(F.col("count") / tile_size).alias("tiles"))
    tiles = (
        HotKeys(cell_sizes, ["cell"])
        .join(cell_assignments, cells, row_id="fingerprint")
        .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    tile_pairs = (
        cells.withColumn("step", F.explode(F.lit(grid.steps(radius))))
        .withColumn("near_cell", F.col("cell") + F.col("step"))
        .join(cells.toDF("near_cell", "near_tiles"), "near_cell")
        .withColumn("tile", F.expr("explode(sequence(0, tiles - 1))"))
        .join(tiles, ["cell", "tile"])
        .selectExpr(
            "members",
            "near_cell",
            "explode(sequence(if(step = 0, tile, 0), near_tiles - 1)) AS near_tile",
        )
        .join(
            tiles.toDF("near_cell", "near_tile", "near_members"),
            ["near_cell", "near_tile"],
        )
    )
    compare = partial(_compare_tiles, radius=radius)
    return tile_pairs.select("members", "near_members").mapInArrow(
        compare, "vertex bigint, other bigint"
    )


@dataclass(frozen=True)
class _PopcountGrid:
    """Maps a fingerprint to a cell id whose digits are the popcounts of its segments."""

    segments: int

    @classmethod
    def cheapest(cls, num_fingerprints: int, radius: int) -> _PopcountGrid:
        return min(
            map(cls, range(1, _MAX_SEGMENTS + 1)),
            key=lambda grid: grid._cost(num_fingerprints, radius),
        )

    def cell(self, fingerprint: Column) -> Column:
        digits = []
        for width, end, stride in zip(
            self._widths, accumulate(self._widths), self._places, strict=True
        ):
            segment = F.shiftrightunsigned(
                F.shiftleft(fingerprint, end - width), FINGERPRINT_BITS - width
            )
            digits.append(F.bit_count(segment).cast("bigint") * stride)
        return sum(digits)

    def steps(self, radius: int) -> np.ndarray:
        """Return the offsets from a cell to itself and to each later cell whose popcounts differ by at most `radius`."""
        offsets = {0}
        for _ in range(radius):
            offsets |= {
                offset + sign * stride
                for offset in offsets
                for stride in self._places
                for sign in (-1, 1)
            }
        return np.array(sorted(offset for offset in offsets if offset >= 0))

    @property
    def _widths(self) -> list[int]:
        return [
            (FINGERPRINT_BITS + segment) // self.segments
            for segment in range(self.segments)
        ]

    @property
    def _places(self) -> list[int]:
        return [(max(self._widths) + 1) ** segment for segment in range(self.segments)]

    def _cost(self, num_fingerprints: int, radius: int) -> float:
        num_near_cells = sum(
            2**k * math.comb(self.segments, k) * math.comb(radius, k)
            for k in range(radius + 1)
        )
        collision_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in self._widths
        )
        return num_near_cells * (num_fingerprints * collision_prob + _SHUFFLE_COST)


def _build_row_key() -> Column:
    """Build a row key that sorts by id, nulls last, and distinguishes null or duplicate ids by text hash."""
    return F.struct(
        F.isnull(ID).alias("unnamed"),
        F.col(ID).alias("id"),
        F.xxhash64(TEXT).alias("text_hash"),
    )


def _compute_components(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's fingerprint, each fingerprint's component, and each component's smallest row key and size."""
    if shingle_words < 1 or not 0 <= radius <= FINGERPRINT_BITS:
        raise ValueError(
            f"a shingle needs at least one word, and the radius must be from 0 to {FINGERPRINT_BITS}"
        )
    fingerprints = with_fingerprints(
        docs.select(_build_row_key().alias("identity"), TEXT), shingle_words
    )
    fingerprints = materialize(
        fingerprints.select(
            "identity", "fingerprint", F.monotonically_increasing_id().alias("row")
        )
    )
    deduped = fingerprints.groupBy("fingerprint").agg(
        F.min("identity").alias("first"), F.count("*").alias("count")
    )
    deduped = materialize(deduped)
    components = connected_components(
        find_near_duplicate_edges(deduped, radius)
    ).withColumnRenamed("vertex", "fingerprint")
    members = deduped.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    members = materialize(members)
    groups = members.groupBy("component").agg(
        F.min("first").alias("first"),
        F.sum("count").alias("group_size"),
        F.count("*").alias("count"),
    )
    return fingerprints, members, groups


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(0, np.uint16)
    return np.packbits(2 * votes > len(hashes)).tobytes()


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_columns = (
            np.split(tiles.flatten().to_numpy(), np.cumsum(tiles.value_lengths())[:-1])
            for tiles in batch.columns
        )
        edge_batches = []
        for tile, near_tile in zip(*tile_columns, strict=True):
            within_radius = (
                np.bitwise_count(
                    tile.view(np.uint64)[:, None] ^ near_tile.view(np.uint64)
                )
                <= radius
            )
            if within_radius.any():
                left_indices, right_indices = within_radius.nonzero()
                edge_batches.append(
                    build_star_edges(
                        pa.array(tile[left_indices]), pa.array(near_tile[right_indices])
                    )
                )
        if edge_batches:
            yield build_star_edges(*pa.concat_batches(edge_batches).columns)
