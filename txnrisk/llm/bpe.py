"""Byte-level BPE encoding and decoding with a pretrained rank table.

Encoding has two stages. A minimal perfect hash resolves pre-tokens that are already in the vocabulary. The rest start
as a linked list of bytes, and adjacent pairs are merged in rank order using a heap, in O(n log n) for any length.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Mapping, Sequence
from heapq import heappop, heappush
from itertools import batched, filterfalse, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.documents import TEXT, with_text_results
from txnrisk.llm.perfect_hash import MinimalPerfectHash
from txnrisk.llm.words import to_list_array

# Pre-tokenization pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits assigned after Unicode 16. tiktoken splits them as symbols, and our token IDs must match its own.
_NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DF1 1246F 12475-1247F 12550-12686 16EA0-16ED3 16FF2-16FF6 187F8-187FF
    18CD6-18CDA 18D09-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD
    323B0-3FC3F
"""
_NEWER_CHARACTER_PATTERN = (
    "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", _NEWER_CODE_POINTS) + "]"
)

_CHUNK_BYTES = 2**20
_MAX_CACHED_MISSES = 2**19
_PIECES_PER_BATCH = 2**10
_LONG_PIECE_BYTES = 512
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


class BytePairCodec:
    """Encodes text to token IDs (BPE ranks) and decodes it back. Special tokens are treated as ordinary text."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "a byte-level vocabulary needs all 256 single bytes, and its own rank for every token"
            )
        self._splitter = regex.compile(pattern)
        self._hash = MinimalPerfectHash(list(ranks))
        self._rank_in_slot = np.empty(len(ranks), np.int32)
        self._rank_in_slot[self._hash.slots(list(ranks))] = list(ranks.values())
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [
                by_rank.get(rank, _REPLACEMENT_CHARACTER)
                for rank in range(max(by_rank) + 2)
            ],
            pa.binary(),
        )
        self._merger = _BytePairMerger(ranks)

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Load a `.tiktoken` file with one base64 token and rank per line. Only the driver needs access to the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `token_ids` and `n_tokens` columns. Null or empty text produces no tokens.

        Text is never truncated. Encoding uses about 20 bytes of memory per input byte, even for text without spaces.
        """
        return with_text_results(
            docs,
            self._encode_chunks,
            "token_ids array<int>, n_tokens bigint",
            _CHUNK_BYTES,
        )

    def decode(self, encoded_df: DataFrame, ids_col: str = "token_ids") -> DataFrame:
        """Decode `ids_col` into a binary `decoded` column. Null arrays stay null; null or unknown IDs become U+FFFD."""
        tokens = self._tokens
        unknown_id = len(self._tokens) - 1

        def to_bytes(id_lists: pa.Array) -> pa.Array:
            ranks = id_lists.flatten().fill_null(unknown_id).to_numpy()
            pieces = tokens.take(
                np.where((ranks >= 0) & (ranks < unknown_id), ranks, unknown_id)
            )
            texts = pc.binary_join(
                to_list_array(pieces, id_lists.value_lengths().fill_null(0).to_numpy()),
                b"",
            )
            return pc.if_else(id_lists.is_valid(), texts, None)

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                step = max(len(batch) * _CHUNK_BYTES // max(batch.nbytes, 1), 1)
                yield from (
                    to_bytes(batch.slice(start, step))
                    for start in range(0, len(batch), step)
                )

        return encoded_df.withColumn(
            "decoded", F.arrow_udf(decode_batches, "binary")(ids_col)
        )

    def _encode_chunks(self, chunks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        merge_cache: dict[bytes, bytes] = {}
        for chunk in chunks:
            if len(merge_cache) > _MAX_CACHED_MISSES:
                merge_cache.clear()
            pieces = pa.array(self._pre_tokens(chunk[TEXT]), pa.list_(pa.binary()))
            dict_encoded = pieces.flatten().dictionary_encode()
            ids = self._look_up(dict_encoded.dictionary, merge_cache).take(
                dict_encoded.indices
            )
            n_tokens = np.diff(ids.offsets.take(pieces.offsets))
            yield {
                "token_ids": to_list_array(ids.flatten(), n_tokens),
                "n_tokens": n_tokens,
            }

    def _pre_tokens(self, texts: pa.Array) -> Iterator[list[str]]:
        masked_texts = pc.replace_substring_regex(
            texts, _NEWER_CHARACTER_PATTERN, _REPLACEMENT_CHARACTER
        )
        for text, masked_text in zip(
            texts.to_pylist(), masked_texts.to_pylist(), strict=True
        ):
            if text == masked_text and not self._splitter.groups:
                yield self._splitter.findall(text)
            else:
                yield [
                    text[match.start() : match.end()]
                    for match in self._splitter.finditer(masked_text)
                ]

    def _look_up(self, pieces: pa.Array, merge_cache: dict[bytes, bytes]) -> pa.Array:
        """Return the ranks for each pre-token. `merge_cache` memoises short pre-tokens missing from the vocabulary."""
        keys = pieces.to_numpy(zero_copy_only=False)
        candidates = self._rank_in_slot[self._hash.slots(keys)]
        is_miss = pc.not_equal(self._tokens.take(candidates), pieces).to_numpy(
            zero_copy_only=False
        )
        misses = keys[is_miss].tolist()
        long_misses = keys[
            is_miss & (pc.binary_length(pieces).to_numpy() > _LONG_PIECE_BYTES)
        ]
        merge_cache.update(
            (piece, self._merger.merge_long(piece)) for piece in long_misses
        )
        for uncached in batched(
            filterfalse(merge_cache.__contains__, misses), _PIECES_PER_BATCH
        ):
            merge_cache.update(zip(uncached, self._merger.merge(uncached), strict=True))
        packed_ranks = list(map(merge_cache.__getitem__, misses))
        for piece in long_misses:
            del merge_cache[piece]
        lengths = np.ones(len(keys), np.int64)
        lengths[is_miss] = (
            np.fromiter(map(len, packed_ranks), np.int64, len(packed_ranks))
            // candidates.itemsize
        )
        ranks = np.repeat(candidates, lengths)
        ranks[np.repeat(is_miss, lengths)] = np.frombuffer(
            b"".join(packed_ranks), np.int32
        )
        return to_list_array(ranks, lengths)


class _BytePairMerger:
    """Merges adjacent parts of a pre-token, lowest rank first, breaking ties by leftmost position."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._byte_pair_ranks = np.array(
            [ranks.get(pair.to_bytes(2), -1) for pair in range(2**16)], np.int32
        )
        # `_merges[left][right]` is the merged pair's rank. The last entry is for the -1 sentinel, which never merges.
        self._merges: list[dict[int, int]] = [
            {} for _ in range(max(ranks.values()) + 2)
        ]
        self._sizes = array("i", bytes(4 * len(self._merges)))
        for token, rank in ranks.items():
            self._sizes[rank] = len(token)
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    self._merges[ranks[token[:split]]][ranks[token[split:]]] = rank

    def merge(self, pieces: Sequence[bytes]) -> Iterator[bytes]:
        """Apply BPE merges and return each piece's ranks, packed as 32-bit integers.

        All pieces share one linked list, each terminated by a -1 sentinel, and each part is stored at the offset of
        its first byte. A heap entry packs a pair's rank into the high bits of an integer and its position into the low
        bits. Entries are sorted once, so each piece's initial heap is a slice of the sorted list.
        """
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
        ends = sizes.cumsum() - 1
        data = np.frombuffer(b"\0".join([*pieces, b"\0"]), np.uint8).astype(np.int64)
        byte_ranks = self._byte_ranks[data[:-1]]
        pairs = self._byte_pair_ranks[data[:-1] << 8 | data[1:]].astype(np.int64)
        byte_ranks[ends] = pairs[ends] = pairs[ends - 1] = -1
        mergeable = np.flatnonzero(pairs >= 0)
        shift = len(pairs).bit_length()
        entries = pairs[mergeable] << shift | mergeable
        piece_ids = np.repeat(np.arange(len(pieces)), sizes)[mergeable]
        entries = entries[
            np.argsort(piece_ids * (len(self._merges) << shift) + entries)
        ].tolist()

        parts = byte_ranks.tolist()
        pair_ranks = pairs.tolist()
        merges = self._merges
        mask = (1 << shift) - 1
        prev_pos = list(range(-1, len(parts) + 1))
        next_pos = prev_pos[2:]
        for heap_start, heap_end in pairwise(
            [0, *mergeable.searchsorted(ends).tolist()]
        ):
            heap = entries[heap_start:heap_end]
            while heap:
                entry = heappop(heap)
                if pair_ranks[pos := entry & mask] != (rank := entry >> shift):
                    continue
                removed_pos, left = next_pos[pos], prev_pos[pos]
                next_pos[pos] = right = next_pos[removed_pos]
                prev_pos[right], parts[pos] = pos, rank
                parts[removed_pos] = pair_ranks[removed_pos] = -1
                pair_ranks[pos] = pair_rank = merges[rank].get(parts[right], -1)
                if pair_rank >= 0:
                    heappush(heap, pair_rank << shift | pos)
                pair_ranks[left] = pair_rank = merges[parts[left]].get(rank, -1)
                if pair_rank >= 0:
                    heappush(heap, pair_rank << shift | left)

        merged = np.array(parts, np.int32)
        packed = merged[merged >= 0].tobytes()
        stops = (merged >= 0).cumsum()[ends] * merged.itemsize
        return (packed[start:stop] for start, stop in pairwise([0, *stops.tolist()]))

    def merge_long(self, piece: bytes) -> bytes:
        """Merge one long piece like `merge`, using 4 bytes per input byte and pending pair instead of Python objects.

        A part's size gives the offset to the next part. The main heap holds ranks, each mapped to the positions of its
        pairs. A new pair only needs its own heap entry if its rank is lower than the one being processed.
        """
        merges = self._merges
        sizes = self._sizes
        data = np.frombuffer(piece, np.uint8)
        merged = np.append(self._byte_ranks[data], np.int32(-1))
        parts = memoryview(merged)
        positions_by_rank = self._byte_pairs_by_rank(data)
        rank_heap = sorted(positions_by_rank)
        while rank_heap:
            current_rank = heappop(rank_heap)
            for start in memoryview(np.sort(positions_by_rank.pop(current_rank))):
                pair_heap = [(current_rank, start)]
                while pair_heap:
                    rank, pos = heappop(pair_heap)
                    if (
                        merges[parts[pos]].get(
                            parts[removed_pos := pos + sizes[parts[pos]]]
                        )
                        != rank
                    ):
                        continue
                    parts[pos], parts[removed_pos], left = rank, -1, pos - 1
                    while left > 0 and parts[left] < 0:
                        left -= 1
                    for first, second in ((left, pos), (pos, pos + sizes[rank])):
                        if (
                            pair_rank := merges[parts[first]].get(parts[second])
                        ) is None:
                            continue
                        if pair_rank < current_rank:
                            heappush(pair_heap, (pair_rank, first))
                        elif pair_rank in positions_by_rank:
                            positions_by_rank[pair_rank].append(first)
                        else:
                            positions_by_rank[pair_rank] = array("i", [first])
                            heappush(rank_heap, pair_rank)
        return merged[merged >= 0].tobytes()

    def _byte_pairs_by_rank(self, data: np.ndarray) -> dict[int, array]:
        positions_by_rank: dict[int, array] = {}
        for offset in range(0, len(data), _CHUNK_BYTES):
            chunk = data[offset : offset + _CHUNK_BYTES + 1].astype(np.int32)
            pair_ranks = self._byte_pair_ranks[chunk[:-1] << 8 | chunk[1:]]
            order = np.argsort(pair_ranks).astype(np.int32)
            ranks, starts = np.unique(pair_ranks[order], return_index=True)
            for rank, positions in zip(
                ranks.tolist(), np.split(order + offset, starts)[1:], strict=True
            ):
                if rank >= 0:
                    positions_by_rank.setdefault(rank, array("i")).frombytes(
                        positions.tobytes()
                    )
        return positions_by_rank
