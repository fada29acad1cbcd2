"""An FM-index (Ferragina and Manzini, 2000) over the words of one shard of documents, built and searched in a task."""

from __future__ import annotations

import numpy as np

from txnrisk.llm.words import concat_ranges

SAMPLE_RATE = 16


class FMIndex:
    """Finds all occurrences of phrases in a sequence of symbols. The sequence must end with a unique sentinel."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE) -> None:
        suffix_array = build_suffix_array(symbols)
        counts = np.bincount(symbols)
        self._size = len(symbols)
        self._first_row = counts.cumsum() - counts
        self._transform = WaveletTree(symbols[suffix_array - 1], len(counts))
        is_sampled = suffix_array % sample_rate == 0
        self._sampled_rows = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each row of `phrases`, returning every match's phrase index and start position."""
        active_indices = np.arange(len(phrases))
        bounds = np.tile([[0], [self._size]], len(phrases))
        for column in phrases.T[::-1]:
            bounds = self._first_row[column[active_indices]] + self._transform.rank(
                column[active_indices], bounds
            )
            has_match = bounds[0] < bounds[1]
            active_indices = active_indices[has_match]
            bounds = bounds[:, has_match]
        match_counts = bounds[1] - bounds[0]
        return np.repeat(active_indices, match_counts), self._locate(
            concat_ranges(bounds[0], match_counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to a sampled suffix array entry."""
        positions = np.zeros(len(rows), np.int64)
        pending_indices = np.arange(len(rows))
        while len(rows):
            is_sampled = self._sampled_rows.at(rows)
            positions[pending_indices[is_sampled]] += self._samples[
                self._sampled_rows.ones_before(rows[is_sampled])
            ]
            pending_indices = pending_indices[~is_sampled]
            positions[pending_indices] += 1
            symbols, ranks = self._transform.symbol_and_rank(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
        return positions


class WaveletTree:
    """Counts a symbol's occurrences in any prefix of a sequence, with one bit vector rank query per level.

    Uses the wavelet matrix layout (Claude, Navarro and Ordonez, 2015): each level is a single bit vector, with the zero
    branches ordered before the one branches. This suits large alphabets such as a word vocabulary.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for bit in reversed(range((alphabet_size - 1).bit_length())):
            is_one = (symbols & 1 << bit) != 0
            left_symbols = symbols.compress(~is_one)
            self._levels.append((bit, _RankBitVector(is_one), len(left_symbols)))
            symbols = np.concatenate([left_symbols, symbols.compress(is_one)])
        self._leaf_starts = np.full(alphabet_size, -1)
        starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._leaf_starts[symbols[starts]] = starts

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position in `ends`."""
        for bit, level, n_zeros in self._levels:
            n_ones = level.ones_before(ends)
            ends = np.where(symbols >> bit & 1, n_zeros + n_ones, ends - n_ones)
        return np.where(
            self._leaf_starts[symbols] < 0, 0, ends - self._leaf_starts[symbols]
        )

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level, n_zeros in self._levels:
            is_one = level.at(positions)
            n_ones = level.ones_before(positions)
            symbols = 2 * symbols + is_one
            positions = np.where(is_one, n_zeros + n_ones, positions - n_ones)
        return symbols, positions - self._leaf_starts[symbols]


class _RankBitVector:
    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.r_[packed, np.zeros(16 - len(packed) % 8, np.uint8)].view(
            "<u8"
        )
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before_word = popcounts.cumsum() - popcounts

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] & self._bit(positions)) != 0

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        lower_bits_mask = self._bit(positions) - np.uint64(1)
        return self._ones_before_word[word_indices] + np.bitwise_count(
            self._words[word_indices] & lower_bits_mask
        )

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return (1 << (positions & 63)).view(np.uint64)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: size - shift] |= symbols[shift:]

    suffix_array = np.arange(size)
    tied_rows = np.arange(size)
    ranks = np.empty(size, np.int64)
    starts = suffix_array
    while len(tied_rows):
        order = np.argsort(keys)
        starts, keys = starts[order], keys[order]
        suffix_array[tied_rows] = starts
        is_group_start = np.r_[True, keys[1:] != keys[:-1], True]
        ranks[starts] = np.maximum.accumulate(tied_rows * is_group_start[:-1])
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        tied_rows = tied_rows[still_tied]
        starts = starts[still_tied]
        keys = ranks[starts] * size + ranks[starts + prefix_length]
        prefix_length *= 2
    return suffix_array
