"""Tokenization of text batches into arrays of token IDs, for use on executors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_ASCII_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens of a text batch. Token i is `vocabulary[codes[i]]` and belongs to text `owners[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_nonempty = pc.not_equal(tokens, "")
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        text_indices = (
            pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
        )
        lengths = np.bincount(text_indices, minlength=len(texts))
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices,
            lengths.cumsum() - lengths,
            lengths,
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase A-Z and tokenize on non-alphanumeric ASCII characters."""
        _, offsets, data = pa.concat_arrays([texts]).buffers()
        normalized = pa.py_buffer(data.to_pybytes().translate(_ASCII_WORD_BYTES))
        return cls.between_spaces(
            pa.Array.from_buffers(texts.type, len(texts), [None, offsets, normalized])
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into a single array."""
    return np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and per-list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, lengths.cumsum()], pa.int32()), values
    )
