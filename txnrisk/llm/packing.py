"""Serialise integer arrays to compact binary, so Spark stores and shuffles each array as a single value."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

_HEADER_FORMAT = "<IB"


def pack_integers(values: np.ndarray) -> bytes:
    """Byte-shuffle the values and compress them with zstd, omitting high-order byte planes that are all zero."""
    int64_values = np.ascontiguousarray(values, "<i8")
    n_planes = (int(int64_values.view("<u8").max(initial=0)).bit_length() + 7) // 8
    shuffled_bytes = np.ascontiguousarray(
        int64_values.view(np.uint8).reshape(-1, 8).T[:n_planes]
    ).tobytes()
    return struct.pack(_HEADER_FORMAT, len(int64_values), n_planes) + pa.compress(
        shuffled_bytes, "zstd", asbytes=True
    )


def unpack_integers(packed: bytes) -> np.ndarray:
    n_values, n_planes = struct.unpack_from(_HEADER_FORMAT, packed)
    shuffled_bytes = pa.decompress(
        memoryview(packed)[struct.calcsize(_HEADER_FORMAT) :],
        n_values * n_planes,
        "zstd",
        asbytes=True,
    )
    value_bytes = np.zeros((n_values, 8), np.uint8)
    for plane_idx, plane_bytes in enumerate(
        np.frombuffer(shuffled_bytes, np.uint8).reshape(n_planes, n_values)
    ):
        value_bytes[:, plane_idx] = plane_bytes
    return value_bytes.view("<i8").ravel()
