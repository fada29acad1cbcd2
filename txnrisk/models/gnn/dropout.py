"""Deterministic per-node dropout, so that retried tasks and all replicas of an entity use the same mask."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Dropout:
    """`rate` is quantized to 1/256 steps. `stream` identifies an independent RNG stream, e.g. (seed, epoch, layer)."""

    rate: float = 0.0
    stream: tuple[int, ...] = ()

    @property
    def scale(self) -> np.float32:
        """The scale factor for retained activations."""
        return np.float32(256 / (256 - round(self.rate * 256)))

    def at(self, *substream: int) -> Dropout:
        return Dropout(self.rate, (*self.stream, *substream))

    def factors(self, node_ids: np.ndarray, width: int) -> np.ndarray:
        """Return `width` multipliers per node: 0 where dropped, otherwise `scale` to preserve the expected value."""
        if not self.rate:
            return np.broadcast_to(np.float32(1), (len(node_ids), width))
        salts = np.random.SeedSequence(self.stream).generate_state(
            -(-width // 8), np.uint64
        )
        random_bytes = splitmix64_mix(
            splitmix64_mix(node_ids.astype(np.uint64))[:, None] + salts
        ).view(np.uint8)[:, :width]
        return (random_bytes >= round(self.rate * 256)) * self.scale


def splitmix64_mix(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)
