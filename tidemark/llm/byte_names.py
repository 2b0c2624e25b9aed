"""Hashed names of fixed-length byte strings at every position, by prefix doubling."""

from __future__ import annotations

import numpy as np

_BYTE_NAMES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_LEFT = np.uint64(0x9E3779B97F4A7C15)
_RIGHT = np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(29)


def _joined(names: np.ndarray, offset: int) -> np.ndarray:
    """Names of twofold strings: the pair (name here, name ``offset`` further on)."""
    pair = names[:-offset] * _LEFT
    pair += names[offset:] * _RIGHT
    pair ^= pair >> _SHIFT
    return pair


def names_by_length(data: np.ndarray, lengths: list[int]) -> list[np.ndarray]:
    """For each ascending length, the name of the string of that length at each position.

    Equal strings have equal names; different ones differ but for 64-bit
    collisions.  Names double in length until the next doubling would pass the
    wanted length; that one is made of two overlapping halves.
    """
    names, length, out = _BYTE_NAMES[data], 1, []
    for wanted in lengths:
        while 2 * length <= wanted:
            names, length = _joined(names, length), 2 * length
        out.append(_joined(names, wanted - length) if wanted > length else names)
    return out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum over each run of ``width`` values, by doubling the width."""
    low, reach = values, 1
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    return np.minimum(low[: len(low) - (width - reach)], low[width - reach :]) if width > reach else low
