"""Places of points along a Hilbert curve."""

from __future__ import annotations

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position of each point of a grid with ``2**bits`` cells a side, as 64-bit
    integers; ``points`` is (n, dimensions) with dimensions * bits at most 63.
    Neighbours on the curve are neighbours in the grid."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    # Undo the rotations and reflections from the coarsest to the finest cell.
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            flip = (x[i] >> bit) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] ^= swap
    # Gray-code the axes, then interleave their bits.
    for i in range(1, n):
        x[i] ^= x[i - 1]
    parity = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        parity ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= parity
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            keys = (keys << 1) | ((x[i] >> bit) & 1)
    return keys
