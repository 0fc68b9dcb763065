"""Vectorized Hilbert curve indexing in any number of dimensions (Skilling, 2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates below ``2 ** bits``, as a row of big-endian bytes.

    ``bits`` must be at most 16. Consecutive cells on the curve are adjacent on the grid.
    """
    axes = np.array(cells.T, np.uint16, order="C")
    # From the coarsest level down, rotate and reflect the lower bits into the coordinate frame of their sub-cube.
    for level in reversed(range(1, bits)):
        low_mask = np.uint16((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    # Interleaving the axes' bits level by level now gives the Gray code of the index.
    gray_code = np.concatenate(
        [(axes >> level & 1).astype(np.uint8) for level in reversed(range(bits))]
    )
    return np.ascontiguousarray(
        np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T
    )
