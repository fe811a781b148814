"""Hilbert curve indexing and PMTiles tile ids. The curve runs from (0, 0) to (2^bits - 1, 0)."""

import numpy as np

_FIRST_TILE_ID = np.array([(4**z - 1) // 3 for z in range(32)], np.int64)


def hilbert_encode(x: np.ndarray, y: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
    """Return the Hilbert index of each cell; ``bits`` may vary by row."""
    n_levels = int(np.max(bits, initial=0))
    # Each level beyond a row's bit depth swaps x and y, so pre-swap rows with an odd number of extra levels.
    needs_swap = (n_levels - bits) % 2 == 1
    x, y = np.where(needs_swap, y, x).astype(np.int32), np.where(
        needs_swap, x, y
    ).astype(np.int32)
    index = np.zeros(len(x), np.int64)
    for level in reversed(range(n_levels)):
        x_bit, y_bit = x >> level & 1, y >> level & 1
        index = index << 2 | (3 * x_bit ^ y_bit)
        xor_mask = (x ^ y ^ -x_bit) & (y_bit - 1)
        x, y = x ^ xor_mask, y ^ xor_mask
    return index


def zxy_to_tile_ids(z: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Convert z/x/y coordinates to PMTiles tile ids, which sort by zoom level and then by Hilbert index."""
    return _FIRST_TILE_ID[z] + hilbert_encode(x, y, z)


def tile_ids_to_zxy(tile_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert PMTiles tile ids to z/x/y coordinates."""
    z = np.searchsorted(_FIRST_TILE_ID, tile_ids, "right") - 1
    index = tile_ids - _FIRST_TILE_ID[z]
    x, y = np.zeros_like(index), np.zeros_like(index)
    for level in range(z.max(initial=0)):
        x_bit = index >> 1 & 1
        y_bit = (index ^ x_bit) & 1
        xor_mask = (x ^ y ^ (x_bit * ((1 << level) - 1))) * ((y_bit == 0) & (level < z))
        x = (x ^ xor_mask) | x_bit << level
        y = (y ^ xor_mask) | y_bit << level
        index = index >> 2
    return z, x, y
