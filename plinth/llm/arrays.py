"""Array conversion and span hashing helpers for processing batches of text within a task."""

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from plinth.kernels.binary import from_buffers
from plinth.kernels.ragged import counts_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode non-null texts to Python strings. Invalid UTF-8 becomes the replacement character."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def to_code_points(texts: Iterable[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64) + np.uint64(_GOLDEN)
    for shift, factor in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each ``values[start:end]``."""
    powers, inverse_powers = _powers(max(len(values).bit_length(), 19))
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, powers[: len(values)], out=prefix[1:])
    np.cumsum(prefix, out=prefix)
    polynomial = (prefix[ends] - prefix[starts]) * inverse_powers[starts]
    return mix64(polynomial ^ ((ends - starts).astype(np.uint64) << np.uint64(32)))


@lru_cache(maxsize=1)
def _powers(n_bits: int) -> np.ndarray:
    factors = np.array([[_GOLDEN], [pow(_GOLDEN, -1, 1 << 64)]], np.uint64)
    return np.cumprod(np.broadcast_to(factors, (2, 1 << n_bits)), axis=1)


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Split ``values`` into lists by ``counts`` and return each list's raw bytes as one binary value."""
    return from_buffers(values, counts_to_offsets(counts) * values.itemsize)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)
